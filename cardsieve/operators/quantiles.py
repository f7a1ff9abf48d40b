"""Approximate and exact per-group quantiles of the `value` column.

Spark's exact `percentile` holds all of a group's distinct values in one task's memory. Instead, this module
uses a sketch to bracket each requested quantile. A second pass keeps the values inside the brackets and only
counts the rest, producing a small weighted table in which the exact ranks are looked up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.group_tables import join_group_table, materialize_group_table
from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)
from cardsieve.runtime import tuning
from cardsieve.runtime.scratch import materialize

# A KLL sketch of this size takes about 200 kB and has a rank error of about 0.01%.
_SKETCH_SIZE = 8_192
_SKETCHES_PER_MERGE = 1_024

# The margin is ten times the rank error. It grows by this factor if a quantile still falls outside its bracket.
_RANK_MARGIN = 0.001
_MARGIN_GROWTH_FACTOR = 8

# By default a task falls back to sort-based aggregation at 128 sketches, which five weeks of features exceed.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512"}


def estimate_quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return `n_values` and approximate `quantiles` at `probabilities` per group. Those at 0 and 1 are exact.

    Partial sketches are merged in two levels to bound the number any task receives. With `percentile_approx`,
    a single task would merge them all, in time quadratic in the number of sketches.
    """
    merge_group = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    partial_df = (
        _non_null_values(values, keys)
        .withColumn("bundle", merge_group)
        .groupBy(*keys, "bundle")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            F.kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_df = partial_df.groupBy(*keys).agg(
        F.sum("n_values").alias("n_values"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
    )
    prob_array = F.lit([float(prob) for prob in probabilities])

    def use_exact_min_max(prob: Column, estimate: Column) -> Column:
        return (
            F.when(prob == 0, F.col("least"))
            .when(prob == 1, F.col("greatest"))
            .otherwise(estimate)
        )

    quantiles = F.zip_with(
        prob_array,
        F.kll_sketch_get_quantile_double("sketch", prob_array),
        use_exact_min_max,
    )
    return merged_df.select(*keys, "n_values", quantiles.alias("quantiles"))


def uniform_probabilities(num_bins: int) -> list[float]:
    return [i / num_bins for i in range(num_bins + 1)]


def refine_quantiles(
    values: DataFrame, keys: Sequence[str], num_bins: int, reach: float = 0.0
) -> tuple[DataFrame, DataFrame]:
    """Return the compressed values and exact quantiles, widening the brackets until they contain every quantile."""
    margin = _RANK_MARGIN
    while True:
        compressed_df = compress_values(values, keys, num_bins, reach, margin)
        quantiles_df = materialize_group_table(
            compute_exact_quantiles(compressed_df, keys, num_bins), keys
        )
        if quantiles_df.filter(F.exists("quantiles", F.isnull)).isEmpty():
            return compressed_df, quantiles_df
        margin *= _MARGIN_GROWTH_FACTOR


def compress_values(
    values: DataFrame,
    keys: Sequence[str],
    num_bins: int,
    reach: float = 0.0,
    margin: float = _RANK_MARGIN,
) -> DataFrame:
    """Compress each group into weighted values that preserve its quantiles at 0, 1/num_bins, ..., 1.

    Values ranked within about `margin` of a quantile, and values within a distance `reach` of those, are kept
    unchanged (`is_exact`). Each range in between is represented by its minimum. `weight` is the number of
    values a row represents, and `n_values` is the number in its group.
    """
    interior_probs = uniform_probabilities(num_bins)[1:-1]
    lower_probs = [0, *(max(prob - margin, 0) for prob in interior_probs), 1]
    upper_probs = [0, *(min(prob + margin, 1) for prob in interior_probs), 1]

    def get_bounds(start: int, offset: float) -> Column:
        return F.transform(
            F.slice("quantiles", start + 1, num_bins + 1), lambda bound: bound + offset
        )

    brackets_df = estimate_quantiles(values, keys, [*lower_probs, *upper_probs]).select(
        *keys,
        "n_values",
        get_bounds(0, -reach).alias("lows"),
        get_bounds(len(lower_probs), reach).alias("highs"),
    )
    with tuning.preferred(values.sparkSession, _SKETCH_AGG_CONF):
        brackets_df = materialize_group_table(brackets_df, keys)

    # Each `stretch` is a value range covering one bracket and the gap between it and the previous bracket.
    when_clauses = " ".join(
        f"WHEN value <= get(highs, {i}) THEN {i}" for i in range(num_bins + 1)
    )
    is_exact = F.expr(f"n_values < {_SKETCH_SIZE} OR value >= get(lows, stretch)")
    compressed_df = (
        join_group_table(_non_null_values(values, keys), brackets_df, keys)
        .withColumn("stretch", F.expr(f"CASE {when_clauses} END"))
        .groupBy(
            *keys, "n_values", "stretch", F.when(is_exact, F.col("value")).alias("kept")
        )
        .agg(F.min("value").alias("value"), F.count("*").alias("weight"))
    )
    exact_flag = F.col("kept").isNotNull().alias("is_exact")
    return materialize(
        compressed_df.select(*keys, "n_values", "value", "weight", exact_flag)
    )


def compute_exact_quantiles(
    compressed_df: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    """Return `n_values` and the `quantiles` at 0, 1/num_bins, ..., 1 per group of a `compress_values` result.

    Quantile p is interpolated linearly at the zero-based position p * (n_values - 1). It is null if it falls
    outside its bracket.
    """
    slice_plan = plan_group_slices(compressed_df, keys, ["value"])
    ranked_df = with_lookback_aggregates(
        compressed_df, slice_plan, totals={"below": Measure(F.sum, "weight")}
    ).fillna({"below": 0})
    scaled_position = "part * (n_values - 1)"
    lower_rank = f"{scaled_position} DIV {num_bins}"
    upper_rank = f"({scaled_position} + {num_bins - 1}) DIV {num_bins}"
    quantile_indices = f"filter(sequence(0, {num_bins}), part -> {upper_rank} >= below AND {lower_rank} < below + weight)"
    neighbours_df = ranked_df.select(
        *keys,
        "n_values",
        "value",
        "is_exact",
        F.explode(F.expr(quantile_indices)).alias("part"),
    )

    fraction = F.expr(f"{scaled_position} % {num_bins} / {num_bins}")
    low, high = F.min("value"), F.max("value")
    quantile = F.when(fraction == 0, low).otherwise(low + fraction * (high - low))
    sorted_quantiles = F.sort_array(F.collect_list(F.struct("part", "quantile")))
    return (
        neighbours_df.repartition(*keys)
        .groupBy(*keys, "n_values", "part")
        .agg(F.when(F.bool_and("is_exact"), quantile).alias("quantile"))
        .groupBy(*keys, "n_values")
        .agg(sorted_quantiles["quantile"].alias("quantiles"))
    )


def _non_null_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.select(*keys, "value").filter(F.col("value").isNotNull())
