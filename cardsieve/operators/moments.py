"""Single-pass means, second moments and co-moments for all pairs of columns.

Thirty columns have 465 pairs, far too many for one SQL aggregate each. Instead, each task reduces its partition
with a few matrix products and emits one row per pair, and Spark merges these partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.columns import to_double_struct, string_array_literal

_PARTIAL_MOMENTS_SCHEMA = "a long, b long, n double, " + ", ".join(
    f"{name} double"
    for name in (
        "mean_a",
        "mean_b",
        "m2_a",
        "m2_b",
        "comoment",
        "min_a",
        "max_a",
        "min_b",
        "max_b",
    )
)


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow double arrays as the columns of a NumPy matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments for each pair of column indices `a` <= `b`, over the rows where both values are finite.

    Each output row has `n_rows`, the means, the sums of squared deviations `m2_a` and `m2_b`, the sum of
    products of deviations `comoment`, and `both_vary`. Pairs with no such rows are omitted.
    """
    partials = df.select(to_double_struct(columns).alias("values")).mapInArrow(
        _compute_partition_moments, _PARTIAL_MOMENTS_SCHEMA
    )
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    global_means = {
        f"all_{side}": F.sum(n * F.col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "ab"
    }
    delta_a = F.col("mean_a") - F.col("all_a")
    delta_b = F.col("mean_b") - F.col("all_b")
    return (
        partials.withColumns(global_means)
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("bigint").alias("n_rows"),
            F.first("all_a").alias("mean_a"),
            F.first("all_b").alias("mean_b"),
            F.sum(F.col("m2_a") + n * delta_a * delta_a).alias("m2_a"),
            F.sum(F.col("m2_b") + n * delta_b * delta_b).alias("m2_b"),
            F.sum(F.col("comoment") + n * delta_a * delta_b).alias("comoment"),
            (
                (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
            ).alias("both_vary"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns, or null if either is constant in their shared rows."""
    column_names = string_array_literal(columns)
    pairs = (
        df.sparkSession.range(len(columns) - 1, numPartitions=1)
        .select(F.col("id").alias("a"))
        .withColumn("b", F.explode(F.sequence(F.col("a") + 1, F.lit(len(columns) - 1))))
    )
    pearson = F.try_divide("comoment", F.sqrt("m2_a") * F.sqrt("m2_b"))
    clamped = F.when(pearson > 1, 1.0).when(pearson < -1, -1.0).otherwise(pearson)
    return pairs.join(compute_pairwise_moments(df, columns), ["a", "b"], "left").select(
        F.get(column_names, F.col("a").cast("int")).alias("feature_a"),
        F.get(column_names, F.col("b").cast("int")).alias("feature_b"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.when(F.col("both_vary"), clamped).alias("correlation"),
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's moments. Entry [a, b] of each matrix describes column a where b is also finite."""
    shift = None
    counts = sums = sum_squares = sum_products = 0.0
    min_values, max_values = np.inf, -np.inf
    for batch in batches:
        values = to_matrix(batch.column(0).flatten())
        finite_mask = np.isfinite(values)
        if shift is None:
            # Center on the first batch's median to keep the sums of squares numerically stable.
            shift = np.ma.median(np.ma.masked_invalid(values), axis=0).filled(0.0)
        shifted = np.where(finite_mask, values - shift, 0.0)
        weights = finite_mask.astype(float)
        counts = counts + weights.T @ weights
        sums = sums + shifted.T @ weights
        sum_squares = sum_squares + (shifted * shifted).T @ weights
        sum_products = sum_products + shifted.T @ shifted
        min_values = np.minimum(min_values, _pairwise_minimum(values, finite_mask))
        max_values = np.maximum(max_values, -_pairwise_minimum(-values, finite_mask))
    if shift is None:
        return

    a, b = np.nonzero(np.triu(counts))
    n = counts[a, b]
    yield pa.RecordBatch.from_pydict(
        {
            "a": a,
            "b": b,
            "n": n,
            "mean_a": shift[a] + sums[a, b] / n,
            "mean_b": shift[b] + sums[b, a] / n,
            "m2_a": sum_squares[a, b] - sums[a, b] ** 2 / n,
            "m2_b": sum_squares[b, a] - sums[b, a] ** 2 / n,
            "comoment": sum_products[a, b] - sums[a, b] * sums[b, a] / n,
            "min_a": min_values[a, b],
            "max_a": max_values[a, b],
            "min_b": min_values[b, a],
            "max_b": max_values[b, a],
        }
    )


def _pairwise_minimum(values: np.ndarray, finite_mask: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry [a, b] is the minimum of column a over the rows where a and b are finite."""
    filled = np.where(finite_mask, values, np.inf)
    is_complete = finite_mask.all(axis=1)
    incomplete_rows = filled[~is_complete]
    incomplete_rows_mask = finite_mask[~is_complete]
    incomplete_mins = np.column_stack(
        [
            incomplete_rows[row_mask].min(axis=0, initial=np.inf)
            for row_mask in incomplete_rows_mask.T
        ]
    )
    return np.minimum(
        incomplete_mins, filled[is_complete].min(axis=0, initial=np.inf)[:, None]
    )
