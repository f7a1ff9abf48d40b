"""Distribution drift, measured by the population stability index (PSI).

The baseline is split into quantile bins. Using each dataset's proportion of values per bin, PSI is the sum over
bins of (current - baseline) * ln(current / baseline). Values outside the baseline range fall in no bin but
count toward the total. A binary feature usually has a single bin, in which case its drift is not detected.

All features, days and models are processed in one query plan over a long-format table of keys and `value`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from cardsieve.functions.bins import EMPTY_BIN_PROPORTION, TOLERANCE, bin_number
from cardsieve.functions.columns import quoted
from cardsieve.functions.numbers import finite_or_null
from cardsieve.operators.drift_estimates import estimate_bins
from cardsieve.operators.group_tables import join_group_table, materialize_group_table
from cardsieve.operators.projection import create_names_df
from cardsieve.operators.quantiles import refine_quantiles
from cardsieve.settings import DriftSettings


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `features` into (`feature`, `value`) rows. Values are cast to double, or null if not finite."""
    if not features:
        return df.selectExpr(*keep, "'' AS feature", "0D AS value").filter("false")
    numeric_df = df.selectExpr(
        *keep,
        *(f"try_cast({quoted(name)} AS double) AS {quoted(name)}" for name in features),
    )
    values_df = numeric_df.unpivot(list(keep), None, "feature", "value")
    return values_df.withColumn("value", finite_or_null(F.col("value")))


def profile_baseline(
    values_df: DataFrame, keys: Sequence[str], settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Compute distinct, exact bin `edges`, `n_baseline` and per-bin `baseline_counts` for each group with values."""
    weighted_df, edges_df = _compute_baseline_edges(values_df, keys, settings.bins)
    binned_df = join_group_table(weighted_df, edges_df, keys).withColumn(
        "bin_no", bin_number(settings.bins)
    )
    return materialize_group_table(
        binned_df.groupBy(*keys, "edges").agg(
            *_histogram("baseline", "weight", settings.bins)
        ),
        keys,
    )


def count_bins(
    values_df: DataFrame, group_keys: Sequence[str], num_bins: int
) -> DataFrame:
    """Count rows (`n_rows`), non-null values (`n_current`) and values per bin (`current_counts`) for each group.

    The input must have an `edges` column and may be a streaming DataFrame. `current_counts` always has
    `num_bins` entries; those beyond the last edge are 0.
    """
    binned_df = values_df.withColumn("bin_no", bin_number(num_bins))
    return binned_df.groupBy(*group_keys).agg(
        F.count("*").alias("n_rows"), *_histogram("current", "1", num_bins)
    )


def with_psi_scores(
    counts_df: DataFrame, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Add `psi` and `drifted` from the baseline and current bin counts. PSI is 0 if either is empty or missing."""
    filled_df = counts_df.fillna(0, ["n_baseline", "n_current"])
    psi_terms = F.zip_with(
        _proportions("baseline_counts", "n_baseline"),
        _proportions("current_counts", "n_current"),
        lambda baseline, current: (current - baseline) * F.log(current / baseline),
    )
    total = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    psi = F.when((F.col("n_baseline") > 0) & (F.col("n_current") > 0), total).otherwise(
        0.0
    )
    return filled_df.withColumn("psi", psi).withColumn(
        "drifted", F.col("psi") >= settings.threshold
    )


def compare_with_baseline(
    profile_df: DataFrame,
    values_df: DataFrame,
    join_keys: Sequence[str],
    group_keys: Sequence[str] = (),
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Compute PSI for each (`join_keys`, `group_keys`) group against the baseline profile matched on `join_keys`."""
    counts_df = count_bins(
        join_group_table(
            values_df, profile_df.select(*join_keys, "edges"), join_keys, "left"
        ),
        [*join_keys, *group_keys],
        settings.bins,
    )
    return with_psi_scores(
        counts_df.join(profile_df, list(join_keys), "left"), settings
    )


def compute_feature_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str] | None = None,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Return one row per feature with its bin edges, baseline and current counts, `psi` and `drifted`.

    `features` defaults to the numeric and boolean columns. Features missing from either input are skipped.
    """
    if features is None:
        features = [
            field.name
            for field in current_df.schema
            if isinstance(field.dataType, (NumericType, BooleanType))
        ]
    common_columns = set(baseline_df.columns) & set(current_df.columns)
    common_features = [
        name for name in dict.fromkeys(features) if name in common_columns
    ]
    if settings.exact:
        return with_psi_scores(
            _count_baseline_and_current(
                baseline_df, current_df, common_features, settings.bins
            ),
            settings,
        )
    estimates = estimate_bins(
        unpivot_features(baseline_df, common_features),
        unpivot_features(current_df, common_features),
        settings.bins,
    )
    counts_df = current_df.sparkSession.createDataFrame(estimates)
    if fallback_features := [
        name for name in common_features if name not in estimates["feature"].to_pylist()
    ]:
        counts_df = counts_df.unionByName(
            _count_baseline_and_current(
                baseline_df, current_df, fallback_features, settings.bins
            )
        )
    return with_psi_scores(counts_df, settings)


def with_drift_flag(scores_df: DataFrame) -> DataFrame:
    """Add `has_drift`, true if any feature drifted, to the output of `compute_feature_drift` (one row per feature)."""
    summary_df = scores_df.agg(
        F.collect_list(F.struct("*")).alias("scores"),
        F.bool_or("drifted").alias("has_drift"),
    )
    return summary_df.select(F.inline("scores"), "has_drift")


def bin_count() -> Column:
    """Return the number of bins defined by a row's `edges`."""
    return F.greatest(F.array_size("edges") - 1, F.lit(0))


def explode_bin_details(
    scores_df: DataFrame, keys: Sequence[str] = ("feature",)
) -> DataFrame:
    """Explode drift scores into one row per bin, with its edges and the baseline and current counts and proportions."""
    bins_df = scores_df.select(
        "*", F.posexplode(F.slice("edges", 1, bin_count())).alias("index", "low_edge")
    )
    counts = {
        dataset: F.coalesce(F.get(f"{dataset}_counts", "index"), F.lit(0))
        for dataset in ("baseline", "current")
    }
    return bins_df.select(
        *keys,
        (F.col("index") + 1).alias("bin_no"),
        "low_edge",
        F.get("edges", F.col("index") + 1).alias("high_edge"),
        *(count.alias(f"{dataset}_count") for dataset, count in counts.items()),
        *(
            _share(count, F.col(f"n_{dataset}")).alias(f"{dataset}_share")
            for dataset, count in counts.items()
        ),
    )


def _compute_baseline_edges(
    values_df: DataFrame, keys: Sequence[str], num_bins: int
) -> tuple[DataFrame, DataFrame]:
    """Return a compact weighted summary that preserves each group's bin counts, and each group's `edges`."""
    weighted_df, quantiles_df = refine_quantiles(
        values_df, keys, num_bins, reach=2 * TOLERANCE
    )
    edges_df = quantiles_df.select(
        *keys, _distinct_edges(F.col("quantiles")).alias("edges")
    )
    return weighted_df.select(*keys, "value", "weight"), edges_df


def _count_baseline_and_current(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    num_bins: int,
) -> DataFrame:
    """Compute the baseline and current histograms in a single aggregation.

    It runs over the weighted baseline values, the current values and one placeholder row per feature.
    """
    weighted_df, edges_df = _compute_baseline_edges(
        unpivot_features(baseline_df, features), ["feature"], num_bins
    )
    values_df = unpivot_features(current_df, features).withColumn(
        "is_current", F.lit(1)
    )
    for other_df in (
        weighted_df,
        create_names_df(current_df.sparkSession, features, "feature"),
    ):
        values_df = values_df.unionByName(other_df, allowMissingColumns=True)
    binned_df = join_group_table(values_df, edges_df, ["feature"], "left").withColumn(
        "bin_no", bin_number(num_bins)
    )
    # Aggregate the edges as scalars rather than as an array to keep the aggregation buffer fixed-width.
    edges_agg = F.array_compact(
        F.array(*(F.max(F.get("edges", index)) for index in range(num_bins + 1)))
    )
    return binned_df.groupBy("feature").agg(
        edges_agg.alias("edges"),
        *_histogram("baseline", "weight", num_bins),
        *_histogram("current", "is_current", num_bins),
    )


def _histogram(dataset: str, weight_expr: str, num_bins: int) -> list[Column]:
    """Build aggregates that sum `weight_expr` over a dataset's non-null values, in total and per `bin_no`."""

    def sum_weights_sql(condition: str) -> str:
        # Doubles represent counts exactly up to 2^53, and summing them avoids an overflow check per value and bin.
        return f"bigint(sum(if({condition}, coalesce({weight_expr}, 0), 0D)))"

    counts_sql = ", ".join(
        sum_weights_sql(f"bin_no = {bin_no}") for bin_no in range(1, num_bins + 1)
    )
    return [
        F.expr(f"{sum_weights_sql('value IS NOT NULL')} AS n_{dataset}"),
        F.expr(f"array({counts_sql}) AS {dataset}_counts"),
    ]


def _distinct_edges(quantiles: Column) -> Column:
    def append_if_distinct(edges: Column, edge: Column) -> Column:
        return F.when(
            edge - F.element_at(edges, -1) > TOLERANCE, F.array_append(edges, edge)
        ).otherwise(edges)

    return F.aggregate(quantiles, F.slice(quantiles, 1, 1), append_if_distinct)


def _share(count: Column, total: Column) -> Column:
    return F.when(count > 0, count / total).otherwise(EMPTY_BIN_PROPORTION)


def _proportions(counts_col: str, total_col: str) -> Column:
    return F.transform(counts_col, lambda count: _share(count, F.col(total_col)))
