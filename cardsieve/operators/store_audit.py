"""Reconcile a feature store against features recomputed from its source transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import all_failed_rules, first_failed_rule
from cardsieve.operators.dedup import first_per_key
from cardsieve.operators.features import engineer_features, feature_store_key
from cardsieve.operators.projection import with_computed_columns
from cardsieve.schemas import SERVING_COLUMN_TYPES
from cardsieve.settings import FeatureSettings

STATUSES = ("missing", "orphan", "differs", "repeated")

_COMPARED_COLUMNS = sorted(SERVING_COLUMN_TYPES.keys() - {"processing_ts"})
_TOLERANCE = 1e-9


def audit_store(
    processed_df: DataFrame,
    store_df: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return one row per id with a discrepancy. The result is empty for a freshly built store.

    `status` is the first of `STATUSES` that applies: the id is missing from the store, is orphaned, has
    `differing_columns`, or has multiple `stored_copies`. Store rows with the same id must be identical.
    """
    recomputed_df = first_per_key(
        engineer_features(processed_df, settings), [feature_store_key()], ["id"]
    )
    user_id = (
        F.col("user_id")
        if "user_id" in processed_df.columns
        else F.lit(None).cast("bigint")
    )
    expected_df = recomputed_df.select(
        "id", user_id.alias("user_id"), F.struct(*_COMPARED_COLUMNS).alias("expected")
    )
    actual_df = (
        store_df.groupBy("id", *_COMPARED_COLUMNS)
        .count()
        .select("id", "count", F.struct(*_COMPARED_COLUMNS).alias("stored"))
    )

    is_missing = F.col("stored").isNull()
    is_orphan = F.col("expected").isNull()
    mismatched_cols = F.array_join(
        all_failed_rules(
            {name: ~_matches_expected(name) for name in _COMPARED_COLUMNS}
        ),
        ",",
    )
    comparison_df = with_computed_columns(
        expected_df.join(actual_df, "id", "full"),
        stored_copies=F.coalesce("count", F.lit(0)),
        differing_columns=F.when(is_missing | is_orphan, "").otherwise(mismatched_cols),
    )
    status_conditions = (
        is_missing,
        is_orphan,
        F.col("differing_columns") != "",
        F.col("stored_copies") > 1,
    )
    return comparison_df.select(
        "id",
        first_failed_rule(zip(STATUSES, status_conditions)).alias("status"),
        "stored_copies",
        "differing_columns",
        "user_id",
        F.col("expected.rolling_amount_mean").alias("expected_mean"),
        F.col("expected.rolling_tx_count").alias("expected_count"),
        F.col("expected.historical_fraud_rate").alias("expected_rate"),
    ).filter("status IS NOT NULL")


def summarize_audit(findings_df: DataFrame) -> dict[str, int | bool]:
    """Count the findings per status and report whether the store needs repair."""
    counts = dict(findings_df.groupBy("status").count().collect())
    return {**dict.fromkeys(STATUSES, 0), **counts, "repair_due": bool(counts)}


def _matches_expected(col_name: str) -> Column:
    """Check null-safe equality of the stored and expected values. Doubles use a tolerance; NaN never matches."""
    actual = F.col("stored")[col_name]
    expected = F.col("expected")[col_name]
    if SERVING_COLUMN_TYPES[col_name] != "double":
        return actual.eqNullSafe(expected)
    is_close = F.abs(actual - expected) <= _TOLERANCE * F.greatest(expected, F.lit(1.0))
    return F.coalesce(
        is_close & ~F.isnan(expected), actual.isNull() & expected.isNull()
    )
