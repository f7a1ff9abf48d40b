"""Load the feature store and repair it after late-arriving rows or labels."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import timestamp_or_now, utc_date
from cardsieve.operators.features import (
    engineer_features,
    history_order,
    feature_store_key,
)
from cardsieve.operators.histories import (
    has_history,
    history_sort_key,
    summarize_users,
    with_history_key,
)
from cardsieve.operators.joins import lookup_join, salted_join, filter_new_rows
from cardsieve.operators.labels import get_latest_reported_labels
from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)
from cardsieve.operators.statistics import (
    fraud_and_amount_aggregates,
    count_missing_cells,
)
from cardsieve.plans.accounting import RunCounts
from cardsieve.runtime.scratch import materialize
from cardsieve.settings import FeatureSettings
from cardsieve.sources.tables import Table, WriteResult

logger = logging.getLogger(__name__)


class FeatureLoadResult(NamedTuple):
    counts: RunCounts
    input_statistics: dict[str, object]
    stored: WriteResult


def build_store_rows(
    processed: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    now: datetime | None = None,
) -> DataFrame:
    """Build feature store rows by adding engineered features and `event_date` to the processed rows."""
    return engineer_features(processed, settings, now).withColumn(
        "event_date", utc_date("created_at")
    )


def load_features(
    processed: DataFrame,
    store: Table,
    settings: FeatureSettings = FeatureSettings(),
    now: datetime | None = None,
) -> FeatureLoadResult:
    """Append features for transactions not yet in the store. Existing rows are never modified.

    Rows are deduplicated by hash, keeping the lowest id, and rows without a hash are keyed by id. Histories always
    span all of `processed`, but are computed only for users with new rows.
    """
    # A single aggregation over the keys of both tables finds both duplicates and new rows.
    user_id = (
        F.col("user_id")
        if "user_id" in processed.columns
        else F.lit(None).cast("bigint")
    )
    keys = processed.select(feature_store_key(), "id", user_id.alias("user_id"))
    grouped = (
        keys.unionByName(
            store.read().select(feature_store_key()), allowMissingColumns=True
        )
        .groupBy("identity")
        .agg(
            F.when(F.count("*") == F.count("id"), F.min("id")).alias("id"),
            F.min_by("user_id", "id").alias("user_id"),
            F.greatest(F.count("id") - 1, F.lit(0)).alias("copies"),
        )
    )
    key_summary = grouped.filter("id IS NOT NULL OR copies > 0").drop("identity")
    is_first_load = store.is_empty()
    key_summary = key_summary if is_first_load else materialize(key_summary)
    new_row_count, duplicate_count = key_summary.agg(
        F.count("id"), F.sum("copies")
    ).first()

    stats_row = processed.agg(
        *fraud_and_amount_aggregates(processed), count_missing_cells(processed)
    ).first()
    statistics = {**stats_row.asDict(), "duplicate_count": duplicate_count or 0}
    logger.info("input statistics: %s", statistics)
    if not new_row_count:
        # Create the folder so readers can distinguish an empty table from one whose job never ran.
        store.folder.create()
        write_result = WriteResult(store, [], 0)
    elif is_first_load and not duplicate_count:
        write_result = store.append(build_store_rows(processed, settings, now))
    else:
        new_keys = with_history_key(
            materialize(key_summary) if is_first_load else key_summary
        ).filter("id IS NOT NULL")
        histories = materialize(
            _select_matching_histories(
                new_keys, _select_store_columns(processed, store)
            )
        )
        write_result = store.append(
            build_store_rows(histories, settings, now).join(new_keys, "id", "left_semi")
        )
    counts = RunCounts("features", statistics["total_transactions"], write_result.count)
    return FeatureLoadResult(counts.logged(), statistics, write_result)


def repair_late_rows(
    processed: DataFrame,
    store: Table,
    settings: FeatureSettings = FeatureSettings(),
    now: datetime | None = None,
) -> WriteResult:
    """Insert transactions whose id is missing from the store, and recompute later rows in the same history.

    The result matches a full rebuild from `processed`, whose hashes must be unique.
    """
    sort_key = history_sort_key()
    missing = materialize(
        filter_new_rows(with_history_key(processed), store.read(), ["id"]).select(
            "id", "owner", sort_key.alias("gap")
        )
    )
    first_gaps = materialize(
        missing.groupBy("owner").agg(F.min("gap").alias("first_gap"))
    )
    affected = materialize(
        lookup_join(
            with_history_key(_select_store_columns(processed, store)),
            first_gaps,
            ["owner"],
        )
    )
    rebuilt = build_store_rows(affected, settings, now).filter(
        sort_key >= F.col("first_gap")
    )
    if "user_id" in processed.columns and not settings.pool_unknown_users:
        # Rows with a null user_id have no history, so inserting one affects no existing row.
        flagged = rebuilt.join(missing.select("id", "gap"), "id", "left")
        rebuilt = flagged.filter(
            F.col("user_id").isNotNull() | F.col("gap").isNotNull()
        )
    return store.upsert(rebuilt)


def repair_labels(
    reports: DataFrame,
    store: Table,
    settings: FeatureSettings = FeatureSettings(),
    now: datetime | None = None,
) -> WriteResult:
    """Update stored rows with their latest reported label, and recompute fraud rates that used the old label.

    `settings` must match those used to build the store. A store built without users needs `pool_unknown_users`.
    """
    stored = store.read()
    latest_labels = get_latest_reported_labels(reports).select(
        "transaction_hash", F.col("is_fraud").alias("verdict")
    )
    stored_labels = (
        with_history_key(stored)
        .select("transaction_hash", "id", "owner", "is_fraud")
        .dropna(subset="transaction_hash")
    )
    label_changes = materialize(
        salted_join(stored_labels, latest_labels, ["transaction_hash"])
        .filter("verdict != is_fraud")
        .select("id", "owner", "verdict")
    )
    affected = materialize(
        _select_matching_histories(label_changes, stored).join(
            label_changes.drop("owner"), "id", "left"
        )
    )

    label = F.coalesce("verdict", "is_fraud")
    totals = {
        "labelled": label.isNotNull().cast("int"),
        "frauds": label,
        "change": label - F.col("is_fraud"),
    }
    recomputed = with_lookback_aggregates(
        affected,
        plan_group_slices(affected, ["user_id"], history_order()),
        totals={name: Measure(F.sum, value) for name, value in totals.items()},
    )
    updates = recomputed.filter(
        F.col("verdict").isNotNull() | (has_history(settings) & (F.col("change") != 0))
    )
    fraud_rate = F.when(has_history(settings), F.try_divide("frauds", "labelled"))
    return store.upsert(
        updates.withColumns(
            {
                "is_fraud": label,
                "historical_fraud_rate": fraud_rate,
                "processing_ts": timestamp_or_now(now),
            }
        )
    )


def publish_user_snapshot(
    processed: DataFrame, snapshot: Table, settings: FeatureSettings = FeatureSettings()
) -> WriteResult:
    """Overwrite the per-user feature snapshot. The streaming feature job can resume from it."""
    return snapshot.replace(summarize_users(processed, settings))


def _select_store_columns(df: DataFrame, store: Table) -> DataFrame:
    return df.select(*(name for name in df.columns if name in store.layout.columns))


def _select_matching_histories(keys: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose history key (`owner`) is in `keys`, or all rows if `df` has no `user_id`."""
    if "user_id" not in df.columns:
        return df
    return lookup_join(
        with_history_key(df), keys.select("owner").distinct(), ["owner"], "left_semi"
    ).drop("owner")
