"""Feature engineering and feature store queries."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions.columns import alias_columns
from cardsieve.functions.instants import timestamp_or_now, parse_instant
from cardsieve.operators import features
from cardsieve.operators.activity import (
    find_amount_spikes,
    compute_point_in_time_fraud_rates,
    compute_velocity_features,
)
from cardsieve.operators.cleaning import cast_numeric_columns
from cardsieve.operators.histories import flag_late_rows
from cardsieve.operators.ordered import plan_group_slices
from cardsieve.operators.store_audit import audit_store, summarize_audit
from cardsieve.plans.feature_store import (
    load_features,
    publish_user_snapshot,
    repair_labels,
    repair_late_rows,
    build_store_rows,
)
from cardsieve.queries.periods import BASELINE_END
from cardsieve.runtime.scratch import materialize
from cardsieve.schemas import ENGINEERED_FEATURES, HISTORY_FEATURES
from cardsieve.settings import FeatureSettings
from cardsieve.sources.replay import replay_in_order, stream_table
from cardsieve.sources.warehouse import Warehouse, load
from cardsieve.streaming.features import (
    HISTORY_INPUTS,
    stream_feature_store,
    stream_history_features,
)
from cardsieve.streaming.runner import Schedule

logger = logging.getLogger(__name__)

_STORED_INPUT_COLUMNS = (
    "id",
    "transaction_hash",
    "time",
    "amount",
    "is_fraud",
    "created_at",
)


def build_feature_store(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build and return a store of calendar, amount and per-user history features, deduplicated by hash."""
    warehouse = Warehouse.temporary(spark, base_dir=data_dir)
    store = warehouse.table(schemas.FEATURE_STORE).without_base()
    load_features(warehouse.read_for_features(schemas.PROCESSED), store, settings)
    return store.read().select(*_STORED_INPUT_COLUMNS, *ENGINEERED_FEATURES)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged row's load time and derive calendar features for Monday-first and Sunday-first weeks."""
    parsed_df = load(spark, data_dir, schemas.STAGED).select(
        "row_id", parse_instant(F.col("created_at")).alias("parsed_at")
    )
    sunday_first_features = features.calendar_features(
        F.col("parsed_at"), sunday_first=True
    )
    return parsed_df.select(
        "*",
        *alias_columns(features.calendar_features(F.col("parsed_at"))),
        sunday_first_features["day_of_week"].alias("sunday_first_day"),
        sunday_first_features["is_weekend"].alias("sunday_first_weekend"),
    )


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the log amount and amount category for each staged row, keeping missing and negative amounts."""
    amounts_df = cast_numeric_columns(
        load(spark, data_dir, schemas.STAGED).select("row_id", "amount"), ["amount"]
    )
    return amounts_df.withColumns(features.amount_features(F.col("amount")))


def global_rolling_amounts(
    spark: SparkSession, data_dir: str, window: int = FeatureSettings.window
) -> DataFrame:
    """Compute the rolling mean amount and count over the preceding `window` rows, across all users."""
    processed_df = load(spark, data_dir, schemas.PROCESSED)
    history_df = features.with_history(
        processed_df,
        plan_group_slices(processed_df, [], features.history_order()),
        window,
        labels=None,
    )
    return history_df.select("id", "rolling_amount_mean", "rolling_tx_count")


def global_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative count and fraud rate over all preceding rows, across all users."""
    processed_df = load(spark, data_dir, schemas.PROCESSED)
    history_df = features.with_history(
        processed_df,
        plan_group_slices(processed_df, [], features.history_order()),
        None,
        features.row_label_counts(),
    )
    return history_df.select(
        "id", "earlier_rows", "earlier_frauds", "historical_fraud_rate"
    )


def feature_store_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Load the store up to `cutoff`, then load the rest incrementally, and report which run inserted each row."""
    store = Warehouse.temporary(spark).table(schemas.FEATURE_STORE)
    processed_df = load(spark, data_dir, schemas.PROCESSED)
    cutoff_id = (
        processed_df.filter(F.col("created_at") >= timestamp_or_now(cutoff))
        .agg(F.min("id"))
        .first()[0]
    )
    initial_df = (
        processed_df
        if cutoff_id is None
        else processed_df.filter(F.col("id") < cutoff_id)
    )
    first_run_df, second_run_df = (
        load_features(df, store).stored.rows.select(
            "id", "transaction_hash", F.lit(run).alias("load_run"), *HISTORY_FEATURES
        )
        for run, df in enumerate((initial_df, processed_df), start=1)
    )
    return first_run_df.union(second_run_df)


def repair_features_after_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store from on-time rows, backfill late arrivals, and return the inserted and rebuilt rows."""
    store = Warehouse.temporary(spark).table(schemas.FEATURE_STORE)
    processed_df = materialize(
        flag_late_rows(
            load(spark, data_dir, schemas.PROCESSED).select(
                *_STORED_INPUT_COLUMNS, "user_id"
            )
        )
    )
    store.append(build_store_rows(processed_df.filter("NOT is_late")))
    repaired_df = repair_late_rows(processed_df, store).rows
    late_df = processed_df.filter("is_late").selectExpr("id", "'inserted' AS action")
    return (
        repaired_df.join(late_df, "id", "left")
        .fillna({"action": "rebuilt"})
        .select("id", "user_id", "action", *HISTORY_FEATURES)
    )


def repair_features_after_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store, apply the label reports, and return the labels and fraud rates that changed."""
    store = Warehouse.temporary(spark).table(schemas.FEATURE_STORE)
    before_df = store.append(
        build_store_rows(load(spark, data_dir, schemas.PROCESSED))
    ).rows
    after_df = repair_labels(load(spark, data_dir, schemas.LABEL_REPORTS), store).rows
    return (
        after_df.alias("new")
        .join(before_df.alias("old"), "id")
        .selectExpr(
            "id",
            "new.user_id",
            "old.is_fraud AS old_label",
            "new.is_fraud AS new_label",
            "old.historical_fraud_rate AS old_fraud_rate",
            "new.historical_fraud_rate AS new_fraud_rate",
        )
    )


def feature_store_audit(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Find IDs where the branch feature store differs from the features recomputed from its transactions."""
    branch_dfs = (
        load(spark, data_dir, table_spec)
        for table_spec in (schemas.BRANCH_TRANSACTIONS, schemas.BRANCH_FEATURES)
    )
    findings_df = materialize(audit_store(*branch_dfs, settings))
    logger.info("feature store audit: %s", summarize_audit(findings_df))
    return findings_df


def point_in_time_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's user fraud rate using only the labels reported as of its load time."""
    return compute_point_in_time_fraud_rates(
        load(spark, data_dir, schemas.PROCESSED),
        load(spark, data_dir, schemas.LABEL_REPORTS),
    )


def user_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of the history features for each user's next transaction."""
    snapshot_table = Warehouse.temporary(spark).table(schemas.USER_HISTORIES)
    publish_user_snapshot(load(spark, data_dir, schemas.PROCESSED), snapshot_table)
    return snapshot_table.read().select(
        "user_id", "transactions", "last_id", "last_seen_at", *HISTORY_FEATURES
    )


def user_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user activity in the hour and 24 hours before each transaction, and the time since the previous one."""
    return compute_velocity_features(load(spark, data_dir, schemas.PROCESSED))


def amount_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that exceed five times the mean amount of the user's previous five transactions."""
    return find_amount_spikes(load(spark, data_dir, schemas.PROCESSED))


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the processed table in arrival order to compute history features, quarantining late rows."""
    warehouse = Warehouse.temporary(spark)
    features_table = warehouse.table(schemas.ARRIVAL_FEATURES)
    stream_history_features(
        replay_in_order(
            load(spark, data_dir, schemas.PROCESSED).select(*HISTORY_INPUTS), ["id"]
        ),
        features_table,
        warehouse.table(schemas.LATE_ARRIVALS),
        warehouse.table(schemas.USER_HISTORIES),
        Schedule(warehouse.checkpoint("user-features")),
    )
    return features_table.read().select("id", "user_id", "status", *HISTORY_FEATURES)


def stream_shared_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the processed table into the feature store without `user_id`, so all rows share one global history."""
    warehouse = Warehouse.temporary(spark)
    transactions_df = stream_table(spark, data_dir, schemas.PROCESSED, "id").drop(
        "user_id"
    )
    stream_feature_store(
        transactions_df, warehouse, Schedule(warehouse.checkpoint("feature-store"))
    )
    store = warehouse.table(schemas.FEATURE_STORE)
    return store.read().select(
        "id", "transaction_hash", "created_at", *HISTORY_FEATURES
    )
