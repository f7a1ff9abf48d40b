"""Incremental history features for streaming transactions.

Each user's history is stored as a table row rather than in a stateful Python function. A hot user's rows can
therefore still be spread across tasks, and the history can be inspected or seeded from the batch snapshot.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions.instants import utc_date
from cardsieve.operators.features import row_features
from cardsieve.operators.histories import (
    LATE,
    continue_histories,
    insert_into_histories,
    resolve_history_settings,
)
from cardsieve.operators.joins import lookup_join
from cardsieve.settings import FeatureSettings
from cardsieve.sources.tables import Table
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.runner import Schedule, run_stream

HISTORY_INPUTS = ("id", "user_id", "created_at", "amount", "is_fraud")


def stream_history_features(
    transactions: DataFrame,
    features: Table,
    late_rows: Table,
    histories: Table,
    config: Schedule,
    settings: FeatureSettings = FeatureSettings(),
) -> None:
    """Append each transaction to `features` with its status and history features. Ids must arrive in ascending order.

    Rows older than their user's history are also written to `late_rows` and are excluded from the history.
    """
    settings = resolve_history_settings(settings, transactions)

    def write_batch(batch: DataFrame, label: str) -> None:
        with continue_histories(batch, histories.read(before=label), settings) as (
            features_df,
            updated_histories,
        ):
            append_result = features.append(features_df, label)
            late_rows.append(append_result.rows.filter(F.col("status") == LATE), label)
            histories.upsert(updated_histories, label)

    run_stream(
        _ensure_user_id_column(transactions).select(*HISTORY_INPUTS),
        write_batch,
        config,
    )


class LiveHistoryTables:
    """State tables that let a stream compute exactly the same features as a batch build."""

    def __init__(self, warehouse: Warehouse, settings: FeatureSettings) -> None:
        self.entries = warehouse.table(schemas.HISTORY_ENTRIES)
        self.summaries = warehouse.table(schemas.LIVE_HISTORIES)
        self.settings = settings

    def first_unseen_id(self) -> int:
        """Return a starting id for a backfill that is guaranteed to cover all missed rows."""
        return (
            self.summaries.next_id("last_id")
            if not self.summaries.is_empty()
            else -(2**63)
        )

    @contextmanager
    def insert(self, transactions: DataFrame, label: str | None) -> Iterator[DataFrame]:
        """Insert transactions into the histories and yield the new (`is_new`) or changed feature store rows.

        The rows are read back from the stored entries and the summaries are written last, so a batch that is
        replayed after any crash yields the same rows.
        """
        inserted = insert_into_histories(
            transactions, self.summaries.read(), self.entries.read_chosen, self.settings
        )
        with inserted as (entries, summaries):
            feature_columns = row_features(F.col("created_at"), self.settings)
            stored_entries = self.entries.upsert(entries, label).rows
            yield stored_entries.withColumns(
                {**feature_columns, "event_date": utc_date("created_at")}
            )
            self.summaries.upsert(summaries, label)


def stream_feature_store(
    transactions: DataFrame,
    warehouse: Warehouse,
    config: Schedule,
    settings: FeatureSettings = FeatureSettings(),
) -> None:
    """Keep the feature store identical to a batch build of all transactions so far, regardless of arrival order.

    The `live_histories` table always holds the history features for the next transaction.
    """
    histories = LiveHistoryTables(
        warehouse, resolve_history_settings(settings, transactions)
    )
    features, duplicate_hashes = warehouse.table(
        schemas.FEATURE_STORE
    ), warehouse.table(schemas.REPEATED_HASHES)
    input_df = _ensure_user_id_column(transactions).select(
        *HISTORY_INPUTS, "transaction_hash", "time"
    )
    if "user_id" not in transactions.columns:
        # A global history is computed in time slices, so its rows are already clustered by day.
        features = features.without_regrouping()

    # Hashes should be unique. Detect duplicates in streaming state to avoid scanning the feature store.
    by_hash = input_df.dropna(subset="transaction_hash").groupBy("transaction_hash")
    duplicates_df = by_hash.agg(
        F.min("id").alias("lowest_id"), F.count("*").alias("copies")
    ).filter("copies > 1")

    def deduplicate_by_hash(df: DataFrame) -> DataFrame:
        if duplicate_hashes.is_empty():
            return df
        joined = lookup_join(df, duplicate_hashes.read(), ["transaction_hash"], "left")
        return joined.filter("lowest_id IS NULL OR id = lowest_id")

    def write_batch(batch: DataFrame, label: str) -> None:
        if duplicate_hashes.upsert(batch.filter("id IS NULL"), label).count:
            # A duplicate with a lower id may have arrived after a higher id was stored.
            if (
                deduplicated := deduplicate_by_hash(features.read())
            ).count() < features.read().count():
                features.replace(deduplicated)
        with histories.insert(
            batch.filter("id IS NOT NULL").select(input_df.columns), label
        ) as features_df:
            features.upsert(deduplicate_by_hash(features_df), label)

    run_stream(
        input_df.unionByName(duplicates_df, allowMissingColumns=True),
        write_batch,
        config,
    )


def _ensure_user_id_column(df: DataFrame) -> DataFrame:
    return (
        df
        if "user_id" in df.columns
        else df.withColumn("user_id", F.lit(None).cast("bigint"))
    )
