"""Process the raw table in strict mode (reject invalid rows) or lenient mode (impute missing values)."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardsieve.functions.hashing import fingerprint, transaction_hash
from cardsieve.functions.instants import timestamp_or_now
from cardsieve.operators.cleaning import clean_lenient
from cardsieve.operators.dedup import first_per_key
from cardsieve.operators.features import engineer_features, history_order
from cardsieve.operators.joins import filter_new_rows
from cardsieve.operators.projection import with_computed_columns, with_increasing_ids
from cardsieve.operators.records import ARRIVAL_ORDER, validate_raw_records
from cardsieve.plans.accounting import RunCounts
from cardsieve.runtime.scratch import materialize
from cardsieve.schemas import RECORD_FIELDS
from cardsieve.settings import FeatureSettings
from cardsieve.sources.tables import Table

LENIENT_FEATURE_SETTINGS = FeatureSettings(sunday_first=True, pool_unknown_users=True)


def process_strict(
    raw: DataFrame, processed: Table, rejects: Table, now: datetime | None = None
) -> RunCounts:
    """Append valid raw rows whose hash is not yet in the processed table, and write invalid rows to `rejects`.

    New ids exceed all existing ids and increase in arrival order, which also leaves the files sorted by time.
    The returned `reasons` field holds the run's validation summary.
    """
    # Find all pending rows in one scan. Each invalid row gets a unique key that cannot match a stored hash.
    is_valid = F.col("reason").isNull()
    join_key = F.when(is_valid, transaction_hash("numbers")).otherwise(
        F.concat(F.lit("invalid "), "id")
    )
    keyed = with_computed_columns(
        validate_raw_records(raw), transaction_hash=join_key
    ).drop("numbers")
    pending = materialize(
        filter_new_rows(
            keyed,
            processed.read().dropna(subset="transaction_hash"),
            ["transaction_hash"],
        )
    )

    rejects.append_unseen(
        pending.filter(~is_valid)
        .withColumn("rejected_at", timestamp_or_now(now))
        .hint("rebalance"),
        ["id"],
    )
    new_rows = first_per_key(
        pending.filter(is_valid).withColumnRenamed("id", "raw_id"),
        ["transaction_hash"],
        ARRIVAL_ORDER,
    )
    write_result = processed.append(
        with_increasing_ids(new_rows, processed.next_id(), ARRIVAL_ORDER)
    )
    return replace(
        RunCounts.of("process", pending, write_result.count), read=raw.count()
    ).logged()


def process_lenient(
    raw: DataFrame,
    features: Table,
    settings: FeatureSettings = LENIENT_FEATURE_SETTINGS,
    now: datetime | None = None,
) -> RunCounts:
    """Impute missing values in the raw rows, compute features, and append the rows with a new fingerprint."""
    observation = Observation()
    cleaned = (
        clean_lenient(raw)
        .drop("filled_cells")
        .observe(observation, F.count("*").alias("rows"))
    )
    # Imputation can create duplicates, which must not count towards historical features.
    deduplicated = materialize(first_per_key(cleaned, RECORD_FIELDS, history_order()))
    features_df = engineer_features(deduplicated, settings, now).withColumn(
        "transaction_hash", fingerprint()
    )
    write_result = features.append_unseen(features_df, ["transaction_hash"])
    # Spark prunes an empty stage along with its observed metrics.
    read_count = raw.count()
    usable_count = 0 if deduplicated.isEmpty() else observation.get["rows"]
    return RunCounts(
        "lenient",
        read_count,
        write_result.count,
        {"bad_label": read_count - usable_count},
    ).logged()
