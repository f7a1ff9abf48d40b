"""Load completeness checks and reconciliation between data layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.hashing import value_digest
from cardsieve.functions.instants import seconds_between, utc_date
from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)
from cardsieve.operators.records import validate_raw_records
from cardsieve.schemas import MESSAGE_KEY, NUMERIC_FIELDS, RECORD_FIELDS


def audit_offsets(deliveries_df: DataFrame) -> DataFrame:
    """Count redeliveries, missing offsets and late messages per topic partition.

    A message is late if a lower offset in its partition was published after it.
    """
    messages_df = deliveries_df.groupBy(*MESSAGE_KEY, "published_at").agg(
        F.count("*").alias("deliveries")
    )
    lookback_df = with_lookback_aggregates(
        messages_df,
        plan_group_slices(deliveries_df, ["partition_id"], ["msg_offset"]),
        totals={
            "previous": Measure(F.max, "msg_offset"),
            "latest": Measure(F.max, "published_at"),
        },
    )
    missing_offsets = F.coalesce(F.col("msg_offset") - F.col("previous") - 1, F.lit(0))
    lateness = F.greatest(seconds_between("published_at", "latest"), F.lit(0.0))
    return lookback_df.groupBy("partition_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("messages"),
        (F.sum("deliveries") - F.count("*")).alias("redeliveries"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(missing_offsets).alias("missing_offsets"),
        F.count_if(missing_offsets > 0).alias("gaps"),
        F.count_if(lateness > 0).alias("late_messages"),
        F.max(lateness).alias("max_lateness_seconds"),
    )


def reconcile_layers(raw_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Count invalid, processed and pending raw rows per load date.

    Rows are matched by value, so the check does not depend on the stored hashes that it is meant to verify.
    """
    digest = value_digest(RECORD_FIELDS).alias("digest")
    validated_df = validate_raw_records(raw_df).select(
        digest, "reason", "created_at", F.col("amount").alias("cents")
    )
    joined_df = validated_df.join(
        processed_df.select(digest).distinct().withColumn("arrived", F.lit(True)),
        "digest",
        "left",
    )
    is_valid = F.col("reason").isNull()
    is_pending = is_valid & F.col("arrived").isNull()
    return joined_df.groupBy(utc_date("created_at").alias("day")).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~is_valid).alias("invalid_rows"),
        F.count_if(is_valid & F.col("arrived")).alias("processed_rows"),
        F.count_if(is_pending).alias("pending_rows"),
        F.sum(F.when(is_pending, F.col("cents")).otherwise(0))
        .cast("decimal(22,2)")
        .alias("pending_amount"),
        F.min(F.when(is_pending, F.col("created_at"))).alias("oldest_pending_at"),
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, and the null count, minimum and maximum of its `created_at`."""
    count_dfs = (
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count("created_at")).alias("undated_rows"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, count_dfs)


def find_label_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return records that appear twice in the raw table, once as fraud and once as legitimate.

    The label is part of the table's unique key, so a record has at most one row per label.
    """

    def get_row_for_label(label: int) -> Column:
        return F.min(
            F.when(F.col("is_fraud") == label, F.struct("id", "created_at", "user_id"))
        )

    records_df = raw_df.groupBy(value_digest(NUMERIC_FIELDS), "amount").agg(
        get_row_for_label(1).alias("fraud"), get_row_for_label(0).alias("legit")
    )
    fraud, legit = F.col("fraud"), F.col("legit")
    first_label = F.when(fraud.created_at < legit.created_at, 1).when(
        legit.created_at < fraud.created_at, 0
    )
    return records_df.filter(fraud.isNotNull() & legit.isNotNull()).select(
        fraud.id.alias("fraud_id"),
        legit.id.alias("legit_id"),
        "amount",
        first_label.cast("smallint").alias("first_label"),
        F.coalesce(fraud.user_id == legit.user_id, F.lit(False)).alias("same_user"),
    )
