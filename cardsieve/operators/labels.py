"""Fraud labels, which are reported days after their transactions and may be revised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.dedup import first_per_key
from cardsieve.operators.joins import build_upsert_rows
from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-null transaction hash and a label of 0 or 1."""
    return reports.filter("transaction_hash IS NOT NULL AND is_fraud IN (0, 1)")


def deduplicate_by_hash(transactions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null `transaction_hash`, with `columns` from the transaction with the lowest id."""
    with_hash = transactions.filter(F.col("transaction_hash").isNotNull())
    return first_per_key(with_hash, ["transaction_hash"], ["id"]).select(
        "transaction_hash", *columns
    )


def get_latest_reported_labels(reports: DataFrame) -> DataFrame:
    """Return the latest report per hash, with its time (`updated_at`) and the first report's time (`created_at`).

    Duplicates and arrival order do not affect the result, so this also works as a streaming aggregation.
    """
    latest = F.max(
        F.struct(F.col("reported_at").alias("updated_at"), "report_id", "is_fraud")
    )
    return (
        filter_valid_reports(reports)
        .groupBy("transaction_hash")
        .agg(latest.alias("latest"), F.min("reported_at").alias("created_at"))
        .select("transaction_hash", "latest.*", "created_at")
    )


def build_initial_labels(transactions: DataFrame) -> DataFrame:
    """Build the initial label table, with one row per hash and the label it was loaded with."""
    return deduplicate_by_hash(transactions, "is_fraud", "created_at").withColumn(
        "previous_label", F.col("is_fraud")
    )


def build_label_updates(labels: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the rows to upsert into a label table. A report never overwrites a newer one that is already merged."""
    merged = labels.filter(F.col("updated_at").isNotNull())
    current_versions = merged.select(
        "transaction_hash", F.struct("updated_at", "report_id").alias("standing")
    )
    newer_reports = (
        get_latest_reported_labels(reports)
        .join(current_versions, "transaction_hash", "left")
        .filter(
            F.col("standing").isNull()
            | (F.struct("updated_at", "report_id") > F.col("standing"))
        )
        .drop("standing")
    )
    return build_upsert_rows(
        labels,
        newer_reports,
        ["transaction_hash"],
        kept=["created_at", "previous_label"],
    )


def with_merge_outcome(labels: DataFrame) -> DataFrame:
    """Add each label's merge `outcome`: `inserted`, `changed`, `confirmed` or `untouched`."""
    outcome = (
        F.when(F.col("previous_label").isNull(), "inserted")
        .when(F.col("updated_at").isNull(), "untouched")
        .when(F.col("is_fraud") != F.col("previous_label"), "changed")
        .otherwise("confirmed")
    )
    return labels.withColumn("outcome", outcome)


def find_label_transitions(reports: DataFrame) -> DataFrame:
    """Return the reports that change a label to fraud (`change` 1) or back to non-fraud (`change` -1)."""
    valid_reports = filter_valid_reports(reports).select(
        "transaction_hash", "reported_at", "report_id", "is_fraud"
    )
    slice_spec = plan_group_slices(
        valid_reports, ["transaction_hash"], [F.unix_micros("reported_at"), "report_id"]
    )
    with_previous = with_lookback_aggregates(
        valid_reports.distinct(),
        slice_spec,
        recent={"before": Measure(F.max, "is_fraud")},
        depth=1,
    )
    change = F.col("is_fraud") - F.coalesce("before", F.lit(0))
    return with_previous.select(
        "transaction_hash", "reported_at", "report_id", change.alias("change")
    ).filter("change != 0")
