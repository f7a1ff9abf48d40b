"""Queries for fraud labels and the label reports that update them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.operators import audits
from cardsieve.operators.labels import with_merge_outcome
from cardsieve.plans.labelling import upsert_labels
from cardsieve.sources.replay import stream_table
from cardsieve.sources.warehouse import Warehouse, load
from cardsieve.streaming.labels import stream_outcomes, stream_verdicts
from cardsieve.streaming.runner import Schedule


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records stored as both fraud and legitimate, which neither the unique key nor the hash prevents."""
    return audits.find_label_conflicts(load(spark, data_dir, schemas.RAW))


def upsert_reported_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reported labels into a table keyed by hash and return each row with its merge outcome."""
    labels_table = Warehouse.temporary(spark).table(schemas.LABELS)
    upsert_labels(
        load(spark, data_dir, schemas.PROCESSED),
        load(spark, data_dir, schemas.LABEL_REPORTS),
        labels_table,
    )
    return with_merge_outcome(labels_table.read()).drop("report_id")


def stream_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream label reports into a table holding the latest label for each transaction."""
    warehouse = Warehouse.temporary(spark)
    latest_labels_table = warehouse.table(schemas.LATEST_LABELS)
    reports_df = stream_table(spark, data_dir, schemas.LABEL_REPORTS, "report_id")
    stream_verdicts(
        reports_df, latest_labels_table, Schedule(warehouse.checkpoint("verdicts"))
    )
    return latest_labels_table.read()


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prediction and label report streams, matching each prediction to labels reported within the next week."""
    warehouse = Warehouse.temporary(spark)
    outcomes_table = warehouse.table(schemas.PREDICTION_OUTCOMES)
    stream_outcomes(
        stream_table(spark, data_dir, schemas.INFERENCE_LOGS, "id"),
        stream_table(spark, data_dir, schemas.LABEL_REPORTS, "report_id"),
        outcomes_table,
        warehouse.table(schemas.OUTCOME_EVENTS),
        Schedule(warehouse.checkpoint("outcomes")),
    )
    return outcomes_table.read()
