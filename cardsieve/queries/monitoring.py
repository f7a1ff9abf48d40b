"""Monitoring queries for the scoring service and its inference log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.operators import requests
from cardsieve.operators.inference_log import (
    audit_inference_log,
    find_input_mismatches,
    get_latest_predictions,
    build_review_queue,
)
from cardsieve.settings import MAIN_MODEL
from cardsieve.sources.replay import stream_table
from cardsieve.sources.warehouse import Warehouse, load
from cardsieve.streaming.monitors import stream_service_health
from cardsieve.streaming.runner import Schedule


def inference_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scoring service's requests, errors, scored rows and latency per model version."""
    return requests.compute_request_totals(
        load(spark, data_dir, schemas.INFERENCE_REQUESTS)
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative histogram of inference request latency per model."""
    return requests.compute_latency_histogram(
        load(spark, data_dir, schemas.INFERENCE_REQUESTS)
    )


def service_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each model's request and error counters and latency histogram in the Prometheus text format."""
    return requests.build_prometheus_samples(
        load(spark, data_dir, schemas.INFERENCE_REQUESTS)
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per model and day."""
    return requests.estimate_latency_percentiles(
        load(spark, data_dir, schemas.INFERENCE_REQUESTS)
    )


def stream_inference_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the inference request stream into hourly request, error and latency metrics per model."""
    warehouse = Warehouse.temporary(spark)
    health_table = warehouse.table(schemas.INFERENCE_HEALTH)
    requests_df = stream_table(
        spark, data_dir, schemas.INFERENCE_REQUESTS, "request_id"
    )
    stream_service_health(
        requests_df, health_table, Schedule(warehouse.checkpoint("health"))
    )
    return health_table.read().drop("latency_count", "latency_sum")


def latest_prediction_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log entry per transaction and model, flagging conflicting predictions."""
    return get_latest_predictions(load(spark, data_dir, schemas.INFERENCE_LOGS))


def inference_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched, duplicate, incomplete and inconsistent log entries per model version."""
    return audit_inference_log(
        load(spark, data_dir, schemas.INFERENCE_LOGS),
        load(spark, data_dir, schemas.PROCESSED),
    )


def logged_input_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged inputs that differ from the stored transaction, indicating a faulty serving path."""
    return find_input_mismatches(
        load(spark, data_dir, schemas.INFERENCE_LOGS),
        load(spark, data_dir, schemas.PROCESSED),
    )


def daily_review_queue(
    spark: SparkSession,
    data_dir: str,
    model_name: str = MAIN_MODEL,
    queue_size: int = 20,
) -> DataFrame:
    """Return the model's `queue_size` highest-scoring transactions per day for manual review."""
    return build_review_queue(
        load(spark, data_dir, schemas.INFERENCE_LOGS),
        load(spark, data_dir, schemas.PROCESSED),
        model_name,
        queue_size,
    )
