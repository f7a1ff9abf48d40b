"""Batch scoring with prediction and request logging."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import timestamp_or_now
from cardsieve.models.base import ModelVersion
from cardsieve.operators.inference_log import to_log_entries, find_unscored_transactions
from cardsieve.operators.projection import create_single_row_df, with_increasing_ids
from cardsieve.runtime.scratch import materialize
from cardsieve.sources.tables import Table, WriteResult


class ScoringError(RuntimeError):
    """Raised when a user-supplied model fails during scoring."""


def log_predictions(
    scored: DataFrame, model: ModelVersion, log: Table, label: str | None = None
) -> WriteResult:
    """Append one inference log entry per scored row, without deduplicating."""
    return log.append(to_log_entries(scored, model.model.inputs, log.next_id()), label)


def score_table(
    df: DataFrame,
    model: ModelVersion,
    log: Table | None = None,
    requests: Table | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Score all rows with one model version, logging a single request to `requests` even if scoring fails.

    Returns the new `log` entries, or the scored rows if no log is given.
    """

    def run_scoring() -> DataFrame:
        scored = model.score(df, now)
        if log is not None:
            return log_predictions(scored, model, log).rows
        return scored if requests is None else materialize(scored)

    return (
        run_scoring()
        if requests is None
        else _call_with_request_logging(run_scoring, df.count(), model, requests)
    )


def backfill_predictions(
    transactions: DataFrame,
    model: ModelVersion,
    log: Table,
    requests: Table | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Score and log the transactions that have no logged prediction from any version of the model."""
    model.require_inputs(transactions)
    inputs = transactions.select("id", "transaction_hash", *model.model.inputs)
    return score_table(
        materialize(find_unscored_transactions(inputs, log.read(), model.name)),
        model,
        log,
        requests,
        now,
    )


def score_with_object_model(
    df: DataFrame,
    model: ModelVersion,
    requests: Table,
    log: Table | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Score all rows with a `PythonEstimatorModel`, logging every model call made on the executors.

    If any call fails, the calls are still written to `requests` but no predictions are logged.
    """
    model.require_inputs(df)
    scored = materialize(model.stamp(model.model.predict_timed(df), now))
    calls = scored.filter(F.col("call").isNotNull()).select(
        "model_name", "model_version", "call.*"
    )
    request_metrics = calls.withColumns(
        {
            "requested_at": F.timestamp_seconds("started"),
            "failed": F.col("error").isNotNull(),
        }
    )
    _append_requests(request_metrics, requests)
    if failure := calls.filter(F.col("error").isNotNull()).first():
        raise ScoringError(f"{model.name} {model.version} failed with {failure.error}")
    if log is not None:
        log_predictions(scored, model, log)
    return scored.drop("call")


def _call_with_request_logging(
    score_fn: Callable[[], DataFrame], n_rows: int, model: ModelVersion, requests: Table
) -> DataFrame:
    started_at = datetime.now(UTC)
    timer_start = time.perf_counter()
    failed = True
    try:
        result = score_fn()
        failed = False
        return result
    finally:
        request_metrics = create_single_row_df(
            requests.spark,
            model_name=model.name,
            model_version=model.version,
            requested_at=timestamp_or_now(started_at),
            n_rows=n_rows,
            latency_seconds=time.perf_counter() - timer_start,
            failed=failed,
        )
        _append_requests(request_metrics, requests)


def _append_requests(request_metrics: DataFrame, requests: Table) -> None:
    entries = with_increasing_ids(
        request_metrics.hint("rebalance"), requests.next_id("request_id")
    )
    requests.append(entries.withColumnRenamed("id", "request_id"))
