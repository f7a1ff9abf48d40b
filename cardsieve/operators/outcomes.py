"""Join predictions with the label reports that follow them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import MICROS_PER_SECOND
from cardsieve.operators.joins import many_to_many_join
from cardsieve.operators.labels import filter_valid_reports

_PREDICTION = "prediction"
_LABEL_REPORT = "verdict"


def to_events(logs_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Union valid predictions and label reports into one schema, tagged by `side`. Both inputs may be streams."""
    predictions_df = logs_df.filter(
        "transaction_hash IS NOT NULL AND prediction IN (0, 1)"
    ).selectExpr(
        f"'{_PREDICTION}' AS side",
        "id AS event_id",
        "transaction_hash",
        "prediction AS label",
        "predicted_at AS happened_at",
        "model_name",
        "model_version",
    )
    labels_df = filter_valid_reports(reports_df).selectExpr(
        f"'{_LABEL_REPORT}' AS side",
        "report_id AS event_id",
        "transaction_hash",
        "is_fraud AS label",
        "reported_at AS happened_at",
    )
    return predictions_df.unionByName(labels_df, allowMissingColumns=True)


def join_new_events(
    existing_df: DataFrame, new_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Join predictions to label reports at most `horizon` later, where at least one of the two is in `new_df`.

    The join key is the transaction hash plus a time bucket of width `horizon`. This avoids comparing all pairs
    of events for a transaction that is scored repeatedly over months.
    """
    horizon_us = horizon // timedelta(microseconds=1)
    event_time_us = F.unix_micros("happened_at")
    bounds = new_df.agg(
        F.min(event_time_us) - horizon_us, F.max(event_time_us) + horizon_us
    ).first()
    existing_df = existing_df.filter(
        F.col("happened_at").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
        )
    )
    join_keys = ["transaction_hash", "period"]
    new_prediction_pairs_df = many_to_many_join(
        _explode_label_reports(existing_df.unionByName(new_df), horizon_us),
        _select_predictions(new_df, horizon_us),
        join_keys,
    )
    new_report_pairs_df = many_to_many_join(
        _select_predictions(existing_df, horizon_us),
        _explode_label_reports(new_df, horizon_us),
        join_keys,
    )
    delay = F.col("reported_at") - F.col("predicted_at")
    return (
        new_prediction_pairs_df.unionByName(new_report_pairs_df)
        .filter(delay.between(0, horizon_us))
        .withColumns(
            {
                "correct": F.col("prediction") == F.col("is_fraud"),
                "delay_seconds": delay / MICROS_PER_SECOND,
            }
        )
    )


def _time_bucket_sql(width_us: int) -> str:
    return f"(unix_micros(happened_at) - pmod(unix_micros(happened_at), {width_us})) DIV {width_us}"


def _select_predictions(events_df: DataFrame, horizon_us: int) -> DataFrame:
    return events_df.filter(F.col("side") == _PREDICTION).selectExpr(
        "transaction_hash",
        f"{_time_bucket_sql(horizon_us)} AS period",
        "event_id AS log_id",
        "model_name",
        "model_version",
        "label AS prediction",
        "unix_micros(happened_at) AS predicted_at",
    )


def _explode_label_reports(events_df: DataFrame, horizon_us: int) -> DataFrame:
    """Emit each label report for its own time bucket and the previous one, as its predictions may be in either."""
    return events_df.filter(F.col("side") == _LABEL_REPORT).selectExpr(
        "transaction_hash",
        f"explode(array({_time_bucket_sql(horizon_us)}, {_time_bucket_sql(horizon_us)} - 1)) AS period",
        "event_id AS report_id",
        "label AS is_fraud",
        "unix_micros(happened_at) AS reported_at",
    )
