"""Monitoring metrics tables, updated incrementally after every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import alias_columns
from cardsieve.functions.instants import hour_start, utc_date
from cardsieve.operators.drift import (
    count_bins,
    unpivot_features,
    profile_baseline,
    with_psi_scores,
)
from cardsieve.operators.drift_reports import unpivot_daily_features
from cardsieve.operators.messages import MALFORMED, MISSING_FIELDS, decode_and_validate
from cardsieve.operators.requests import latency
from cardsieve.operators.statistics import fraud_and_amount_aggregates
from cardsieve.schemas import MESSAGE_KEY, MODEL_INPUTS
from cardsieve.settings import DriftSettings
from cardsieve.sources.tables import Table, WriteResult
from cardsieve.streaming.runner import (
    BatchHandler,
    Schedule,
    deduplicate_stream,
    run_stream,
)


def stream_reject_counts(messages: DataFrame, counts: Table, config: Schedule) -> None:
    """Count deduplicated messages and their validation failures per publish date and partition."""
    validated = decode_and_validate(messages).select(
        *MESSAGE_KEY, utc_date("published_at").alias("day"), "reason"
    )
    reason = F.col("reason")
    reject_flags = {
        "malformed": reason == MALFORMED,
        "incomplete": reason == MISSING_FIELDS,
        "bad_values": ~reason.isin(MALFORMED, MISSING_FIELDS),
    }
    increments = {
        "messages": F.lit(1),
        **{name: F.when(flag, 1).otherwise(0) for name, flag in reject_flags.items()},
    }
    reject_rate = F.expr(f"({' + '.join(reject_flags)}) / messages")
    write_batch = _make_totals_upsert_handler(
        counts, dict.fromkeys(increments, F.sum), {"reject_rate": reject_rate}
    )
    run_stream(
        deduplicate_stream(validated).withColumns(increments), write_batch, config
    )


def stream_service_health(requests: DataFrame, health: Table, config: Schedule) -> None:
    """Maintain request, error and latency metrics per model and hour, counting each request once."""
    hour = hour_start("requested_at").alias("hour_start")
    unique_requests = deduplicate_stream(
        requests.select("request_id", "model_name", hour, "failed", latency())
    )
    increments = {
        "requests": F.lit(1),
        "errors": F.col("failed").cast("int"),
        "latency_count": F.col("latency").isNotNull().cast("int"),
        "latency_sum": F.col("latency"),
    }
    ratios = {
        "error_rate": F.expr("errors / requests"),
        "mean_latency": F.try_divide("latency_sum", "latency_count"),
    }
    write_batch = _make_totals_upsert_handler(
        health, {**dict.fromkeys(increments, F.sum), "max_latency": F.max}, ratios
    )
    run_stream(
        unique_requests.withColumns({**increments, "max_latency": F.col("latency")}),
        write_batch,
        config,
    )


def stream_window_statistics(
    transactions: DataFrame,
    statistics: Table,
    config: Schedule,
    duration: str = "24 hours",
    slide: str = "6 hours",
) -> None:
    """Maintain fraud and amount statistics over sliding windows of load time. The state is one row per window."""
    windows = transactions.groupBy(F.window("created_at", duration, slide)).agg(
        *fraud_and_amount_aggregates(transactions)
    )
    run_stream(
        windows.withColumn("window_start", F.col("window.start")),
        statistics.upsert,
        config,
    )


def store_baseline(
    df: DataFrame,
    baseline: Table,
    features: Sequence[str] = MODEL_INPUTS,
    settings: DriftSettings = DriftSettings(),
) -> WriteResult:
    """Overwrite the drift monitor's baseline with the bin edges and counts computed from `df`."""
    return baseline.replace(
        profile_baseline(unpivot_features(df, features), ["feature"], settings)
    )


def stream_daily_drift(
    transactions: DataFrame,
    baseline: DataFrame,
    scores: Table,
    config: Schedule,
    features: Sequence[str] = MODEL_INPUTS,
    settings: DriftSettings = DriftSettings(),
) -> None:
    """Compute PSI drift scores per load date and feature against a baseline stored with the same settings.

    The state is one histogram per day and feature. A new baseline requires a new checkpoint.
    """
    # Small enough to broadcast: the baseline has one row of `settings.bins` edges per feature.
    profile = F.broadcast(baseline.filter(F.col("feature").isin(*features)))
    values = unpivot_daily_features(transactions, features).join(
        profile.select("feature", "edges"), "feature", "left"
    )

    def write_batch(histograms: DataFrame, label: str) -> None:
        scores.upsert(
            with_psi_scores(histograms.join(profile, "feature", "left"), settings),
            label,
        )

    run_stream(
        count_bins(values, ["day", "feature"], settings.bins), write_batch, config
    )


def _make_totals_upsert_handler(
    totals: Table,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    derived_columns: Mapping[str, Column],
) -> BatchHandler:
    """Return a handler that aggregates each batch by key and merges the result into the stored totals."""
    key_columns = list(totals.layout.key)

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *alias_columns({name: func(name) for name, func in agg_funcs.items()})
        )

    def write_batch(batch: DataFrame, label: str) -> None:
        batch_totals = aggregate_by_key(batch)
        existing = (
            totals.read(before=label)
            .join(batch_totals, key_columns, "left_semi")
            .select(batch_totals.columns)
        )
        totals.upsert(
            aggregate_by_key(batch_totals.union(existing)).withColumns(derived_columns),
            label,
        )

    return write_batch
