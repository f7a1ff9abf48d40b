"""Streaming jobs that consume fraud label reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from cardsieve.operators.labels import get_latest_reported_labels
from cardsieve.operators.outcomes import to_events, join_new_events
from cardsieve.sources.tables import Table
from cardsieve.streaming.runner import Schedule, deduplicate_stream, run_stream


def stream_verdicts(reports: DataFrame, latest_labels: Table, config: Schedule) -> None:
    """Upsert the latest fraud label for each transaction, regardless of the order in which reports arrive."""
    run_stream(get_latest_reported_labels(reports), latest_labels.upsert, config)


def stream_outcomes(
    logs: DataFrame,
    reports: DataFrame,
    outcomes: Table,
    events: Table,
    config: Schedule,
    horizon: timedelta = timedelta(hours=168),
) -> None:
    """Join predictions to their transaction's fraud labels reported at most `horizon` later, appending each pair once.

    A stream-stream join would keep all rows of a frequently scored transaction in one task's state indefinitely.
    Instead, both sides are stored in the `events` table, and each batch is joined with the stored events that
    fall within the horizon of the batch's timestamps.
    """

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        outcomes.append(
            join_new_events(events.read(before=batch_label), batch, horizon),
            batch_label,
        )
        events.append(batch, batch_label)

    run_stream(deduplicate_stream(to_events(logs, reports)), write_batch, config)
