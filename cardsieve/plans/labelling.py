"""Sync the labels table, keyed by transaction hash, with the reported labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsieve.operators.labels import build_initial_labels, build_label_updates
from cardsieve.sources.tables import Table, WriteResult


def upsert_labels(
    transactions: DataFrame, reports: DataFrame, labels: Table
) -> WriteResult:
    """Insert labels for new transactions, then upsert the reported labels. Only changed rows are written."""
    labels.append_unseen(build_initial_labels(transactions), labels.layout.key)
    return labels.upsert(build_label_updates(labels.read(), reports))
