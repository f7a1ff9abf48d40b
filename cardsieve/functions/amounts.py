"""Features derived from the transaction amount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_log1p(amount: Column) -> Column:
    """Return ln(1 + amount), or null where it is undefined."""
    return F.when(~F.isnan(amount), F.log1p(amount))


def amount_category(amount: Column, low: float, high: float) -> Column:
    """Bucket an amount as `Low` (below `low`), `Medium` (below `high`), `High`, or `Unknown` if null or NaN."""
    return (
        F.when(amount.isNull() | F.isnan(amount), "Unknown")
        .when(amount < low, "Low")
        .when(amount < high, "Medium")
        .otherwise("High")
    )
