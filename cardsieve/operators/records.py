"""Record transformations between pipeline layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import as_column, first_failed_rule
from cardsieve.functions.instants import timestamp_or_now
from cardsieve.operators.cleaning import with_parsed_numbers
from cardsieve.operators.projection import with_computed_columns
from cardsieve.operators.validation import value_rules
from cardsieve.schemas import PCA_FIELDS, SOURCE_KEY

# Sort columns that define the arrival order of raw rows.
ARRIVAL_ORDER = ("created_at", *SOURCE_KEY, "raw_id")


def source_columns(source_cols: Sequence[Column | str]) -> list[Column]:
    """Cast the two lineage columns to bigint and alias them to the `SOURCE_KEY` names."""
    return [
        as_column(column).cast("bigint").alias(name)
        for column, name in zip(source_cols, SOURCE_KEY, strict=True)
    ]


def to_reject_rows(
    validated_df: DataFrame,
    source_cols: Sequence[Column | str],
    payload: Column | str,
    now: datetime | None = None,
) -> DataFrame:
    """Project the rows with a non-null `reason` to the rejects table schema."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *source_columns(source_cols),
        "reason",
        as_column(payload).alias("payload"),
        timestamp_or_now(now).alias("rejected_at"),
    )


def raw_value_columns() -> list[Column]:
    """Build the raw table's value columns from the `numbers` struct and `cents`."""
    numeric_cols = [F.expr(f"numbers.{name}") for name in ("time", *PCA_FIELDS)]
    return [
        *numeric_cols,
        F.col("cents").alias("amount"),
        F.col("numbers.is_fraud").try_cast("smallint").alias("is_fraud"),
    ]


def with_raw_id(df: DataFrame) -> DataFrame:
    return df.withColumn("id", F.uuid())


def validate_raw_records(raw_df: DataFrame) -> DataFrame:
    """Add `numbers` and a reject `reason`, which is null if the row is valid for the processed table."""
    rules = value_rules()
    reason = first_failed_rule(
        [("not_a_number", rules.pop("not_numeric")), *rules.items()]
    )
    return with_computed_columns(with_parsed_numbers(raw_df), reason=reason)
