"""Projection helpers for cases that a plain `select` does not cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.columns import alias_columns, string_array_literal


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a `withColumn` expression into every downstream filter that uses it, so parsing would run
    once per rule. For a filter over many columns, constraint propagation also infers a constraint for every
    subset of their later aliases and runs out of memory. Neither happens with the output of a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))


def with_increasing_ids(
    df: DataFrame, first_id: int, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Set `id` to unique, non-consecutive values from `first_id` upward, following `order_by` if given."""
    sorted_df = df.orderBy(*order_by) if order_by else df
    return sorted_df.withColumn("id", F.monotonically_increasing_id() + F.lit(first_id))


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create one row of literals or constant expressions in the JVM, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def create_names_df(
    spark: SparkSession, names: Sequence[str], output_col: str
) -> DataFrame:
    """Create one row per name with its zero-based `position`, so reports can list columns that have no values."""
    return spark.range(1, numPartitions=1).select(
        F.posexplode(string_array_literal(names)).alias("position", output_col)
    )
