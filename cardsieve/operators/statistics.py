"""Descriptive statistics of transactions, each computed in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import (
    alias_columns,
    columns_to_array,
    as_column,
    quoted,
)
from cardsieve.functions.instants import utc_date
from cardsieve.operators.cleaning import count_missing, with_parsed_numbers
from cardsieve.operators.features import amount_features, calendar_features
from cardsieve.operators.projection import create_names_df
from cardsieve.schemas import RECORD_FIELDS
from cardsieve.settings import FeatureSettings


def fraud_and_amount_aggregates(df: DataFrame) -> list[Column]:
    """Build row count, fraud rate and amount aggregates. A missing label or amount column is treated as null."""
    label, amount = (
        (F.col(name) if name in df.columns else F.lit(None)).cast("double")
        for name in ("is_fraud", "amount")
    )
    row_count = F.count("*")
    fraud_count = F.count_if(label == 1)
    return alias_columns(
        {
            "total_transactions": row_count,
            "total_fraud": fraud_count,
            "fraud_percentage": F.coalesce(
                100 * F.try_divide(fraud_count, row_count), F.lit(0.0)
            ),
            "avg_amount": F.avg(amount),
            "min_amount": F.min(amount),
            "max_amount": F.max(amount),
            "std_amount": F.stddev_samp(amount),
        }
    )


def count_missing_cells(df: DataFrame) -> Column:
    """Build an aggregate that counts null and NaN values across all columns."""
    return F.coalesce(F.sum(count_missing(df, df.columns)), F.lit(0)).alias(
        "missing_values"
    )


def describe(
    df: DataFrame,
    group_by: Sequence[str] = (),
    dedup_keys: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Summarize row count, fraud rate, amounts, missing values and duplicates, overall or per `group_by` group.

    Duplicates are detected by null-safe equality on `dedup_keys`, which defaults to all columns.
    """
    distinct_count = F.count_distinct(
        F.struct(*map(as_column, df.columns if dedup_keys is None else dedup_keys))
    )
    duplicate_count = (F.count("*") - distinct_count).alias("duplicate_count")
    return df.groupBy(*group_by).agg(
        *fraud_and_amount_aggregates(df), count_missing_cells(df), duplicate_count
    )


def describe_by_day(df: DataFrame) -> DataFrame:
    """Summarize row count, fraud rate, amounts, missing values and users per load date. Null dates form one group."""
    return df.groupBy(utc_date("created_at").alias("day")).agg(
        *fraud_and_amount_aggregates(df),
        count_missing_cells(df),
        F.count_distinct("user_id").alias("users"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Count each column's null, unparseable and numeric values, with summary statistics for the numeric ones."""
    null_flags = F.expr(
        f"array({', '.join(f'{quoted(name)} IS NULL' for name in columns)})"
    )
    values = F.posexplode(columns_to_array(columns, "double", "numbers")).alias(
        "position", "value"
    )
    exploded_df = with_parsed_numbers(df, columns).select(
        null_flags.alias("is_null"), values
    )
    exploded_df = exploded_df.withColumn("is_null", F.get("is_null", "position"))
    value = F.col("value")
    count_aggs = {
        "nulls": F.count_if("is_null"),
        "unreadable": F.count_if(value.isNull() & ~F.col("is_null")),
        "numbers": F.count(value),
        "negatives": F.count_if(value < 0),
        "distinct_numbers": F.count_distinct(value),
    }
    summary_aggs = {
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": F.avg(value),
        "std_value": F.stddev_samp(value),
    }
    profiles_df = exploded_df.groupBy("position").agg(
        *alias_columns({**count_aggs, **summary_aggs})
    )
    names_df = create_names_df(df.sparkSession, columns, "column_name")
    return (
        names_df.join(profiles_df, "position", "left")
        .drop("position")
        .fillna(0, list(count_aggs))
    )


def summarize_fraud_by_segment(
    df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Aggregate fraud metrics by amount category, day type and hour, with subtotals labelled `all`."""
    calendar = calendar_features(F.col("created_at"))
    category = amount_features(F.col("amount"), settings)["amount_category"]
    measures = {
        "total_transactions": F.lit(1),
        "total_fraud": F.col("is_fraud"),
        "total_amount": F.col("amount"),
        "fraud_amount": F.when(F.col("is_fraud") == 1, F.col("amount")).otherwise(0.0),
    }
    # The cube expands its input eightfold, so pre-aggregate to the few hundred finest-grained segments first.
    pre_agg_df = df.groupBy(
        category.alias("amount_category"),
        calendar["is_weekend"].alias("weekend"),
        calendar["transaction_hour"].alias("hour"),
    ).agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    is_undated = F.col("hour").isNull()
    labelled_df = pre_agg_df.withColumns(
        {
            "day_type": F.when(is_undated, "unknown")
            .when(F.col("weekend"), "weekend")
            .otherwise("weekday"),
            "hour_of_day": F.when(is_undated, "unknown").otherwise(
                F.lpad(F.col("hour").cast("string"), 2, "0")
            ),
        }
    )
    dimensions = ("amount_category", "day_type", "hour_of_day")
    segments_df = labelled_df.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return segments_df.fillna("all", dimensions).select(
        *dimensions,
        "total_transactions",
        "total_fraud",
        (100 * F.col("total_fraud") / F.col("total_transactions")).alias(
            "fraud_percentage"
        ),
        (F.col("total_amount") / F.col("total_transactions")).alias("avg_amount"),
        "fraud_amount",
    )


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by` (ascending, nulls last), with a one-based `row_no`."""
    sort_key = F.struct(
        *(
            expr
            for name in order_by
            for expr in (as_column(name).isNull(), as_column(name))
        )
    )
    top_df = df.orderBy(*(as_column(name).asc_nulls_last() for name in order_by)).limit(
        limit
    )
    collected_df = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct(sort_key, F.struct("*").alias("row")))
        ).alias("rows")
    )
    indexed_df = collected_df.select(F.posexplode("rows.row").alias("index", "row"))
    return indexed_df.select((F.col("index") + 1).alias("row_no"), "row.*")
