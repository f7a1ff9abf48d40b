"""Descriptive statistics and approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.operators.cleaning import cast_numeric_columns
from cardsieve.operators.moments import compute_correlations
from cardsieve.operators.sketches import (
    estimate_distinct_users,
    find_heavy_hitter_users,
)
from cardsieve.operators.statistics import (
    describe,
    describe_by_day,
    summarize_fraud_by_segment,
    profile_columns,
)
from cardsieve.sources.replay import stream_table
from cardsieve.sources.warehouse import Warehouse, load
from cardsieve.streaming.monitors import stream_window_statistics
from cardsieve.streaming.runner import Schedule


def descriptive_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the staged batch: row count, fraud rate, amount statistics, missing values and duplicates."""
    return describe(
        cast_numeric_columns(
            load(spark, data_dir, schemas.STAGED).selectExpr(*schemas.RECORD_FIELDS)
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged record field: null, unparseable and distinct counts, range and standard deviation."""
    return profile_columns(load(spark, data_dir, schemas.STAGED))


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the processed table by load date: row count, fraud rate, amounts, missing values and distinct users."""
    return describe_by_day(load(spark, data_dir, schemas.PROCESSED))


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by amount category, day type and hour, with all subtotals."""
    return summarize_fraud_by_segment(load(spark, data_dir, schemas.PROCESSED))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model inputs and the label."""
    return compute_correlations(
        load(spark, data_dir, schemas.PROCESSED), [*schemas.MODEL_INPUTS, "is_fraud"]
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active users and defrauded users per day, per week and overall."""
    return estimate_distinct_users(load(spark, data_dir, schemas.PROCESSED))


def approx_heavy_users(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter users with at least `min_share` of all transactions, without counting every user."""
    return find_heavy_hitter_users(load(spark, data_dir, schemas.PROCESSED), min_share)


def stream_running_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the processed table and compute fraud and amount statistics in 24-hour windows sliding every six hours."""
    warehouse = Warehouse.temporary(spark)
    statistics_table = warehouse.table(schemas.WINDOW_STATISTICS)
    transactions_df = stream_table(spark, data_dir, schemas.PROCESSED, "id")
    stream_window_statistics(
        transactions_df, statistics_table, Schedule(warehouse.checkpoint("statistics"))
    )
    return statistics_table.read()
