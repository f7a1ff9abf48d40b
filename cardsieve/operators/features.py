"""Feature engineering: calendar, amount and rolling history features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.amounts import amount_category, amount_log1p
from cardsieve.functions.instants import (
    timestamp_or_now,
    parse_instant,
    nulls_last_sort_key,
    utc_hour,
    utc_weekday,
)
from cardsieve.operators.ordered import (
    Measure,
    SliceSpec,
    with_lookback_aggregates,
    plan_group_slices,
)
from cardsieve.settings import FeatureSettings

_FIRST_WEEKEND_DAY = 5


def history_order() -> list[Column]:
    """Return the history sort keys: load time (nulls last), then id to break ties between rows of the same load."""
    return [nulls_last_sort_key("created_at"), F.col("id")]


def feature_store_key() -> Column:
    """Return the feature store's unique key: the transaction hash, or the id if the hash is null."""
    return F.coalesce(
        F.concat(F.lit("#"), "transaction_hash"), F.col("id").cast("string")
    ).alias("identity")


def calendar_features(
    timestamp: Column, *, sunday_first: bool = False
) -> dict[str, Column]:
    """Return the hour, day of week and weekend flag of a timestamp in UTC.

    For a null timestamp, the flag is false if weeks start on Monday and null if they start on Sunday.
    """
    day_of_week = utc_weekday(timestamp, sunday_first=sunday_first)
    is_weekend = day_of_week >= _FIRST_WEEKEND_DAY
    return {
        "transaction_hour": utc_hour(timestamp),
        "day_of_week": day_of_week,
        "is_weekend": (
            is_weekend if sunday_first else F.coalesce(is_weekend, F.lit(False))
        ),
    }


def amount_features(
    amount: Column, settings: FeatureSettings = FeatureSettings()
) -> dict[str, Column]:
    """Return the log1p transform and size category of an amount."""
    value = amount.cast("double")
    return {
        "amount_log1p": amount_log1p(value),
        "amount_category": amount_category(
            value, settings.amount_low, settings.amount_high
        ),
    }


def row_features(
    timestamp: Column, settings: FeatureSettings, now: datetime | None = None
) -> dict[str, Column]:
    """Return all features that depend only on the current row, plus the `processing_ts` timestamp."""
    return {
        **amount_features(F.col("amount"), settings),
        **calendar_features(timestamp, sunday_first=settings.sunday_first),
        "processing_ts": timestamp_or_now(now),
    }


def with_history(
    df: DataFrame,
    slice_spec: SliceSpec,
    window_size: int | None,
    labels: tuple[Column, Column] | None,
    *,
    list_amounts: bool = False,
) -> DataFrame:
    """Add rolling features if `window_size` is set, and the historical fraud rate if `labels` is given.

    `labels` holds the label count and fraud count that each row represents. Their totals over preceding rows are
    added as `earlier_rows` and `earlier_frauds`. With `list_amounts`, the amounts in the window are collected
    into `earlier_amounts`.
    """
    amount = F.col("amount").cast("double")
    rolling_aggs, cumulative_aggs, derived_columns = {}, {}, {}
    if window_size:
        rolling_aggs = {
            "rolling_amount_mean": Measure(F.avg, amount),
            "rolling_tx_count": Measure(F.count, amount),
        }
        derived_columns["rolling_tx_count"] = F.col("rolling_tx_count").cast("int")
    if list_amounts:
        rolling_aggs["earlier_amounts"] = Measure(F.collect_list, amount)
    if labels:
        cumulative_aggs = {
            name: Measure(F.sum, count)
            for name, count in zip(("earlier_rows", "earlier_frauds"), labels)
        }
        derived_columns.update(
            {name: F.coalesce(name, F.lit(0)) for name in cumulative_aggs}
        )
        derived_columns["historical_fraud_rate"] = F.try_divide(
            "earlier_frauds", "earlier_rows"
        )
    return with_lookback_aggregates(
        df,
        slice_spec,
        totals=cumulative_aggs,
        recent=rolling_aggs,
        depth=window_size or 0,
    ).withColumns(derived_columns)


def row_label_counts() -> tuple[Column, Column]:
    """Return the label count and fraud count of a single unaggregated row, for use as `labels` in `with_history`."""
    return F.col("is_fraud").isNotNull().cast("bigint"), F.col("is_fraud").cast(
        "bigint"
    )


def default_history_features() -> dict[str, Column]:
    """Return the default history feature values for a row with no history."""
    null_double = F.lit(None).cast("double")
    return {
        "rolling_amount_mean": null_double,
        "rolling_tx_count": F.lit(0),
        "historical_fraud_rate": null_double,
    }


def with_history_features(
    df: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add the rolling mean and count of preceding amounts, and the fraud rate over all preceding rows.

    History is computed per user, or over the whole DataFrame if it has no `user_id` column. Without a
    `created_at` column, all rows get the default values unless `order` is given.
    """
    if order is None and "created_at" not in df.columns:
        return df.withColumns(default_history_features())
    keys = ["user_id"] if "user_id" in df.columns else []
    slice_spec = plan_group_slices(
        df, keys, history_order() if order is None else order
    )
    features_df = with_history(
        df, slice_spec, settings.window, row_label_counts()
    ).drop("earlier_rows", "earlier_frauds")
    if not keys or settings.pool_unknown_users:
        return features_df
    is_unknown_user = F.col("user_id").isNull()
    return features_df.withColumns(
        {
            name: F.when(is_unknown_user, default).otherwise(F.col(name))
            for name, default in default_history_features().items()
        }
    )


def engineer_features(
    df: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    now: datetime | None = None,
) -> DataFrame:
    """Add all eight features and `processing_ts`. A string `created_at` column is first parsed as a timestamp."""
    created_at_dtype = dict(df.dtypes).get("created_at")
    if created_at_dtype == "string":
        df = df.withColumn("created_at", parse_instant(F.col("created_at")))
    timestamp = (
        F.col("created_at") if created_at_dtype else F.lit(None).cast("timestamp")
    )
    return with_history_features(df, settings).withColumns(
        row_features(timestamp, settings, now)
    )
