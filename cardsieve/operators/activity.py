"""Point-in-time features of a user's activity and known fraud history before each transaction.

A window over a time range rescans its whole frame for every row, which is quadratic for a high-volume account.
Instead, each event is recorded as a delta on the user's timeline when it enters or leaves the window, and each
transaction looks up the running totals as of its own timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import MICROS_PER_HOUR, MICROS_PER_SECOND
from cardsieve.operators.features import history_order
from cardsieve.operators.joins import many_to_many_join
from cardsieve.operators.labels import find_label_transitions
from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)
from cardsieve.runtime.scratch import materialize

_MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_HAS_USER_AND_TIMESTAMP = "user_id IS NOT NULL AND created_at IS NOT NULL"


def compute_velocity_features(df: DataFrame) -> DataFrame:
    """For each `id`, compute the user's trailing 1h and 24h totals and the time since their previous transaction.

    Rows with the same timestamp are excluded from each other's totals. The 24-hour total is a prefix sum over the
    current calendar day plus a suffix sum over the previous day. Amounts are never subtracted, so even a very
    large one leaves no floating-point error once it is outside the window.
    """
    event_micros = F.unix_micros("created_at")
    day_start = event_micros - F.pmod(event_micros, F.lit(_MICROS_PER_DAY))

    def build_event(
        timeline: str, day: Column | int, sort_key: Column, **values: object
    ) -> Column:
        columns = {"timeline": timeline, "day": day, "at": sort_key, **values}
        return F.struct(*(F.lit(value).alias(name) for name, value in columns.items()))

    daily_deltas = {
        "count_1h": 0,
        "previous_at": None,
        "count_24h": 1,
        "amount_24h": F.col("amount").cast("double"),
    }
    delta_events = F.array(
        build_event(
            "whole",
            0,
            event_micros + 1,
            count_1h=1,
            previous_at=event_micros,
            count_24h=0,
            amount_24h=0.0,
        ),
        build_event(
            "whole",
            0,
            event_micros + (MICROS_PER_HOUR + 1),
            count_1h=-1,
            previous_at=event_micros,
            count_24h=0,
            amount_24h=0.0,
        ),
        build_event("today", day_start, event_micros + 1, **daily_deltas),
        build_event(
            "before",
            day_start + _MICROS_PER_DAY,
            -(event_micros + _MICROS_PER_DAY),
            **daily_deltas,
        ),
    )
    deltas_df = df.filter(_HAS_USER_AND_TIMESTAMP).select(
        "user_id", "id", F.inline(delta_events)
    )
    lookup_events = F.array(
        build_event("whole", 0, event_micros),
        build_event("today", day_start, event_micros),
        build_event("before", day_start, -event_micros),
    )
    sums = {
        name: Measure(F.sum, name) for name in ("count_1h", "count_24h", "amount_24h")
    }
    totals = {**sums, "previous_at": Measure(F.max, "previous_at")}
    totals_df = _compute_totals_as_of(
        df.select("user_id", "id", F.inline(lookup_events)), deltas_df, totals
    )
    seconds_since_previous = F.max(
        (F.col("at") - F.col("previous_at")) / MICROS_PER_SECOND
    ).alias("seconds_since_previous")
    return (
        totals_df.groupBy("id")
        .agg(*(F.sum(name).alias(name) for name in sums), seconds_since_previous)
        .fillna(0, list(sums))
    )


def compute_point_in_time_fraud_rates(
    df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """For each `id`, count the user's prior transactions and those reported as fraud as of its load time.

    Unlike the stored fraud rate, this never leaks labels reported after the row was loaded.
    """
    effective_from = F.unix_micros("created_at") + 1
    history_df = df.filter(_HAS_USER_AND_TIMESTAMP).select(
        "user_id", "id", "transaction_hash", effective_from.alias("at")
    )
    reported_df = many_to_many_join(
        history_df.dropna(subset="transaction_hash"),
        materialize(find_label_transitions(reports_df)),
        ["transaction_hash"],
    )
    fraud_deltas_df = reported_df.select(
        "user_id",
        F.col("report_id").alias("id"),
        F.greatest("at", F.unix_micros("reported_at")).alias("at"),
        F.col("change").alias("known_frauds"),
    )
    count_deltas_df = history_df.select(
        "user_id", "id", "at", F.lit(1).alias("prior_rows")
    )
    sums = {name: Measure(F.sum, name) for name in ("prior_rows", "known_frauds")}
    lookups_df = df.select("user_id", "id", F.unix_micros("created_at").alias("at"))
    totals_df = _compute_totals_as_of(
        lookups_df,
        count_deltas_df.unionByName(
            materialize(fraud_deltas_df), allowMissingColumns=True
        ),
        sums,
    )
    fraud_rate = F.try_divide("known_frauds", "prior_rows")
    return (
        totals_df.select("id", *sums)
        .fillna(0, list(sums))
        .withColumn("known_fraud_rate", fraud_rate)
    )


def find_amount_spikes(
    df: DataFrame, window_size: int = 5, factor: float = 5
) -> DataFrame:
    """Return transactions above `factor` times the mean of the user's previous `window_size` amounts.

    Amounts are compared in cents.
    """
    known_users_df = df.filter(F.col("user_id").isNotNull())
    cents = F.rint(F.col("amount") * 100)
    rolling_df = with_lookback_aggregates(
        known_users_df,
        plan_group_slices(known_users_df, ["user_id"], history_order()),
        recent={
            "rolling_amount_mean": Measure(F.avg, "amount"),
            "previous_rows": Measure(F.count, "amount"),
            "previous_cents": Measure(F.sum, cents),
        },
        depth=window_size,
    )
    spikes_df = rolling_df.filter(
        (F.col("previous_rows") == window_size)
        & (cents * window_size > F.col("previous_cents") * factor)
    )
    ratio = F.try_divide("amount", "rolling_amount_mean").alias("ratio")
    return spikes_df.select(
        "id", "user_id", "amount", "is_fraud", "rolling_amount_mean", ratio
    )


def _compute_totals_as_of(
    lookups_df: DataFrame, deltas_df: DataFrame, totals: Mapping[str, Measure]
) -> DataFrame:
    """For each lookup row, compute `totals` over the deltas up to and including its timestamp `at`.

    Lookup columns other than `id` and `at` are the partition keys. A null user or timestamp matches no deltas.
    """
    partition_keys = [name for name in lookups_df.columns if name not in ("id", "at")]
    tagged_df = lookups_df.withColumn("is_reading", F.lit(True))
    timeline_df = deltas_df.withColumn("is_reading", F.lit(False)).unionByName(
        tagged_df, allowMissingColumns=True
    )
    slice_plan = plan_group_slices(
        timeline_df, partition_keys, ["at", "is_reading", "id"]
    )
    return with_lookback_aggregates(timeline_df, slice_plan, totals=totals).filter(
        "is_reading"
    )
