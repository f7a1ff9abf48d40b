"""User statistics based on fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import utc_date, week_start
from cardsieve.runtime import tuning

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def estimate_distinct_users(df: DataFrame) -> DataFrame:
    """Estimate distinct active and defrauded users per day, per week and overall.

    A single scan builds daily HyperLogLog sketches, which are then merged for the longer periods.
    """
    user_id = F.col("user_id")
    sketch_inputs = {
        "users": user_id,
        "fraud_users": F.when(F.col("is_fraud") == 1, user_id),
    }
    daily_df = (
        df.filter(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            *(
                F.hll_sketch_agg(value, _HLL_LOG_REGISTERS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start.alias("start"))
            for grain, start in period_starts.items()
        )
    )
    merged_df = (
        daily_df.select("*", F.inline(periods))
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min("day")).alias("period_start"),
            F.sum("transactions").alias("transactions"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
    return merged_df.drop("start")


def find_heavy_hitter_users(df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the users that account for at least `min_share` of the transactions with a non-null `user_id`.

    A frequent-items sketch finds the candidates without a shuffle. A second pass counts only those
    candidates, so the counts are exact.
    """
    users_df = df.select("user_id").dropna()
    # The sketch holds at most 1 / support users and includes every user whose share exceeds the support.
    # A single task merges the sketches, so coalesce to keep their number from growing with the input.
    freq_items_df = users_df.coalesce(
        tuning.get_shuffle_parallelism(df.sparkSession)
    ).stat.freqItems(["user_id"], support=min_share / 2)
    candidates_df = freq_items_df.select(
        F.explode("user_id_freqItems").alias("candidate")
    )
    counts_df = (
        users_df.join(
            F.broadcast(candidates_df), F.col("user_id") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("user_id"))
        .agg(F.count("*").alias("transactions_estimate"))
    )
    with_total_df = counts_df.agg(
        F.collect_list(F.struct("*")).alias("users"),
        F.sum("transactions_estimate").alias("total_rows"),
    )
    return with_total_df.select(F.inline("users"), "total_rows").filter(
        F.col("user_id").isNotNull()
        & (F.col("transactions_estimate") / F.col("total_rows") >= min_share)
    )
