"""Drift reports over time and across models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import timestamp_or_now, utc_date, week_start
from cardsieve.functions.numbers import finite_or_null
from cardsieve.operators.drift import (
    compare_with_baseline,
    unpivot_features,
    profile_baseline,
)
from cardsieve.operators.inference_log import parse_logged_inputs
from cardsieve.schemas import MODEL_INPUTS, MODEL_KEY
from cardsieve.settings import DriftSettings


def split_at_cutoff(
    df: DataFrame, cutoff: datetime, timestamp_col: str = "created_at"
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before `cutoff` and rows at or after it. Rows with a null timestamp are excluded from both."""
    return df.filter(F.col(timestamp_col) < timestamp_or_now(cutoff)), df.filter(
        F.col(timestamp_col) >= timestamp_or_now(cutoff)
    )


def unpivot_daily_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot `features` to long format with the load date as `day`, skipping rows with a null `created_at`."""
    dated_df = df.filter(F.col("created_at").isNotNull())
    return unpivot_features(
        dated_df.withColumn("day", utc_date("created_at")), features, keep=["day"]
    )


def compute_daily_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str] = MODEL_INPUTS,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Compare each load date in `current_df` with a fixed baseline to show when drift began."""
    profile_df = profile_baseline(
        unpivot_features(baseline_df, features), ["feature"], settings
    )
    scores_df = compare_with_baseline(
        profile_df,
        unpivot_daily_features(current_df, features),
        ["feature"],
        ["day"],
        settings,
    )
    return scores_df.groupBy("day").agg(
        F.max("n_rows").alias("n_rows"),
        F.max("psi").alias("max_psi"),
        F.count_if("drifted").cast("int").alias("drifted_features"),
        F.bool_or("drifted").alias("has_drift"),
    )


def compute_weekly_drift(
    df: DataFrame,
    features: Sequence[str] = MODEL_INPUTS,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Compute week-over-week drift per feature. A week is skipped if the previous week has no rows."""
    keys = ["week_start", "feature"]
    dated_df = df.filter(F.col("created_at").isNotNull()).withColumn(
        "week_start", week_start(utc_date("created_at"))
    )
    previous_week_df = dated_df.withColumn("week_start", F.date_add("week_start", 7))
    profile_df = profile_baseline(
        unpivot_features(previous_week_df, features, ["week_start"]), keys, settings
    )
    scores_df = compare_with_baseline(
        profile_df,
        unpivot_features(dated_df, features, ["week_start"]),
        keys,
        settings=settings,
    )
    matched_df = scores_df.join(
        previous_week_df.select("week_start").distinct(), "week_start", "left_semi"
    )
    return matched_df.select(*keys, "n_baseline", "n_current", "psi", "drifted")


def compute_score_drift(
    logs_df: DataFrame, cutoff: datetime, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Compare each model's logged scores at or after `cutoff` with its earlier scores. No labels are required."""
    keys = ["model_name"]
    scores_df = logs_df.select(
        *keys, "predicted_at", finite_or_null(F.col("score")).alias("value")
    )
    profile_df = profile_baseline(
        split_at_cutoff(scores_df, cutoff, "predicted_at")[0], keys, settings
    )
    # Keep earlier rows with a null value so that models with no predictions since the cutoff are still reported.
    current_df = scores_df.select(
        *keys,
        F.when(F.col("predicted_at") >= timestamp_or_now(cutoff), F.col("value")).alias(
            "value"
        ),
    )
    drift_df = compare_with_baseline(profile_df, current_df, keys, settings=settings)
    return drift_df.select(*keys, "n_baseline", "n_current", "psi", "drifted")


def compute_logged_input_drift(
    baseline_df: DataFrame,
    logs_df: DataFrame,
    features: Sequence[str] = MODEL_INPUTS,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Compare each model version's logged inference inputs with the baseline features."""
    profile_df = profile_baseline(
        unpivot_features(baseline_df, features), ["feature"], settings
    )
    inputs_df = (
        parse_logged_inputs(logs_df, features)
        .select(*MODEL_KEY, "feature", "value")
        .dropna(subset="value")
    )
    scores_df = compare_with_baseline(
        profile_df, inputs_df, ["feature"], MODEL_KEY, settings
    )
    return scores_df.select(*MODEL_KEY, "feature", "n_current", "psi", "drifted")
