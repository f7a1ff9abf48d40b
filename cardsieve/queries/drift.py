"""Distribution drift, measured by the population stability index (PSI) against a pre-cutoff baseline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.operators import drift_reports
from cardsieve.operators.drift import (
    bin_count,
    explode_bin_details,
    compute_feature_drift,
    unpivot_features,
    with_drift_flag,
)
from cardsieve.operators.drift_reports import split_at_cutoff
from cardsieve.operators.features import engineer_features
from cardsieve.operators.quantiles import estimate_quantiles, uniform_probabilities
from cardsieve.queries.periods import BASELINE_END
from cardsieve.runtime.scratch import materialize
from cardsieve.schemas import MODEL_INPUTS
from cardsieve.settings import DriftSettings
from cardsieve.sources.replay import stream_table
from cardsieve.sources.warehouse import Warehouse, load
from cardsieve.streaming.monitors import store_baseline, stream_daily_drift
from cardsieve.streaming.runner import Schedule

_FEATURE_COUNT_COLUMNS = ("feature", "n_baseline", "n_current")


def _load_baseline_and_current(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return split_at_cutoff(load(spark, data_dir, schemas.PROCESSED), cutoff)


def detect_feature_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Compute each record field's drift against the baseline, along with a dataset-level drift flag.

    `psi_negated` is provided for consumers that expect PSI with the opposite sign.
    """
    scores = compute_feature_drift(
        *_load_baseline_and_current(spark, data_dir, cutoff), schemas.RECORD_FIELDS
    )
    return with_drift_flag(
        scores.select(
            *_FEATURE_COUNT_COLUMNS,
            "psi",
            (0 - F.col("psi")).alias("psi_negated"),
            "drifted",
        )
    )


def drift_bin_shares(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Return both periods' shares per baseline bin of each model input, to show where the distribution shifted."""
    return explode_bin_details(
        compute_feature_drift(
            *_load_baseline_and_current(spark, data_dir, cutoff), MODEL_INPUTS
        )
    )


def daily_drift_verdict(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Compare each load date against the baseline, to show when drift began."""
    processed = load(spark, data_dir, schemas.PROCESSED)
    return drift_reports.compute_daily_drift(
        split_at_cutoff(processed, cutoff)[0], processed
    )


def week_over_week_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's weekly drift against the previous week."""
    return drift_reports.compute_weekly_drift(load(spark, data_dir, schemas.PROCESSED))


def engineered_feature_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Compute drift for the numeric features served by the feature store."""
    numeric_cols = [
        name for name in schemas.ENGINEERED_FEATURES if name != "amount_category"
    ]
    features_df = materialize(
        engineer_features(load(spark, data_dir, schemas.PROCESSED)).select(
            "created_at", *numeric_cols
        )
    )
    scores = compute_feature_drift(*split_at_cutoff(features_df, cutoff), numeric_cols)
    return scores.select(
        *_FEATURE_COUNT_COLUMNS, bin_count().alias("bins"), "psi", "drifted"
    )


def score_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Compute drift in each model's logged scores, an early warning signal that requires no labels."""
    return drift_reports.compute_score_drift(
        load(spark, data_dir, schemas.INFERENCE_LOGS), cutoff
    )


def logged_input_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Compute drift in each model version's logged inference inputs against the stored baseline."""
    baseline, _ = _load_baseline_and_current(spark, data_dir, cutoff)
    return drift_reports.compute_logged_input_drift(
        baseline, load(spark, data_dir, schemas.INFERENCE_LOGS)
    )


def approx_quantile_edges(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Estimate each model input's baseline deciles in one pass, with a rank error well below 0.1%."""
    baseline, _ = _load_baseline_and_current(spark, data_dir, cutoff)
    deciles = estimate_quantiles(
        unpivot_features(baseline, MODEL_INPUTS), ["feature"], uniform_probabilities(10)
    )
    edges = deciles.select("*", F.posexplode("quantiles").alias("decile", "edge"))
    return edges.select("feature", "decile", "n_values", "edge")


def approx_feature_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Estimate each model input's PSI to within 0.01 plus 5%, using approximate bin edges where accurate enough."""
    scores = compute_feature_drift(
        *_load_baseline_and_current(spark, data_dir, cutoff),
        MODEL_INPUTS,
        DriftSettings(exact=False),
    )
    return scores.select(
        *_FEATURE_COUNT_COLUMNS, F.col("psi").alias("psi_estimate"), "drifted"
    )


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Store the baseline, then stream later transactions to compute drift scores per day and model input."""
    warehouse = Warehouse.temporary(spark)
    baseline = warehouse.table(schemas.DRIFT_BASELINE)
    scores = warehouse.table(schemas.DAILY_DRIFT)
    store_baseline(_load_baseline_and_current(spark, data_dir, cutoff)[0], baseline)
    _, stream_df = split_at_cutoff(
        stream_table(spark, data_dir, schemas.PROCESSED, "id"), cutoff
    )
    stream_daily_drift(
        stream_df, baseline.read(), scores, Schedule(warehouse.checkpoint("drift"))
    )
    return scores.read()
