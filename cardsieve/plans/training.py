"""Train and register models, on demand or in response to data drift."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.models.base import ModelVersion
from cardsieve.models.catalog import load_model
from cardsieve.models.comparison import score_with_models
from cardsieve.models.logistic import NotTrainable, fit_logistic
from cardsieve.operators.drift import compute_feature_drift
from cardsieve.operators.drift_reports import split_at_cutoff
from cardsieve.operators.evaluation import compute_ranking_metrics, count_by_score
from cardsieve.operators.joins import salted_join
from cardsieve.operators.labels import get_latest_reported_labels
from cardsieve.plans.registration import next_version, save_model
from cardsieve.runtime.scratch import materialize
from cardsieve.schemas import MODEL_INPUTS
from cardsieve.settings import MAIN_MODEL, DriftSettings
from cardsieve.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DriftReview:
    """Metrics and retraining decision from a drift review.

    `decision` is `no_drift`, `too_few_labels`, `kept_current` or `registered_candidate`. The evaluation metrics
    are computed on the holdout set, and are None if no candidate was compared.
    """

    model_name: str
    current_version: str
    drifted_features: int
    max_psi: float
    decision: str
    training_rows: int | None = None
    held_out_rows: int | None = None
    current_roc_auc: float | None = None
    candidate_roc_auc: float | None = None
    current_average_precision: float | None = None
    candidate_average_precision: float | None = None
    registered_version: str | None = None


def train_and_register(
    train_df: DataFrame,
    registry: Table,
    artifacts: Table,
    name: str = MAIN_MODEL,
    now: datetime | None = None,
) -> ModelVersion:
    """Fit a logistic regression model, register it as the latest version, and return the reloaded model."""
    fit = fit_logistic(train_df)
    metadata = {
        "kind": fit.model.kind,
        "features": fit.model.inputs,
        "training_rows": fit.training_rows,
    }
    version = save_model(
        fit.model, name, registry, artifacts, metadata=metadata, now=now
    )
    return load_model(registry.read(), artifacts.read(), name, version)


def review_model(
    transactions: DataFrame,
    reports: DataFrame,
    registry: Table,
    artifacts: Table,
    cutoff: datetime,
    *,
    name: str = MAIN_MODEL,
    settings: DriftSettings = DriftSettings(),
    holdout_fraction: float = 0.3,
    now: datetime | None = None,
) -> DriftReview:
    """If the inputs have drifted since `cutoff`, retrain on the rows since then and keep the better model.

    Reported labels override the loaded labels. The last `holdout_fraction` of the period is held out to compare
    the models by average precision, which suits imbalanced classes. A tie keeps the current version.
    """
    current = load_model(registry.read(), artifacts.read(), name)
    baseline, recent = split_at_cutoff(transactions, cutoff)
    drift = compute_feature_drift(baseline, recent, MODEL_INPUTS, settings)
    review = DriftReview(
        name,
        current.version,
        *drift.agg(F.count_if("drifted"), F.max("psi")).first(),
        "no_drift",
    )
    if review.drifted_features:
        train_df, holdout_df = _split_train_holdout(
            _with_reported_labels(recent, reports), holdout_fraction
        )
        review = _run_champion_challenger(
            review, current, train_df, holdout_df, registry, artifacts, now
        )
    logger.info("%s", review)
    return review


def _run_champion_challenger(
    review: DriftReview,
    current: ModelVersion,
    train_df: DataFrame,
    holdout_df: DataFrame,
    registry: Table,
    artifacts: Table,
    now: datetime | None,
) -> DriftReview:
    try:
        fit = fit_logistic(train_df)
    except NotTrainable:
        return replace(review, decision="too_few_labels")
    candidate = ModelVersion(
        current.name, next_version(registry.read(), current.name, now), fit.model
    )
    metrics = compute_ranking_metrics(
        count_by_score(score_with_models(holdout_df, [current, candidate]))
    )
    metrics_by_version = {
        row.model_version: row
        for row in metrics.filter(F.col("roc_auc").isNotNull()).collect()
    }
    if not metrics_by_version:
        return replace(review, decision="too_few_labels")

    current_metrics = metrics_by_version[current.version]
    candidate_metrics = metrics_by_version[candidate.version]
    updated_review = replace(
        review,
        decision="kept_current",
        training_rows=fit.training_rows,
        held_out_rows=candidate_metrics.positives + candidate_metrics.negatives,
        current_roc_auc=current_metrics.roc_auc,
        candidate_roc_auc=candidate_metrics.roc_auc,
        current_average_precision=current_metrics.average_precision,
        candidate_average_precision=candidate_metrics.average_precision,
    )
    if candidate_metrics.average_precision <= current_metrics.average_precision:
        return updated_review
    metadata = {
        "replaces": current.version,
        "roc_auc": candidate_metrics.roc_auc,
        "average_precision": candidate_metrics.average_precision,
    }
    save_model(
        fit.model,
        current.name,
        registry,
        artifacts,
        version=candidate.version,
        metadata=metadata,
        now=now,
    )
    return replace(
        updated_review,
        decision="registered_candidate",
        registered_version=candidate.version,
    )


def _with_reported_labels(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    latest_labels = get_latest_reported_labels(reports).select(
        "transaction_hash", F.col("is_fraud").alias("verdict")
    )
    joined = salted_join(transactions, latest_labels, ["transaction_hash"], "left")
    return materialize(
        joined.withColumn("is_fraud", F.coalesce("verdict", "is_fraud")).drop("verdict")
    )


def _split_train_holdout(
    df: DataFrame, holdout_fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Split `df` chronologically into (train, holdout), holding out the last `holdout_fraction` of its time span."""
    created_micros = F.unix_micros("created_at")
    min_micros, max_micros = df.agg(
        F.min(created_micros), F.max(created_micros)
    ).first()
    boundary = F.timestamp_micros(
        F.lit(max_micros - int((max_micros - min_micros) * holdout_fraction))
    )
    return df.filter(F.col("created_at") < boundary), df.filter(
        F.col("created_at") >= boundary
    )
