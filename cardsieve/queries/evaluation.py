"""Evaluate logged predictions against the stored labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.models.isotonic import calibrate
from cardsieve.operators import evaluation
from cardsieve.sources.warehouse import load


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_labelled_scores(
        load(spark, data_dir, schemas.INFERENCE_LOGS),
        load(spark, data_dir, schemas.PROCESSED),
    )


def confusion_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1, and caught and missed fraud amounts per model version."""
    return evaluation.compute_confusion_metrics(
        load(spark, data_dir, schemas.INFERENCE_LOGS),
        load(spark, data_dir, schemas.PROCESSED),
    )


def ranking_quality_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision per model version."""
    return evaluation.compute_ranking_metrics(
        evaluation.count_by_score(_load_labelled_scores(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert count, precision and recall at each version's distinct scores, for tuning the alert threshold."""
    return evaluation.sweep_thresholds(
        evaluation.count_by_score(_load_labelled_scores(spark, data_dir))
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed fraud rates in ten equal-width probability bins per model version."""
    return evaluation.compute_calibration_bins(_load_labelled_scores(spark, data_dir))


def fit_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration curve per model version, mapping scores to fraud probabilities."""
    return calibrate(evaluation.count_by_score(_load_labelled_scores(spark, data_dir)))
