"""Queries that train and evaluate models on the processed table."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve import schemas
from cardsieve.models.anomaly import NormalProfile
from cardsieve.models.logistic import (
    fit_logistic,
    standardised_terms,
    score_walk_forward,
)
from cardsieve.models.segments import KMeansSegments
from cardsieve.operators.drift_reports import split_at_cutoff
from cardsieve.operators.projection import create_single_row_df
from cardsieve.plans.registration import save_model
from cardsieve.plans.training import review_model, train_and_register
from cardsieve.queries.periods import BASELINE_END, RELEASE_TIME
from cardsieve.settings import MAIN_MODEL
from cardsieve.sources.warehouse import Warehouse, load

_REVIEW_SCHEMA = """
    model_name string, current_version string, drifted_features int, max_psi double, decision string,
    training_rows bigint, held_out_rows bigint, current_roc_auc double, candidate_roc_auc double,
    current_average_precision double, candidate_average_precision double, registered_version string
"""


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a regularised logistic regression fraud model, and return its standardised coefficients."""
    warehouse = Warehouse.temporary(spark)
    processed_df = load(spark, data_dir, schemas.PROCESSED)
    fit_result = fit_logistic(processed_df, tolerance=1e-10)
    registry_table = warehouse.table(schemas.MODEL_REGISTRY)
    artifacts_table = warehouse.table(schemas.MODEL_ARTIFACTS)
    save_model(
        fit_result.model,
        MAIN_MODEL,
        registry_table,
        artifacts_table,
        metadata={"training_rows": fit_result.training_rows},
    )
    return standardised_terms(fit_result.model, processed_df)


def train_and_register_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Train on the baseline period, register the model, and score the holdout period with the reloaded model."""
    warehouse = Warehouse.temporary(spark, base_dir=data_dir)
    training_df, holdout_df = split_at_cutoff(warehouse.read(schemas.PROCESSED), cutoff)
    registry_table = warehouse.table(schemas.MODEL_REGISTRY)
    artifacts_table = warehouse.table(schemas.MODEL_ARTIFACTS)
    model = train_and_register(
        training_df, registry_table, artifacts_table, now=RELEASE_TIME
    )
    return model.score(holdout_df).select("id", "is_fraud", "score", "prediction")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate weekly retraining by scoring each week with a model trained only on prior weeks."""
    return score_walk_forward(load(spark, data_dir, schemas.PROCESSED))


def anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """Compute each transaction's squared Mahalanobis distance from the legitimate baseline transactions."""
    processed_df = load(spark, data_dir, schemas.PROCESSED)
    profile = NormalProfile.fit(
        split_at_cutoff(processed_df, cutoff)[0].filter("is_fraud = 0")
    )
    return processed_df.select("id", "is_fraud", profile.distance().alias("distance"))


def cluster_transactions(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster transactions with k-means, save the centroids, and return the cluster assignments."""
    processed_df = load(spark, data_dir, schemas.PROCESSED)
    model = KMeansSegments.fit(processed_df, schemas.PCA_FIELDS, num_clusters)
    Warehouse.temporary(spark).table(schemas.CLUSTER_MEANS).replace(
        model.as_table(spark)
    )
    return model.assign(processed_df).select("id", "cluster_no", "squared_distance")


def retrain_on_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = BASELINE_END
) -> DataFrame:
    """On feature drift, retrain with corrected labels and register the candidate if it outperforms the current model."""
    warehouse = Warehouse.temporary(spark, base_dir=data_dir)
    review = review_model(
        warehouse.read(schemas.PROCESSED),
        warehouse.read(schemas.LABEL_REPORTS),
        warehouse.table(schemas.MODEL_REGISTRY),
        warehouse.table(schemas.MODEL_ARTIFACTS),
        cutoff,
        now=RELEASE_TIME,
    )
    return create_single_row_df(spark, **asdict(review)).to(
        StructType.fromDDL(_REVIEW_SCHEMA)
    )
