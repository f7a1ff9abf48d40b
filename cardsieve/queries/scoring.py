"""Queries that score transactions with registered and user-supplied models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.models.base import ModelVersion
from cardsieve.models.catalog import (
    load_linear_models,
    load_model,
    load_previous_version,
)
from cardsieve.models.comparison import compare_versions, score_with_models
from cardsieve.models.explanation import explain_flags
from cardsieve.models.forest import FOREST
from cardsieve.models.linear import LOGISTIC
from cardsieve.models.naive_bayes import NaiveBayes
from cardsieve.models.supplied import PythonEstimatorModel
from cardsieve.operators.dedup import first_per_key
from cardsieve.operators.features import engineer_features
from cardsieve.plans.scoring import (
    backfill_predictions,
    score_table,
    score_with_object_model,
)
from cardsieve.schemas import MODEL_INPUTS, MODEL_KEY
from cardsieve.settings import FOREST_MODEL, HISTORY_MODEL, MAIN_MODEL
from cardsieve.sources.replay import stream_table
from cardsieve.sources.warehouse import Warehouse, load
from cardsieve.streaming.runner import Schedule
from cardsieve.streaming.scoring import stream_message_scores, stream_end_to_end

_PREDICTION_COLUMNS = ("model_version", "score", "prediction")
_MESSAGE_KEY_EXPRS = ("source_id AS partition_id", "source_position AS msg_offset")


def _load_model_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, schemas.MODEL_REGISTRY), load(
        spark, data_dir, schemas.MODEL_ARTIFACTS
    )


def _class_probabilities(probability: Column) -> list[Column]:
    return [F.get(probability, label).alias(f"probability_{label}") for label in (0, 1)]


def score_and_log(
    spark: SparkSession, data_dir: str, model_name: str = MAIN_MODEL
) -> DataFrame:
    """Score every processed transaction with the main model's latest version, and return the inference log."""
    warehouse = Warehouse.temporary(spark)
    model = load_model(*_load_model_catalog(spark, data_dir), model_name, kind=LOGISTIC)
    log_table = warehouse.table(schemas.INFERENCE_LOGS)
    score_table(
        load(spark, data_dir, schemas.PROCESSED),
        model,
        log_table,
        warehouse.table(schemas.INFERENCE_REQUESTS),
    )
    return log_table.read().select(
        F.col("transaction_id").alias("id"),
        "transaction_hash",
        *MODEL_KEY,
        "prediction",
        "score",
        *_class_probabilities(F.from_json("probability", "array<double>")),
        F.size(F.json_object_keys("features")).alias("feature_count"),
    )


def score_by_model_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with each linear model, whether it outputs probabilities, a margin or a label."""
    models = load_linear_models(
        *_load_model_catalog(spark, data_dir), schemas.NUMERIC_FIELDS
    )
    return score_with_models(load(spark, data_dir, schemas.PROCESSED), models).select(
        "model_name",
        "id",
        "model_version",
        "prediction",
        "score",
        *_class_probabilities(F.col("probability")),
    )


def score_tree_ensemble(
    spark: SparkSession, data_dir: str, model_name: str = FOREST_MODEL
) -> DataFrame:
    """Score every processed transaction with the registered decision tree ensemble."""
    model = load_model(*_load_model_catalog(spark, data_dir), model_name, kind=FOREST)
    return model.score(load(spark, data_dir, schemas.PROCESSED)).select(
        "id", "transaction_hash", *_PREDICTION_COLUMNS
    )


def score_engineered_features(
    spark: SparkSession, data_dir: str, model_name: str = HISTORY_MODEL
) -> DataFrame:
    """Compute each transaction's engineered features and score them with the user history model."""
    model = load_model(*_load_model_catalog(spark, data_dir), model_name, kind=LOGISTIC)
    return model.score(
        engineer_features(load(spark, data_dir, schemas.PROCESSED))
    ).select("id", *_PREDICTION_COLUMNS)


def score_with_supplied_model(
    spark: SparkSession, data_dir: str, model: ModelVersion | None = None
) -> DataFrame:
    """Score every transaction with a Python model, recording call latency and passing through non-feature columns.

    Defaults to a naive Bayes classifier fitted on the processed table.
    """
    transactions_df = load(spark, data_dir, schemas.PROCESSED)
    model = model or ModelVersion(
        "naive_bayes",
        "1",
        PythonEstimatorModel(
            NaiveBayes.fit(transactions_df, MODEL_INPUTS), MODEL_INPUTS
        ),
    )
    scored_df = score_with_object_model(
        transactions_df,
        model,
        Warehouse.temporary(spark).table(schemas.INFERENCE_REQUESTS),
    )
    passthrough_columns = ("id", "transaction_hash", "user_id", "is_fraud")
    return scored_df.select(
        *passthrough_columns,
        *MODEL_KEY,
        "prediction",
        "score",
        *_class_probabilities(F.col("probability")),
    )


def backfill_missing_predictions(
    spark: SparkSession, data_dir: str, model_name: str = MAIN_MODEL
) -> DataFrame:
    """Score transactions that have no prediction from the main model, and return the appended log entries."""
    warehouse = Warehouse.temporary(spark, base_dir=data_dir)
    model = load_model(*_load_model_catalog(spark, data_dir), model_name, kind=LOGISTIC)
    appended_df = backfill_predictions(
        warehouse.read(schemas.PROCESSED),
        model,
        warehouse.table(schemas.INFERENCE_LOGS),
    )
    return appended_df.select("transaction_hash", *_PREDICTION_COLUMNS)


def compare_model_versions(
    spark: SparkSession, data_dir: str, model_name: str = MAIN_MODEL
) -> DataFrame:
    """Score all transactions with the main model's two latest versions, and count where they disagree."""
    catalog = _load_model_catalog(spark, data_dir)
    latest_model = load_model(*catalog, model_name, kind=LOGISTIC)
    return compare_versions(
        load(spark, data_dir, schemas.PROCESSED),
        load_previous_version(*catalog, latest_model, LOGISTIC),
        latest_model,
    )


def explain_flagged_transactions(
    spark: SparkSession, data_dir: str, model_name: str = MAIN_MODEL
) -> DataFrame:
    """Return the top three positive feature contributions for each transaction flagged by the main model."""
    model = load_model(*_load_model_catalog(spark, data_dir), model_name, kind=LOGISTIC)
    return explain_flags(load(spark, data_dir, schemas.PROCESSED), model).select(
        "id",
        "reason_no",
        "transaction_hash",
        "model_version",
        "score",
        "feature",
        "value",
        "contribution",
    )


def stream_score_messages(
    spark: SparkSession, data_dir: str, model_name: str = MAIN_MODEL
) -> DataFrame:
    """Score the topic stream with the main model, and return the log with one prediction per valid message."""
    warehouse = Warehouse.temporary(spark)
    log_table = warehouse.table(schemas.INFERENCE_LOGS)
    stream_message_scores(
        stream_table(spark, data_dir, schemas.TOPIC_MESSAGES, "msg_offset"),
        load_model(*_load_model_catalog(spark, data_dir), model_name, kind=LOGISTIC),
        log_table,
        warehouse.table(schemas.SCORING_REJECTS),
        Schedule(warehouse.checkpoint("scores")),
    )
    return log_table.read().selectExpr(*_MESSAGE_KEY_EXPRS, *_PREDICTION_COLUMNS)


def stream_topic_to_scores(
    spark: SparkSession, data_dir: str, model_name: str = HISTORY_MODEL
) -> DataFrame:
    """Run the end-to-end streaming pipeline with the history model, and return each transaction's latest score."""
    warehouse = Warehouse.temporary(spark)
    stream_end_to_end(
        stream_table(spark, data_dir, schemas.TOPIC_MESSAGES, "msg_offset"),
        load_model(*_load_model_catalog(spark, data_dir), model_name, kind=LOGISTIC),
        warehouse,
        Schedule(warehouse.checkpoint("all-layers")),
    )
    latest_df = first_per_key(
        warehouse.table(schemas.INFERENCE_LOGS).read(),
        ["transaction_id"],
        [F.desc("id")],
    )
    return latest_df.selectExpr(
        "transaction_hash", *_MESSAGE_KEY_EXPRS, *_PREDICTION_COLUMNS
    )
