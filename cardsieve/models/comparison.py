"""Score the same rows with multiple models in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.models.base import ModelVersion

_PREDICTION_COLUMN_TYPES = {
    "model_name": "string",
    "model_version": "string",
    "prediction": "smallint",
    "score": "double",
    "probability": "array<double>",
}


def score_with_models(df: DataFrame, models: Sequence[ModelVersion]) -> DataFrame:
    """Return one row per input row and model, with that model's name, version and outputs."""
    prediction_cols = [f"_answer_{index}" for index in range(len(models))]
    for model, prediction_col in zip(models, prediction_cols):
        df = _with_prediction_struct(df, model, prediction_col)
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _PREDICTION_COLUMN_TYPES.items()
    )
    return df.select(
        "*", F.inline(F.array(*prediction_cols).cast(f"array<struct<{fields}>>"))
    ).drop(*prediction_cols)


def compare_versions(df: DataFrame, old: ModelVersion, new: ModelVersion) -> DataFrame:
    """Count transactions by label and by both versions' predictions, to show what a release would change."""
    scored_df = _with_prediction_struct(
        _with_prediction_struct(df, old, "old"), new, "new"
    )
    predictions = (
        F.col(f"{prefix}.prediction").alias(f"{prefix}_prediction")
        for prefix in ("old", "new")
    )
    return scored_df.groupBy("is_fraud", *predictions).agg(
        F.lit(old.version).alias("old_version"),
        F.lit(new.version).alias("new_version"),
        F.count("*").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.avg("old.score").alias("mean_old_score"),
        F.avg("new.score").alias("mean_new_score"),
    )


def _with_prediction_struct(
    df: DataFrame, model: ModelVersion, output_col: str
) -> DataFrame:
    return (
        model.score(df)
        .withColumn(output_col, F.struct(*_PREDICTION_COLUMN_TYPES))
        .drop(*_PREDICTION_COLUMN_TYPES, "predicted_at")
    )
