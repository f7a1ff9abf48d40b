"""Resolve model versions in the registry and load them from the artifacts table or shared storage."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.columns import string_array_literal
from cardsieve.models.base import Model, ModelVersion
from cardsieve.models.forest import FOREST, ForestModel
from cardsieve.models.linear import LINEAR_KINDS, LinearModel
from cardsieve.models.supplied import load_supplied_model
from cardsieve.operators.registry import get_latest_versions
from cardsieve.schemas import MODEL_ARTIFACTS


class ModelNotFound(LookupError):
    """Raised when a model or version is not registered, or has no artifact of the required kind."""


def look_up(registry_df: DataFrame, name: str, version: str | None = None) -> Row:
    """Return the registry row for `version`, or for the model's highest version if none is given."""
    versions_df = registry_df.filter(F.col("model_name") == name)
    if version is not None:
        versions_df = versions_df.filter(F.col("version") == version)
    entry = versions_df.orderBy(F.desc("version")).first()
    if entry is None:
        raise ModelNotFound(
            f"{name} has no registered version {version or ''}".rstrip()
        )
    return entry


def load_model(
    registry_df: DataFrame,
    artifacts_df: DataFrame,
    name: str,
    version: str | None = None,
    kind: str | None = None,
) -> ModelVersion:
    """Load a pinned version of a model, or its highest version. If `kind` is given, the artifact must match it."""
    entry = look_up(registry_df, name, version)
    if kind is None and (
        supplied := load_supplied_model(
            registry_df.sparkSession, entry.model_path, entry.metadata
        )
    ):
        return ModelVersion(name, entry.version, supplied)
    artifact = artifacts_df.filter(F.col("model_path") == entry.model_path).first()
    if artifact is None or kind not in (None, artifact.kind):
        raise ModelNotFound(
            f"{name} {entry.version} has no {kind or 'stored'} artifact at {entry.model_path}"
        )
    return ModelVersion(name, entry.version, _from_artifact(artifact))


def load_previous_version(
    registry_df: DataFrame,
    artifacts_df: DataFrame,
    current: ModelVersion,
    kind: str | None = None,
) -> ModelVersion:
    """Load the version immediately preceding `current`."""
    return load_model(
        registry_df.filter(F.col("version") < current.version),
        artifacts_df,
        current.name,
        kind=kind,
    )


def load_linear_models(
    registry_df: DataFrame, artifacts_df: DataFrame, columns: Sequence[str]
) -> list[ModelVersion]:
    """Load every model whose highest version is linear and uses only features in `columns`."""
    has_all_features = (
        F.size(F.array_except(F.col("terms.feature"), string_array_literal(columns)))
        == 0
    )
    linear_df = artifacts_df.filter(
        F.col("kind").isin(*LINEAR_KINDS) & has_all_features
    ).drop("nodes")
    latest_df = get_latest_versions(registry_df).select(
        "model_name", "version", "model_path"
    )
    return [
        ModelVersion(row.model_name, row.version, _from_artifact(row))
        for row in latest_df.join(linear_df, "model_path").collect()
    ]


def as_artifact(spark: SparkSession, model: LinearModel, model_path: str) -> DataFrame:
    """Serialise a linear model as a single row for the artifacts table."""
    terms = [
        {"feature": name, "weight": weight} for name, weight in model.weights.items()
    ]
    artifact = {
        "model_path": model_path,
        "kind": model.kind,
        "intercept": model.intercept,
        "terms": terms,
        "nodes": [],
    }
    artifact_struct = F.from_json(
        F.lit(json.dumps(artifact, allow_nan=False)), MODEL_ARTIFACTS.ddl
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(artifact_struct)))


def _from_artifact(artifact: Row) -> Model:
    if artifact.kind == FOREST:
        return ForestModel(artifact.nodes)
    return LinearModel(
        artifact.kind,
        artifact.intercept,
        {term.feature: term.weight for term in artifact.terms},
    )
