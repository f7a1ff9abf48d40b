"""Add model versions to the registry."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import timestamp_or_now
from cardsieve.functions.json_text import to_json_object
from cardsieve.models.catalog import as_artifact
from cardsieve.models.linear import LinearModel
from cardsieve.models.supplied import PythonEstimatorModel, SparkMlModel
from cardsieve.operators.projection import create_single_row_df
from cardsieve.operators.records import to_reject_rows
from cardsieve.operators.registry import validate_registrations, build_registry_updates
from cardsieve.plans.accounting import RunCounts, write_rejects
from cardsieve.runtime.folders import Folder, TempFolder
from cardsieve.sources.tables import Table

VERSION_FORMAT = "%Y%m%d%H%M%S"


def apply_registrations(
    registrations: DataFrame,
    registry: Table,
    rejects: Table,
    now: datetime | None = None,
) -> RunCounts:
    """Upsert registrations by model name and version, and write those missing a version or path to `rejects`."""
    validated = validate_registrations(registrations)
    rejected = to_reject_rows(
        validated,
        [F.lit(0), "registration_id"],
        to_json_object(registrations.columns),
        now,
    )
    reasons = write_rejects(rejected.distinct(), rejects)
    accepted = validated.filter(F.col("reason").isNull())
    write_result = registry.upsert(
        build_registry_updates(registry.read(), accepted, registry.next_id())
    )
    return RunCounts(
        "register", registrations.count(), write_result.count, reasons
    ).logged()


def next_version(registry: DataFrame, name: str, now: datetime | None = None) -> str:
    """Return a version that sorts after all existing versions of the model.

    The version is a timestamp, prefixed with the highest existing version if it would not otherwise sort last.
    """
    timestamp = (now or datetime.now(UTC)).strftime(VERSION_FORMAT)
    max_version = (
        registry.filter(F.col("model_name") == name).agg(F.max("version")).first()[0]
    )
    return (
        timestamp
        if max_version is None or timestamp > max_version
        else f"{max_version}.{timestamp}"
    )


def save_model(
    model: LinearModel | PythonEstimatorModel | SparkMlModel,
    name: str,
    registry: Table,
    artifacts: Table,
    *,
    version: str | None = None,
    metadata: Mapping[str, object] | None = None,
    now: datetime | None = None,
) -> str:
    """Save a model under a new version, register it as not deployed, and return that version.

    Linear models are stored as a row in `artifacts`; other models are saved in a new folder next to that table.
    The model is written first, so the registry never references a missing artifact. Versions are never overwritten.
    """
    spark = registry.spark
    registry_df = registry.read()
    version = version or next_version(registry_df, name, now)
    model_path = f"models/{name}/{version}/model.bin"
    existing_version = registry_df.filter(
        (F.col("model_name") == name) & (F.col("version") == version)
    )
    if not (
        existing_version.isEmpty()
        and artifacts.read().filter(F.col("model_path") == model_path).isEmpty()
    ):
        raise FileExistsError(f"{name} already has a version {version}")

    if isinstance(model, LinearModel):
        artifacts.append(as_artifact(spark, model, model_path))
    else:
        model_path = model.save(
            TempFolder(Folder(spark, f"{artifacts.folder.path}_files"), "model")
        )
        metadata = {
            **(metadata or {}),
            "format": model.FORMAT,
            "inputs": list(model.inputs),
        }
    entry = create_single_row_df(
        spark,
        id=registry.next_id(),
        model_name=name,
        version=version,
        model_path=model_path,
        metadata=json.dumps(dict(metadata or {}), default=str),
        deployed=False,
        created_at=timestamp_or_now(now),
        updated_at=timestamp_or_now(now),
    )
    registry.upsert(entry)
    return version
