"""Model registry queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.operators.registry import (
    validate_registrations,
    get_latest_versions,
    build_version_history,
    summarize_version_usage,
)
from cardsieve.plans.registration import apply_registrations
from cardsieve.sources.warehouse import Warehouse, load


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending registrations, and return the registry with each version marked inserted, updated or unchanged."""
    warehouse = Warehouse.temporary(spark, base_dir=data_dir)
    registry_table = warehouse.table(schemas.MODEL_REGISTRY)
    registrations_df = warehouse.read(schemas.MODEL_REGISTRATIONS)
    first_new_id = registry_table.next_id()
    apply_registrations(
        registrations_df, registry_table, warehouse.table(schemas.REGISTRATION_REJECTS)
    )

    join_keys = list(registry_table.layout.key)
    upserted_keys_df = (
        validate_registrations(registrations_df)
        .filter("reason IS NULL")
        .select(*join_keys, F.lit(True).alias("named"))
        .distinct()
    )
    outcome = (
        F.when(F.col("id") >= first_new_id, "inserted")
        .when(F.col("named"), "updated")
        .otherwise("unchanged")
    )
    return (
        registry_table.read()
        .join(upserted_keys_df, join_keys, "left")
        .withColumn("outcome", outcome)
        .drop("id", "named")
    )


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's highest version and its metadata. Use `models.catalog.look_up` for a pinned version."""
    return get_latest_versions(load(spark, data_dir, schemas.MODEL_REGISTRY))


def model_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each model's versions in order, with a separate sequence for versions that have metadata."""
    return build_version_history(load(spark, data_dir, schemas.MODEL_REGISTRY))


def stale_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by model version status: latest at prediction time, stale or unregistered."""
    return summarize_version_usage(
        load(spark, data_dir, schemas.INFERENCE_LOGS),
        load(spark, data_dir, schemas.MODEL_REGISTRY),
    )
