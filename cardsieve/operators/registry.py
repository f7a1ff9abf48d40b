"""Operators for the model registry table.

Versions sort lexicographically by code point, so `v9` is later than `v10`. Timestamp versions, the default
for new models, sort as expected. `deployed` is recorded but does not affect version selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import first_failed_rule
from cardsieve.operators.joins import lookup_join, build_upsert_rows
from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)
from cardsieve.operators.projection import with_increasing_ids
from cardsieve.runtime.scratch import materialize
from cardsieve.schemas import MODEL_KEY, MODEL_REGISTRY


def validate_registrations(registrations_df: DataFrame) -> DataFrame:
    """Add a reject `reason`, which is null for valid registrations."""
    rules = [(f"no_{name}", F.col(name).isNull()) for name in ("version", "model_path")]
    return registrations_df.withColumn("reason", first_failed_rule(rules))


def build_registry_updates(
    registry_df: DataFrame, valid_df: DataFrame, first_id: int
) -> DataFrame:
    """Build the upsert rows equivalent to applying the registrations to the registry sequentially."""
    deployed = F.coalesce("deployed", F.lit(False)).alias("deployed")
    latest = F.max_by(
        F.struct("model_path", "metadata", deployed),
        F.struct("registered_at", "registration_id"),
    )
    changes_df = (
        valid_df.groupBy(*MODEL_REGISTRY.key)
        .agg(
            latest.alias("last"),
            F.min("registered_at").alias("created_at"),
            F.max("registered_at").alias("updated_at"),
        )
        .select(*MODEL_REGISTRY.key, "last.*", "created_at", "updated_at")
    )
    merged_df = build_upsert_rows(
        registry_df, changes_df, MODEL_REGISTRY.key, kept=["id", "created_at"]
    )
    with_ids_df = with_increasing_ids(
        merged_df.withColumnRenamed("id", "kept_id"), first_id
    )
    return with_ids_df.withColumn("id", F.coalesce("kept_id", "id"))


def get_latest_versions(registry_df: DataFrame) -> DataFrame:
    """Return each model's highest version, its details, and the model's version count (`versions`)."""
    latest = F.max(
        F.struct("version", "model_path", "metadata", "deployed", "created_at")
    )
    models_df = registry_df.groupBy("model_name").agg(
        latest.alias("latest"), F.count("*").alias("versions")
    )
    return models_df.select("model_name", "latest.*", "versions")


def build_version_history(registry_df: DataFrame) -> DataFrame:
    """Number each model's versions (`version_no`), and separately those that have metadata (`listing_no`)."""
    has_metadata = F.col("metadata").isNotNull()
    running_counts_df = with_lookback_aggregates(
        registry_df,
        plan_group_slices(registry_df, ["model_name"], ["version"]),
        totals={
            "earlier": Measure(F.sum, F.lit(1)),
            "listed": Measure(F.sum, has_metadata.cast("int")),
        },
    ).fillna(0, ["earlier", "listed"])
    return running_counts_df.select(
        "model_name",
        "version",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        F.when(has_metadata, F.col("listed") + 1).cast("int").alias("listing_no"),
        "model_path",
        "metadata",
        "created_at",
    )


def summarize_version_usage(logs_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Count predictions by the version used and the `expected_version`, the latest as of prediction time.

    `status` is `unregistered`, `latest` or `not_latest`.
    """
    predicted_at = F.col("predicted_at")
    timelines_df = materialize(_build_version_timelines(registry_df))
    max_changes = timelines_df.agg(F.max(F.size("takeovers"))).first()[0] or 0
    joined_df = lookup_join(
        logs_df.select(*MODEL_KEY, "predicted_at"), timelines_df, ["model_name"], "left"
    )
    # Binary search for the number of version changes up to the prediction time, with one projection per step.
    joined_df = joined_df.withColumn("passed", F.lit(0))
    num_changes = F.col("passed")
    for step in (2**power for power in reversed(range(max_changes.bit_length()))):
        is_released = (
            F.get("takeovers", num_changes + (step - 1))["since"] <= predicted_at
        )
        joined_df = joined_df.withColumn(
            "passed", F.when(is_released, num_changes + step).otherwise(num_changes)
        )
    joined_df = joined_df.withColumn(
        "expected_version", F.get("takeovers", num_changes - 1)["version"]
    )
    usage_df = joined_df.groupBy(*MODEL_KEY, "expected_version").agg(
        F.count("*").alias("predictions"),
        F.min(predicted_at).alias("first_at"),
        F.max(predicted_at).alias("last_at"),
    )
    registered_df = registry_df.select(
        "model_name",
        F.col("version").alias("model_version"),
        F.lit(True).alias("registered"),
    )
    status = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("model_version") == F.col("expected_version"), "latest")
        .otherwise("not_latest")
    )
    return usage_df.join(registered_df.distinct(), list(MODEL_KEY), "left").select(
        *MODEL_KEY,
        "expected_version",
        status.alias("status"),
        "predictions",
        "first_at",
        "last_at",
    )


def _build_version_timelines(registry_df: DataFrame) -> DataFrame:
    """Build a chronological `takeovers` array per model: each new highest `version` and its start time, `since`."""
    releases_df = registry_df.groupBy(
        "model_name", F.col("created_at").alias("since")
    ).agg(F.max("version").alias("version"))
    slice_plan = plan_group_slices(releases_df, ["model_name"], ["since"])
    running_max_df = with_lookback_aggregates(
        releases_df, slice_plan, totals={"greatest": Measure(F.max, "version")}
    )
    version_changes = F.sort_array(F.collect_list(F.struct("since", "version"))).alias(
        "takeovers"
    )
    return (
        running_max_df.filter("greatest IS NULL OR version > greatest")
        .groupBy("model_name")
        .agg(version_changes)
    )
