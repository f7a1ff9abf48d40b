"""Build and query entries of the append-only inference log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import (
    columns_to_array,
    evaluate_once,
    quoted,
    string_array_literal,
)
from cardsieve.functions.instants import utc_date
from cardsieve.functions.json_text import STRICT_JSON_OPTIONS, to_json_object
from cardsieve.functions.numbers import finite_or_null, is_finite
from cardsieve.operators.dedup import first_per_key, top_n_per_key
from cardsieve.operators.joins import lookup_join, salted_join
from cardsieve.operators.labels import deduplicate_by_hash
from cardsieve.operators.projection import with_computed_columns, with_increasing_ids
from cardsieve.runtime.scratch import materialize
from cardsieve.schemas import MODEL_KEY, NUMERIC_FIELDS

# Absolute tolerance for comparing logged inputs to stored values, and probability sums to 1.
_TOLERANCE = 1e-6


def to_log_entries(
    scored: DataFrame, input_columns: Sequence[str], first_id: int
) -> DataFrame:
    """Convert scored rows to log entries with new ids. The scored row's id becomes `transaction_id`."""
    entries = scored.withColumns(
        {
            "probability": F.to_json("probability"),
            "features": to_json_object(input_columns),
            "created_at": F.col("predicted_at"),
        }
    )
    return with_increasing_ids(
        entries.withColumnRenamed("id", "transaction_id"), first_id
    )


def get_latest_entries(logs: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the latest entry per transaction and `keys`, excluding entries with a null hash."""
    with_hash = logs.filter(F.col("transaction_hash").isNotNull())
    return first_per_key(
        with_hash, [*keys, "transaction_hash"], [F.desc("predicted_at"), F.desc("id")]
    )


def get_latest_predictions(logs: DataFrame) -> DataFrame:
    """Return the latest entry per transaction and model, with the entry count and whether predictions disagree."""
    latest = F.max(
        F.struct("predicted_at", "id", "model_version", "prediction", "score")
    )
    disagreed = F.coalesce(F.min("prediction") != F.max("prediction"), F.lit(False))
    latest_fields = [
        f"latest.{name}"
        for name in ("id", "model_version", "prediction", "score", "predicted_at")
    ]
    return (
        logs.filter(F.col("transaction_hash").isNotNull())
        .groupBy("transaction_hash", "model_name")
        .agg(
            latest.alias("latest"),
            F.count("*").alias("entries"),
            disagreed.alias("disagreed"),
        )
        .select(
            "transaction_hash", "model_name", *latest_fields, "entries", "disagreed"
        )
    )


def find_unscored_transactions(
    transactions: DataFrame, logs: DataFrame, model_name: str
) -> DataFrame:
    """Return the transactions, deduplicated by hash, with no logged prediction from any version of a model."""
    predictions = logs.filter(
        (F.col("model_name") == model_name) & F.col("prediction").isNotNull()
    )
    columns = [name for name in transactions.columns if name != "transaction_hash"]
    scored_hashes = predictions.select("transaction_hash").distinct()
    return deduplicate_by_hash(transactions, *columns).join(
        scored_hashes, "transaction_hash", "left_anti"
    )


def audit_inference_log(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the orphaned, duplicate, incomplete and invalid entries for each model version."""
    validity_checks = {
        "bad_prediction": F.col("prediction").isin(0, 1),
        "bad_score": is_finite(F.col("score")),
        "bad_probability": F.col("probability").isNull()
        | _is_probability_distribution(F.col("probability")),
        "no_features": F.array_size(F.json_object_keys("features")) > 0,
    }
    # Pre-aggregate to one row per hash and model version so frequently scored transactions don't skew the join.
    per_hash = logs.groupBy(*MODEL_KEY, "transaction_hash").agg(
        F.count("*").alias("entries"),
        *(
            F.count_if(~F.coalesce(is_valid, F.lit(False))).alias(issue)
            for issue, is_valid in validity_checks.items()
        ),
    )
    known_hashes = (
        transactions.select("transaction_hash")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    has_hash = F.col("transaction_hash").isNotNull()
    entry_count = F.col("entries")
    return (
        per_hash.join(known_hashes, "transaction_hash", "left")
        .groupBy(*MODEL_KEY)
        .agg(
            F.sum(entry_count).alias("entries"),
            F.sum(F.when(~has_hash, entry_count).otherwise(0)).alias("null_hash"),
            F.sum(
                F.when(has_hash & F.col("known").isNull(), entry_count).otherwise(0)
            ).alias("unknown_hash"),
            F.sum(F.when(has_hash, entry_count - 1).otherwise(0)).alias("repeated"),
            *(F.sum(issue).alias(issue) for issue in validity_checks),
        )
    )


def parse_logged_inputs(logs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per entry and logged `feature`. `value` is null unless it is a finite, unquoted number."""
    feature_names = string_array_literal(features)
    parsed = with_computed_columns(
        logs,
        _sent=F.from_json(
            "features",
            ", ".join(f"{quoted(name)} double" for name in features),
            STRICT_JSON_OPTIONS,
        ),
        _keys=F.array_intersect(feature_names, F.json_object_keys("features")),
    )
    exploded = parsed.withColumn(
        "_sent", columns_to_array(features, "double", "_sent")
    ).withColumn("feature", F.explode("_keys"))
    return exploded.withColumn("value", _get_feature_value("_sent", features)).drop(
        "_sent", "_keys"
    )


def find_input_mismatches(
    logs: DataFrame, transactions: DataFrame, features: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Return the logged inputs that differ from the stored transaction, including those null on only one side."""
    # Models log only a few of the columns, so find those first and prune the rest before the shuffle.
    logged_features = logs.select(
        F.explode(
            F.array_intersect(
                string_array_literal(features), F.json_object_keys("features")
            )
        )
    ).distinct()
    features = sorted(name for (name,) in logged_features.collect()) or features
    stored = deduplicate_by_hash(
        transactions.withColumn("stored", columns_to_array(features, "double")),
        "stored",
    )
    entries = logs.select(
        F.col("id").alias("log_id"), "transaction_hash", "model_name", "features"
    )
    matched = salted_join(
        entries.dropna(subset=["transaction_hash", "features"]),
        stored,
        ["transaction_hash"],
    )
    value_pairs = parse_logged_inputs(matched, features).select(
        "log_id",
        "feature",
        "transaction_hash",
        "model_name",
        F.col("value").alias("logged_value"),
        _get_feature_value("stored", features).alias("stored_value"),
    )
    logged_value = F.col("logged_value")
    stored_value = F.col("stored_value")
    return value_pairs.filter(
        (logged_value.isNull() != stored_value.isNull())
        | (F.abs(logged_value - stored_value) > _TOLERANCE)
    )


def build_review_queue(
    logs: DataFrame, transactions: DataFrame, model_name: str, size: int = 20
) -> DataFrame:
    """Return each day's top `size` transactions by latest score, with user and amount where available."""
    scored = logs.filter(
        (F.col("model_name") == model_name) & is_finite(F.col("score"))
    )
    latest = get_latest_entries(
        scored.withColumn("day", utc_date("predicted_at")), ["day"]
    )
    ranked = top_n_per_key(latest, ["day"], [F.desc("score"), "id"], size, "queue_no")
    queue = materialize(
        ranked.select("day", "queue_no", "transaction_hash", "model_version", "score")
    )
    projected = transactions.select("transaction_hash", "id", "user_id", "amount")
    queued = lookup_join(
        projected, queue.select("transaction_hash"), ["transaction_hash"], "left_semi"
    )
    details = deduplicate_by_hash(queued, "user_id", "amount")
    return queue.join(details, "transaction_hash", "left").select(
        *queue.columns, "user_id", "amount"
    )


def _get_feature_value(values_col: str, features: Sequence[str]) -> Column:
    position = F.array_position(string_array_literal(features), F.col("feature")).cast(
        "int"
    )
    return finite_or_null(F.get(values_col, position - 1))


def _is_probability_distribution(json_text: Column) -> Column:
    def is_normalized(probabilities: Column) -> Column:
        total = F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc + p)
        return F.forall(probabilities, lambda p: p.between(0, 1)) & (
            F.abs(total - 1) <= _TOLERANCE
        )

    return evaluate_once(
        F.from_json(json_text, "array<double>", STRICT_JSON_OPTIONS), is_normalized
    )
