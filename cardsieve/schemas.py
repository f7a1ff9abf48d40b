"""Transaction record fields and the schemas of all tables that the jobs read or write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

PCA_FIELDS = tuple(f"v{number}" for number in range(1, 29))
MODEL_INPUTS = (*PCA_FIELDS, "amount")
NUMERIC_FIELDS = ("time", *PCA_FIELDS, "amount")
RECORD_FIELDS = (*NUMERIC_FIELDS, "is_fraud")

# Field names used in exports and messages, in the same order as `RECORD_FIELDS`.
WIRE_FIELDS = ("Time", *(name.upper() for name in PCA_FIELDS), "Amount", "Class")
WIRE_TO_STORAGE_NAMES = dict(zip(WIRE_FIELDS, RECORD_FIELDS))

MESSAGE_KEY = ("partition_id", "msg_offset")
MODEL_KEY = ("model_name", "model_version")

# Record lineage: topic partition and offset, export file and line, or landed batch and row.
SOURCE_KEY = ("source_id", "source_position")
# Message order as seen by a consumer that reads all partitions in lockstep.
OFFSET_ORDER = ("source_position", "source_id")

VALIDATION_FLAGS = (
    "is_duplicate",
    "not_numeric",
    "bad_label",
    "negative_time",
    "negative_amount",
)


@dataclass(frozen=True)
class TableSchema:
    """A table's name, columns and constraints.

    Attributes:
        columns: Mapping of column name to SQL type, in storage order.
        key: Columns used to match existing rows in an upsert.
        required: Non-nullable columns.
        checks: SQL check constraints, which must not evaluate to false for any written row.
        partition_by: Partition columns, which enable partition pruning on read.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    checks: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


_NUMERIC_COLUMN_TYPES = dict.fromkeys(NUMERIC_FIELDS, "double")
_SOURCE_COLUMN_TYPES = dict.fromkeys(SOURCE_KEY, "bigint")
_MODEL_COLUMN_TYPES = dict.fromkeys(MODEL_KEY, "string")
_CONTEXT_COLUMN_TYPES = {
    "is_fraud": "smallint",
    "created_at": "timestamp",
    "user_id": "bigint",
}
_HISTORY_COLUMN_TYPES = {
    "rolling_amount_mean": "double",
    "rolling_tx_count": "int",
    "historical_fraud_rate": "double",
}
_FEATURE_COLUMN_TYPES = {
    "amount_log1p": "double",
    "amount_category": "string",
    "transaction_hour": "smallint",
    "day_of_week": "smallint",
    "is_weekend": "boolean",
    **_HISTORY_COLUMN_TYPES,
}

HISTORY_FEATURES = tuple(_HISTORY_COLUMN_TYPES)
ENGINEERED_FEATURES = tuple(_FEATURE_COLUMN_TYPES)

# Ingestion

CSV_LINES = TableSchema(
    "csv_lines", {"file_id": "bigint", "line_no": "bigint", "line": "string"}
)

EXPORT_FILES = TableSchema(
    "export_files", {"file_id": "bigint", "file": "string", "checksum": "bigint"}
)

REJECTED_EXPORTS = TableSchema(
    "refused_exports",
    {
        "file_id": "bigint",
        "missing_columns": "string",
        "unexpected_columns": "string",
        "data_lines": "bigint",
    },
)

TOPIC_MESSAGES = TableSchema(
    "topic_messages",
    {
        "partition_id": "bigint",
        "msg_offset": "bigint",
        "published_at": "timestamp",
        "payload": "string",
    },
    required=(*MESSAGE_KEY, "published_at"),
)

STAGED = TableSchema(
    "staged_transactions",
    {
        "row_id": "bigint",
        **dict.fromkeys(RECORD_FIELDS, "string"),
        "user_id": "bigint",
        "created_at": "string",
        "memo": "string",
    },
    required=("row_id",),
)

STAGED_VALID = TableSchema("staged_valid", STAGED.columns)

STAGED_INVALID = TableSchema(
    "staged_invalid", {**STAGED.columns, **dict.fromkeys(VALIDATION_FLAGS, "boolean")}
)

(
    EXPORT_REJECTS,
    MESSAGE_REJECTS,
    LANDED_REJECTS,
    SCORING_REJECTS,
    REGISTRATION_REJECTS,
) = (
    TableSchema(
        f"{job}_rejects",
        {
            **_SOURCE_COLUMN_TYPES,
            "reason": "string",
            "payload": "string",
            "rejected_at": "timestamp",
        },
        required=(*SOURCE_KEY, "reason", "rejected_at"),
    )
    for job in ("export", "message", "landed", "scoring", "registration")
)

# Stored transactions

RAW = TableSchema(
    "raw_transactions",
    {
        "id": "string",
        **_NUMERIC_COLUMN_TYPES,
        "amount": "decimal(12,2)",
        **_CONTEXT_COLUMN_TYPES,
        **_SOURCE_COLUMN_TYPES,
    },
    required=("id", *RECORD_FIELDS, "created_at"),
    checks=("amount >= 0", "is_fraud IN (0, 1)"),
)

RAW_REJECTS = TableSchema(
    "raw_rejects", {**RAW.columns, "reason": "string", "rejected_at": "timestamp"}
)

PROCESSED = TableSchema(
    "processed_transactions",
    {
        "id": "bigint",
        **_NUMERIC_COLUMN_TYPES,
        "is_fraud": "smallint",
        "transaction_hash": "string",
        "created_at": "timestamp",
        "user_id": "bigint",
    },
    required=("id", "time", "amount", "is_fraud"),
    checks=("time >= 0", "amount >= 0", "is_fraud IN (0, 1)"),
)

# Write schema of the processed table. Readers that do not need lineage use the narrower schema above.
PROCESSED_WITH_LINEAGE = TableSchema(
    PROCESSED.name,
    {**PROCESSED.columns, "raw_id": "string", **_SOURCE_COLUMN_TYPES},
    required=PROCESSED.required,
    checks=PROCESSED.checks,
)

UNIQUE_RECORDS = TableSchema(
    "unique_records",
    {
        "transaction_hash": "string",
        "time": "double",
        "amount": "double",
        "is_fraud": "smallint",
    },
)

# Features

FEATURE_STORE = TableSchema(
    "feature_store",
    {
        "id": "bigint",
        "transaction_hash": "string",
        "time": "double",
        "amount": "double",
        **_CONTEXT_COLUMN_TYPES,
        **_FEATURE_COLUMN_TYPES,
        "processing_ts": "timestamp",
        **_SOURCE_COLUMN_TYPES,
        "event_date": "date",
    },
    key=("id",),
    required=("id", "processing_ts"),
    partition_by=("event_date",),
)

FILLED_FEATURES = TableSchema(
    "filled_features",
    {
        "id": "string",
        "transaction_hash": "string",
        **_NUMERIC_COLUMN_TYPES,
        **_CONTEXT_COLUMN_TYPES,
        **_FEATURE_COLUMN_TYPES,
        "processing_ts": "timestamp",
    },
    required=("transaction_hash", "processing_ts"),
)

# When rows without a user are pooled, their shared history has a null `user_id`.
USER_HISTORIES = TableSchema(
    "user_histories",
    {
        "user_id": "bigint",
        "transactions": "bigint",
        "frauds": "bigint",
        "last_id": "bigint",
        "last_created_at": "timestamp",
        "last_seen_at": "timestamp",
        "recent_amounts": "array<double>",
        **_HISTORY_COLUMN_TYPES,
    },
    key=("user_id",),
)

# Streaming state for incremental feature store updates: the current state of each history, and each
# transaction with the state of its history immediately before it.
LIVE_HISTORIES = TableSchema(
    "live_histories", USER_HISTORIES.columns, key=USER_HISTORIES.key
)

HISTORY_ENTRIES = TableSchema(
    "history_entries",
    {
        **PROCESSED_WITH_LINEAGE.columns,
        "earlier_rows": "bigint",
        "earlier_frauds": "bigint",
        "earlier_amounts": "array<double>",
        **_HISTORY_COLUMN_TYPES,
        "is_new": "boolean",
    },
    key=("created_at", "id"),
)

REPEATED_HASHES = TableSchema(
    "repeated_hashes",
    {"transaction_hash": "string", "lowest_id": "bigint"},
    key=("transaction_hash",),
)

# Tables for a secondary (branch) site.
BRANCH_TRANSACTIONS = TableSchema(
    "branch_transactions",
    {
        name: dtype
        for name, dtype in PROCESSED.columns.items()
        if name not in PCA_FIELDS
    },
)

# Feature table columns served to downstream systems through a database.
SERVING_COLUMN_TYPES = {
    "transaction_hash": "string",
    "time": "double",
    "amount": "double",
    **_FEATURE_COLUMN_TYPES,
    "is_fraud": "smallint",
    "created_at": "timestamp",
    "processing_ts": "timestamp",
}

BRANCH_FEATURES = TableSchema(
    "branch_features", {"id": "bigint", **SERVING_COLUMN_TYPES}
)

ARRIVAL_FEATURES = TableSchema(
    "arrival_features",
    {
        "id": "bigint",
        "amount": "double",
        **_CONTEXT_COLUMN_TYPES,
        "status": "string",
        **_HISTORY_COLUMN_TYPES,
    },
    required=("id", "status"),
)

LATE_ARRIVALS = TableSchema(
    "late_arrivals",
    {"id": "bigint", "amount": "double", **_CONTEXT_COLUMN_TYPES},
    required=("id",),
)

# Labels

LABEL_REPORTS = TableSchema(
    "label_reports",
    {
        "report_id": "bigint",
        "transaction_hash": "string",
        "is_fraud": "smallint",
        "reported_at": "timestamp",
    },
)

LABELS = TableSchema(
    "transaction_labels",
    {
        "transaction_hash": "string",
        "is_fraud": "smallint",
        "previous_label": "smallint",
        "report_id": "bigint",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("transaction_hash",),
    required=("transaction_hash", "is_fraud"),
)

LATEST_LABELS = TableSchema(
    "latest_verdicts",
    {
        "transaction_hash": "string",
        "report_id": "bigint",
        "is_fraud": "smallint",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("transaction_hash",),
)

# Models

MODEL_REGISTRY = TableSchema(
    "model_registry",
    {
        "id": "bigint",
        "model_name": "string",
        "version": "string",
        "model_path": "string",
        "metadata": "string",
        "deployed": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("model_name", "version"),
    required=(
        "id",
        "model_name",
        "version",
        "model_path",
        "deployed",
        "created_at",
        "updated_at",
    ),
)

MODEL_REGISTRATIONS = TableSchema(
    "model_registrations",
    {
        "registration_id": "bigint",
        "model_name": "string",
        "version": "string",
        "model_path": "string",
        "metadata": "string",
        "deployed": "boolean",
        "registered_at": "timestamp",
    },
)

MODEL_ARTIFACTS = TableSchema(
    "model_artifacts",
    {
        "model_path": "string",
        "kind": "string",
        "intercept": "double",
        "terms": "array<struct<feature:string,weight:double>>",
        "nodes": "array<struct<tree:int,node:int,feature:string,threshold:double,low:int,high:int,leaf:double>>",
    },
    required=("model_path", "kind", "intercept", "terms", "nodes"),
)

CLUSTER_MEANS = TableSchema(
    "cluster_means", {"cluster_no": "int", "size": "bigint", "mean": "array<double>"}
)

# Predictions and monitoring

INFERENCE_LOGS = TableSchema(
    "inference_logs",
    {
        "id": "bigint",
        "transaction_hash": "string",
        **_MODEL_COLUMN_TYPES,
        "prediction": "smallint",
        "score": "double",
        "probability": "string",
        "features": "string",
        "predicted_at": "timestamp",
        "created_at": "timestamp",
        "transaction_id": "bigint",
        **_SOURCE_COLUMN_TYPES,
    },
    required=("id", *MODEL_KEY, "predicted_at", "created_at"),
)

INFERENCE_REQUESTS = TableSchema(
    "inference_requests",
    {
        "request_id": "bigint",
        **_MODEL_COLUMN_TYPES,
        "requested_at": "timestamp",
        "n_rows": "bigint",
        "latency_seconds": "double",
        "failed": "boolean",
    },
    required=("request_id", "model_name", "requested_at", "failed"),
)

DRIFT_BASELINE = TableSchema(
    "drift_baseline",
    {
        "feature": "string",
        "edges": "array<double>",
        "n_baseline": "bigint",
        "baseline_counts": "array<bigint>",
    },
)

DAILY_DRIFT = TableSchema(
    "daily_drift",
    {
        "day": "date",
        "feature": "string",
        "n_current": "bigint",
        "psi": "double",
        "drifted": "boolean",
    },
    key=("day", "feature"),
)

REJECT_COUNTS = TableSchema(
    "reject_counts",
    {
        "day": "date",
        "partition_id": "bigint",
        **dict.fromkeys(
            ("messages", "malformed", "incomplete", "bad_values"), "bigint"
        ),
        "reject_rate": "double",
    },
    key=("day", "partition_id"),
)

WINDOW_STATISTICS = TableSchema(
    "window_statistics",
    {
        "window_start": "timestamp",
        "total_transactions": "bigint",
        "total_fraud": "bigint",
        **dict.fromkeys(
            (
                "fraud_percentage",
                "avg_amount",
                "min_amount",
                "max_amount",
                "std_amount",
            ),
            "double",
        ),
    },
    key=("window_start",),
)

INFERENCE_HEALTH = TableSchema(
    "inference_health",
    {
        "model_name": "string",
        "hour_start": "timestamp",
        "requests": "bigint",
        "errors": "bigint",
        "error_rate": "double",
        "mean_latency": "double",
        "max_latency": "double",
        "latency_count": "bigint",
        "latency_sum": "double",
    },
    key=("model_name", "hour_start"),
)

# Predictions and reported labels in a common schema, persisted so they can be joined regardless of arrival time.
OUTCOME_EVENTS = TableSchema(
    "outcome_events",
    {
        "event_id": "bigint",
        "transaction_hash": "string",
        **_MODEL_COLUMN_TYPES,
        "label": "smallint",
        "happened_at": "timestamp",
        "side": "string",
    },
    partition_by=("side",),
)

PREDICTION_OUTCOMES = TableSchema(
    "prediction_outcomes",
    {
        "log_id": "bigint",
        "report_id": "bigint",
        "transaction_hash": "string",
        **_MODEL_COLUMN_TYPES,
        "prediction": "smallint",
        "is_fraud": "smallint",
        "correct": "boolean",
        "delay_seconds": "double",
    },
)
