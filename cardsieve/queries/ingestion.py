"""CSV exports and the transaction topic."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.operators.audits import audit_offsets
from cardsieve.operators.dedup import first_per_key
from cardsieve.operators.exports import FILE_REFUSED, check_headers
from cardsieve.operators.messages import decode, encode, producer_reject_reason
from cardsieve.plans.publishing import publish_exports, scan_exports
from cardsieve.schemas import MESSAGE_KEY, RECORD_FIELDS
from cardsieve.sources.replay import stream_table
from cardsieve.sources.topic import FolderTopic
from cardsieve.sources.warehouse import Warehouse, load
from cardsieve.streaming.ingestion import (
    Ingestion,
    reconcile_message_counts,
    stream_distinct_records,
)
from cardsieve.streaming.monitors import stream_reject_counts
from cardsieve.streaming.runner import Schedule, run_stream


class PlannedStop(Exception):
    """Ends a stream on purpose, to rehearse its recovery."""


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, schemas.TOPIC_MESSAGES, "msg_offset")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: the missing and unexpected columns of its header, and whether it can be loaded."""
    return check_headers(load(spark, data_dir, schemas.CSV_LINES))


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all readable exports as one typed table, whatever each file's column order."""
    refused_files = Warehouse.temporary(spark).table(schemas.REJECTED_EXPORTS)
    return scan_exports(load(spark, data_dir, schemas.CSV_LINES), refused_files)


def publish_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports' valid lines as JSON, and show what became of every line and what its message says."""
    warehouse = Warehouse.temporary(spark)
    topic = FolderTopic(spark, warehouse.path(schemas.TOPIC_MESSAGES.name))
    rejects = warehouse.table(schemas.EXPORT_REJECTS)
    publish_exports(load(spark, data_dir, schemas.CSV_LINES), topic, rejects)

    sent = decode(topic.table.read()).selectExpr(
        "partition_id AS file_id",
        "msg_offset AS line_no",
        "'sent' AS status",
        "numbers.time",
        "numbers.amount",
        "numbers.is_fraud AS label",
        "size(json_object_keys(payload)) AS key_count",
    )
    held_back = rejects.read().selectExpr(
        "source_id AS file_id",
        "source_position AS line_no",
        f"if(reason = '{FILE_REFUSED}', reason, 'skipped') AS status",
    )
    return sent.unionByName(held_back, allowMissingColumns=True)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw record as the JSON message that would carry it, for feeding a new topic or environment."""
    return encode(load(spark, data_dir, schemas.RAW)).select("id", "payload")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message of the topic as a typed record, with the keys that it lacks and those it has in excess."""
    messages = first_per_key(
        load(spark, data_dir, schemas.TOPIC_MESSAGES), MESSAGE_KEY, ["published_at"]
    )
    listed = (
        F.array_join(name, ",").alias(name) for name in ("missing_keys", "extra_keys")
    )
    return decode(messages).select(
        *MESSAGE_KEY, "is_object", "numbers.*", "user_id", *listed
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message of the topic with the first rule of the sender's check that it breaks."""
    decoded = decode(load(spark, data_dir, schemas.TOPIC_MESSAGES))
    # Redeliveries are dropped after decoding, so that only the verdicts are shuffled and not the payloads.
    verdicts = decoded.select(
        *MESSAGE_KEY, producer_reject_reason().alias("reason")
    ).distinct()
    return verdicts.select(
        *MESSAGE_KEY, F.col("reason").isNull().alias("valid"), "reason"
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: how many messages were redelivered, never came, or came late."""
    return audit_offsets(load(spark, data_dir, schemas.TOPIC_MESSAGES))


def ingest_topic_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the raw table, and return the records that were new to it."""
    warehouse = Warehouse.temporary(spark, base_dir=data_dir)
    raw = warehouse.table(schemas.RAW)
    ingestion = Ingestion(raw, warehouse.table(schemas.MESSAGE_REJECTS))
    ingestion.run(
        _read_topic_stream(spark, data_dir), Schedule(warehouse.checkpoint("ingest"))
    )
    return (
        raw.without_base()
        .read()
        .selectExpr(
            *RECORD_FIELDS,
            "source_id AS partition_id",
            "source_position AS msg_offset",
            "created_at",
            "user_id",
        )
    )


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rehearse the worst stop, between storing a batch and recording that, and account for every message."""
    warehouse = Warehouse.temporary(spark)
    raw = warehouse.table(schemas.RAW)
    rejects = warehouse.table(schemas.MESSAGE_REJECTS)
    messages = _read_topic_stream(spark, data_dir)
    schedule = Schedule(warehouse.checkpoint("ingest"))
    interrupted = Ingestion(raw, rejects)
    stored_batches = []

    def store_then_stop(batch: DataFrame, label: str) -> None:
        stored_batches.append(interrupted.store(batch, label))
        if len(stored_batches) == 2:
            raise PlannedStop

    try:
        run_stream(interrupted.arrivals(messages), store_then_stop, schedule)
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    Ingestion(raw, rejects).run(messages, schedule)
    return reconcile_message_counts(
        load(spark, data_dir, schemas.TOPIC_MESSAGES), raw.read(), rejects.read()
    )


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table that holds each usable record exactly once."""
    warehouse = Warehouse.temporary(spark)
    records = warehouse.table(schemas.UNIQUE_RECORDS)
    stream_distinct_records(
        _read_topic_stream(spark, data_dir),
        records,
        Schedule(warehouse.checkpoint("distinct")),
    )
    return records.read()


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into counts of malformed, incomplete and implausible messages per day and partition."""
    warehouse = Warehouse.temporary(spark)
    counts = warehouse.table(schemas.REJECT_COUNTS)
    stream_reject_counts(
        _read_topic_stream(spark, data_dir),
        counts,
        Schedule(warehouse.checkpoint("reject-rates")),
    )
    return counts.read()
