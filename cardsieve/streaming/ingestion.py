"""Ingest topic messages into the raw table or a table of deduplicated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.hashing import transaction_hash, value_digest
from cardsieve.operators.messages import (
    REJECT_REASONS,
    decode_and_validate_for_raw,
    decode_and_validate,
    payload_if_rejected,
)
from cardsieve.operators.records import (
    to_reject_rows,
    raw_value_columns,
    source_columns,
    with_raw_id,
)
from cardsieve.plans.accounting import RunCounts
from cardsieve.schemas import MESSAGE_KEY, OFFSET_ORDER, RECORD_FIELDS, SOURCE_KEY
from cardsieve.sources.tables import Table, WriteResult
from cardsieve.streaming.runner import (
    Schedule,
    deduplicate_stream_by_key,
    deduplicate_stream,
    run_stream,
)


class Ingestion:
    """Appends new records to the raw table and invalid messages to the rejects table.

    Args:
        use_stated_time: Prefer a parseable `created_at` in the payload over the publish timestamp.
        order: Sort columns that decide which duplicate within a batch is kept. Across batches, the earliest is kept.
        also_stored: Additional tables to deduplicate against.
    """

    def __init__(
        self,
        raw: Table,
        rejects: Table,
        *,
        use_stated_time: bool = False,
        order: Sequence[str] = OFFSET_ORDER,
        also_stored: Sequence[Table] = (),
    ) -> None:
        self.raw = raw
        self.rejects = rejects
        self.use_stated_time = use_stated_time
        self.order = order
        self.also_stored = also_stored
        self._written = 0

    def run(self, messages: DataFrame, config: Schedule) -> RunCounts:
        """Consume a stream of messages and return the counts for this run."""
        self._written = 0
        metrics = run_stream(self.arrivals(messages), self.store, config)
        reject_counts = {
            reason: metrics[reason] for reason in REJECT_REASONS if metrics[reason]
        }
        return RunCounts(
            "ingest", metrics["deliveries"], self._written, reject_counts
        ).logged()

    def arrivals(self, messages: DataFrame) -> DataFrame:
        """Return new records as raw rows, plus new invalid messages with their `reason` and payload."""
        load_time = (
            F.coalesce("stated_at", "published_at")
            if self.use_stated_time
            else F.col("published_at")
        )
        validated = decode_and_validate_for_raw(messages).select(
            *raw_value_columns(),
            *source_columns(MESSAGE_KEY),
            "user_id",
            load_time.alias("created_at"),
            "reason",
            payload_if_rejected(),
        )
        reject_counts = (
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in REJECT_REASONS
        )
        observed = validated.observe(
            "checked", F.count("*").alias("deliveries"), *reject_counts
        )

        record_digest = value_digest(RECORD_FIELDS)
        existing_keys = [
            table.stream_everything().select(record_digest)
            for table in (self.raw, *self.also_stored)
        ]
        existing_keys.append(self.rejects.stream_everything().select(message_key()))
        dedup_key = F.when(F.col("reason").isNull(), record_digest).otherwise(
            message_key()
        )
        return deduplicate_stream_by_key(observed, dedup_key, self.order, existing_keys)

    def store(self, batch: DataFrame, label: str) -> WriteResult:
        """Write one batch from `arrivals` and return the result of the raw table append."""
        self.rejects.append(to_reject_rows(batch, SOURCE_KEY, "payload"), label)
        append_result = self.raw.append(
            with_raw_id(batch.filter(F.col("reason").isNull())), label
        )
        self._written += append_result.count
        return append_result


def message_key() -> Column:
    """Return a message's partition and offset as a struct with the same schema as `value_digest`."""
    return F.struct(
        *(
            F.col(name).alias(field_name)
            for name, field_name in zip(SOURCE_KEY, ("high", "low"))
        )
    )


def reconcile_message_counts(
    messages: DataFrame, raw: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Reconcile topic and ingestion counts per partition: `accepted` plus `rejected` must equal `messages`."""
    validated = (
        decode_and_validate_for_raw(messages)
        .select(*MESSAGE_KEY, F.col("reason").isNull().alias("storable"))
        .distinct()
    )
    topic_counts = validated.groupBy("partition_id").agg(
        F.count("*").alias("messages"),
        F.count_if("storable").alias("accepted"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )
    reject_counts = rejects.groupBy(F.col("source_id").alias("partition_id")).agg(
        F.count("*").alias("rejected")
    )
    return topic_counts.join(reject_counts, "partition_id", "left").select(
        "partition_id",
        "messages",
        "accepted",
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        "next_offset",
        F.lit(raw.count()).cast("bigint").alias("table_rows"),
    )


def stream_distinct_records(
    messages: DataFrame, records: Table, config: Schedule
) -> None:
    """Append each valid record once, regardless of redelivery, late arrival or payload formatting."""
    valid_df = decode_and_validate(messages).filter(F.col("reason").isNull())
    hashed_df = valid_df.select(
        transaction_hash("numbers").alias("transaction_hash"),
        "numbers.time",
        "numbers.amount",
        "numbers.is_fraud",
    )
    run_stream(deduplicate_stream(hashed_df), records.append, config)
