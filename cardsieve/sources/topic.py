"""The transaction topic, backed by Kafka or by a file-based substitute.

Both expose messages with the columns `partition_id`, `msg_offset`, `published_at` and a JSON `payload`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardsieve.schemas import MESSAGE_KEY, TOPIC_MESSAGES
from cardsieve.settings import TOPIC_NAME
from cardsieve.sources.tables import Table


class Topic(Protocol):
    def publish(self, messages: DataFrame) -> int:
        """Publish messages and return the number published."""

    def subscribe(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""


@dataclass(frozen=True)
class FolderTopic:
    """A table-backed topic that deduplicates messages on their producer-assigned partition and offset."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    @property
    def table(self) -> Table:
        return Table(self.spark, self.path, TOPIC_MESSAGES)

    def publish(self, messages: DataFrame) -> int:
        return self.table.append_unseen(messages, MESSAGE_KEY).count

    def subscribe(self) -> DataFrame:
        return self.table.stream(self.files_per_batch)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package.

    Delivery is at-least-once: a retried task may resend a message, and ingestion deduplicates its record.

    Attributes:
        options: Additional connector options, such as authentication settings.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    starting_offsets: str = "earliest"
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer_options(self) -> dict[str, str]:
        defaults = {"topic": self.name, "kafka.acks": "all", "kafka.retries": "5"}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def reader_options(self) -> dict[str, str]:
        # Request one input split per core so that several tasks can read a skewed Kafka partition.
        splits = self.spark.sparkContext.defaultParallelism
        defaults = {
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "minPartitions": str(splits),
        }
        if self.messages_per_batch:
            defaults["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def publish(self, messages: DataFrame) -> int:
        observation = Observation()
        records = to_kafka_records(messages).observe(
            observation, F.count("*").alias("messages")
        )
        records.write.format("kafka").options(**self.writer_options()).save()
        return observation.get["messages"]

    def subscribe(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records with the UTF-8 encoded payload as the value."""
    return messages.select(F.col("payload").cast("binary").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("published_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )
