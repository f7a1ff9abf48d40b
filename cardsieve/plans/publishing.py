"""Publish CSV exports to the topic, or parse them directly into typed records."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.instants import timestamp_or_now
from cardsieve.operators.exports import (
    check_headers,
    encode_lines_as_messages,
    parse_export_lines,
)
from cardsieve.operators.records import to_reject_rows
from cardsieve.plans.accounting import RunCounts
from cardsieve.runtime.scratch import materialize
from cardsieve.schemas import SOURCE_KEY
from cardsieve.sources.tables import Table
from cardsieve.sources.topic import Topic

logger = logging.getLogger(__name__)


def scan_exports(lines: DataFrame, rejected_files: Table) -> DataFrame:
    """Return typed records from all readable exports, and write failed header checks to `rejected_files`."""
    rejected = rejected_files.replace(
        check_headers(lines).filter(~F.col("accepted_after_trim"))
    )
    if rejected.count:
        logger.warning(
            "refused %d export files, which are listed in %s",
            rejected.count,
            rejected_files.folder.path,
        )
    return parse_export_lines(lines)


def publish_exports(
    lines: DataFrame, topic: Topic, rejects: Table, now: datetime | None = None
) -> RunCounts:
    """Publish each valid export line as a JSON message, and write invalid lines to `rejects` with a reason.

    A folder-backed topic uses the file id and line number as the message's partition and offset.
    """
    line_if_rejected = F.when(F.col("reason").isNotNull(), F.col("line"))
    validated = materialize(
        encode_lines_as_messages(lines).withColumn("line", line_if_rejected)
    )
    rejects.append_unseen(
        to_reject_rows(validated, ["file_id", "line_no"], "line", now).hint(
            "rebalance"
        ),
        SOURCE_KEY,
    )
    messages = validated.filter(F.col("reason").isNull()).select(
        F.col("file_id").alias("partition_id"),
        F.col("line_no").alias("msg_offset"),
        timestamp_or_now(now).alias("published_at"),
        "payload",
    )
    return RunCounts.of("publish", validated, topic.publish(messages)).logged()
