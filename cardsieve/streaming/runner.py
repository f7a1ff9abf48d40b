"""Run streaming queries that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.runtime import tuning
from cardsieve.runtime.scratch import materialized, is_local_mode

BatchHandler = Callable[[DataFrame, str], object]

_POLL_INTERVAL_SECONDS = 5

# State that retains every key grows without bound, so it must be stored on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval`, such as `30 seconds`, the query processes all available input and stops.
    """

    checkpoint: str
    interval: str | None = None


def run_stream(df: DataFrame, handler: BatchHandler, config: Schedule) -> Counter[str]:
    """Materialize each micro-batch of new or changed rows and, unless empty, pass it to `handler` with a label.

    Spark commits a batch only after `handler` returns, and replays an uncommitted batch with the same label.
    Table writes that use the label are therefore idempotent.

    Returns any counts attached to `df` with `observe`, summed over this run's batches.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch ids but also gets a new query id, so labels stay unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Caching is not enough: self-joins on the batch miss the cache, and cached blocks are lost with their executor.
        with materialized(batch) as materialized_batch:
            if not materialized_batch.isEmpty():
                handler(materialized_batch, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", config.checkpoint
    )
    with tuning.preferred(df.sparkSession, _get_state_store_conf(df.sparkSession)):
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    totals = Counter()
    last_counted_batch_id = -1
    terminated = False
    try:
        # Spark retains progress for only the last 100 batches, so poll it while the query runs.
        while not terminated:
            terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId > last_counted_batch_id:
                    last_counted_batch_id = progress.batchId
                    for metrics in progress.observedMetrics.values():
                        totals.update(metrics.asDict())
    finally:
        query.stop()
    return totals


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    A streaming `dropDuplicates` shuffles all duplicates of a row to one task. An aggregation combines them before
    the shuffle, but emits the group for every batch that contains it. In a stream, `current_timestamp` is the
    batch timestamp, so a row is new if and only if its first and last timestamps are equal.
    """
    timestamped = df.withColumn("_batch", F.current_timestamp())
    state = timestamped.groupBy(*df.columns).agg(
        F.min("_batch").alias("_first"), F.max("_batch").alias("_last")
    )
    return state.filter("_first = _last").drop("_first", "_last")


def deduplicate_stream_by_key(
    df: DataFrame,
    key: Column,
    order_by: Sequence[str],
    existing_keys: Sequence[DataFrame],
) -> DataFrame:
    """For each key not yet stored, emit the first row by `order_by` from the batch where the key first appears.

    Seen keys are kept in streaming state, so batches need no table lookup, however late their rows are. The state
    is seeded from `existing_keys`, single-column streams that each carry one table's keys. As these streams pick up
    writes from this or any other job, each full row held in state is replaced by just its key.
    """
    entries = df.select(
        key.alias("_key"),
        F.current_timestamp().alias("_batch"),
        F.struct("*").alias("_row"),
    )
    for keys_df in existing_keys:
        entries = entries.unionByName(keys_df.toDF("_key"), allowMissingColumns=True)
    # Existing keys take precedence because their `_batch` is null, which sorts first.
    entries = entries.select(
        "_key",
        F.struct("_batch", *(f"_row.{name}" for name in order_by), "_row").alias(
            "_entry"
        ),
    )
    # Spark omits sources with no new rows from a batch's plan. Cast to nullable to keep the state schema stable.
    entries = entries.select(
        *(
            F.col(field.name).cast(field.dataType.toNullable())
            for field in entries.schema
        )
    )
    state = entries.groupBy("_key").agg(
        F.min("_entry").alias("_first"), F.max("_entry._batch").alias("_last")
    )
    return state.filter("_first._batch = _last").select("_first._row.*")


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the state store config, with fewer partitions in local mode.

    State partitions are never coalesced at runtime, and the default of 200 is far too many for one machine.
    """
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(tuning.task_slots(spark))}
        if is_local_mode(spark)
        else {}
    )
    return {**_ROCKSDB_STATE_STORE_CONF, **partition_conf}
