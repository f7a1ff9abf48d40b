"""Replay a stored table as a stream to backfill a streaming job's outputs."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.runtime import tuning
from cardsieve.runtime.folders import Folder
from cardsieve.runtime.scratch import create_scratch_folder
from cardsieve.schemas import TableSchema
from cardsieve.sources.tables import stream_files
from cardsieve.sources.warehouse import Warehouse

_MIN_ROWS_PER_FILE = 2_000
_MAX_ROWS_PER_FILE = 1_000_000


def stream_table(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema,
    position_col: str,
    min_batches: int = 3,
) -> DataFrame:
    """Stream a table from `data_dir` in several micro-batches, reading it in place without a shuffle.

    Files are divided evenly across batches, oldest first. Batch size grows with the table rather than batch count,
    because one late row can force a job to recompute the output of all earlier batches. A table is copied only if
    it has too few files, and is then split into ranges of the integer column `position_col`, such as the offset.
    """
    warehouse = Warehouse(spark, data_dir, base_dir=data_dir)
    df = warehouse.read(schema)
    num_files = len(df.inputFiles())
    if num_files >= min_batches:
        files_per_trigger = num_files // min_batches
        if files_per_trigger > tuning.task_slots(spark):
            # Round up for large batches: an extra batch for a few leftover files could cost as much as a full one.
            files_per_trigger = math.ceil(num_files / min_batches)
        return warehouse.stream(schema, files_per_trigger)

    boundaries = df.approxQuantile(
        position_col, [index / min_batches for index in range(1, min_batches)], 0.01
    )
    folder = create_scratch_folder(spark)
    position = F.coalesce(position_col, F.lit(0))
    for index, (lower, upper) in enumerate(
        pairwise([-math.inf, *boundaries, math.inf])
    ):
        df.filter((position > lower) & (position <= upper)).write.parquet(
            folder.child(f"batch-{index}")
        )
    files_per_batch = sum(
        name.startswith("part-")
        for name in Folder(spark, folder.child("batch-0")).names()
    )
    return stream_files(spark, folder.path, schema, files_per_batch)


def replay_in_order(
    df: DataFrame, order_by: Sequence[str], min_batches: int = 3
) -> DataFrame:
    """Stream rows in ascending `order_by` order, for jobs whose results depend on arrival order.

    This sorts and copies the data, and requires a file system that can set modification times. Each micro-batch
    holds at most one file of bounded size per core, so a large table takes more than `min_batches` batches.
    """
    spark = df.sparkSession
    total_rows = df.count()
    files_per_batch = max(
        1,
        min(tuning.task_slots(spark), total_rows // (min_batches * _MIN_ROWS_PER_FILE)),
    )
    num_batches = max(
        min_batches, math.ceil(total_rows / (files_per_batch * _MAX_ROWS_PER_FILE))
    )

    folder = Folder(spark, create_scratch_folder(spark).child("rows"))
    # Add a tiebreaker so that rows with equal sort keys, such as redeliveries, can span several files.
    numbered_df = df.withColumn("_serial", F.monotonically_increasing_id())
    numbered_df.repartitionByRange(
        num_batches * files_per_batch, *order_by, "_serial"
    ).drop("_serial").write.parquet(folder.path)

    # The file stream source orders files by modification time, but write tasks finish in arbitrary order.
    part_files = sorted(
        (name for name in folder.names() if name.startswith("part-")),
        key=lambda name: int(name.split("-")[1]),
    )
    for mtime_seconds, name in enumerate(
        part_files, start=int(time.time()) - len(part_files)
    ):
        folder.set_modified(name, mtime_seconds * 1_000)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder.path)
    )
