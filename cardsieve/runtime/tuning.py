"""Session-level performance settings. None of them affects results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_SLICE_ROWS = "spark.cardsieve.minSliceRows"
MAX_SLICE_ROWS = "spark.cardsieve.maxSliceRows"
BROADCAST_BYTES = "spark.cardsieve.broadcastBytes"

_DEFAULTS = {
    MIN_SLICE_ROWS: 8_192,
    MAX_SLICE_ROWS: 8_000_000,
    BROADCAST_BYTES: 32 * 2**20,
}

# Slices are hash-partitioned across tasks, so using several per task reduces skew from collisions.
_SLICES_PER_TASK = 4


def get_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


@contextmanager
def preferred(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, without overriding any that are already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), task_slots(spark))


def even_share(spark: SparkSession, total_rows: int) -> int:
    """Return the slice size that distributes `total_rows` evenly across shuffle tasks."""
    rows_per_slice = math.ceil(
        total_rows / (get_shuffle_parallelism(spark) * _SLICES_PER_TASK)
    )
    return max(1, min(rows_per_slice, get_setting(spark, MAX_SLICE_ROWS)))


def hot_group_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the row count threshold for splitting a skewed group across multiple tasks."""
    return max(even_share(spark, total_rows), get_setting(spark, MIN_SLICE_ROWS))
