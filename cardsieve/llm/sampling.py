"""Deterministic train/test splitting and sampling. Both depend only on row content, never on partitioning."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_SAMPLE_BYTES = 64 * 2**20

_SAMPLE_KEY_RANGE = 2**53


def is_held_out() -> Column:
    """Return whether a row is in the third of `doc_id`s held out for testing. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def sampling_key() -> Column:
    """Return a deterministic pseudorandom number in [0, 1), derived from a hash of the row's values."""
    return F.pmod(F.xxhash64("*"), F.lit(_SAMPLE_KEY_RANGE)) / _SAMPLE_KEY_RANGE


def oversampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return the fraction of `total_rows` that yields at least `sample_size` rows with very high probability."""
    return (sample_size + 6 * math.sqrt(sample_size) + 16) / max(total_rows, 1)


def bottom_k_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest sampling keys. Each task may emit that many rows."""
    return (
        df.withColumn("lot", sampling_key()).orderBy("lot").limit(max_rows).drop("lot")
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Run `bottom_k_sample` on a large table, prefiltering so that tasks emit only about `max_rows` rows in total."""
    return bottom_k_sample(
        df.filter(sampling_key() < oversampling_fraction(max_rows, df.count())),
        max_rows,
    )


def collect_texts(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the rows of a bounded sample in sampling-key order until their `text` totals `max_bytes`."""
    preceding_window = Window.orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    preceding_bytes = F.coalesce(
        F.sum(F.octet_length("text")).over(preceding_window), F.lit(0)
    )
    with_running_total = sample.withColumn("lot", sampling_key()).withColumn(
        "spent", preceding_bytes
    )
    return (
        with_running_total.filter(F.col("spent") < max_bytes)
        .drop("lot", "spent")
        .toArrow()
    )
