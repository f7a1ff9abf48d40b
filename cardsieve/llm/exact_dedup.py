"""Exact deduplication with Grace hashing: partition, build a hash table, spill the overflow and recurse on it.

Hashes are only used for partitioning and lookup. Equality is always decided by a full byte comparison.

Each input batch is first deduplicated locally to one representative row (`leader`) per distinct text, so the
copies of a very common text are never shuffled to one task. Leaders are hash-partitioned into buckets sized for
an in-memory table. Overflow is spilled to shared storage and repartitioned with a different hash until every
bucket fits.

A text that appears in millions of batches is a hot key with too many leaders for one bucket. Its leaders are
salted across several buckets, each of which emits a single leader, forming a tree aggregation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardsieve.llm.frames import (
    pack_rows,
    map_text_blocks,
    unpack_rows,
    with_struct_fields,
    drop_rows_by_id,
)
from cardsieve.llm.texts import TextBlock, iter_block_slices
from cardsieve.operators.joins import lookup_join
from cardsieve.runtime import tuning
from cardsieve.runtime.scratch import materialize

HASH_TABLE_BYTES = 32 * 2**20

# Python memory overhead per hash table entry, excluding the text.
_ENTRY_BYTES = 256
_TARGET_LOAD_FACTOR = 0.8
_BUCKETS_PER_TASK = 16
# Ensures each level of the tree aggregation reduces the number of leaders, even for very long texts.
_MIN_REPRESENTATIVES_PER_SALT = 8
_ROWS_PER_BATCH = 256

# Each output leader is either resolved (with its group's `winner`, id and size), spilled (with its text), or
# pending (with only a `delegate`, the spilled leader whose result it will inherit).
_DEDUP_RESULT_SCHEMA = pa.schema(
    {
        "leader": pa.int64(),
        "delegate": pa.int64(),
        "winner": pa.int64(),
        "keep_id": pa.int64(),
        "size": pa.int64(),
        "content": pa.binary(),
        "bytes": pa.int64(),
    }
)


class DedupHashTable:
    """Open-addressing hash table with linear probing that tracks each distinct text's surviving row and row count."""

    def __init__(self, capacity_bytes: float) -> None:
        self.free_bytes = capacity_bytes
        self.slots: list[int | None] = [None] * 64
        self.texts: list[bytes] = []
        self.hashes: list[int] = []
        self.best: list[tuple[int, int | None]] = []
        self.sizes: list[int] = []

    def add(
        self, text: bytes, row_id: int, doc_id: int | None, size: int
    ) -> int | None:
        """Add `size` rows for `text` and return its entry index, or None if the text is new and the table is full."""
        text_hash = xxhash.xxh3_64_intdigest(text)
        slot = self._probe(text, text_hash)
        entry = self.slots[slot]
        if entry is not None:
            self.best[entry] = max(
                self.best[entry], (row_id, doc_id), key=_survivor_sort_key
            )
            self.sizes[entry] += size
        elif self.free_bytes > 0:
            entry = self.slots[slot] = len(self.texts)
            self.texts.append(text)
            self.hashes.append(text_hash)
            self.best.append((row_id, doc_id))
            self.sizes.append(size)
            self.free_bytes -= len(text) + _ENTRY_BYTES
            if 2 * len(self.texts) > len(self.slots):
                self._grow()
        return entry

    def _probe(self, text: bytes, text_hash: int) -> int:
        slot = text_hash % len(self.slots)
        while (entry := self.slots[slot]) is not None and (
            self.hashes[entry] != text_hash or self.texts[entry] != text
        ):
            slot = (slot + 1) % len(self.slots)
        return slot

    def _grow(self) -> None:
        self.slots = [None] * (4 * len(self.slots))
        for entry, (text, text_hash) in enumerate(zip(self.texts, self.hashes)):
            self.slots[self._probe(text, text_hash)] = entry


def mark_exact_duplicates(
    docs: DataFrame, table_bytes: int = HASH_TABLE_BYTES
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, marking the row with the largest `doc_id` for each text as kept.

    Null and empty texts are treated as equal. Exactly one row per group is kept, and ties on id go to the first
    row. A row with a null id is kept only if all ids in its group are null, in which case `keep_id` is null.
    `table_bytes` is the memory budget per hash table. A single long text may exceed it, and it does not affect
    the result.
    """
    _, marked_df = _resolve_duplicates(docs, table_bytes)
    return unpack_rows(
        marked_df, {name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    )


def drop_exact_duplicates(
    docs: DataFrame, table_bytes: int = HASH_TABLE_BYTES
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with their columns unchanged."""
    safe_names = [
        name if name.lower() in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    packed_df, marked_df = _resolve_duplicates(docs.toDF(*safe_names), table_bytes)
    return (
        drop_rows_by_id(packed_df, marked_df.where("NOT kept"))
        .select("row.*")
        .toDF(*docs.columns)
    )


def _resolve_duplicates(
    docs: DataFrame, table_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized packed rows, and the same rows with the deduplication result columns added."""
    if table_bytes <= 0:
        raise ValueError("table_bytes must be positive")
    content = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    input_cols = content, F.col("place"), F.col("row.doc_id").cast("long")
    local_dedup = map_text_blocks(
        _select_representatives,
        "leader long, keep_id long, size long, bytes long",
        *input_cols,
        block_bytes=table_bytes,
    )
    packed_df = materialize(
        with_struct_fields(pack_rows(docs), local_dedup).withColumn(
            "hash", F.xxhash64(content)
        ),
        "zstd",
    )

    leaders = (
        packed_df.where("place = leader")
        .withColumn("content", content)
        .drop("row", "place")
    )
    merged_df = _settle(leaders, table_bytes, depth=0).toDF(
        "leader", "winner", "merged_id", "merged_size"
    )
    result_cols = {
        "keep_id": F.coalesce("merged_id", "keep_id"),
        "group_size": F.coalesce("merged_size", "size"),
        "kept": F.coalesce("winner", "leader") == F.col("place"),
    }
    return packed_df, lookup_join(packed_df, merged_df, ["leader"], "left").withColumns(
        result_cols
    )


def _survivor_sort_key(row: tuple[int, int | None]) -> tuple:
    row_id, doc_id = row
    return doc_id is not None, doc_id or 0, -row_id


def _select_representatives(
    block: TextBlock, places: pa.Array, doc_ids: pa.Array
) -> dict:
    table = DedupHashTable(math.inf)
    entries = [
        table.add(*row, 1)
        for row in zip(block, places.to_pylist(), doc_ids.to_pylist())
    ]
    return {
        "leader": [table.best[entry][0] for entry in entries],
        "keep_id": [table.best[entry][1] for entry in entries],
        "size": [table.sizes[entry] for entry in entries],
        "bytes": [len(table.texts[entry]) + _ENTRY_BYTES for entry in entries],
    }


def _settle(leaders: DataFrame, table_bytes: int, depth: int) -> DataFrame:
    """Resolve each leader to its group's surviving row, id and size. Depth 0 omits leaders that needed no merging."""
    dedup_fn = partial(_deduplicate_buckets, table_bytes, depth)
    bucketed_df = (
        assign_buckets(leaders, table_bytes, depth)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    result_df = bucketed_df.mapInArrow(
        dedup_fn, from_arrow_schema(_DEDUP_RESULT_SCHEMA)
    )
    result_df = materialize(result_df.withColumn("hash", F.xxhash64("content")), "zstd")

    resolved_df = result_df.where("winner IS NOT NULL").select(
        "leader", "winner", "keep_id", "size"
    )
    spilled_df = result_df.where("bytes IS NOT NULL")
    if not spilled_df.count():
        return resolved_df
    resolved_spill_df = materialize(_settle(spilled_df, table_bytes, depth + 1))
    pending_df = result_df.where("delegate IS NOT NULL").select("leader", "delegate")
    resolved_pending_df = lookup_join(
        pending_df,
        resolved_spill_df.withColumnRenamed("leader", "delegate"),
        ["delegate"],
    )
    return resolved_df.union(resolved_spill_df).union(
        resolved_pending_df.select(resolved_df.columns)
    )


def assign_buckets(leaders: DataFrame, table_bytes: int, depth: int) -> DataFrame:
    """Assign each leader a `bucket`. A text whose leaders exceed `table_bytes` is `salted` across several buckets."""
    required_buckets = (leaders.agg(F.sum("bytes")).first()[0] or 0) / (
        _TARGET_LOAD_FACTOR * table_bytes
    )
    num_buckets = max(
        math.ceil(required_buckets),
        _BUCKETS_PER_TASK * tuning.get_shuffle_parallelism(leaders.sparkSession),
    )
    num_salts = F.ceil(
        F.least(
            F.sum("bytes") / table_bytes, F.count("*") / _MIN_REPRESENTATIVES_PER_SALT
        )
    ).alias("salts")
    hot_keys_df = materialize(leaders.groupBy("hash").agg(num_salts).where("salts > 1"))
    salt = F.pmod(F.xxhash64(F.lit(depth), "leader"), "salts")
    bucket = F.pmod(F.xxhash64(F.lit(depth), "content", salt), F.lit(num_buckets))
    return lookup_join(leaders, hot_keys_df, ["hash"], "left").select(
        bucket.alias("bucket"),
        salt.isNotNull().alias("salted"),
        "content",
        "leader",
        "keep_id",
        "size",
    )


def _deduplicate_buckets(
    table_bytes: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_block_slices(batch["content"])
    )
    leaders = (
        leader for block in blocks for leader in zip(*block.to_pydict().values())
    )
    buckets = groupby(leaders, itemgetter(0))
    results = (
        row
        for _, bucket in buckets
        for row in _deduplicate_bucket(table_bytes, depth, bucket)
    )
    for rows in batched(results, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), _DEDUP_RESULT_SCHEMA)


def _deduplicate_bucket(
    table_bytes: int, depth: int, bucket: Iterable[tuple]
) -> Iterator[dict]:
    table = DedupHashTable(table_bytes)
    entry_by_leader = {}
    salted_entries = set()
    for _, salted, text, leader, doc_id, size in bucket:
        entry = table.add(text, leader, doc_id, size)
        if entry is None:
            yield _build_spill_row(text, leader, doc_id, size)
        else:
            entry_by_leader[leader] = entry
            if salted:
                salted_entries.add(entry)
    leader_counts = Counter(entry_by_leader.values())
    for leader, entry in entry_by_leader.items():
        (winner, keep_id), size = table.best[entry], table.sizes[entry]
        if entry in salted_entries and leader == winner:
            yield _build_spill_row(table.texts[entry], leader, keep_id, size)
        elif entry in salted_entries:
            yield {"leader": leader, "delegate": winner}
        elif depth or leader_counts[entry] > 1:
            yield {"leader": leader, "winner": winner, "keep_id": keep_id, "size": size}


def _build_spill_row(text: bytes, leader: int, doc_id: int | None, size: int) -> dict:
    return {
        "leader": leader,
        "keep_id": doc_id,
        "size": size,
        "content": text,
        "bytes": len(text) + _ENTRY_BYTES,
    }
