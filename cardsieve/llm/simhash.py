"""SimHash near-duplicate detection, with candidate pairs generated from a grid over per-segment bit counts.

A fingerprint is split into segments, and the number of set bits in each is one coordinate of a point. Flipping a
bit moves the point one step along one axis, so the Manhattan distance between two points never exceeds the Hamming
distance between their fingerprints. A range join on the points therefore finds every near-duplicate pair, and each
candidate is then verified.

The range join partitions the axes into `d + k` bands. Points within distance `d` differ in at most `d` bands, so
they share a cell in one of the grids spanned by `k` bands. Only points in the same cell are compared.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.components import connected_components, union_components
from cardsieve.llm.frames import (
    pack_rows,
    map_text_blocks,
    unpack_rows,
    with_struct_fields,
    drop_rows_by_id,
)
from cardsieve.llm.texts import TextBlock
from cardsieve.operators.joins import lookup_join
from cardsieve.runtime.scratch import materialize

SEGMENT_BITS = 2
BLOCK_POINTS = 1024

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 2**16
_SAMPLES_PER_BLOCK = 32
# With up to this many points in a typical cell, pairwise comparison is cheaper than shuffling into more grids.
_TYPICAL_CELL_POINTS = 256
_MAX_GRIDS = 256


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return a UTF-8 text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add `fingerprint`, the SimHash of the text as a long.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text with fewer than `shingle_words`
    words is a single shingle. A null text or one without words has fingerprint 0.
    """

    def fingerprint_block(block: TextBlock) -> dict:
        return {"fingerprint": [compute_simhash(text, shingle_words) for text in block]}

    return with_struct_fields(
        docs, map_text_blocks(fingerprint_block, "fingerprint long")
    )


def group_fingerprints(
    df: DataFrame,
    max_distance: int = 4,
    segment_bits: int = SEGMENT_BITS,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Group rows into connected components, linking `fingerprint`s within Hamming distance `max_distance`.

    Adds `component_id`, the smallest `doc_id` in the group, and `kept`, which is true for exactly one row per
    group: the one with the smallest id, with ties broken by input order. Null ids sort last, so `component_id`
    is null only if every id in the group is null. The input is materialized once with all its columns, so drop
    unneeded columns first.

    Args:
        segment_bits: The segment width in bits, a divisor of 32. Narrower segments give finer grids.
        block_points: Larger cells are split into blocks of this many points, compared pairwise in separate tasks.
    """
    _, marked = _resolve_duplicates(df, max_distance, segment_bits, block_points)
    return unpack_rows(marked, {name: F.col(name) for name in ("component_id", "kept")})


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs` to the one row per group that `group_fingerprints` keeps, with its columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    fingerprinted = with_fingerprints(wrapped, shingle_words).drop("text")
    packed, marked = _resolve_duplicates(
        fingerprinted, max_distance, SEGMENT_BITS, BLOCK_POINTS
    )
    return drop_rows_by_id(packed, marked.filter("NOT kept")).select("row.document.*")


def _resolve_duplicates(
    df: DataFrame, max_distance: int, segment_bits: int, block_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized packed rows, and the same rows with `component_id` and `kept` added."""
    packed = materialize(
        pack_rows(df, F.col("doc_id").cast("long"), F.col("fingerprint")), "zstd"
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    points = materialize(
        packed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )

    edges = find_hamming_edges(
        points.select("fingerprint"), max_distance, segment_bits, block_points
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = lookup_join(points, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    # Most documents have no duplicates. Dropping singleton groups keeps the lookup tables small.
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("winner"), F.sum("copies").alias("size")
    )
    groups = materialize(groups.filter("size > 1").select("root", "winner"))
    representatives = materialize(
        lookup_join(with_roots, groups, ["root"]).select("fingerprint", "winner")
    )

    representative = F.coalesce("winner", sort_key)
    dedup_columns = {
        "component_id": representative["doc_id"],
        "kept": representative["place"] == F.col("place"),
    }
    return packed, lookup_join(
        packed, representatives, ["fingerprint"], "left"
    ).withColumns(dedup_columns)


def find_hamming_edges(
    points: DataFrame, max_distance: int, segment_bits: int, block_points: int
) -> DataFrame:
    """Return edges (`left`, `right`) that connect distinct `fingerprint`s as all pairs within `max_distance` would.

    Each cell emits a spanning forest of its matching pairs, so a dense cluster costs one edge per point per cell.
    """
    masks = build_grid_masks(points.count(), max_distance, segment_bits)
    counts = segment_counts(F.col("fingerprint"), segment_bits).alias("counts")

    def assign_cells(df: DataFrame) -> DataFrame:
        exploded = df.select("fingerprint", counts).select(
            "*", F.explode(F.lit(masks)).alias("mask")
        )
        return exploded.selectExpr(
            "fingerprint", "xxhash64(mask, counts & mask) AS cell"
        )

    # The sample only determines the number of blocks per cell. Every pair in a cell is compared regardless.
    stride = max(1, block_points // _SAMPLES_PER_BLOCK)
    sampled = assign_cells(points.filter(F.hash("fingerprint") % stride == 0))
    block_counts = sampled.groupBy("cell").agg(
        F.ceil(F.count("*") * stride / block_points).alias("blocks")
    )
    cells = lookup_join(
        assign_cells(points),
        materialize(block_counts.filter("blocks > 1")),
        ["cell"],
        "left",
    )

    num_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    block_pairs = cells.select(
        "*",
        block_id.alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    tile_id = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    tiles = (
        block_pairs.select(tile_id.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.select("*", counts).mapInArrow(
        partial(_find_tile_edges, max_distance), "left long, right long"
    )


def segment_counts(fingerprints: Column, segment_bits: int) -> Column:
    """Return a fingerprint's per-segment bit counts, each unary-encoded within its segment's bits.

    In this encoding, the Manhattan distance between two points equals the number of bits in which they differ.
    """
    one = F.lit(1).cast("long")

    def encode_unary(shift: int) -> Column:
        count = F.bit_count(
            F.shiftrightunsigned(fingerprints, shift).bitwiseAND(2**segment_bits - 1)
        )
        return F.shiftleft(F.call_function("shiftleft", one, count) - 1, shift)

    return reduce(
        Column.bitwiseOR, map(encode_unary, range(0, _FINGERPRINT_BITS, segment_bits))
    )


def build_grid_masks(
    num_points: int, max_distance: int, segment_bits: int
) -> np.ndarray:
    """Return one bit mask per grid, selecting the axes that span it. Larger inputs get more and finer grids."""
    num_axes = _FINGERPRINT_BITS // segment_bits
    if 32 % segment_bits or not 0 <= max_distance < num_axes:
        raise ValueError(
            "segment_bits must divide 32 and leave more segments than max_distance"
        )
    collision_probability = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    num_bands = min(max_distance + 2, num_axes)
    while (
        num_bands < num_axes
        and math.comb(num_bands + 1, max_distance) <= _MAX_GRIDS
        and num_points
        * collision_probability ** (num_axes * (1 - max_distance / num_bands))
        > _TYPICAL_CELL_POINTS
    ):
        num_bands += 1
    segment_masks = [
        (2**segment_bits - 1) << shift
        for shift in range(0, _FINGERPRINT_BITS, segment_bits)
    ]
    band_masks = [sum(segment_masks[band::num_bands]) for band in range(num_bands)]
    masks = [
        reduce(operator.or_, subset)
        for subset in combinations(band_masks, num_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each tile. Batches arrive sorted by tile, and a tile may span batch boundaries."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield _build_spanning_edges(*buffer[:, :last_tile_start], max_distance)
        buffer = buffer[:, last_tile_start:]
    yield _build_spanning_edges(*buffer, max_distance)


def _build_spanning_edges(
    tile_ids: np.ndarray,
    fingerprints: np.ndarray,
    counts: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    def filter_by_distance(
        values: np.ndarray, left: np.ndarray, offset: int
    ) -> np.ndarray:
        return left[
            np.bitwise_count((values[left] ^ values[left + offset]).view(np.uint64))
            <= max_distance
        ]

    roots = np.arange(len(tile_ids))
    remaining_in_tile = np.searchsorted(tile_ids, tile_ids, side="right") - roots - 1
    left = roots.copy()
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        left = left[remaining_in_tile[left] >= offset]
        candidates = filter_by_distance(counts, left, offset)
        verified = filter_by_distance(fingerprints, candidates, offset)
        union_components(roots, verified, verified + offset)
    is_non_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"left": fingerprints[is_non_root], "right": fingerprints[roots][is_non_root]}
    )
