from __future__ import annotations

import random
import re
import string
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cardsieve.llm import queries
from cardsieve.llm.components import connected_components
from cardsieve.llm.simhash import (
    drop_near_duplicates,
    build_grid_masks,
    group_fingerprints,
    find_hamming_edges,
    segment_counts,
    with_fingerprints,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    sort_rows,
    stored,
    with_conflicting_columns,
)
from tests.support import configured, create_df

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    roots: dict[int, int] = {}
    for start in sorted(fingerprints):
        frontier = [] if start in roots else [start]
        roots.setdefault(start, start)
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbors = [
                doc_id
                for doc_id in fingerprints
                if (current ^ fingerprints[doc_id]).bit_count() <= max_distance
                and doc_id not in roots
            ]
            roots |= dict.fromkeys(neighbors, start)
            frontier += neighbors
    return roots


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def flip_random_bits(
    value: int, num_bits: int, rng: random.Random, among: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))


def test_near_duplicate_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in stored(sample_dir, "documents")
    }
    roots = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in fingerprints
    ]
    assert sort_rows(
        queries.near_duplicate_groups(spark, str(sample_dir)).collect()
    ) == sort_rows(expected)
    assert len(set(roots.values())) < len(set(fingerprints.values()))


def test_grouping_handles_chains_borderline_pairs_and_dense_cell(spark):
    rng = random.Random(1)
    chain = [rng.getrandbits(64)]
    for _ in range(12):
        chain.append(flip_random_bits(chain[-1], 4, rng))
    base_values = [rng.getrandbits(64) for _ in range(200)]
    borderline = [
        flip_random_bits(value, 4 + i % 2, rng) for i, value in enumerate(base_values)
    ]
    dense_cluster = [
        flip_random_bits(2**64 - 1, rng.randint(0, 6), rng, among=16)
        for _ in range(300)
    ]
    fingerprints = dict(
        enumerate(
            rng.sample(
                values := chain + base_values + borderline + dense_cluster, len(values)
            )
        )
    )
    df = create_df(
        spark,
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        grouped_df = group_fingerprints(df, block_points=16).select(
            "doc_id", "component_id"
        )
        assert dict(grouped_df.collect()) == brute_force_components(fingerprints)


def test_dense_cluster_has_bounded_edge_count(spark):
    points_df = create_df(
        spark,
        "fingerprint long",
        [(1 << i | 1 << j,) for i in range(45) for j in range(i)],
    )
    assert (
        989
        <= find_hamming_edges(points_df, 4, 2, 1024).count()
        <= 990 * len(build_grid_masks(990, 4, 2))
    )


@pytest.mark.parametrize("segment_bits", [2, 8])
def test_hamming_distance_of_unary_counts_equals_manhattan_distance(
    spark, segment_bits
):
    rng = random.Random(2)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(50))]
    df = create_df(spark, "value long", [(to_signed_int64(value),) for value in values])
    points = dict(
        df.select("value", segment_counts(F.col("value"), segment_bits)).collect()
    )

    def count_bits_per_segment(value: int) -> np.ndarray:
        return np.array(
            [
                (value >> shift & 2**segment_bits - 1).bit_count()
                for shift in range(0, 64, segment_bits)
            ]
        )

    for left, right in pairwise(values):
        distance = (
            (points[to_signed_int64(left)] ^ points[to_signed_int64(right)]) % 2**64
        ).bit_count()
        assert (
            distance
            == np.abs(
                count_bits_per_segment(left) - count_bits_per_segment(right)
            ).sum()
            <= (left ^ right).bit_count()
        )


@pytest.mark.parametrize("points", [10, 10**8, 10**11])
def test_any_four_bits_are_excluded_by_at_least_one_grid_mask(points):
    masks = build_grid_masks(points, 4, 2).view(np.uint64)
    rng = random.Random(3)
    assert all(
        (masks & np.uint64(flip_random_bits(0, 4, rng)) == 0).any()
        for _ in range(2_000)
    )


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(4).sample(range(100, 160), 60)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    roots = dict(
        connected_components(create_df(spark, "left long, right long", edges)).collect()
    )
    assert roots == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_connected_components_merge_across_partitions(spark):
    path = random.Random(5).sample(range(-40, 40), 80)
    edges_df = create_df(
        spark, "left long, right long", list(pairwise(path))
    ).repartition(8)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert sorted(map(tuple, connected_components(edges_df).collect())) == [
            (node, -40) for node in range(-39, 40)
        ]


def test_fingerprints_match_reference_on_edge_cases(odd_docs):
    actual_df = with_fingerprints(
        with_conflicting_columns(odd_docs, "fingerprint")
    ).select("doc_id", "fingerprint")
    expected = [
        (doc_id, to_signed_int64(reference_simhash(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_deduplicates_blank_and_repeated_rows(odd_docs):
    docs_df = with_conflicting_columns(
        odd_docs, "fingerprint", "kept", "row", "document"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(doc_id, "mine") for doc_id in (1, 4, 5, 6, 6, None, -7, 2**63 - 1)]
    assert sort_rows(deduplicated_df.select("doc_id", "kept").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
