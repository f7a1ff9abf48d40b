from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import queries, queries_sql
from cardsieve.llm.automaton import SuffixAutomaton
from cardsieve.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from cardsieve.llm.sieve import NgramBloomFilter
from cardsieve.llm.texts import TextBlock
from tests.llm.samples import (
    LONG_TEXT,
    create_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, run_sql

ITEM_SCHEMA = "item_id long, text string"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
WORD_SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def find_ngram_matches(items: list[tuple], words: list) -> set[tuple]:
    return {
        (item_id, start, start + n)
        for item_id, item_words, n in items
        for item_start in range(len(item_words) - n + 1)
        for start in range(len(words))
        if words[start : start + n] == item_words[item_start : item_start + n]
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(WORD_SEQUENCES, st.integers(1, 5)), max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
)
def test_automaton_matches_brute_force_search(item_specs, words):
    items = [
        (item_id, item_words, min(n, len(item_words)))
        for item_id, (item_words, n) in enumerate(item_specs)
    ]
    automaton = SuffixAutomaton(items)
    matches = {
        (item_id, start, end)
        for start, end, key, _ in automaton.matches(words)
        for item_id in automaton.names[key]
    }
    assert matches == find_ngram_matches(items, words)
    for end, (_, length) in enumerate(automaton.walk(words), 1):
        suffix_lengths = [
            size
            for size in range(end + 1)
            for item_words, _ in item_specs
            if bytes(words[end - size : end]) in bytes(item_words)
        ]
        assert length == max(suffix_lengths, default=0)


def make_text_block(texts: list[list]) -> TextBlock:
    return TextBlock(
        pa.array(["\0".join(map(str, words)) for words in texts], pa.string())
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(WORD_SEQUENCES, st.integers(1, 5)), max_size=5),
    st.lists(st.lists(st.integers(0, 3)), max_size=5),
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(item_specs, texts):
    items = [
        (item_id, item_words, min(n, len(item_words)))
        for item_id, (item_words, n) in enumerate(item_specs)
    ]
    has_match = [bool(find_ngram_matches(items, words)) for words in texts]
    sparse_filter = NgramBloomFilter(hash_bits=20)
    saturated_filter = NgramBloomFilter(hash_bits=6)
    for _, item_words, n in items:
        sparse_filter.add(make_text_block([item_words]), n)
        saturated_filter.add(make_text_block([item_words]), n)
    assert sparse_filter.suspects(make_text_block(texts)).tolist() == has_match
    assert (saturated_filter.suspects(make_text_block(texts)) >= has_match).all()


def test_bloom_filter_has_low_false_positive_rate():
    bloom_filter = NgramBloomFilter(hash_bits=20)
    bloom_filter.add(
        make_text_block([generate_text(seed, 60).split() for seed in range(500)]), 10
    )
    assert (
        bloom_filter.suspects(
            make_text_block(
                [generate_text(seed, 500).split() for seed in range(500, 700)]
            )
        ).mean()
        < 0.02
    )


def test_sharding_does_not_change_results_for_edge_case_documents(spark, odd_docs):
    texts = [
        " ".join(LONG_TEXT.split()[-15:]),
        "NO-ID",
        "very same",
        "same row",
        TWELVE_WORDS,
        None,
    ]
    items = create_df(spark, ITEM_SCHEMA, enumerate(texts))
    docs = with_conflicting_columns(odd_docs, "digest", "earlier")
    single_shard_rows, multi_shard_rows = (
        find_contamination(docs, items, shard_words=size).collect()
        for size in (1_000, 16)
    )
    assert sort_rows(multi_shard_rows) == sort_rows(single_shard_rows)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, sample_dir)
    assert_same_rows(queries.benchmark_overlap(spark, str(sample_dir)), expected)
    assert any(expected["contaminated"].to_pylist())


@pytest.mark.parametrize("shard_words", [1_000, 16])
def test_hits_match_brute_force_regardless_of_shard_count(spark, shard_words):
    rng = random.Random(0)
    items = [
        (item_id, rng.choices("abcd", k=size), min(size, 4))
        for item_id, size in ((9, 25), (10, 3), (11, 8))
    ]
    texts = {doc_id: rng.choices("abcde", k=doc_id) for doc_id in range(60)}
    results = find_contamination(
        create_documents_df(
            spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
        ),
        create_df(
            spark,
            ITEM_SCHEMA,
            [(item_id, ", ".join(words)) for item_id, words, _ in items],
        ),
        MatchThresholds(words=4),
        shard_words,
    ).collect()
    assert len(results) == len(texts)
    for row in results:
        hits = find_ngram_matches(items, texts[row.doc_id])
        assert row.n_hit == len(
            {position for _, start, end in hits for position in range(start, end)}
        )
        assert row.item_ids == sorted({str(item_id) for item_id, *_ in hits})


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    tail = " ".join(LONG_TEXT.split()[-15:])
    items = [
        (1, None),
        (2, "?!"),
        (None, "NO-ID"),
        (3, "very same"),
        (3, "same row"),
        (4, tail),
        (5, "école"),
    ]
    docs = with_conflicting_columns(odd_docs, "n_hit", "row", "found")
    results = (
        find_contamination(docs, create_df(spark, ITEM_SCHEMA, items))
        .drop("text", "remainder")
        .collect()
    )
    hits = [
        (row.doc_id, row.n_hit, row.longest_match, row.item_ids)
        for row in results
        if row.n_hit
    ]
    assert sort_rows(hits) == [
        (4, 15, 15, ["4"]),
        (5, 3, 2, ["3"]),
        (5, 3, 2, ["3"]),
        (None, 2, 2, [""]),
    ]
    assert sorted(row.n_words for row in results if row.doc_id in (1, 2, 3, 4)) == [
        0,
        0,
        0,
        200_000,
    ]
    assert {row["row"] for row in results} == {"mine"}


def test_match_must_meet_length_or_coverage_threshold(spark):
    docs = create_documents_df(
        spark, [(size, " ".join(TWELVE_WORDS.split()[:size])) for size in (5, 6, 9, 10)]
    )
    items = create_df(spark, ITEM_SCHEMA, [(1, TWELVE_WORDS)])
    for thresholds, expected in (
        (MatchThresholds(10, 1.0), [10]),
        (MatchThresholds(10, 0.5), [6, 9, 10]),
    ):
        assert (
            sorted(
                row.n_hit
                for row in find_contamination(docs, items, thresholds).collect()
                if row.n_hit
            )
            == expected
        )


def test_removes_spans_and_drops_heavily_contaminated_documents(spark):
    padding = "près " * 20
    rows = [
        (1, f"{padding}({TWELVE_WORDS.upper()}). End"),
        (2, TWELVE_WORDS),
        (3, None),
        (4, f"{padding}left {TWELVE_WORDS} right"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "remainder", "document"
    )
    clean_df = decontaminate(
        docs, create_df(spark, ITEM_SCHEMA, [(1, TWELVE_WORDS), (2, "left right")])
    )
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == [
        (1, f"{padding}(\n). End"),
        (3, None),
    ]


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert (
        decontaminate(odd_docs, create_df(spark, ITEM_SCHEMA, [])).count()
        == odd_docs.count()
    )
    assert (
        find_contamination(
            no_docs, create_df(spark, ITEM_SCHEMA, [(1, TWELVE_WORDS)])
        ).collect()
        == []
    )
