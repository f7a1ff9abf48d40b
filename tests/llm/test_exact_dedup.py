from __future__ import annotations

from collections import Counter, defaultdict

from cardsieve.llm import exact_dedup, queries, queries_sql
from cardsieve.llm.exact_dedup import (
    DedupHashTable,
    assign_buckets,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, run_sql


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]
    return sort_rows(expected)


def collect_dedup_results(marked_df) -> list[tuple]:
    return sort_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept").collect()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, sample_dir)
    assert_same_rows(queries.exact_duplicate_groups(spark, str(sample_dir)), expected)


def test_handles_edge_case_rows_with_conflicting_columns(odd_docs):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(odd_docs, "row", "place", "leader", "size", "KEPT")
    )
    assert collect_dedup_results(marked_df) == brute_force_dedup(EDGE_CASE_ROWS)
    assert marked_df.select("row", "leader", "`a.b c`").distinct().collect() == [
        ("mine",) * 3
    ]


def test_dedup_keeps_one_row_per_text_and_preserves_columns(odd_docs):
    docs = with_conflicting_columns(odd_docs, "kept", "keep_id")
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    rows = deduplicated_df.collect()
    assert sorted(row.text or "" for row in rows) == sorted(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert {row.kept for row in rows} == {"mine"}


def test_overflowing_buckets_are_repartitioned(spark, as_if_huge, monkeypatch):
    depths, original_settle = [], exact_dedup._settle

    def settle_spy(leaders, table_bytes, depth):
        depths.append(depth)
        return original_settle(leaders, table_bytes, depth)

    monkeypatch.setattr(exact_dedup, "_settle", settle_spy)
    rows = [
        (doc_id, "a third of all rows" if doc_id % 3 == 0 else f"text {doc_id % 700}")
        for doc_id in range(2_000)
    ]
    assert collect_dedup_results(
        mark_exact_duplicates(create_documents_df(spark, rows), table_bytes=500)
    ) == brute_force_dedup(rows)
    assert max(depths) >= 1


def test_hash_collisions_do_not_merge_distinct_texts(monkeypatch):
    monkeypatch.setattr(exact_dedup.xxhash, "xxh3_64_intdigest", lambda text: 7)
    table = DedupHashTable(capacity_bytes=10**6)
    entries = [
        table.add(b"text %d" % (row_id % 100), row_id, row_id, 1)
        for row_id in range(200)
    ]
    assert entries == 2 * list(range(100))
    assert table.sizes == [2] * 100


def test_full_hash_table_still_accepts_existing_texts():
    table = DedupHashTable(capacity_bytes=1)
    assert [table.add(text, 0, 0, 1) for text in (b"first", b"second", b"first")] == [
        0,
        None,
        0,
    ]


def test_handles_empty_input(no_docs):
    assert collect_dedup_results(mark_exact_duplicates(no_docs)) == []


def test_hot_key_is_salted_across_buckets(spark):
    content_expr = "binary(IF(id % 3 = 0, 'common', string(id DIV 3)))"
    representatives_df = spark.range(3_000).selectExpr(
        "id AS leader",
        "id AS keep_id",
        "1L AS size",
        f"{content_expr} AS content",
        "300L AS bytes",
    )
    bucketed_df = assign_buckets(
        representatives_df.selectExpr("*", "xxhash64(content) AS hash"),
        table_bytes=15_000,
        depth=0,
    )
    rows = bucketed_df.select("bucket", "salted", "content").collect()
    assert {bytes(row.content) for row in rows if row.salted} == {b"common"}
    assert max(Counter(row.bucket for row in rows).values()) < 250


def test_salted_hot_key_merges_into_one_group(spark):
    rows = [
        (doc_id, "common" if doc_id % 3 == 0 else f"pair {doc_id // 3}")
        for doc_id in range(600)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert collect_dedup_results(
            mark_exact_duplicates(create_documents_df(spark, rows), table_bytes=2_000)
        ) == brute_force_dedup(rows)
