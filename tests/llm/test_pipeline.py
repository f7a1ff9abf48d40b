from __future__ import annotations

import pyarrow.parquet as pq

import corpus_pipeline
from cardsieve.runtime.scratch import materialize
from tests.llm.samples import LONG_TEXT, generate_text
from tests.support import create_arrow_table

# The last four column names deliberately collide with columns used by the pipeline stages.
INPUT_SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string, n_hit int, ids int"
BENCHMARK_QUESTION = "what is the airspeed of a swallow that carries nothing at all"


def write_inputs(data_dir, rows: list[tuple]) -> str:
    pq.write_table(
        create_arrow_table(INPUT_SCHEMA, rows), data_dir / "documents.parquet"
    )
    items = create_arrow_table(
        "item_id long, text string", [(1, BENCHMARK_QUESTION), (None, None)]
    )
    pq.write_table(items, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_rows(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 80), "xx") for doc_id in range(30)]
    injected_rows = [
        (100, None, "xx"),
        (101, "", None),
        (102, "12 + 30", "xx"),
        (103, "совсем другой алфавит", None),
        (110, generate_text(0, 80), "xx"),
        clean_rows[1],
        (120, LONG_TEXT, "xx"),
        (121, f"{LONG_TEXT} kalo", "xx"),
        (130, f"{generate_text(130, 80)} {BENCHMARK_QUESTION.title()}?", "xx"),
        (None, generate_text(140, 80), None, None, "mine"),
    ]
    data_dir = write_inputs(tmp_path, clean_rows + injected_rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = [row[0] for row in clean_rows + injected_rows]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, ([100, 101, 102, 103], [0, 1], [121], [130])
    ):
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == input_df.dtypes
        assert sorted(
            (row.doc_id for row in docs.select("doc_id").collect()), key=str
        ) == sorted(expected_ids, key=str)
    assert docs.filter("doc_id IS NULL").first().score == "mine"
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert {row.doc_id for row in packed_df.select("doc_id").collect()} == set(
        expected_ids
    )


def test_language_filter_does_not_empty_unlabelled_corpus(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        [
            (1, generate_text(1, 20)),
            (2, "совсем другой алфавит"),
            (3, "12 + 30"),
            (4, None),
        ],
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_inputs(tmp_path, []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
