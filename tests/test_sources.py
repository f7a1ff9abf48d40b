"""Tests for tables, file sources, Kafka, the database connector and shared scratch storage."""

from __future__ import annotations

import csv
import gzip
import math
import os
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from cardsieve.functions.text import split_csv_line
from cardsieve.runtime import scratch
from cardsieve.schemas import EXPORT_FILES, TableSchema
from cardsieve.sources import tables
from cardsieve.sources.csv_files import read_export_lines
from cardsieve.sources.database import Database
from cardsieve.sources.replay import replay_in_order, stream_table
from cardsieve.sources.tables import ConstraintError, Table
from cardsieve.sources.topic import KafkaTopic, from_kafka_records, to_kafka_records
from cardsieve.sources.warehouse import Warehouse, load
from cardsieve.streaming.runner import Schedule, run_stream
from tests.support import (
    assert_same_rows,
    timestamp_at,
    configured,
    create_df,
    collect_sorted_tuples,
    write_table,
)

NOTES_SCHEMA = TableSchema(
    "notes",
    {"id": "bigint", "note": "string"},
    key=("id",),
    required=("id",),
    checks=("note != 'bad'",),
)


def test_latest_upsert_overrides_earlier_upserts_appends_and_base_rows(spark, tmp_path):
    write_table(tmp_path, NOTES_SCHEMA, [(1, "base"), (2, "base"), (90, "base")])
    table = Warehouse(spark, tmp_path / "out", base_dir=tmp_path).table(NOTES_SCHEMA)
    table.append(create_df(spark, NOTES_SCHEMA, [(3, "appended")]))
    table.upsert(create_df(spark, NOTES_SCHEMA, [(1, "first"), (3, "first")]))
    table.upsert(
        create_df(spark, NOTES_SCHEMA, [(3, None), (4, "second")]), label="second"
    )
    expected = [(1, "first"), (2, "base"), (3, None), (4, "second"), (90, "base")]
    assert collect_sorted_tuples(table.read()) == expected
    assert collect_sorted_tuples(table.read(before="second")) == [
        (1, "first"),
        (2, "base"),
        (3, "first"),
        (90, "base"),
    ]
    assert table.next_id() == 91
    table.compact()
    assert collect_sorted_tuples(table.read()) == expected


def test_filtered_read_returns_latest_row_versions(spark, tmp_path):
    write_table(tmp_path, NOTES_SCHEMA, [(1, "base"), (2, "base"), (9, "base")])
    table = Warehouse(spark, tmp_path / "out", base_dir=tmp_path).table(NOTES_SCHEMA)
    for note in ("first", "second"):
        table.upsert(create_df(spark, NOTES_SCHEMA, [(1, note), (8, note)]))
        assert collect_sorted_tuples(
            table.read_chosen(lambda df: df.filter("id < 5"), ["note"])
        ) == [("base",), (note,)]


def test_upserts_are_compacted_into_snapshot_at_threshold(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "_UPSERTS_PER_FOLD", 2)
    table = warehouse.table(NOTES_SCHEMA)
    for note in "ab":
        table.upsert(create_df(spark, NOTES_SCHEMA, [(1, note)]))
    assert collect_sorted_tuples(table.read()) == [(1, "b")]
    assert all("snapshot" in path for path in table.read().inputFiles())


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "_UPSERTS_PER_FOLD", 2)
    table = warehouse.table(NOTES_SCHEMA)
    table.append(spark.range(100))
    for row in ((1, "a"), (1, "b"), (200, "c")):
        assert table.next_id() == 100
        table.upsert(create_df(spark, NOTES_SCHEMA, [row]))
    assert (table.read().count(), table.next_id()) == (101, 201)
    assert collect_sorted_tuples(table.read(where="id IN (1, 2, 200)")) == [
        (1, "b"),
        (2, None),
        (200, "c"),
    ]
    assert {
        path.split("load=")[1].split("-")[1] for path in table.read().inputFiles()
    } == {"append", "merged"}


def test_stream_reads_appends_and_ignores_compaction(spark, warehouse):
    table, batches = warehouse.table(NOTES_SCHEMA), []

    def process_available_rows():
        run_stream(
            table.stream(),
            lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
            Schedule(warehouse.checkpoint("notes")),
        )

    process_available_rows()
    for row_id in (1, 2):
        table.append(create_df(spark, NOTES_SCHEMA, [(row_id, "a")]))
        table.compact()
        process_available_rows()
    assert batches == [[(1, "a")], [(2, "a")]]


def test_append_is_idempotent_per_label_and_skips_empty_input(spark, warehouse):
    table = warehouse.table(NOTES_SCHEMA)
    assert table.append(create_df(spark, NOTES_SCHEMA, [])).count == 0
    assert table.folder.names() == []
    table.append(create_df(spark, NOTES_SCHEMA, [(1, "a")]), "batch-1")
    replay_result = table.append(
        create_df(spark, NOTES_SCHEMA, [(2, "b"), (3, "c")]), "batch-1"
    )
    assert (
        replay_result.count,
        collect_sorted_tuples(replay_result.rows),
        collect_sorted_tuples(table.read()),
    ) == (1, [(1, "a")], [(1, "a")])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(NOTES_SCHEMA)
    table.append(create_df(spark, NOTES_SCHEMA, [(1, "kept")]))
    for invalid_batch in ([(2, "fine"), (None, "no id")], [(2, "fine"), (3, "bad")]):
        with pytest.raises(ConstraintError):
            table.append(create_df(spark, NOTES_SCHEMA, invalid_batch))
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(100).withColumn(
                "note", F.expr("if(id = 99, raise_error('lost'), 'new')")
            )
        )
    assert collect_sorted_tuples(table.read()) == [(1, "kept")]
    assert len(table.folder.names()) == 1


def test_table_read_rejects_unrecognized_directory_layout(spark, tmp_path):
    write_table(tmp_path, NOTES_SCHEMA, [(1, "a")])
    with pytest.raises(ValueError, match="is no load"):
        Table(spark, tmp_path, NOTES_SCHEMA).read()


def test_warehouse_is_readable_as_data_dir_and_missing_table_raises(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        load(spark, warehouse.root.path, NOTES_SCHEMA)
    warehouse.table(NOTES_SCHEMA).append(create_df(spark, NOTES_SCHEMA, [(1, "a")]))
    assert collect_sorted_tuples(load(spark, warehouse.root.path, NOTES_SCHEMA)) == [
        (1, "a")
    ]
    assert collect_sorted_tuples(
        Warehouse.temporary(spark, base_dir=warehouse.root.path).read(NOTES_SCHEMA)
    ) == [(1, "a")]


def test_scratch_folder_is_created_under_session_checkpoint_dir(spark, tmp_path):
    assert Path(scratch.create_scratch_folder(spark).path).parent == Path(
        spark.conf.get(scratch.CHECKPOINT_DIR)
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.create_scratch_folder(spark)


@pytest.fixture
def export_files(spark):
    return Warehouse.temporary(spark).table(EXPORT_FILES)


def test_line_numbers_are_consecutive_across_file_splits(spark, export_files, tmp_path):
    large_file_lines = [
        f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 3_001)
    ]
    small_file_lines = ["a,b", "1,é"]
    (tmp_path / "long.csv").write_text(
        "\r\n".join(large_file_lines), encoding="utf-8-sig"
    )
    (tmp_path / "short.csv.gz").write_bytes(
        gzip.compress("\n".join(small_file_lines).encode())
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_export_lines(str(tmp_path), export_files)
    assert collect_sorted_tuples(lines_df, "line_no", "line") == sorted(
        [*enumerate(large_file_lines, start=1), *enumerate(small_file_lines, start=1)]
    )
    assert (
        lines_df.select("file_id").distinct().count()
        == export_files.read().count()
        == 2
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_export_lines(str(tmp_path / "absent.csv"), export_files)


def test_file_ids_follow_path_order_and_are_stable_until_content_changes(
    export_files, tmp_path
):
    def touch_and_read(**mtimes):
        for name, mtime in mtimes.items():
            os.utime(tmp_path / name, (mtime, mtime))
        return collect_sorted_tuples(
            read_export_lines(str(tmp_path), export_files), "file_id", "line"
        )

    for name in "bcd":
        (tmp_path / name).write_text(name)
    initial_rows = touch_and_read(b=3, c=1, d=2)
    assert [line for _, line in initial_rows] == ["b", "c", "d"]
    assert touch_and_read(b=1, c=9) == initial_rows
    (tmp_path / "a").write_text("a")
    (tmp_path / "c").write_text("C")
    assert [line for _, line in touch_and_read(c=9)] == ["b", "d", "a", "C"]


def test_quoted_field_can_span_lines_and_file_splits(
    spark, as_if_huge, export_files, tmp_path
):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('ab\n\n,"', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(400)
    ]
    with (tmp_path / "memos.csv").open("w", newline="") as file:
        csv.writer(file).writerows(records)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_export_lines(str(tmp_path), export_files)
    assert [
        fields
        for _, fields in collect_sorted_tuples(
            lines_df.select("line_no", split_csv_line(F.col("line")))
        )
    ] == records


def test_unbalanced_quotes_do_not_affect_other_records(export_files, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        '1,"never closed',
        "2,plain",
        '3,"two\nlines"',
        '4,in"side',
        '5,"open',
        '6,"whole"',
        'closed"',
        '7,"last',
    ]
    (tmp_path / "broken.csv").write_text("\n".join(lines))
    assert [
        line
        for _, line in collect_sorted_tuples(
            read_export_lines(str(tmp_path), export_files), "line_no", "line"
        )
    ] == lines


@pytest.mark.parametrize("files", [1, 3])
def test_table_is_streamed_in_place_unless_it_has_too_few_files(spark, tmp_path, files):
    spark.range(0, 90, 1, files).selectExpr("id * 7 % 90 AS id").write.parquet(
        f"{tmp_path}/notes.parquet"
    )
    stream_df = stream_table(spark, str(tmp_path), NOTES_SCHEMA, "id").select(
        "id", F.input_file_name()
    )
    batches = []
    run_stream(
        stream_df,
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
        Schedule(str(tmp_path / "progress")),
    )
    ids, paths = zip(*(row for batch in batches for row in batch))
    assert len(batches) == 3 and (list(ids) if files == 1 else sorted(ids)) == list(
        range(90)
    )
    assert {"notes.parquet" in path for path in paths} == {files > 1}


@pytest.mark.parametrize(("files", "expected"), [(4, 4), (8, 4), (100, 3)])
def test_stream_table_scales_batch_size_instead_of_batch_count(
    spark, tmp_path, monkeypatch, files, expected
):
    monkeypatch.setattr("cardsieve.runtime.tuning.task_slots", lambda _: 4)
    spark.range(0, 200, 1, files).write.parquet(f"{tmp_path}/notes.parquet")
    stream_df = stream_table(spark, str(tmp_path), NOTES_SCHEMA, "id").select("id")
    batches = []
    run_stream(
        stream_df,
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
        Schedule(str(tmp_path / "progress")),
    )
    assert len(batches) == expected
    assert sorted(row for batch in batches for row in batch) == [
        (row_id,) for row_id in range(200)
    ]


def test_replay_delivers_all_rows_in_order_across_batches(spark, tmp_path):
    batches = []
    stream_df = replay_in_order(spark.range(30_000).orderBy(F.hash("id")), ["id"])
    run_stream(
        stream_df,
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
        Schedule(str(tmp_path)),
    )
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == [
        (row_id,) for row_id in range(30_000)
    ]


def test_kafka_records_encode_payload_as_utf8(spark):
    sent_df = to_kafka_records(create_df(spark, "payload string", [('{"memo": "é"}',)]))
    received_df = sent_df.selectExpr(
        "value",
        "3 AS partition",
        "9L AS offset",
        "TIMESTAMP '2024-01-01 00:00:00Z' AS timestamp",
    )
    assert collect_sorted_tuples(from_kafka_records(received_df)) == [
        (3, 9, timestamp_at(), '{"memo": "é"}')
    ]
    topic = KafkaTopic(spark, "broker.invalid:9092", messages_per_batch=500)
    assert topic.writer_options()["kafka.acks"] == "all"
    assert {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }.items() <= topic.reader_options().items()


@pytest.fixture
def database(spark):
    database = Database.from_session(spark)
    yield database
    if database.has_table("copied"):
        database.drop("copied")


def test_database_round_trip_preserves_values(spark, database):
    rows = [
        (1, 1 / 3, "é", timestamp_at(microseconds=1)),
        (2, math.nan, None, None),
        (2**62, -math.inf, "", timestamp_at()),
        (-5, None, "a", timestamp_at()),
    ]
    df = create_df(
        spark, "id bigint, x double, note string, created_at timestamp", rows
    )
    assert database.write(df.limit(0), "copied", "id") == 0
    assert not database.has_table("copied")
    assert database.write(df, "copied", "id") == 4
    for partition_column in ("id", "created_at"):
        assert_same_rows(database.read("copied", partition_column), df)


def test_database_write_modes(spark, database):
    database.write(spark.range(5), "copied", "id")
    assert database.write(spark.range(8), "copied", "id") == 3
    assert database.write(spark.range(20), "copied", "id", mode="ignore") == 0
    assert database.read("copied", "id").count() == 8
    with pytest.raises(AnalysisException):
        database.write(spark.range(20), "copied", "id", mode="error")
    database.write(spark.range(2), "copied", "id", mode="overwrite")
    assert collect_sorted_tuples(database.read("copied", "id")) == [(0,), (1,)]


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    original_save, failures = Database._save, []

    def save_after_partial_commit(self, df, table, mode):
        if not failures and not df.isEmpty():
            original_save(self, spark.range(10), table, mode)
        try:
            original_save(self, df, table, mode)
        except Py4JJavaError as error:
            failures.append(error)
            raise

    monkeypatch.setattr(Database, "_save", save_after_partial_commit)
    database.write(spark.range(100), "copied", "id")
    assert failures
    assert_same_rows(database.read("copied", "id"), spark.range(100))
