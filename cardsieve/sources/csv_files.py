"""Read CSV export files as line-numbered records, in parallel even for a single large file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.text import (
    ends_inside_quotes,
    is_csv_record,
    starts_inside_quotes,
)
from cardsieve.operators.joins import lookup_join, filter_new_rows
from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)
from cardsieve.operators.projection import with_increasing_ids
from cardsieve.runtime.scratch import materialize
from cardsieve.sources.tables import Table

# Quotes further apart than this are treated as unmatched, and their lines are rejected individually.
MAX_LINES_PER_RECORD = 1_000_000

_FILE_VERSION_KEY = ["file", "checksum"]


def read_export_lines(path: str, file_registry: Table) -> DataFrame:
    """Read the records of a file, folder or glob as `file_id`, `line_no` and `line`. The path must exist.

    `file_registry` stores each file's id for lineage. New files are assigned ids in path order, after all
    registered files. A file keeps its id until its content changes; file timestamps are ignored.

    Files are read in blocks, and each block's line numbers are offset by the line counts of the preceding blocks.
    A record with line breaks inside quotes takes the number of its first line.
    """
    raw_df = materialize(
        file_registry.spark.read.text(path, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    block_stats_df = materialize(
        raw_df.groupBy("file", "block").agg(
            F.count("*").alias("lines"),
            F.max("serial").alias("last"),
            F.sum(F.hash("line")).alias("content"),
            F.count_if(_has_odd_quotes()).alias("odd_lines"),
        )
    )
    versions_df = block_stats_df.groupBy("file").agg(
        F.xxhash64(F.sum("lines"), F.sum("content")).alias("checksum")
    )
    decoded_path = F.try_url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    new_df = with_increasing_ids(
        filter_new_rows(versions_df, file_registry.read(), _FILE_VERSION_KEY),
        file_registry.next_id("file_id"),
        [decoded_path],
    )
    file_registry.append(new_df.withColumnRenamed("id", "file_id"))

    last_line_no = F.sum("lines").over(Window.partitionBy("file").orderBy("block"))
    offsets_df = block_stats_df.join(
        versions_df.join(file_registry.read(), _FILE_VERSION_KEY), "file"
    ).select("file", "block", "file_id", (last_line_no - F.col("last")).alias("shift"))
    with_offsets_df = lookup_join(raw_df, materialize(offsets_df), ["file", "block"])
    lines_df = with_offsets_df.select(
        "file_id", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )
    return (
        lines_df
        if block_stats_df.filter("odd_lines > 0").isEmpty()
        else _merge_multiline_records(lines_df)
    )


def _has_odd_quotes() -> Column:
    return F.col("line").contains('"') & (F.regexp_count("line", F.lit('"')) % 2 == 1)


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record with line feeds. Only those lines are shuffled."""
    spans_df = _find_multiline_spans(lines_df).filter(
        F.col("line_no") - F.col("first") < MAX_LINES_PER_RECORD
    )
    span_lines_df = spans_df.select(
        "file_id", "first", F.explode(F.sequence("first", "line_no")).alias("line_no")
    )
    tagged_df = lookup_join(
        lines_df, materialize(span_lines_df), ["file_id", "line_no"], "left"
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    grouped_df = (
        tagged_df.filter("first IS NOT NULL")
        .groupBy("file_id", "first")
        .agg(sorted_lines.alias("parts"))
    )
    text = F.array_join("parts.line", "\n")
    record = F.array(F.struct(F.col("first").alias("line_no"), text.alias("line")))
    merged_df = grouped_df.select(
        "file_id",
        F.inline(F.when(is_csv_record(text), record).otherwise(F.col("parts"))),
    )
    return (
        tagged_df.filter("first IS NULL")
        .drop("first")
        .unionByName(materialize(merged_df))
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return the lines that close a multiline quoted field, with the record's starting line number in `first`.

    Only a line with an odd number of quotes can open or close such a field. Most can only open or only close one
    (or neither, if malformed), which determines the quote state after them. An ambiguous line that could do
    either toggles the state.
    """
    line, rank = F.col("line"), F.col("rank")
    quote_flags = {
        "opens": ends_inside_quotes(line),
        "closes": starts_inside_quotes(line),
    }
    odd_quotes_df = materialize(
        lines_df.filter(_has_odd_quotes()).withColumns(quote_flags).drop("line")
    )
    slice_plan = plan_group_slices(odd_quotes_df, ["file_id"], ["line_no"])
    ranked_df = with_lookback_aggregates(
        odd_quotes_df,
        slice_plan,
        totals={"rank": Measure(F.sum, F.lit(1)), "first": Measure(F.max, "line_no")},
    )

    known_state = F.when(
        ~(F.col("opens") & F.col("closes")), F.struct(rank, F.col("opens"))
    )
    state_df = with_lookback_aggregates(
        ranked_df.fillna({"rank": 0}),
        slice_plan,
        totals={"settled": Measure(F.max, known_state)},
    )
    toggle_count = F.coalesce(
        rank - F.col("settled.rank") - 1 + F.col("settled.opens").cast("int"), rank
    )
    return state_df.filter(F.col("closes") & (toggle_count % 2 == 1))
