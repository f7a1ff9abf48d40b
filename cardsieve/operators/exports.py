"""Parsing of CSV exports loaded as numbered lines: `file_id`, `line_no` and `line`, where line 1 is the header.

Spark's CSV reader applies one column order to all files and silently misaligns columns when a file differs.
Parsing line by line uses each file's own header and lets a large file be split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import (
    first_failed_rule,
    string_array_literal,
    array_to_struct,
)
from cardsieve.functions.json_text import cell_as_json, is_blank_cell, to_json_string
from cardsieve.functions.numbers import to_integer, to_number, to_numbers
from cardsieve.functions.text import split_csv_line, trim_space
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.projection import with_computed_columns
from cardsieve.operators.validation import record_reject_reason
from cardsieve.schemas import RECORD_FIELDS, WIRE_FIELDS

FILE_REFUSED = "file_refused"
IS_DATA_LINE = "line_no > 1 AND line != ''"


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Validate headers against the required columns and count data lines, returning one row per file."""
    required = string_array_literal(WIRE_FIELDS)
    header = F.coalesce("names", string_array_literal([]))
    line_counts_df = lines_df.groupBy("file_id").agg(
        F.count_if(F.expr(IS_DATA_LINE)).alias("data_lines")
    )
    return line_counts_df.join(_parse_headers(lines_df), "file_id", "left").select(
        "file_id",
        F.array_join(F.array_except(required, header), ",").alias("missing_columns"),
        F.array_join(F.sort_array(F.array_except(header, required)), ",").alias(
            "unexpected_columns"
        ),
        _has_required_columns(header).alias("accepted"),
        _has_unique_required_columns(F.transform(header, trim_space)).alias(
            "accepted_after_trim"
        ),
        "data_lines",
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into typed records, for files whose trimmed header has each required column exactly once.

    Non-numeric cells become null. A `malformed` line (invalid quoting or too many cells) yields an all-null record.
    """
    header = F.col("names")
    layouts_df = (
        _parse_headers(lines_df)
        .withColumn("names", F.transform(header, trim_space))
        .filter(_has_unique_required_columns(header))
        .select(
            "file_id",
            F.size(header).alias("width"),
            _column_indices(header, WIRE_FIELDS).alias("record_at"),
            _column_indices(header, ["user_id", "created_at"]).alias("extras_at"),
        )
    )
    cells_df = _with_cells(
        lookup_join(lines_df.filter(IS_DATA_LINE), layouts_df, ["file_id"])
    )
    parsed_df = with_computed_columns(
        cells_df,
        values=to_numbers(_cells_at("record_at")),
        extras=_cells_at("extras_at"),
    )
    return parsed_df.withColumn(
        "record", array_to_struct("values", RECORD_FIELDS)
    ).select(
        "file_id",
        "line_no",
        F.col("cells").isNull().alias("malformed"),
        "record.*",
        to_integer(F.col("extras")[0]).alias("user_id"),
        F.nullif(F.col("extras")[1], F.lit("")).alias("created_at"),
    )


def encode_lines_as_messages(lines_df: DataFrame) -> DataFrame:
    """Return each data line with a JSON `payload` if it is valid, or a reject `reason` otherwise.

    An entire file is rejected unless its header has an exact match for every required column. The payload has
    one key per header name; for duplicate names, the first column is used.
    """
    header = F.col("names")

    def build_field_spec(name: Column) -> Column:
        return F.struct(
            F.concat(to_json_string(name), F.lit(":")).alias("key"),
            _column_index(header, name).alias("at"),
        )

    layouts_df = (
        _parse_headers(lines_df)
        .filter(_has_required_columns(header))
        .select(
            "file_id",
            F.size(header).alias("width"),
            _column_indices(header, ["Time", "Amount", "Class"]).alias("checked_at"),
            F.transform(F.array_distinct(header), build_field_spec).alias("members"),
        )
    )
    cells_df = _with_cells(
        lookup_join(lines_df.filter(IS_DATA_LINE), layouts_df, ["file_id"], "left")
    )
    values_to_validate = F.transform(
        _cells_at("checked_at"),
        lambda cell: F.when(is_blank_cell(cell), float("nan")).otherwise(
            to_number(cell)
        ),
    )
    reject_reason = F.coalesce(
        first_failed_rule(
            [
                (FILE_REFUSED, F.col("width").isNull()),
                ("malformed", F.col("cells").isNull()),
            ]
        ),
        record_reject_reason(*(F.col("checked")[index] for index in range(3))),
    )
    json_fields = F.transform(
        "members",
        lambda spec: F.concat(spec["key"], cell_as_json(F.get("cells", spec["at"]))),
    )
    payload = F.concat(F.lit("{"), F.array_join(json_fields, ","), F.lit("}"))
    return (
        with_computed_columns(cells_df, checked=values_to_validate)
        .withColumn("reason", reject_reason)
        .select(
            "file_id",
            "line_no",
            "line",
            "reason",
            F.when(F.col("reason").isNull(), payload).alias("payload"),
        )
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    header_lines_df = lines_df.filter("line_no = 1")
    return with_computed_columns(
        header_lines_df, names=split_csv_line(F.col("line"))
    ).select("file_id", "names")


def _has_required_columns(header: Column) -> Column:
    return F.size(F.array_except(string_array_literal(WIRE_FIELDS), header)) == 0


def _has_unique_required_columns(header: Column) -> Column:
    occurrences = F.size(
        F.filter(
            header,
            lambda name: F.array_contains(string_array_literal(WIRE_FIELDS), name),
        )
    )
    return _has_required_columns(header) & (occurrences == len(WIRE_FIELDS))


def _column_index(header: Column, name: Column) -> Column:
    """Return the zero-based index of the first occurrence of `name` in `header`, or -1 if it is missing."""
    return (F.array_position(header, name) - 1).cast("int")


def _column_indices(header: Column, columns: Sequence[str]) -> Column:
    return F.transform(
        string_array_literal(columns), lambda name: _column_index(header, name)
    )


def _with_cells(lines_df: DataFrame) -> DataFrame:
    """Add a `cells` array, which is null for lines with invalid quoting or more cells than the header's `width`."""
    cells_df = with_computed_columns(lines_df, cells=split_csv_line(F.col("line")))
    return cells_df.withColumn(
        "cells", F.when(F.size("cells") <= F.col("width"), F.col("cells"))
    )


def _cells_at(indices_col: str) -> Column:
    return F.transform(indices_col, lambda index: F.get("cells", index))
