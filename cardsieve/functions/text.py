"""Whitespace trimming and CSV line parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# All quantifiers are possessive, so matching takes linear time and avoids deep recursion on very long strings.
_PADDING_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z"
)
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_CSV_CELL_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'


def trim_space(text: Column) -> Column:
    """Strip Unicode whitespace from both ends. Spark's built-in `trim` strips only ASCII spaces."""
    return F.regexp_replace(text, _PADDING_PATTERN, "")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted cells, or return null if its quoting is malformed.

    `from_csv` requires one schema for all rows, but each export has its own header.
    """
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CSV_CELL_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_csv_record(line), F.transform(cells, _unquote)
    )


def is_csv_record(text: Column) -> Column:
    return text.rlike(rf"\A{_CSV_CELL_PATTERN}(?:,{_CSV_CELL_PATTERN})*+\z")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line starts a multiline record by ending inside a quoted cell."""
    return line.rlike(rf'\A(?:{_CSV_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def starts_inside_quotes(line: Column) -> Column:
    """Check whether a line parses as a continuation that closes a quoted cell and completes its record."""
    return line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_CSV_CELL_PATTERN})*+\z')


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
