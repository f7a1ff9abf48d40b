"""Strict JSON parsing and serialization of CSV cells to JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.columns import evaluate_once, quoted
from cardsieve.functions.numbers import to_number
from cardsieve.functions.text import WHITESPACE_PATTERN, trim_space

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_BARE_NAN_PATTERN = rf'\G((?:{_JSON_STRING_PATTERN}|[^"N]++)*+)NaN(?!\s*+:)'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_NUMBER_CHAR_PATTERN = "[-+.0-9eE]"
# Spark's parser rejects numbers longer than 1,000 characters.
_LONG_NUMBER_MIN_CHARS = 900
_NEXT_LONG_NUMBER_PATTERN = (
    rf'\G((?:{_JSON_STRING_PATTERN}|[^-+.0-9eE"]++|(?!{_NUMBER_CHAR_PATTERN}{{{_LONG_NUMBER_MIN_CHARS}}}){_NUMBER_CHAR_PATTERN}++)*+)'
    rf"({_JSON_NUMBER_PATTERN})(?!{_NUMBER_CHAR_PATTERN}|\s*+:)"
)
_SHORT_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]{0,99})(?:\.[0-9]++)?\z"
_BLANK_CELL_PATTERN = rf"\A{WHITESPACE_PATTERN}*+(?:NaN)?{WHITESPACE_PATTERN}*+\z"


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse `text` into a struct of `fields`. Return null unless it is exactly one JSON object with matching types.

    `from_json` stops after the first value and ignores trailing content. Wrapping the text in an array exposes
    that content, provided that the text does not close the array itself.
    """
    wrapped = F.concat(F.lit('{"items":['), text, F.lit('],"closed":true}'))
    schema = f"items array<struct<{fields}>>, closed boolean, corrupt string"
    parsed = F.from_json(
        wrapped, schema, {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    )

    def extract_single_item(wrapper: Column) -> Column:
        is_valid = (
            wrapper["closed"]
            & wrapper["corrupt"].isNull()
            & (F.size(wrapper["items"]) == 1)
        )
        return F.when(
            is_valid & ~_has_unmatched_closing_bracket(text), F.get(wrapper["items"], 0)
        )

    return evaluate_once(parsed, extract_single_item)


def quote_unsupported_numbers(text: Column) -> Column:
    """Quote the values that the parser would reject: bare `NaN` and very long numbers."""

    def quote_long_numbers(json_text: Column) -> Column:
        is_long = F.octet_length(json_text) > _LONG_NUMBER_MIN_CHARS
        return F.when(
            is_long, F.regexp_replace(json_text, _NEXT_LONG_NUMBER_PATTERN, '$1"$2"')
        ).otherwise(json_text)

    nan_quoted = F.when(
        text.contains("NaN"), F.regexp_replace(text, _NEXT_BARE_NAN_PATTERN, '$1"NaN"')
    ).otherwise(text)
    return evaluate_once(nan_quoted, quote_long_numbers)


def to_json_object(names: Sequence[str], keys: Sequence[str] | None = None) -> Column:
    """Serialize the named columns as a JSON object, keyed by column name or by `keys`. Null fields are included."""
    if not names:
        return F.lit("{}")
    members = ", ".join(
        f"{quoted(name)} AS {quoted(key)}"
        for name, key in zip(names, keys or names, strict=True)
    )
    return F.to_json(
        F.expr(f"struct({members})"), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def to_json_string(text: Column) -> Column:
    """Serialize `text` as a quoted, escaped JSON string."""
    return evaluate_once(
        F.to_json(F.array(text)),
        lambda encoded: F.substring(encoded, 2, F.length(encoded) - 2),
    )


def is_blank_cell(cell: Column) -> Column:
    """Check whether a CSV cell is null, blank or `NaN`."""
    return cell.isNull() | cell.rlike(_BLANK_CELL_PATTERN)


def cell_as_json(cell: Column) -> Column:
    """Serialize a CSV cell as JSON: a full-precision number if numeric, null if blank, otherwise a string."""
    return (
        F.when(cell.rlike(_SHORT_JSON_NUMBER_PATTERN), cell)
        .when(is_blank_cell(cell), "null")
        .when(to_number(cell).isNotNull(), _normalize_json_number(trim_space(cell)))
        .otherwise(to_json_string(cell))
    )


def _normalize_json_number(number: Column) -> Column:
    """Normalize forms that JSON forbids, such as `+007`, `.5` and `5.`, without casting to double."""
    unpadded = F.regexp_replace(number, r"\A\+?(-?)(?:0+(?=[0-9]))?", "$1")
    return F.regexp_replace(
        F.regexp_replace(unpadded, r"(?<![0-9])\.", "0."), r"\.(?![0-9])", ".0"
    )


def _has_unmatched_closing_bracket(text: Column) -> Column:
    """Check whether the bracket depth outside strings ever goes negative.

    Text without a `]` cannot close an array, so it is skipped.
    """
    brackets = F.split(
        F.regexp_replace(text, rf'{_JSON_STRING_PATTERN}|(?s:".*)|[^"\[\]{{}}]++', ""),
        "",
    )

    def update_depth(depth: Column, bracket: Column) -> Column:
        return (
            F.when(depth < 0, depth)
            .when(bracket.isin("[", "{"), depth + 1)
            .otherwise(depth - 1)
        )

    return text.contains("]") & (F.aggregate(brackets, F.lit(0), update_depth) < 0)
