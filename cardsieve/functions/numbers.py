"""Strict parsing of numbers from strings.

A valid number is a finite ASCII decimal, with optional sign, exponent and surrounding whitespace. A plain cast
is more permissive: it also accepts `1d`, `0x1p3`, `NaN` and `Infinity`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.columns import columns_to_array, evaluate_once
from cardsieve.functions.text import WHITESPACE_PATTERN

AMOUNT_DECIMAL_TYPE = "decimal(12,2)"

# A string limited to these characters casts to double if and only if it is a valid decimal.
_DECIMAL_CHARS_PATTERN = "[-+.0-9eE]++"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN fails the comparison because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    return F.when(is_finite(value), value).otherwise(0.0)


def without_infinity(value: Column) -> Column:
    """Replace infinities with null, preserving NaN."""
    return F.when(F.abs(value) != math.inf, value)


def to_zero_filled_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles, replacing null and non-finite values with 0."""
    return F.transform(columns_to_array(names, "double"), finite_or_zero)


def to_number(text: Column) -> Column:
    """Parse a string as a finite double, or return null if it is invalid."""
    return evaluate_once(
        _extract_token(text, _DECIMAL_CHARS_PATTERN).try_cast("double"), finite_or_null
    )


def to_numbers(texts: Column, *, keep_nan: bool = False) -> Column:
    """Parse each array element as `to_number` does. With `keep_nan`, the string `NaN` is parsed as NaN."""
    pattern = f"{_DECIMAL_CHARS_PATTERN}|NaN" if keep_nan else _DECIMAL_CHARS_PATTERN
    values = F.transform(
        texts, lambda text: _extract_token(text, pattern).try_cast("double")
    )
    return F.transform(values, without_infinity)


def to_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer with no decimal point or exponent, or return null if it is invalid."""
    return evaluate_once(
        _extract_token(text, "[-+]?[0-9]++"),
        lambda digits: F.when(digits != "", digits.try_cast("bigint")),
    )


def to_cents(text: Column, value: Column) -> Column:
    """Round an amount half up to two decimal places, given its raw `text` and parsed `value`.

    Return null if it is not numeric or overflows the decimal type. Rounding uses the original digits because
    the double may lie on the other side of a half cent. Near-zero amounts short-circuit to 0, as rescaling a
    string like `1e-99999999` would take minutes.
    """
    rounded = _extract_token(text, _DECIMAL_CHARS_PATTERN).try_cast(AMOUNT_DECIMAL_TYPE)
    return F.when(F.abs(value) < 0.001, F.lit(0).cast(AMOUNT_DECIMAL_TYPE)).when(
        is_finite(value), rounded
    )


def _extract_token(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches `pattern`, otherwise an empty string."""
    return F.regexp_extract(
        text, rf"\A{WHITESPACE_PATTERN}*+({pattern}){WHITESPACE_PATTERN}*+\z", 1
    )
