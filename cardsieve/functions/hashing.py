"""Content hashes that identify a record across redeliveries and formatting differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.columns import columns_to_array, evaluate_once, quoted
from cardsieve.schemas import NUMERIC_FIELDS

# Numeric fields in the extended fingerprint, in hash order. Time and amount appear twice.
FINGERPRINT_FIELDS = (*NUMERIC_FIELDS[:-1], "time", "amount", "amount")

_LONG_MANTISSA_PATTERN = "[0-9]{15}E"


def transaction_hash(
    struct_name: str | None = None, fields: Sequence[str] = NUMERIC_FIELDS
) -> Column:
    """Return the hex MD5 of the numeric `fields` and the label, joined by commas.

    Numbers are serialized as the shortest string that round-trips to the same double. Nulls, and labels other
    than 0 and 1, become empty strings. Values are read from top-level columns, or from the struct `struct_name`.
    """
    label = F.col(f"{struct_name}.is_fraud" if struct_name else "is_fraud")
    label_text = F.when(label == 0, "0").when(label == 1, "1").otherwise("")
    numbers = F.array_join(
        columns_to_array(fields, "double", struct_name).cast("array<string>"), ",", ""
    )
    return F.md5(
        F.concat_ws(",", evaluate_once(numbers, _normalize_double_strings), label_text)
    )


def fingerprint(struct_name: str | None = None) -> Column:
    """Return the extended hash used as the key for the table of leniently processed rows."""
    return transaction_hash(struct_name, FINGERPRINT_FIELDS)


def text_digest(names: Sequence[str]) -> Column:
    """Return the SHA-256 of the named columns' exact text, to shuffle 32 bytes instead of the whole row."""
    return F.unhex(F.sha2(F.to_json(columns_to_array(names, "string")), 256))


def value_digest(names: Sequence[str], struct_name: str | None = None) -> Column:
    """Return a 128-bit hash of numeric columns as a struct of two longs, a 16-byte key for shuffles or state.

    Equal numbers have the same hash regardless of type, and null is treated as NaN. Values are read from
    top-level columns, or from the struct `struct_name`.
    """
    prefix = f"{quoted(struct_name)}." if struct_name else ""
    values = ", ".join(
        f"coalesce(double({prefix}{quoted(name)}), double('NaN'))" for name in names
    )
    return F.expr(
        f"struct(xxhash64(1, {values}) AS high, xxhash64(2, {values}) AS low)"
    )


def _normalize_double_strings(joined: Column) -> Column:
    """Drop the extra digits that Java before version 19 prints for some doubles.

    Those versions format 2e23 as 1.9999999999999998E23, so hashes would otherwise depend on the JVM version.
    """
    normalized = F.transform(
        F.split(joined, ","),
        lambda text: F.when(
            text.rlike(_LONG_MANTISSA_PATTERN), _to_shortest_scientific(text)
        ).otherwise(text),
    )
    has_long_mantissa = joined.contains("E") & joined.rlike(_LONG_MANTISSA_PATTERN)
    return F.when(has_long_mantissa, F.array_join(normalized, ",")).otherwise(joined)


def _to_shortest_scientific(text: Column) -> Column:
    value = text.try_cast("double")
    candidates = F.array(
        *(F.format_string(f"%.{precision}e", value) for precision in (14, 15, 16))
    )
    shortest = F.get(
        F.filter(candidates, lambda candidate: candidate.try_cast("double") == value), 0
    )
    return F.coalesce(
        F.regexp_replace(shortest, r"(?<=[0-9])0*e\+?(-?)0*", "E$1"), text
    )
