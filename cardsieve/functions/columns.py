"""Helpers for building expressions over many columns.

A record has 31 fields. Repeating an expression for each of them yields generated methods too large for the
JVM to compile, which then run several times slower, so per-field work is done on an array instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    return F.col(quoted(value)) if isinstance(value, str) else value


def columns_to_array(
    names: Iterable[str], element_type: str, struct_name: str | None = None
) -> Column:
    """Combine the named columns, or fields of the struct `struct_name`, into an array of `element_type`."""
    prefix = f"{quoted(struct_name)}." if struct_name else ""
    elements = ", ".join(
        f"CAST({prefix}{quoted(name)} AS {element_type})" for name in names
    )
    return F.expr(f"CAST(array({elements}) AS array<{element_type}>)")


def string_array_literal(strings: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    escaped = (text.replace("\\", "\\\\").replace("'", "\\'") for text in strings)
    elements = ", ".join(f"'{text}'" for text in escaped)
    return F.expr(f"CAST(array({elements}) AS array<string>)")


def array_to_struct(array_name: str, names: Iterable[str]) -> Column:
    """Convert an array column to a struct with the given field names."""
    fields = ", ".join(
        f"{array_name}[{index}] AS {quoted(name)}" for index, name in enumerate(names)
    )
    return F.expr(f"struct({fields})")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def first_failed_rule(rules: Iterable[tuple[str, Column]]) -> Column:
    """Return the name of the first rule whose failure condition is true, or null."""
    return F.coalesce(*(F.when(failed, name) for name, failed in rules))


def all_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all rules whose failure condition is true."""
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in rules.items()))
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def to_double_struct(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct of doubles, which a pandas UDF receives as one DataFrame."""
    return F.expr(
        f"struct({', '.join(f'double({quoted(name)}) AS {quoted(name)}' for name in names)})"
    )
