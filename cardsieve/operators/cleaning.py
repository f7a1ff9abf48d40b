"""Data cleaning transformations, and the strict and lenient pipelines built from them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import columns_to_array, as_column, quoted
from cardsieve.functions.numbers import to_numbers
from cardsieve.functions.text import trim_space
from cardsieve.operators.dedup import first_per_key
from cardsieve.operators.projection import with_computed_columns
from cardsieve.schemas import NUMERIC_FIELDS, RECORD_FIELDS, WIRE_TO_STORAGE_NAMES


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip whitespace from column names. Raise `ValueError` if the trimmed names collide."""
    names = [name.strip() for name in df.columns]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"column names collide once trimmed: {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)


def rename_to_storage_columns(df: DataFrame) -> DataFrame:
    """Rename `Time`, `V1`..`V28`, `Amount` and `Class` to match the storage schema."""
    return df.toDF(*(WIRE_TO_STORAGE_NAMES.get(name, name) for name in df.columns))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim Unicode whitespace from every string column, preserving nulls."""
    return df.withColumns(
        {name: trim_space(as_column(name)) for name in _text_columns(df)}
    )


def with_parsed_numbers(
    df: DataFrame, columns: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Add a `numbers` struct with each of `columns` parsed as a double.

    A field is null if the value is null, NaN or a non-numeric string, or if the column is missing.
    """
    existing_columns = set(df.columns)
    string_columns = _text_columns(df)
    columns_to_parse = [name for name in columns if name in string_columns]

    def field_sql(name: str) -> str:
        if name in columns_to_parse:
            return f"_parsed[{columns_to_parse.index(name)}]"
        return (
            f"nanvl(CAST({quoted(name)} AS double), NULL)"
            if name in existing_columns
            else "CAST(NULL AS double)"
        )

    parsed_df = (
        with_computed_columns(
            df, _parsed=to_numbers(columns_to_array(columns_to_parse, "string"))
        )
        if columns_to_parse
        else df
    )
    fields = ", ".join(f"{field_sql(name)} AS {quoted(name)}" for name in columns)
    return parsed_df.withColumn("numbers", F.expr(f"struct({fields})")).drop("_parsed")


def cast_numeric_columns(
    df: DataFrame, columns: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Cast `columns` to double, skipping missing columns. Non-numeric values become null."""
    select_exprs = [
        f"numbers.{quoted(name)}" if name in columns else quoted(name)
        for name in df.columns
    ]
    return with_parsed_numbers(df, columns).selectExpr(*select_exprs)


def count_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an expression that counts each row's null or NaN values in `columns`."""
    dtypes = dict(df.dtypes)
    value_exprs = (
        (
            f"nanvl({quoted(name)}, NULL)"
            if dtypes[name] in ("double", "float")
            else quoted(name)
        )
        for name in columns
    )
    return F.expr(" + ".join(["0", *(f"int({expr} IS NULL)" for expr in value_exprs)]))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`."""
    return (
        with_computed_columns(df, _gaps=count_missing(df, columns))
        .filter("_gaps = 0")
        .drop("_gaps")
    )


def fill_missing(df: DataFrame, numeric: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Fill null and NaN with 0 in existing `numeric` columns, and null strings with the empty string."""
    return df.fillna(
        0, [quoted(name) for name in df.columns if name in numeric]
    ).fillna("")


def filter_valid_labels(df: DataFrame) -> DataFrame:
    """Keep rows whose numeric label is 0 or 1. Return the input unchanged if it has no label column."""
    if "is_fraud" not in df.columns:
        return df
    return df.filter("is_fraud = 0 OR is_fraud = 1").withColumn(
        "is_fraud", F.col("is_fraud").cast("smallint")
    )


def drop_duplicate_rows(df: DataFrame, row_id: str | None = None) -> DataFrame:
    """Deduplicate on all columns except `row_id`, keeping the row with the lowest `row_id`."""
    if row_id is None:
        return df.distinct()
    return first_per_key(df, [name for name in df.columns if name != row_id], [row_id])


def clean_strict(
    df: DataFrame,
    numeric: Sequence[str] = RECORD_FIELDS,
    required: Sequence[str] = RECORD_FIELDS,
    row_id: str | None = None,
) -> DataFrame:
    """Trim column names and strings, cast the `numeric` columns, drop incomplete rows, then deduplicate."""
    typed_df = trim_strings(cast_numeric_columns(normalize_column_names(df), numeric))
    return drop_duplicate_rows(drop_missing(typed_df, required), row_id)


def clean_lenient(df: DataFrame) -> DataFrame:
    """Fill missing values instead of dropping rows. Only rows without a valid label are dropped.

    `filled_cells` counts the numeric values in each row that were filled with 0.
    """
    typed_df = cast_numeric_columns(
        rename_to_storage_columns(normalize_column_names(df))
    )
    missing_count = count_missing(
        typed_df, [name for name in typed_df.columns if name in NUMERIC_FIELDS]
    )
    return fill_missing(
        filter_valid_labels(typed_df).withColumn("filled_cells", missing_count)
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]
