"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from cardsieve.runtime import tuning
from cardsieve.schemas import PCA_FIELDS, WIRE_FIELDS, TableSchema

# Simulate a very large input: treat keys with just a few rows as skewed and disable size-based broadcasts.
LARGE_SCALE_CONF = {
    tuning.MIN_SLICE_ROWS: "1",
    tuning.BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

START = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(**offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from Monday 2024-01-01."""
    return START + timedelta(**offset)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_arrow_table(
    schema: TableSchema | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: TableSchema | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_table(
    data_dir: Path, schema: TableSchema, rows: Iterable[Mapping | tuple]
) -> None:
    pq.write_table(
        create_arrow_table(schema, rows), data_dir / f"{schema.name}.parquet"
    )


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select(columns) if columns else table
    indices_floats_last = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                (2,)
                if row[index] is None
                else (1,) if row[index] != row[index] else (0, row[index])
            )
            for index in indices_floats_last
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def make_sweep_params(names: Iterable[str], *default_names: str) -> list:
    """Build pytest parameters where only `default_names` run by default; the rest are marked `sweep`."""
    return [
        name if name in default_names else pytest.param(name, marks=pytest.mark.sweep)
        for name in names
    ]


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def make_record(serial: int = 0, **overrides: object) -> dict[str, object]:
    """Build a valid record keyed by storage column names, using `serial` to make it unique."""
    return {
        "time": float(serial),
        **dict.fromkeys(PCA_FIELDS, 0.5),
        "amount": 20.0,
        "is_fraud": 0,
        **overrides,
    }


def make_staged_row(
    row_id: int, serial: int | None = None, **overrides: object
) -> dict[str, object]:
    fields = {
        name: str(value)
        for name, value in make_record(row_id if serial is None else serial).items()
    }
    return {"row_id": row_id, **fields, **overrides}


def payload(serial: int = 0, **overrides: str | None) -> str:
    """Build a valid JSON message. Overrides are raw JSON text, and None removes a key."""
    fields = {
        **dict(zip(WIRE_FIELDS, map(json.dumps, make_record(serial).values()))),
        **overrides,
    }
    return (
        "{"
        + ", ".join(
            f'"{key}": {text}' for key, text in fields.items() if text is not None
        )
        + "}"
    )


def make_csv_line(serial: int = 0, **overrides: str) -> str:
    return ",".join(
        {
            **dict(zip(WIRE_FIELDS, map(str, make_record(serial).values()))),
            **overrides,
        }.values()
    )
