"""Test column expressions against Python's built-in parsers and hand-picked cases."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
import re
from datetime import UTC, datetime
from decimal import Decimal

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsieve.functions.amounts import amount_category, amount_log1p
from cardsieve.functions.hashing import transaction_hash
from cardsieve.functions.instants import (
    hour_start,
    parse_instant,
    utc_date,
    utc_hour,
    utc_weekday,
)
from cardsieve.functions.json_text import cell_as_json
from cardsieve.functions.numbers import to_cents, to_integer, to_number
from cardsieve.functions.text import split_csv_line, trim_space
from tests.support import timestamp_at, configured, create_df

# Each example runs a Spark job, so use a few examples with many values each.
few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, data_type, values, column_fn):
    return (
        create_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(column_fn(F.col("x")))
        .toArrow()[0]
        .to_pylist()
    )


def assert_cases(spark, data_type, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, data_type, cases, column_fn))) == cases


@few_large_examples
@given(
    st.lists(st.text("0123456789+-.eEdfxN \t ٣", max_size=6), min_size=60, max_size=200)
)
@example(
    [
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1e-999",
        "　+.5e1 ",
        "5.",
        "1\r\n",
        "1,5",
        "\x011",
    ]
)
def test_to_number_accepts_only_finite_ascii_decimals(spark, texts):
    def reference_to_number(text):
        if re.fullmatch(
            r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", text.strip()
        ) and math.isfinite(float(text)):
            return float(text)
        return None

    assert evaluate(spark, "string", texts, to_number) == [
        reference_to_number(text) for text in texts
    ]


def test_to_integer_rejects_decimals_and_int64_overflow(spark):
    cases = {
        " +7\t": 7,
        "007": 7,
        "7.0": None,
        "1e3": None,
        "": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    for ansi in ("true", "false"):
        with configured(spark, {"spark.sql.ansi.enabled": ansi}):
            assert_cases(spark, "string", to_integer, cases)


def test_to_cents_rounds_from_original_decimal_string(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        "1.5e2": Decimal("150"),
        "1e-99999999": Decimal("0"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "abc": None,
    }
    assert_cases(spark, "string", lambda text: to_cents(text, to_number(text)), cases)


@few_large_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False),
        min_size=60,
        max_size=200,
    )
)
@example([2e23, 1e23, 2.82879384806159e17, 0.001, 9e-4, 9999999.0, 1e7, -0.0, 2.0**60])
def test_transaction_hash_uses_shortest_double_representation(spark, values):
    def format_shortest(value):
        if value == 0 or 1e-3 <= abs(value) < 1e7:
            return repr(value)
        return (
            np.format_float_scientific(value, trim="0", exp_digits=1)
            .replace("e+", "E")
            .replace("e", "E")
        )

    df = create_df(spark, "x double, is_fraud int", [(value, 1) for value in values])
    hashes = df.select(transaction_hash(fields=["x"])).toArrow()[0].to_pylist()
    mismatches = [
        value
        for value, actual in zip(values, hashes)
        if actual != hashlib.md5(f"{format_shortest(value)},1".encode()).hexdigest()
    ]
    assert not mismatches


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=5), min_size=2, max_size=5),
        min_size=30,
        max_size=100,
    )
)
def test_split_csv_line_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate(spark, "string", buffer.getvalue().splitlines(), split_csv_line)
        == rows
    )


def test_split_csv_line_returns_null_for_malformed_quotes(spark):
    assert (
        evaluate(spark, "string", ['"open', 'a"b,c', '"a"b', '"a" ,b'], split_csv_line)
        == [None] * 4
    )


def test_very_long_strings_are_not_truncated(spark):
    escaped_field = '"" ' * 300_000
    assert evaluate(spark, "string", [f'1,"{escaped_field}"'], split_csv_line) == [
        ["1", '" ' * 300_000]
    ]
    spaced_text = "a" + " " * 500_000 + "b"
    assert evaluate(spark, "string", [f" {spaced_text}\t"], trim_space) == [spaced_text]


def test_converts_cells_to_typed_json_values(spark):
    cases = {
        "+007": 7,
        "-.5": -0.5,
        "5.": 5.0,
        "5.e1": 50.0,
        " 00.10\t": 0.1,
        "9007199254740993": 9007199254740993,
        "": None,
        "NaN": None,
        None: None,
        "1e999": "1e999",
        ' a"\\\té': ' a"\\\té',
    }
    decoded = [
        json.loads(text) for text in evaluate(spark, "string", cases, cell_as_json)
    ]
    assert [(value, type(value)) for value in decoded] == [
        (value, type(value)) for value in cases.values()
    ]


def test_timestamps_are_parsed_as_utc_unless_offset_is_given(spark):
    cases = {
        "2024-01-02": timestamp_at(days=1),
        " 2024-01-01 10:00:00\t": timestamp_at(hours=10),
        "2024-01-01T10:00:00.1234569Z": timestamp_at(hours=10, microseconds=123456),
        "2024-01-01T10:00:00+05:30": timestamp_at(hours=4.5),
        **dict.fromkeys(
            [
                "2024-02-30",
                "2024-01-01 24:00:00",
                "2024-1-1",
                "2024-01-01 10:00",
                "now",
                "",
                None,
            ]
        ),
    }
    assert_cases(spark, "string", parse_instant, cases)


def test_date_functions_use_utc_for_pre_epoch_timestamps(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    for column_fn, expected in (
        (utc_date, timestamp.date()),
        (utc_hour, 23),
        (utc_weekday, 2),
        (lambda value: utc_weekday(value, sunday_first=True), 3),
        (hour_start, datetime(1969, 12, 31, 23, tzinfo=UTC)),
    ):
        assert evaluate(spark, "timestamp", [timestamp, None], column_fn) == [
            expected,
            None,
        ]


def test_amount_features_handle_boundary_values(spark):
    categories = {
        -5.0: "Low",
        9.99: "Low",
        10.0: "Medium",
        99.99: "Medium",
        100.0: "High",
        None: "Unknown",
        math.nan: "Unknown",
    }
    assert_cases(
        spark, "double", lambda amount: amount_category(amount, 10, 100), categories
    )
    assert_cases(
        spark,
        "double",
        amount_log1p,
        {0.0: 0.0, -1.0: None, -2.0: None, None: None, math.nan: None},
    )
