"""Tests for edge cases in record decoding, validation and cleaning. All malformed input is synthetic."""

from __future__ import annotations

import json
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.operators import cleaning
from cardsieve.operators.messages import (
    REJECT_REASONS,
    decode_and_validate_for_raw,
    decode,
    encode,
    producer_reject_reason,
)
from cardsieve.operators.validation import (
    with_validation_flags,
    split_valid_invalid,
    summarize_validation,
    value_rules,
)
from cardsieve.schemas import RECORD_FIELDS
from tests.support import (
    assert_same_rows,
    create_df,
    make_staged_row,
    payload,
    make_record,
    collect_sorted_tuples,
)


def decode_payloads(spark, payloads, *columns):
    messages_df = create_df(spark, "payload string", [(text,) for text in payloads])
    return [
        tuple(row)
        for row in decode_and_validate_for_raw(messages_df).select(*columns).collect()
    ]


def test_producer_validation_is_more_lenient_than_raw_validation(spark):
    cases = {
        payload(Time="0", Amount="0"): (None, None),
        payload(V7=None): ("missing_fields", "missing_fields"),
        payload(V7="null"): (None, "not_numeric"),
        payload(V7='"abc"'): (None, "not_numeric"),
        payload(Time="-1", Amount="-1"): ("negative_time", "negative_time"),
        payload(Amount="null"): ("type_error", "not_numeric"),
        payload(Amount="NaN"): (None, "not_numeric"),
        payload(Amount="1e999"): ("type_error", "not_numeric"),
        payload(Amount="1e10"): (None, "amount_precision"),
        payload(Class="2"): ("bad_class", "bad_label"),
        payload(Class="-0.9"): (None, "bad_label"),
        payload(Class='"1.0"'): (None, None),
    }
    assert decode_payloads(spark, cases, producer_reject_reason(), "reason") == list(
        cases.values()
    )
    assert {*value_rules(), *(reason for _, reason in cases.values() if reason)} <= set(
        REJECT_REASONS
    )


def test_payload_must_be_single_well_formed_json_object(spark):
    valid_payload = payload()
    invalid_payloads = [
        f"{valid_payload}{valid_payload}",
        f"{valid_payload},{valid_payload}",
        f"{valid_payload}]",
        f'{valid_payload}],"x":[1',
        f'{valid_payload}],"closed":true}} junk',
        f'1],"items":[{valid_payload}',
        valid_payload.replace('"', "'"),
        valid_payload[:-1] + ",}",
        payload(V1="Infinity"),
        payload(V1="01"),
        "7",
        " ",
    ]
    assert decode_payloads(
        spark, [f" {valid_payload}\n", "{}", *invalid_payloads], "is_object"
    ) == [(True,)] * 2 + [(False,)] * len(invalid_payloads)


def test_object_detection_matches_python_json_on_fuzzed_payloads(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, payloads = random.Random(3), []
    fragments = [
        *'{}[],:"\\ 1',
        "NaN",
        '"x":',
        '],"x":[',
        '],"closed":true}',
        '"items":[',
        "{}",
        "",
    ]
    for _ in range(5_000):
        text = rng.choice(
            [
                '{"Time":1,"a":[1,{"b":"]}\\""}],"V1":NaN}',
                '{"Amount":2}',
                '{"m":"[[","k":[[]]}',
            ]
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.choice([0, len(text), rng.randrange(len(text))])
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randrange(2) :]
            )
        payloads.append(text)
    decoded_df = decode(
        create_df(spark, "payload string", [(text,) for text in payloads])
    )
    assert [
        text
        for text, is_object in collect_sorted_tuples(decoded_df, "payload", "is_object")
        if is_object != is_json_object(text)
    ] == []
    assert sum(map(is_json_object, payloads)) > 100


def test_decodes_arbitrary_length_numbers(spark):
    long_number = "1.004" + "9" * 1_200
    payloads = [
        payload(Amount=long_number, user_id="7"),
        payload(more=f"[-{long_number}e1, true]"),
        payload(V1=f"0{long_number}"),
    ]
    assert decode_payloads(
        spark, payloads, "reason", "cents", "user_id", "extra_keys"
    ) == [
        (None, Decimal("1.00"), 7, []),
        (None, Decimal(20), None, ["more"]),
        ("malformed", None, None, None),
    ]


def test_duplicate_json_keys_use_last_value(spark):
    payloads = [
        payload(user_id="1")[:-1] + ', "Amount": 3, "user_id": 2}',
        payload(user_id="1")[:-1] + ', "Amount": "x", "user_id": "y"}',
    ]
    assert decode_payloads(
        spark, payloads, "numbers.amount", "user_id", "extra_keys"
    ) == [(3.0, 2, []), (None, None, [])]


def test_amounts_are_rounded_from_exact_decimal_text(spark):
    amounts = {
        "1.005": "1.01",
        "1.00499999999999999999": "1.00",
        '"1.00499999999999999999"': "1.00",
        '" 1.005"': "1.01",
        "1e-99999999": "0",
    }
    assert decode_payloads(
        spark, [payload(Amount=text) for text in amounts], "cents"
    ) == [(Decimal(rounded_amount),) for rounded_amount in amounts.values()]


def test_encode_decode_round_trip(spark):
    rows = [
        make_record(1, v1=None, user_id=2**62),
        make_record(2, v2=1 / 3, v3=1e-300, is_fraud=1),
    ]
    records_df = create_df(spark, schemas.PROCESSED, rows).select(
        *RECORD_FIELDS, "user_id"
    )
    decoded_df = decode(encode(records_df).select("payload"))
    assert_same_rows(
        decoded_df.select("numbers.*", "user_id"),
        records_df.withColumn("is_fraud", F.col("is_fraud").cast("double")),
    )
    assert collect_sorted_tuples(decoded_df, "missing_keys") == [([],), ([],)]


def test_valid_invalid_split_preserves_every_row(spark):
    df = create_df(
        spark,
        schemas.STAGED,
        [
            make_staged_row(1, amount=" 5\t"),
            make_staged_row(2),
            make_staged_row(3, serial=2),
            make_staged_row(4, v9=None),
        ],
    )
    valid_df, invalid_df = split_valid_invalid(with_validation_flags(df))
    assert collect_sorted_tuples(
        invalid_df, "row_id", "is_duplicate", "not_numeric"
    ) == [(3, True, False), (4, False, True)]
    assert_same_rows(valid_df.union(invalid_df.select(df.columns)), df)


def test_validation_summary_lists_missing_and_unexpected_columns(spark):
    df = (
        create_df(spark, schemas.STAGED, [make_staged_row(1)])
        .drop("v10", "v2", "memo")
        .withColumn("Zone", F.lit("a"))
    )
    summary = summarize_validation(df).first()
    assert (
        summary.missing_columns,
        summary.unexpected_columns,
        summary.type_errors,
    ) == ("v10,v2", "Zone,created_at,row_id,user_id", 1)


def test_cleaning_trims_column_names_and_is_idempotent(spark):
    df = create_df(
        spark,
        "` a.b ` string, note string",
        [(" 1", "x "), ("1.0", "\tx"), ("NaN", "y"), ("2", None)],
    )
    cleaned_df = cleaning.clean_strict(df, numeric=["a.b"], required=["a.b"])
    assert (cleaned_df.columns, collect_sorted_tuples(cleaned_df)) == (
        ["a.b", "note"],
        [(1.0, "x"), (2.0, None)],
    )
    assert_same_rows(
        cleaning.clean_strict(cleaned_df, numeric=["a.b"], required=["a.b"]), cleaned_df
    )


def test_column_name_collision_after_trimming_raises(spark):
    with pytest.raises(ValueError, match="collide.*amount"):
        cleaning.normalize_column_names(
            create_df(spark, "amount int, `amount ` int", [])
        )


def test_lenient_cleaning_accepts_wire_format_names_and_missing_columns(spark):
    df = create_df(
        spark,
        "` Amount` double, V1 string, note string",
        [(math.nan, "x", None), (2.0, "3", " a")],
    )
    cleaned_df = cleaning.clean_lenient(df)
    assert (cleaned_df.columns, collect_sorted_tuples(cleaned_df)) == (
        ["amount", "v1", "note", "filled_cells"],
        [(0.0, 0.0, "", 2), (2.0, 3.0, " a", 0)],
    )
