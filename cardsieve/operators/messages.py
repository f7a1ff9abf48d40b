"""Encode, decode and validate the transaction topic's JSON messages, in batch or streaming queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import (
    columns_to_array,
    first_failed_rule,
    string_array_literal,
    array_to_struct,
)
from cardsieve.functions.instants import parse_instant
from cardsieve.functions.json_text import (
    to_json_object,
    parse_json_object,
    quote_unsupported_numbers,
)
from cardsieve.functions.numbers import (
    AMOUNT_DECIMAL_TYPE,
    finite_or_null,
    to_numbers,
    without_infinity,
)
from cardsieve.operators.projection import with_computed_columns
from cardsieve.operators.validation import record_reject_reason, value_rules
from cardsieve.schemas import RECORD_FIELDS, WIRE_FIELDS

MALFORMED = "malformed"
MISSING_FIELDS = "missing_fields"
# All reject reasons that `decode_and_validate_for_raw` can produce.
REJECT_REASONS = (
    MALFORMED,
    MISSING_FIELDS,
    "not_numeric",
    "bad_label",
    "negative_time",
    "negative_amount",
    "amount_precision",
)

_NUMERIC_SCHEMA = ", ".join(
    [*(f"{key} double" for key in WIRE_FIELDS), "user_id bigint", "created_at string"]
)
_STRING_SCHEMA = ", ".join(
    f"{key} string" for key in (*WIRE_FIELDS, "user_id", "created_at")
)


def encode(
    records: DataFrame, extra_columns: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Serialize each typed row to a JSON `payload` of its record fields, by wire name, and `extra_columns`."""
    return records.withColumn(
        "payload",
        to_json_object(
            [*RECORD_FIELDS, *extra_columns], keys=[*WIRE_FIELDS, *extra_columns]
        ),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse each `payload` into the columns below. If `is_object` is false, the others are null.

    - `is_object`: whether the payload is a single well-formed JSON object. Unquoted NaN is allowed.
    - `numbers`: a struct of the record's fields. Each is null unless it is a finite number, quoted or not.
    - `values`: the same fields as an array, with NaN preserved.
    - `cents`: the amount rounded half up to cents from its original digits, or null on overflow.
    - `user_id`: the user id, if it is an unquoted integer. `stated_at`: the timestamp parsed from `created_at`.
    - `missing_keys` and `extra_keys`: arrays of top-level keys. A key with a null value counts as present.
    """
    payload = F.col("payload")
    numeric_struct = F.col("_plain")
    string_struct = F.col("_loose")

    # Most messages have unquoted numbers, which parse several times faster. The rest fall back to the string schema.
    parsed = with_computed_columns(
        messages, _plain=parse_json_object(payload, _NUMERIC_SCHEMA)
    )
    parsed = with_computed_columns(
        parsed,
        _loose=F.when(
            numeric_struct.isNull(),
            parse_json_object(quote_unsupported_numbers(payload), _STRING_SCHEMA),
        ),
    )
    numeric_values = F.transform(
        columns_to_array(WIRE_FIELDS, "double", "_plain"), without_infinity
    )
    fallback_values = to_numbers(
        columns_to_array(WIRE_FIELDS, "string", "_loose"), keep_nan=True
    )
    parsed = with_computed_columns(
        parsed,
        values=F.when(numeric_struct.isNotNull(), numeric_values).when(
            string_struct.isNotNull(), fallback_values
        ),
        user_id=F.when(
            string_struct.isNotNull(),
            _parse_unquoted_user_id(payload, string_struct["user_id"]),
        ).otherwise(numeric_struct["user_id"]),
        _stated_at=F.coalesce(
            numeric_struct["created_at"], string_struct["created_at"]
        ),
    )
    parsed = with_computed_columns(
        parsed.drop("_plain", "_loose"), _finite=F.transform("values", finite_or_null)
    )

    is_object = F.col("values").isNotNull()
    keys = F.json_object_keys(quote_unsupported_numbers(payload))
    is_complete = F.size(F.array_compact("values")) == len(WIRE_FIELDS)
    missing_keys = F.when(is_complete, string_array_literal([])).otherwise(
        F.array_except(string_array_literal(WIRE_FIELDS), keys)
    )
    extra_keys = F.sort_array(
        F.array_except(keys, string_array_literal([*WIRE_FIELDS, "user_id"]))
    )
    return parsed.withColumns(
        {
            "is_object": is_object,
            "numbers": array_to_struct("_finite", RECORD_FIELDS),
            "cents": _round_to_cents(
                payload, F.col("_finite")[RECORD_FIELDS.index("amount")]
            ),
            "stated_at": parse_instant(F.col("_stated_at")),
            "missing_keys": F.when(is_object, missing_keys),
            "extra_keys": F.when(is_object, extra_keys),
        }
    ).drop("_finite", "_stated_at")


def producer_reject_reason() -> Column:
    """Return the first rule a decoded message fails under the producer's lenient validation, or null."""
    values = (
        F.col("values")[RECORD_FIELDS.index(name)]
        for name in ("time", "amount", "is_fraud")
    )
    return F.coalesce(
        first_failed_rule(_structure_rules()), record_reject_reason(*values)
    )


def decode_and_validate(messages: DataFrame) -> DataFrame:
    """Decode messages and add `reason`: the first failed structure or value rule, or null if valid."""
    return with_computed_columns(
        decode(messages),
        reason=first_failed_rule([*_structure_rules(), *value_rules().items()]),
    )


def decode_and_validate_for_raw(messages: DataFrame) -> DataFrame:
    """Apply `decode_and_validate`, and also reject amounts that overflow the raw table's decimal type."""
    overflow_reason = F.when(F.col("cents").isNull(), "amount_precision")
    return decode_and_validate(messages).withColumn(
        "reason", F.coalesce("reason", overflow_reason)
    )


def payload_if_rejected() -> Column:
    """Return the payload for rejected messages and null otherwise, to keep batches small."""
    return F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")


def _structure_rules() -> list[tuple[str, Column]]:
    return [
        (MALFORMED, ~F.col("is_object")),
        (MISSING_FIELDS, F.size("missing_keys") > 0),
    ]


def _parse_unquoted_user_id(payload: Column, string_value: Column) -> Column:
    """Return `user_id` if it is an unquoted integer, or null.

    Both parses must agree: parsing as a string hides quotes, while parsing as an integer ignores a later
    duplicate key of another type.
    """
    integer_value = F.from_json(quote_unsupported_numbers(payload), "user_id bigint")[
        "user_id"
    ]
    return F.when(
        integer_value.cast("string") == string_value, string_value.try_cast("bigint")
    )


def _round_to_cents(payload: Column, amount: Column) -> Column:
    """Round `amount` to cents. Near a half cent, reparse it as a decimal to avoid floating-point error."""
    is_near_half_cent = F.abs(F.pmod(amount * 100, 1) - 0.5) < 0.01
    decimal_amount = F.from_json(
        quote_unsupported_numbers(payload), f"Amount {AMOUNT_DECIMAL_TYPE}"
    )["Amount"]
    return F.coalesce(
        F.when(is_near_half_cent, decimal_amount), amount.try_cast(AMOUNT_DECIMAL_TYPE)
    )
