"""Small test cases with hand-calculated expected results."""

from __future__ import annotations

import math

import pytest

from cardsieve import schemas
from cardsieve.models.base import ModelVersion
from cardsieve.models.explanation import explain_flags
from cardsieve.models.linear import LinearModel
from tests.support import (
    timestamp_at,
    create_df,
    make_record,
    collect_sorted_tuples,
    write_table,
)


def make_processed_table(*row_overrides):
    rows = [
        make_record(**{"id": i, "user_id": 7, "transaction_hash": f"h{i}", **overrides})
        for i, overrides in enumerate(row_overrides)
    ]
    return schemas.PROCESSED, rows


def test_flag_reasons_are_top_feature_contributions_relative_to_mean(spark):
    df = create_df(
        spark,
        "id int, b double, a double, c double",
        [(1, 4.0, 2.0, math.nan), (2, 0.0, None, 6.0)],
    )
    model = ModelVersion(
        "m", "1", LinearModel("logistic", -7.0, {"b": 1.0, "a": 2.0, "c": 1.0})
    )
    assert collect_sorted_tuples(
        explain_flags(df, model), "id", "reason_no", "feature", "value", "contribution"
    ) == [(1, 1, "a", 2, 2), (1, 2, "b", 4, 2)]
