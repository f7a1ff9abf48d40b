"""Tests that sliced windows match standard Spark windows and keep slice sizes bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)
from tests.support import assert_same_rows

NUM_ROWS = 6_000
ORDER_COLUMNS = ["moment", "id"]


@pytest.fixture
def rows(spark, as_if_huge):
    """Create skewed rows: half share one user, a sixth have a null user, and a third share one `moment` value."""
    return spark.range(NUM_ROWS, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'busy' WHEN id % 3 > 0 THEN string(id % 101) END AS user",
        "CASE WHEN id % 3 = 1 THEN 40 WHEN id % 17 > 0 THEN pmod(hash(id), 90) END AS moment",
        "if(id % 7 = 0, NULL, pmod(hash(id, 1), 1000) / 10D) AS amount",
    )


def compute_sliced_windows(df, slice_plan, lookback_rows):
    cumulative_measures = {
        "total": Measure(F.sum, "amount"),
        "peak": Measure(F.max, "amount"),
    }
    rolling_measures = {
        "mean": Measure(F.avg, "amount"),
        "count": Measure(F.count, "amount"),
    }
    return with_lookback_aggregates(
        df,
        slice_plan,
        totals=cumulative_measures,
        recent=rolling_measures,
        depth=lookback_rows,
    )


def compute_reference_windows(df, keys, lookback_rows):
    base_window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    cumulative_window = base_window.rowsBetween(Window.unboundedPreceding, -1)
    rolling_window = base_window.rowsBetween(-lookback_rows, -1)
    measures = {
        "total": (F.sum, cumulative_window),
        "peak": (F.max, cumulative_window),
        "mean": (F.avg, rolling_window),
        "count": (F.count, rolling_window),
    }
    return df.withColumns(
        {
            name: aggregate("amount").over(window)
            for name, (aggregate, window) in measures.items()
        }
    )


@pytest.mark.parametrize(
    ("keys", "depth"), [(["user"], 1), (["user"], 5), ([], 5), ([], 700)]
)
def test_sliced_window_matches_standard_window(rows, keys, depth):
    slice_plan = plan_group_slices(rows, keys, ORDER_COLUMNS)
    assert slice_plan.cuts > 10
    assert_same_rows(
        compute_sliced_windows(rows, slice_plan, depth),
        compute_reference_windows(rows, keys, depth),
    )


def test_sliced_window_handles_short_and_empty_slices(rows):
    sparse_df = rows.filter("id % 97 = 0")
    assert_same_rows(
        compute_sliced_windows(
            sparse_df, plan_group_slices(rows, ["user"], ORDER_COLUMNS), 5
        ),
        compute_reference_windows(sparse_df, ["user"], 5),
    )


@pytest.mark.parametrize("keys", [["user"], []])
def test_slice_sizes_are_bounded_under_skew(rows, keys):
    slice_sizes_df = rows.groupBy(
        *keys, plan_group_slices(rows, keys, ORDER_COLUMNS).number
    ).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 16


def test_empty_input(rows):
    empty_df = rows.limit(0)
    assert compute_sliced_windows(
        empty_df, plan_group_slices(empty_df, [], ORDER_COLUMNS), 5
    ).isEmpty()
