"""Test that approximate results are within their documented error bounds of the exact values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cardsieve.operators.sketches import find_heavy_hitter_users
from cardsieve.queries import drift, monitoring, statistics
from cardsieve.queries.drift_sql import DETECT_FEATURE_DRIFT
from cardsieve.queries.periods import BASELINE_END
from cardsieve.schemas import MODEL_INPUTS
from tests.support import run_sql, collect_sorted_tuples


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return data_root / "sf0.1" if request.param == "sample" else awkward_dir


def assert_near_rank(estimate, values, quantile):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_quantile_edges_are_within_rank_error(spark, data_dir):
    transactions = pd.read_parquet(data_dir / "processed_transactions.parquet")
    baseline = {
        name: transactions[name][
            (transactions.created_at < BASELINE_END) & np.isfinite(transactions[name])
        ]
        for name in MODEL_INPUTS
    }
    actual = (
        drift.approx_quantile_edges(spark, str(data_dir))
        .toPandas()
        .sort_values("decile")
    )
    assert set(actual.feature) == {
        name for name, values in baseline.items() if len(values)
    }
    for name, deciles in actual.groupby("feature"):
        values, edges = baseline[name], list(deciles.edge)
        assert (len(edges), set(deciles.n_values)) == (11, {len(values)})
        assert (edges[0], edges[10], edges) == (
            values.min(),
            values.max(),
            sorted(edges),
        )
        for decile, edge in enumerate(edges):
            assert_near_rank(edge, values, decile / 10)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_feature_drift_is_within_error_bound(spark, data_root, scale):
    exact = (
        run_sql(DETECT_FEATURE_DRIFT, data_root / scale)
        .to_pandas()
        .set_index("feature")
        .loc[list(MODEL_INPUTS)]
    )
    actual = (
        drift.approx_feature_drift(spark, str(data_root / scale))
        .toPandas()
        .set_index("feature")
        .loc[exact.index]
    )
    assert actual[["n_baseline", "n_current"]].equals(
        exact[["n_baseline", "n_current"]]
    )
    assert ((actual.psi_estimate - exact.psi).abs() <= 0.01 + 0.05 * exact.psi).all()


def test_approx_latency_percentiles_are_within_rank_error(spark, data_dir):
    requests = pd.read_parquet(data_dir / "inference_requests.parquet").drop_duplicates(
        "request_id"
    )
    requests = requests[np.isfinite(requests.latency_seconds)]
    groups = requests.groupby(
        [requests.model_name, requests.requested_at.dt.date]
    ).latency_seconds
    actual = collect_sorted_tuples(
        monitoring.approx_latency_percentiles(spark, str(data_dir))
    )
    assert {
        (name, day): count for name, day, count, *_ in actual
    } == groups.size().to_dict()
    for name, day, _, *estimates in actual:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert_near_rank(estimate, groups.get_group((name, day)), quantile)


def test_approx_distinct_users_are_within_error_bound(spark, data_dir):
    transactions = pd.read_parquet(data_dir / "processed_transactions.parquet").dropna(
        subset="created_at"
    )
    days = transactions.created_at.dt.date
    period_starts = {
        "day": days,
        "week": (
            transactions.created_at
            - pd.to_timedelta(transactions.created_at.dt.weekday, "D")
        ).dt.date,
        "all": days.map(lambda _: days.iloc[0]),
    }
    periods = {
        (grain, days.min() if grain == "all" else start): group
        for grain, group_key in period_starts.items()
        for start, group in transactions.groupby(group_key)
    }
    actual = collect_sorted_tuples(
        statistics.approx_distinct_users(spark, str(data_dir))
    )
    assert {(grain, start): count for grain, start, count, *_ in actual} == {
        key: len(group) for key, group in periods.items()
    }
    for grain, start, _, users, fraud_users in actual:
        group = periods[grain, start]
        assert users == pytest.approx(group.user_id.nunique(), rel=0.05, abs=2)
        assert fraud_users == pytest.approx(
            group.user_id[group.is_fraud == 1].nunique(), rel=0.05, abs=2
        )


@pytest.mark.parametrize("heavy_rows", ["id < 500", "id >= 99500", "id % 200 = 0"])
def test_finds_heavy_hitter_regardless_of_row_position(spark, heavy_rows):
    df = spark.range(100_000).selectExpr(f"if({heavy_rows}, -1, id) AS user_id")
    assert collect_sorted_tuples(find_heavy_hitter_users(df)) == [(-1, 500, 100_000)]
