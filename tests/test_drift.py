"""Test exact quantiles and PSI drift scores against NumPy and worked examples."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.operators import quantiles
from cardsieve.operators.drift import (
    compute_feature_drift,
    unpivot_features,
    with_drift_flag,
)
from cardsieve.operators.drift_estimates import estimate_bins
from cardsieve.operators.quantiles import (
    compress_values,
    compute_exact_quantiles,
    refine_quantiles,
)
from cardsieve.settings import DriftSettings
from tests.support import create_df, collect_sorted_tuples

SAMPLE_SIZE = 60_000


def sample(seed, shift=0.0):
    """Generate distributions that stress a quantile sketch: smooth, heavy-tailed, sorted, narrow and heavily tied."""
    rng = np.random.default_rng(seed)
    smooth = rng.normal(shift, size=SAMPLE_SIZE)
    return pa.table(
        {
            "smooth": smooth,
            "tailed": rng.standard_cauchy(SAMPLE_SIZE) * (1 + shift),
            "sorted": np.arange(SAMPLE_SIZE) + shift * 1_000,
            "narrow": 1.7e9 + smooth,
            "atom": np.where(rng.random(SAMPLE_SIZE) < 0.35 + shift / 2, 0.0, smooth),
            "atom_at_decile": np.where(
                np.arange(SAMPLE_SIZE) < SAMPLE_SIZE * (0.3 + shift),
                0.0,
                np.abs(smooth) + 1,
            ),
            "steps": rng.integers(0, 4 + int(shift * 10), SAMPLE_SIZE).astype(float),
        }
    )


def reference_psi(baseline, current):
    edges = np.unique(np.quantile(baseline, np.arange(11) / 10))
    baseline_freq, current_freq = (
        np.maximum(np.histogram(values, edges)[0] / len(values), 1e-8)
        for values in (baseline, current)
    )
    return float(
        np.sum((current_freq - baseline_freq) * np.log(current_freq / baseline_freq))
    )


def test_quantiles_of_large_groups_remain_exact_after_compression(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_SKETCHES_PER_MERGE", 3)
    table = sample(1)
    values_df = unpivot_features(
        spark.createDataFrame(table).repartition(7), table.column_names
    )
    compressed_df = compress_values(values_df, ["feature"], 10)
    assert compressed_df.count() < 0.05 * SAMPLE_SIZE * table.num_columns
    actual = {
        row.feature: row.quantiles
        for row in compute_exact_quantiles(compressed_df, ["feature"], 10).collect()
    }
    for name in table.column_names:
        assert actual[name] == pytest.approx(
            np.quantile(table[name], np.arange(11) / 10), rel=1e-11, abs=1e-11
        ), name


@pytest.mark.parametrize("exact", [True, False])
def test_psi_of_large_groups_matches_numpy(spark, exact):
    baseline = sample(1)
    current = sample(2, shift=0.3)
    scores_df = compute_feature_drift(
        spark.createDataFrame(baseline),
        spark.createDataFrame(current),
        settings=DriftSettings(exact=exact),
    )
    for name, psi in collect_sorted_tuples(scores_df, "feature", "psi"):
        expected = reference_psi(baseline[name].to_numpy(), current[name].to_numpy())
        assert abs(psi - expected) <= (1e-9 if exact else 0.01 + 0.05 * expected), name


def test_refinement_widens_brackets_that_miss_the_quantile(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_SKETCH_SIZE", 64)
    table = sample(1).select(["smooth"])
    values_df = unpivot_features(spark.createDataFrame(table), ["smooth"])
    assert (
        None
        in compute_exact_quantiles(
            compress_values(values_df, ["feature"], 10), ["feature"], 10
        )
        .first()
        .quantiles
    )
    _, refined_df = refine_quantiles(values_df, ["feature"], 10)
    assert refined_df.first().quantiles == pytest.approx(
        np.quantile(table["smooth"], np.arange(11) / 10)
    )


@pytest.mark.parametrize("size", [1_000, 20_000])
def test_approx_psi_is_within_error_bound_with_ties_and_gaps(spark, size):
    rank = np.arange(size)
    noise = np.random.default_rng(0).random(size)
    balanced = np.where(rank < size / 2, 10.0, 100.0)
    skewed = np.where(rank < size / 10, 10.0, 100.0)
    baseline = pa.table(
        {"tied": balanced, "gapped": balanced + noise, "crowded": noise}
    )
    current = pa.table(
        {
            "tied": skewed,
            "gapped": 10 + 91 * noise,
            "crowded": np.median(noise) + (noise - 0.5) / 1e4,
        }
    )
    scores_df = compute_feature_drift(
        *map(spark.createDataFrame, (baseline, current)),
        settings=DriftSettings(exact=False),
    )
    expected = {
        name: reference_psi(baseline[name], current[name])
        for name in baseline.column_names
    }
    for name, psi in collect_sorted_tuples(scores_df, "feature", "psi"):
        assert abs(psi - expected[name]) <= 0.01 + 0.05 * expected.pop(name), name
    assert not expected


def test_smooth_features_do_not_require_exact_bin_edges(spark):
    input_dfs = (
        unpivot_features(
            spark.createDataFrame(sample(seed)), ["smooth", "tailed", "steps"]
        )
        for seed in (1, 2)
    )
    assert sorted(estimate_bins(*input_dfs, 10)["feature"].to_pylist()) == [
        "smooth",
        "tailed",
    ]


def test_two_bin_psi_matches_worked_examples(spark):
    cases = {
        "same": (list(range(1, 11)), 0.0),
        "lower": ([1, 2, 3, 4, 5, 5, 5, 5, 6, 10], 0.415888),
        "half_outside": ([1, 10, 11, 12], 0.346574),
        "all_outside": ([11, 12], 17.727533),
        "nothing": ([math.nan, math.inf], 0.0),
    }
    baseline = pa.table({name: np.arange(1.0, 11.0) for name in cases})
    current = pa.table(
        {
            name: pa.array([*values, *[None] * (10 - len(values))], pa.float64())
            for name, (values, _) in cases.items()
        }
    )
    scores_df = compute_feature_drift(
        spark.createDataFrame(baseline),
        spark.createDataFrame(current),
        settings=DriftSettings(2, threshold=0.4),
    )
    for name, psi, drifted, has_drift in collect_sorted_tuples(
        with_drift_flag(scores_df), "feature", "psi", "drifted", "has_drift"
    ):
        assert (psi, drifted, has_drift) == (
            pytest.approx(cases[name][1], abs=1e-6),
            psi >= 0.4,
            True,
        )


def test_scores_only_numeric_columns_present_in_both_inputs(spark):
    baseline_df = create_df(
        spark,
        "`odd.name` int, value boolean, note string, gone int",
        [(1, True, "a", 1), (2, False, "b", 2)],
    )
    current_df = baseline_df.withColumnRenamed("gone", "new")
    assert collect_sorted_tuples(
        compute_feature_drift(baseline_df, current_df), "feature", "psi"
    ) == [("odd.name", 0.0), ("value", 0.0)]
    assert compute_feature_drift(baseline_df, current_df, ["gone", "new"]).isEmpty()


@pytest.mark.parametrize("empty_side", [0, 1])
def test_psi_is_zero_when_either_input_is_empty(spark, empty_side):
    input_dfs = [spark.range(0 if side == empty_side else 9) for side in (0, 1)]
    assert collect_sorted_tuples(
        compute_feature_drift(*input_dfs, settings=DriftSettings(bins=1)),
        "feature",
        "psi",
        "drifted",
    ) == [("id", 0.0, False)]
