"""Approximate drift from estimated bin edges, used only when the PSI error is provably small.

A quantile sketch gives an estimate and lower and upper bounds for each edge. A single pass then counts the
baseline and current values within and between the bounds, which checks that they contain the exact edges and
bounds the PSI error. Ties, gaps and small inputs give loose bounds, so such features fall back to the exact method.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.bins import EMPTY_BIN_PROPORTION, TOLERANCE, bin_number
from cardsieve.operators.group_tables import join_group_table
from cardsieve.operators.quantiles import estimate_quantiles, uniform_probabilities

# An accepted estimate differs from the exact PSI by at most ABSOLUTE_ERROR + RELATIVE_ERROR * exact PSI.
ABSOLUTE_ERROR, RELATIVE_ERROR = 0.01, 0.05

_RANK_MARGIN = 0.0004
_BIN_COUNTS_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "edges": pa.list_(pa.float64()),
        "n_baseline": pa.int64(),
        "baseline_counts": pa.list_(pa.int64()),
        "n_current": pa.int64(),
        "current_counts": pa.list_(pa.int64()),
    }
)


def estimate_bins(
    baseline_df: DataFrame, current_df: DataFrame, num_bins: int
) -> pa.Table:
    """Return estimated edges with baseline and current bin counts for each `feature` whose PSI is within tolerance."""
    margin = min(_RANK_MARGIN, 0.25 / num_bins)
    probabilities = [
        0,
        *(
            p + offset * margin
            for p in uniform_probabilities(num_bins)[1:-1]
            for offset in (-1, 0, 1)
        ),
        1,
    ]
    # Widen the bounds to include values that are equal to them within tolerance.
    padding = 4 * TOLERANCE * np.array([0, *[-1, 0, 1] * (num_bins - 1), 0])
    quantile_rows = estimate_quantiles(
        baseline_df, ["feature"], probabilities
    ).collect()
    cut_points = {row.feature: np.add(row.quantiles, padding) for row in quantile_rows}
    cut_points = {
        feature: points
        for feature, points in cut_points.items()
        if (np.diff(points) > 2 * TOLERANCE).all()
    }

    accepted_rows = []
    for feature, counts in _count_by_interval(
        baseline_df, current_df, cut_points
    ).items():
        totals, interval_counts = counts.sum(axis=1), counts[:, 1:]
        cum_counts = np.hstack([np.zeros((2, 1), int), interval_counts.cumsum(axis=1)])
        # The minimum and maximum are exact, so they are their own lower and upper bounds.
        lower_idx, edge_idx, upper_idx = (
            np.clip(3 * np.arange(num_bins + 1) + offset, 0, interval_counts.shape[1])
            for offset in (-2, -1, 0)
        )
        estimated_counts = np.diff(cum_counts[:, edge_idx])
        if totals.all() and _brackets_exact_edges(
            cum_counts[0, lower_idx], cum_counts[0, upper_idx], totals[0]
        ):
            min_counts, max_counts = (
                cum_counts[:, lower_idx[1:]] - cum_counts[:, upper_idx[:-1]],
                cum_counts[:, upper_idx[1:]] - cum_counts[:, lower_idx[:-1]],
            )
            if _is_psi_within_tolerance(
                *(
                    bin_counts / totals[:, None]
                    for bin_counts in (estimated_counts, min_counts, max_counts)
                )
            ):
                row = (
                    feature,
                    cut_points[feature][edge_idx],
                    totals[0],
                    estimated_counts[0],
                    totals[1],
                    estimated_counts[1],
                )
                accepted_rows.append(dict(zip(_BIN_COUNTS_SCHEMA.names, row)))
    return pa.Table.from_pylist(accepted_rows, _BIN_COUNTS_SCHEMA)


def _count_by_interval(
    baseline_df: DataFrame, current_df: DataFrame, cut_points: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Count values between adjacent cut points per feature and dataset. Index 0 counts out-of-range values."""
    if not cut_points:
        return {}
    num_points = max(map(len, cut_points.values()))
    edges_df = baseline_df.sparkSession.createDataFrame(
        pa.table({"feature": list(cut_points), "edges": list(cut_points.values())})
    )
    values_df = (
        baseline_df.withColumn("side", F.lit(0))
        .union(current_df.withColumn("side", F.lit(1)))
        .dropna(subset="value")
    )
    interval = F.coalesce(bin_number(num_points - 1), F.lit(0))
    counts_df = (
        join_group_table(values_df, edges_df, ["feature"])
        .groupBy("feature", "side", interval)
        .count()
    )
    counts = defaultdict(lambda: np.zeros((2, num_points), int))
    for feature, dataset_idx, interval_idx, count in counts_df.collect():
        counts[feature][dataset_idx, interval_idx] = count
    return counts


def _brackets_exact_edges(
    lower_ranks: np.ndarray, upper_ranks: np.ndarray, total: int
) -> bool:
    target_ranks = np.linspace(0, total - 1, len(lower_ranks))
    return bool(
        (
            (lower_ranks <= np.floor(target_ranks))
            & (np.ceil(target_ranks) < upper_ranks)
        )[1:-1].all()
    )


def _is_psi_within_tolerance(
    estimated_proportions: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> bool:
    """Check that the estimated PSI is within tolerance of the PSI for all bin proportions within the bounds.

    Each bin's PSI term is convex, so its maximum is at a corner of the bounds. So is its minimum, unless the
    term can be zero.
    """

    def compute_psi_terms(baseline: np.ndarray, current: np.ndarray) -> np.ndarray:
        baseline, current = (
            np.where(proportions > 0, proportions, EMPTY_BIN_PROPORTION)
            for proportions in (baseline, current)
        )
        return (current - baseline) * np.log(current / baseline)

    corner_terms = np.array(
        [
            compute_psi_terms(baseline_bound[0], current_bound[1])
            for baseline_bound, current_bound in product(
                (lower_bounds, upper_bounds), repeat=2
            )
        ]
    )
    ranges_overlap = lower_bounds.max(axis=0) <= upper_bounds.min(axis=0)
    min_psi = np.where(ranges_overlap, 0, corner_terms.min(axis=0)).sum()
    max_psi = corner_terms.max(axis=0).sum()
    estimated_psi = compute_psi_terms(*estimated_proportions).sum()
    return all(
        abs(estimated_psi - psi) <= ABSOLUTE_ERROR + RELATIVE_ERROR * psi
        for psi in (min_psi, max_psi)
    )
