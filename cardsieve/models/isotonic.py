"""Exact isotonic regression of labels on scores, for many model versions at once.

The pool adjacent violators algorithm (PAVA) merges adjacent scores until their fraud rates strictly increase.
The result is independent of merge order, so each slice of a version's scores is pooled separately, leaving only
a few pools, and adjacent slices are then merged in a tree reduction. By contrast, Spark ML's estimator fits one
model at a time and runs its final pass on a single machine.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)
from cardsieve.runtime.scratch import materialize
from cardsieve.schemas import MODEL_KEY

_SLICES_PER_MERGE = 64


def calibrate(levels: DataFrame, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Add `calibrated`, the best non-decreasing fit of labels on scores, to the output of `count_by_score`."""
    tagged_df = levels.withColumn("is_level", F.lit(True))
    slice_plan = plan_group_slices(tagged_df, keys, ["score", "is_level"])

    pools_df = _pool_violators_by_slice(
        tagged_df.withColumn("slice", slice_plan.number).drop("is_level"), keys
    )
    last_slice = slice_plan.cuts
    while last_slice:
        last_slice //= _SLICES_PER_MERGE
        pools_df = _pool_violators_by_slice(
            pools_df.withColumn("slice", F.expr(f"slice DIV {_SLICES_PER_MERGE}")), keys
        )

    # Each pool sorts just before its minimum score. Rates increase, so a running max gives each row its pool's rate.
    rate = (F.col("frauds") / F.col("n_rows")).alias("rate")
    pool_rates_df = materialize(
        pools_df.select(*keys, "score", F.lit(False).alias("is_level"), rate)
    )
    combined_df = tagged_df.unionByName(pool_rates_df, allowMissingColumns=True)
    calibrated_df = with_lookback_aggregates(
        combined_df, slice_plan, totals={"calibrated": Measure(F.max, "rate")}
    )
    return calibrated_df.where("is_level").drop("is_level", "rate")


def _pool_violators_by_slice(pools_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return pools_df.groupBy(*keys, "slice").applyInPandas(
        _pool_adjacent_violators, pools_df.schema
    )


def _pool_adjacent_violators(levels: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent rows until fraud rates strictly increase with the score. Each pool keeps its minimum score."""
    levels = levels.sort_values("score")
    first_indices = np.arange(len(levels))
    sizes = levels["n_rows"].to_numpy()
    fraud_counts = levels["frauds"].to_numpy()
    while (
        starts := np.flatnonzero(np.diff(fraud_counts / sizes, prepend=-1.0) > 0)
    ).size < first_indices.size:
        first_indices = first_indices[starts]
        sizes = np.add.reduceat(sizes, starts)
        fraud_counts = np.add.reduceat(fraud_counts, starts)
    return levels.iloc[first_indices].assign(n_rows=sizes, frauds=fraud_counts)
