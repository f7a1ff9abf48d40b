"""Lookup tables with one row per group, joined back to each group's values in a later pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import lookup_join
from cardsieve.runtime.scratch import materialize


def materialize_group_table(group_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a group table once: collect it to the driver if keyed only by feature, otherwise use scratch storage."""
    return (
        group_df.sparkSession.createDataFrame(group_df.toArrow())
        if _is_keyed_by_feature(keys)
        else materialize(group_df)
    )


def join_group_table(
    values_df: DataFrame, group_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join values to a materialized group table. A table with one row per feature is broadcast without a size check."""
    if _is_keyed_by_feature(keys):
        return values_df.join(F.broadcast(group_df), list(keys), how)
    return lookup_join(values_df, group_df, keys, how)


def _is_keyed_by_feature(keys: Sequence[str]) -> bool:
    return list(keys) == ["feature"]
