"""Deduplication and top-N selection by key. Rows are reduced within each partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.columns import as_column

Keys = Sequence[Column | str]


def top_n_per_key(
    rows: DataFrame, keys: Keys, order: Keys, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, numbered from 1 in `rank_col`.

    Spark plans this as a partial `WindowGroupLimit`, so each task shuffles at most `limit` rows per key. If
    `limit` exceeds the threshold for that optimization, rows are first ranked per key and input partition.
    """

    def select_top_n(df: DataFrame, partition_keys: Keys) -> DataFrame:
        window = Window.partitionBy(*map(as_column, partition_keys)).orderBy(
            *map(as_column, order)
        )
        return df.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= limit
        )

    if limit > max(
        1,
        int(
            rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
        ),
    ):
        rows = select_top_n(
            rows.withColumn("_task", F.spark_partition_id()), [*keys, "_task"]
        ).drop("_task")
    return select_top_n(rows, keys)


def first_per_key(rows: DataFrame, keys: Keys, order: Keys) -> DataFrame:
    """Return the first row per key by `order`. Null keys compare equal, as do NaN keys."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def flag_duplicates(
    rows: DataFrame, dedup_keys: Keys, row_key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true if a row with a lower `row_key` has the same `dedup_keys`.

    First occurrences are joined back on the unique `row_key`, so duplicates do not skew the join.
    """
    min_row_key = F.min(row_key[0]).alias(row_key[0])
    first_rows_df = rows.groupBy(*map(as_column, dedup_keys), *row_key[1:]).agg(
        min_row_key
    )
    flags_df = first_rows_df.select(*row_key, F.lit(False).alias(flag_col))
    return rows.join(flags_df, list(row_key), "left").fillna({flag_col: True})
