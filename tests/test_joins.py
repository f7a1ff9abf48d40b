"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsieve.operators.joins import (
    can_broadcast,
    lookup_join,
    many_to_many_join,
    build_upsert_rows,
    salted_join,
)
from cardsieve.runtime import tuning
from tests.support import assert_same_rows, configured, create_df, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    return spark.range(6_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def table(spark):
    return spark.range(3_000).selectExpr("int(id) AS key", "-id AS detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, table, as_if_huge, how):
    assert_same_rows(
        lookup_join(skewed, table, ["key"], how), skewed.join(table, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, table, as_if_huge
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts_df = (
            salted_join(skewed, table, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("n"), F.max("detail"))
        )
        assert max(row.n for row in partition_counts_df.collect()) < 6_000 / 4


def test_many_to_many_join_handles_skew_on_both_sides(skewed, as_if_huge):
    left_df = skewed.filter("id < 450")
    right_df = skewed.filter("id < 600").withColumnRenamed("id", "other")
    assert_same_rows(
        many_to_many_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_broadcasting_depends_on_bytes_not_rows(spark):
    with configured(spark, {tuning.BROADCAST_BYTES: "1000"}):
        assert can_broadcast(spark.range(10))
        assert not can_broadcast(spark.range(1).select(F.repeat(F.lit("x"), 2_000)))
        assert not can_broadcast(
            spark.range(1).select(F.sequence(F.lit(1), F.lit(500)))
        )


def test_upsert_preserves_insert_only_columns_applies_nulls_and_skips_unchanged_rows(
    spark,
):
    schema = "key int, born int, note string"
    existing_df = create_df(spark, schema, [(1, None, "old"), (2, 20, "same")])
    updates_df = create_df(
        spark, schema, [(1, 99, None), (2, 99, "same"), (3, 99, "new")]
    )
    assert collect_sorted_tuples(
        build_upsert_rows(existing_df, updates_df, ["key"], kept=["born"])
    ) == [(1, None, None, False), (3, 99, "new", True)]
