"""Tests that physical plans include the optimizations the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from cardsieve.operators.dedup import first_per_key, top_n_per_key
from tests.support import collect_sorted_tuples


def test_partial_deduplication_runs_before_shuffle(spark, capsys):
    first_per_key(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"]
    ).explain()
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        capsys.readouterr().out,
    )


def test_large_top_n_is_prefiltered_per_partition(spark, capsys):
    top_n_df = top_n_per_key(
        spark.range(5_000).selectExpr("id", "0 AS key"), ["key"], ["id"], 1_001, "rank"
    )
    assert collect_sorted_tuples(top_n_df, "id", "rank") == [
        (row_id, row_id + 1) for row_id in range(1_001)
    ]
    top_n_df.explain()
    assert re.search(r"hashpartitioning\(.*_task", capsys.readouterr().out)
