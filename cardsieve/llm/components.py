"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import lookup_join
from cardsieve.runtime import tuning
from cardsieve.runtime.scratch import materialize

_EDGES_PER_TASK = 2_000_000


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place, so `roots` still maps each node to its component's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given (`left`, `right`) edges, return each `node` with its `root`, the smallest node in its component.

    Roots themselves are omitted. A node's parent is its smallest neighbor. Each iteration redirects parent edges
    to the grandparent and all other edges to the parents of their endpoints, so path lengths halve and the edge
    count never grows. Each task then compresses paths among its local edges to reduce the number of iterations.
    Every iteration is materialized to shared storage, and no task collects a node's adjacency list.
    """
    edges = materialize(
        _canonicalize_edges(
            pairs.selectExpr(
                "bigint(left) AS one", "bigint(right) AS other", "true AS moved"
            )
        )
    )
    while True:
        num_edges, changed = edges.agg(F.count("*"), F.bool_or("moved")).first()
        if not changed:
            return edges.drop("moved")
        num_partitions = max(
            tuning.task_slots(pairs.sparkSession), num_edges // _EDGES_PER_TASK
        )
        parents = materialize(
            edges.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .coalesce(num_partitions)
        )
        joined = lookup_join(edges, parents.toDF("root", "above"), ["root"], "left")
        joined = lookup_join(joined, parents, ["node"])
        is_parent_edge = F.col("root") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        redirected = joined.select(
            src,
            F.coalesce("above", "root"),
            ~is_parent_edge | F.col("above").isNotNull(),
        )
        star_edges = redirected.toDF("one", "other", "moved").mapInArrow(
            _contract_edges, "one long, other long, moved boolean"
        )
        edges = materialize(_canonicalize_edges(star_edges).coalesce(num_partitions))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each (`one`, `other`) edge from its larger node to its smaller, and deduplicate."""
    endpoints = F.greatest("one", "other").alias("node"), F.least("one", "other").alias(
        "root"
    )
    return (
        edges.filter("one <> other")
        .groupBy(*endpoints)
        .agg(F.bool_or("moved").alias("moved"))
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_TASK:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Connect each node directly to its smallest reachable node. Flag all edges as `moved` if any input edge is."""
    src, dst, moved = (column.to_numpy() for column in edges.columns)
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, *endpoints.reshape(2, -1))
    return pa.record_batch(
        {"one": nodes, "other": nodes[roots], "moved": np.full(len(nodes), moved.any())}
    )
