"""Behavioural segmentation with k-means.

Spark ML's estimator initialises from a random sample that depends on the partitioning, may return fewer clusters
than requested, and does not accept initial centroids. This implementation initialises from quantile buckets of the
highest-variance column, so the segments are reproducible and never worse than that baseline. Each iteration is one
scan that reduces each Arrow batch to one row per cluster. Standard updates converge slowly along the same direction,
so each scan also evaluates centroids extrapolated in that direction and keeps the best-fitting candidate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.columns import as_column, to_double_struct
from cardsieve.functions.numbers import finite_or_zero, to_zero_filled_array
from cardsieve.operators.moments import to_matrix
from cardsieve.operators.ordered import (
    Measure,
    with_lookback_aggregates,
    plan_group_slices,
)

# How far to extrapolate beyond the current centroids, in multiples of their last update.
_EXTRAPOLATION_FACTORS = (0.0, 0.9, 2.0)
# Allows for floating-point error due to summation order, relative to a centroid's largest absolute coordinate.
_CONVERGENCE_TOLERANCE = 1e-12
_PARTIAL_STATS_SCHEMA = (
    "trial long, cluster long, size long, first_id long, total array<double>, cost double, "
    "gap double, outlier array<double>"
)


@dataclass(frozen=True)
class KMeansSegments:
    """A fitted k-means model that assigns each point to the nearest centroid in `anchors`.

    `means` are the means of the resulting clusters, and `numbers` rank them by descending size, then by lowest id.
    A point is the vector of a row's `columns`, with null and non-finite values replaced by 0.
    """

    columns: Sequence[str]
    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    numbers: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], num_clusters: int = 5
    ) -> KMeansSegments:
        """Iterate until the centroids converge, so that each point is nearest to its own cluster's mean."""
        prev_centroids = centroids = _init_centroids_by_quantile(
            df, columns, num_clusters
        )
        while True:
            candidates = [
                centroids + factor * (centroids - prev_centroids)
                for factor in _EXTRAPOLATION_FACTORS
            ]
            candidate_stats = _assign_and_aggregate(df, columns, candidates)
            if len(candidate_stats[0]) == num_clusters and _has_converged(
                centroids, _compute_centroids(candidate_stats[0], columns)
            ):
                return cls._of(columns, centroids, candidate_stats[0])
            best_stats = min(
                candidate_stats,
                key=lambda stats: (-len(stats), sum(row.cost for row in stats)),
            )
            if len(best_stats) == num_clusters:
                prev_centroids, centroids = centroids, _compute_centroids(
                    best_stats, columns
                )
                continue
            distinct_points = (
                df.select(to_zero_filled_array(columns))
                .distinct()
                .take(num_clusters + 1)
            )
            if len(distinct_points) <= num_clusters:
                exact_centroids = np.array(
                    sorted(point[0] for point in distinct_points)
                ).reshape(-1, len(columns))
                return cls._of(
                    columns,
                    exact_centroids,
                    _assign_and_aggregate(df, columns, [exact_centroids])[0],
                )
            # Reinitialise an empty cluster with the point farthest from its centroid.
            farthest = max(row.worst for row in best_stats)
            if not farthest.gap:
                raise ValueError(
                    "the points lie too close together for their distances to be told from zero"
                )
            prev_centroids = centroids = np.vstack(
                [_compute_centroids(best_stats, columns), farthest.outlier]
            )

    @classmethod
    def _of(
        cls, columns: Sequence[str], centroids: np.ndarray, cluster_stats: Sequence[Row]
    ) -> KMeansSegments:
        sizes = np.array([row.size for row in cluster_stats], dtype=np.int64)
        cluster_ranks = np.argsort(
            np.lexsort(([row.first_id for row in cluster_stats], -sizes))
        ).astype(np.int32)
        return cls(
            columns,
            centroids,
            _compute_centroids(cluster_stats, columns),
            sizes,
            cluster_ranks,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's `cluster_no`, and its `squared_distance` from that cluster's mean."""

        @F.pandas_udf("cluster_no int, squared_distance double")
        def assign_udf(features: pd.DataFrame) -> pd.DataFrame:
            points = _to_finite_points(features.to_numpy(dtype=float))
            assignments = _compute_distances(points, self.anchors).argmin(axis=1)
            squared_distances = ((points - self.means[assignments]) ** 2).sum(axis=1)
            return pd.DataFrame(
                {
                    "cluster_no": self.numbers[assignments],
                    "squared_distance": squared_distances,
                }
            )

        return (
            df.withColumn("_place", assign_udf(to_double_struct(self.columns)))
            .select("*", "_place.*")
            .drop("_place")
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        means = pa.array(self.means.tolist(), pa.list_(pa.float64()))
        return spark.createDataFrame(
            pa.table({"cluster_no": self.numbers, "size": self.sizes, "mean": means})
        )


def _to_finite_points(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.where(np.isfinite(values), values, 0.0))


def _compute_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances row by row, not by a matrix product, so that equal points get equal distances."""
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def _compute_centroids(
    cluster_stats: Sequence[Row], columns: Sequence[str]
) -> np.ndarray:
    return np.array([np.divide(row.total, row.size) for row in cluster_stats]).reshape(
        -1, len(columns)
    )


def _elementwise_agg_expr(agg_func: str, array_col: str, length: int) -> str:
    return f"array({', '.join(f'{agg_func}({array_col}[{index}])' for index in range(length))})"


def _has_converged(previous: np.ndarray, current: np.ndarray) -> bool:
    return not (
        np.abs(current - previous)
        > _CONVERGENCE_TOLERANCE * np.abs(previous).max(axis=1, keepdims=True)
    ).any()


def _compute_cluster_stats(
    ids: np.ndarray, points: np.ndarray, centroids: np.ndarray
) -> Iterator[dict]:
    distances = _compute_distances(points, centroids)
    assignments = distances.argmin(axis=1)
    for cluster in np.unique(assignments):
        members = np.flatnonzero(assignments == cluster)
        farthest_index = members[distances[members, cluster].argmax()]
        yield {
            "cluster": cluster,
            "size": members.size,
            "first_id": ids[members].min(),
            "total": points[members].sum(axis=0),
            "cost": distances[members, cluster].sum(),
            "gap": distances[farthest_index, cluster],
            "outlier": points[farthest_index],
        }


def _assign_and_aggregate(
    df: DataFrame, columns: Sequence[str], candidates: Sequence[np.ndarray]
) -> list[list[Row]]:
    """Return the statistics of every non-empty cluster for each set of centroids in `candidates`."""
    if not len(candidates[0]):
        return [[] for _ in candidates]

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            points = _to_finite_points(to_matrix(batch.column(1).flatten()))
            for trial, centroids in enumerate(candidates):
                partial_stats = _compute_cluster_stats(ids, points, centroids)
                yield pa.RecordBatch.from_pylist(
                    [{"trial": trial, **stats} for stats in partial_stats]
                )

    points_df = df.select(
        F.col("id").cast("bigint"), to_double_struct(columns).alias("point")
    )
    stats_df = (
        points_df.mapInArrow(reduce_batches, _PARTIAL_STATS_SCHEMA)
        .groupBy("trial", "cluster")
        .agg(
            F.sum("size").alias("size"),
            F.min("first_id").alias("first_id"),
            F.expr(_elementwise_agg_expr("sum", "total", len(columns))).alias("total"),
            F.sum("cost").alias("cost"),
            F.max(F.struct("gap", "outlier")).alias("worst"),
        )
    )
    cluster_stats = sorted(stats_df.collect())
    return [
        [row for row in cluster_stats if row.trial == trial]
        for trial in range(len(candidates))
    ]


def _init_centroids_by_quantile(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> np.ndarray:
    """Return the means of `num_buckets` buckets of near-equal size, split by rank in the highest-variance column."""
    point = to_zero_filled_array(columns).alias("point")
    row_count, variances = (
        df.select(point)
        .agg(
            F.count("*"),
            F.expr(_elementwise_agg_expr("var_pop", "point", len(columns))),
        )
        .first()
    )
    if row_count < num_buckets:
        return np.empty((0, len(columns)))

    split_col = finite_or_zero(
        as_column(columns[int(np.argmax(variances))]).cast("double")
    )
    values_df = df.select(split_col.alias("value"), "id")
    ranked_df = with_lookback_aggregates(
        values_df,
        plan_group_slices(values_df, [], ["value", "id"]),
        totals={"rank": Measure(F.sum, F.lit(1))},
    )
    bucket_size, remainder = divmod(row_count, num_buckets)
    boundary_ranks = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_buckets)
    ]
    bucket = F.lit(0)
    for boundary in ranked_df.where(F.col("rank").isin(boundary_ranks)).collect():
        bucket += (
            (split_col > boundary.value)
            | ((split_col == boundary.value) & (F.col("id") >= boundary.id))
        ).cast("int")
    means_df = (
        df.select(bucket.alias("group"), point)
        .groupBy("group")
        .agg(F.expr(_elementwise_agg_expr("avg", "point", len(columns))))
    )
    return np.array([mean for _, mean in sorted(means_df.collect())])
