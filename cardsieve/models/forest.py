"""Inference for decision tree ensembles.

Expressed as nested conditions, a realistic forest would exceed what Spark can plan and compile, so the trees
are stored as arrays and traversed level by level for each Arrow batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardsieve.functions.columns import to_double_struct
from cardsieve.models.base import outputs

FOREST = "forest"


class ForestModel:
    """A tree ensemble that predicts a row's fraud probability as its mean leaf value across all trees.

    A split routes a row to its `low` child if the value is at most the threshold. Null and NaN are treated as 0.
    """

    def __init__(self, nodes: Sequence[Row]) -> None:
        if not nodes:
            raise ValueError("a forest needs at least one tree")
        node_index = {(node.tree, node.node): index for index, node in enumerate(nodes)}
        self.inputs = sorted(
            {node.feature for node in nodes if node.feature is not None}
        )
        feature_index = {name: index for index, name in enumerate(self.inputs)}
        self._roots = [
            node_index[tree, 0] for tree in sorted({node.tree for node in nodes})
        ]
        self._column = np.array([feature_index.get(node.feature, -1) for node in nodes])
        self._threshold = np.array([node.threshold for node in nodes], dtype=float)
        self._leaf = np.array([node.leaf for node in nodes], dtype=float)
        self._low = np.array(
            [node_index.get((node.tree, node.low), -1) for node in nodes]
        )
        self._high = np.array(
            [node_index.get((node.tree, node.high), -1) for node in nodes]
        )

    def mean_leaf(self, features: np.ndarray) -> np.ndarray:
        """Return the fraud probability for each row of a feature matrix whose columns are `inputs`."""
        features = np.where(np.isnan(features), 0.0, features)
        leaf_sums = np.zeros(len(features))
        for root in self._roots:
            current_nodes = np.full(len(features), root)
            while (
                active_rows := np.flatnonzero(self._column[current_nodes] >= 0)
            ).size:
                split_nodes = current_nodes[active_rows]
                is_low = (
                    features[active_rows, self._column[split_nodes]]
                    <= self._threshold[split_nodes]
                )
                current_nodes[active_rows] = np.where(
                    is_low, self._low[split_nodes], self._high[split_nodes]
                )
            leaf_sums += self._leaf[current_nodes]
        return leaf_sums / len(self._roots)

    def predict(self, df: DataFrame) -> DataFrame:
        @F.pandas_udf("double")
        def predict_udf(features: pd.DataFrame) -> pd.Series:
            return pd.Series(self.mean_leaf(features.to_numpy(dtype=float)))

        if self.inputs:
            scored_df = df.withColumn(
                "_fraud", predict_udf(to_double_struct(self.inputs))
            )
        else:
            scored_df = df.withColumn(
                "_fraud", F.lit(float(self.mean_leaf(np.empty((1, 0)))[0]))
            )
        fraud_prob = F.col("_fraud")
        return scored_df.withColumns(
            outputs(fraud_prob > 0.5, probability=F.array(1 - fraud_prob, fraud_prob))
        ).drop("_fraud")
