"""A Gaussian naive Bayes classifier: a baseline fitted in one pass, and an example of a user-supplied estimator."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numbers import to_zero_filled_array

_MIN_VARIANCE = 1e-9


@dataclass(frozen=True)
class NaiveBayes:
    """Fitted parameters, with one row per class seen in training. Null and non-finite inputs are treated as 0."""

    classes: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, inputs: Sequence[str]) -> NaiveBayes:
        exploded_df = df.select(
            "is_fraud",
            F.posexplode(to_zero_filled_array(inputs)).alias("input", "value"),
        )
        stats_df = exploded_df.groupBy("is_fraud", "input").agg(
            F.count("*"), F.avg("value"), F.var_pop("value")
        )
        stats = np.array(sorted(stats_df.collect()), dtype=float).reshape(
            -1, len(inputs), 5
        )
        return cls(
            stats[:, 0, 0],
            stats[:, 0, 2],
            stats[:, :, 3],
            stats[:, :, 4] + _MIN_VARIANCE,
        )

    def predict_proba(self, features: pd.DataFrame) -> np.ndarray:
        values = np.nan_to_num(
            features.to_numpy(dtype=float), nan=0.0, posinf=0.0, neginf=0.0
        )
        deviance = (
            (values[:, None, :] - self.means) ** 2 / self.variances
            + np.log(self.variances)
        ).sum(axis=2)
        joint_log_likelihood = np.log(self.sizes) - deviance / 2
        unnormalised_probs = np.exp(
            joint_log_likelihood - joint_log_likelihood.max(axis=1, keepdims=True)
        )
        return unnormalised_probs / unnormalised_probs.sum(axis=1, keepdims=True)

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        return self.classes[self.predict_proba(features).argmax(axis=1)]
