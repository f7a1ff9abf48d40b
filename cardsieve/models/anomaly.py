"""Anomaly scores based on a transaction's Mahalanobis distance from the distribution of legitimate transactions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import to_double_struct, quoted
from cardsieve.operators.moments import compute_pairwise_moments
from cardsieve.schemas import PCA_FIELDS

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_MIN_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class NormalProfile:
    """The `mean` of the feature columns and the `whitening` matrix that transforms their covariance to the identity."""

    columns: Sequence[str]
    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = PCA_FIELDS) -> NormalProfile:
        """Fit on the rows where all `columns` are finite. Raise ValueError if the covariance matrix is singular."""
        finite_df = df.where(
            " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in columns)
        )
        num_features = len(columns)
        mean = np.zeros(num_features)
        covariance = np.zeros((num_features, num_features))
        for pair in (
            compute_pairwise_moments(finite_df, columns).where("both_vary").collect()
        ):
            mean[pair.a] = pair.mean_a
            covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = pair.comoment / (
                pair.n_rows - 1
            )

        # Use the correlation matrix so that the singularity check and the inversion do not depend on column scale.
        stddev = np.sqrt(covariance.diagonal())
        if stddev.all():
            eigenvalues, eigenvectors = np.linalg.eigh(
                covariance / np.outer(stddev, stddev)
            )
            if eigenvalues.min() > _MIN_EIGENVALUE:
                return cls(
                    columns, mean, eigenvectors / np.sqrt(eigenvalues) / stddev[:, None]
                )
        raise ValueError("the covariance of the training rows has no inverse")

    def distance(self) -> Column:
        """Return each row's squared Mahalanobis distance from the mean, or null if any value is null or non-finite."""

        @F.pandas_udf("double")
        def squared_distance(pdf: pd.DataFrame) -> pd.Series:
            values = pdf.to_numpy(dtype=float)
            is_finite = np.isfinite(values)
            whitened = np.where(is_finite, values - self.mean, 0.0) @ self.whitening
            return pd.Series((whitened**2).sum(axis=1)).where(is_finite.all(axis=1))

        return squared_distance(to_double_struct(self.columns))
