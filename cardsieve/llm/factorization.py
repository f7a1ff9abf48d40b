"""Logistic factorization machines over sparse hashed features. At rank 0, the model is a logistic regression.

Each feature has a linear weight and a latent factor vector. The interaction between two features is the dot
product of their vectors. The sum of all pairwise interactions is computed in one pass over a row's features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix of `count` rows in coordinate (COO) format: the row, column and value of each nonzero entry."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def compact(self) -> SparseRows:
        """Return a copy with duplicate entries summed and dtypes downcast to reduce memory use."""
        flat_indices, inverse = np.unique(
            self.columns * self.count + self.rows, return_inverse=True
        )
        columns, rows = np.divmod(flat_indices, self.count)
        values = np.bincount(inverse, self.values).astype(np.float32)
        return SparseRows(
            self.count,
            rows.astype(np.min_scalar_type(self.count)),
            columns.astype(np.int32),
            values,
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entry_values, self.count).astype(
            np.float64, copy=False
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    Attributes:
        rank: The number of latent factors per feature.
        epochs: The number of passes over the batches. Increased for small inputs to reach `min_steps`.
        rate: The AdaGrad learning rate.
        weight_penalty, factor_penalty: L2 regularization strengths, relative to the loss summed over all rows.
    """

    rank: int = 4
    epochs: int = 6
    min_steps: int = 200
    rate: float = 0.3
    weight_penalty: float = 0.1
    factor_penalty: float = 1.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. `parameters` has one column per feature: its linear weight followed by its latent factors."""

    bias: float
    parameters: np.ndarray

    def probabilities(self, data: SparseRows) -> np.ndarray:
        return _sigmoid(_forward(self.bias, self.parameters, data)[0])


def fit_factorization_machine(
    batches: Sequence[tuple[SparseRows, np.ndarray]],
    num_features: int,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model by minimizing log loss on targets in [0, 1]. With no training rows, it always predicts 0.5."""
    rng = np.random.default_rng(0)
    parameters = np.vstack(
        [np.zeros(num_features), rng.normal(0, 0.01, (config.rank, num_features))]
    )
    num_rows = sum(data.count for data, _ in batches)
    num_positive = sum(targets.sum() for _, targets in batches)
    bias = np.log((num_positive + 1) / (num_rows - num_positive + 1))
    grad_sq_sums = np.ones_like(parameters)
    bias_grad_sq_sum = 1.0

    # A step updates only its batch's features, so each feature's penalty is split across the batches containing it.
    active_features = [np.unique(data.columns) for data, _ in batches]
    batch_counts = np.bincount(
        np.concatenate([np.empty(0, int), *active_features]), minlength=num_features
    )
    penalties = np.array(
        [config.weight_penalty, *[config.factor_penalty] * config.rank]
    )[:, None]

    for _ in range(max(config.epochs, config.min_steps // max(len(batches), 1))):
        for index in rng.permutation(len(batches)):
            (data, targets), columns = batches[index], active_features[index]
            bias_grad, grads = gradients(bias, parameters, data, targets)
            grads = (
                grads[:, columns]
                + penalties * parameters[:, columns] / batch_counts[columns]
            )
            grad_sq_sums[:, columns] += grads**2
            parameters[:, columns] -= (
                config.rate * grads / np.sqrt(grad_sq_sums[:, columns])
            )
            bias_grad_sq_sum += bias_grad**2
            bias -= config.rate * bias_grad / np.sqrt(bias_grad_sq_sum)
    return FactorizationMachine(float(bias), parameters.astype(np.float32))


def gradients(
    bias: float, parameters: np.ndarray, data: SparseRows, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gradients of the summed log loss with respect to the bias and the parameters."""
    margins, factor_sums = _forward(bias, parameters, data)
    errors = _sigmoid(margins) - targets
    linear_grads = errors[data.rows] * data.values
    entry_grads = [linear_grads]
    for factors, factor_sum in zip(parameters[1:], factor_sums):
        entry_grads.append(
            linear_grads * (factor_sum[data.rows] - factors[data.columns] * data.values)
        )
    return errors.sum(), np.array(
        [np.bincount(data.columns, grads, parameters.shape[1]) for grads in entry_grads]
    )


def _forward(
    bias: float, parameters: np.ndarray, data: SparseRows
) -> tuple[np.ndarray, list[np.ndarray]]:
    margins = bias + data.row_sums(parameters[0][data.columns] * data.values)
    factor_sums = []
    for factors in parameters[1:]:
        terms = factors[data.columns] * data.values
        factor_sums.append(data.row_sums(terms))
        margins += (factor_sums[-1] ** 2 - data.row_sums(terms**2)) / 2
    return margins, factor_sums


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
