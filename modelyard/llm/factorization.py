"""A second-order factorization machine (Rendle, 2010) with a logistic output, for sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from modelyard.llm.batches import concat_ranges

_STEPS = 800
_BATCH_ROWS = 512
_WEIGHT_LEARNING_RATE = 0.3
_FACTOR_LEARNING_RATE = 0.05
_FACTOR_INIT_SCALE = 0.05

# Regularization strengths, relative to the summed loss: L1 and L2 on the weights, and L2 on the factors.
_L1_PENALTY = 0.2
_L2_PENALTY = 0.05
_FACTOR_L2_PENALTY = 4.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the submatrix of the given rows."""
        starts, ends = np.searchsorted(self.rows, [row_indices, row_indices + 1])
        entry_indices = concat_ranges(starts, ends - starts)
        rows = np.repeat(np.arange(len(row_indices)), ends - starts)
        return SparseRows(
            len(row_indices),
            rows,
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one entry per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], num_columns)

    def squared(self) -> SparseRows:
        """Return the element-wise square of the matrix."""
        return self._replace(values=self.values**2)


@dataclass
class FactorizationMachine:
    """A model with a weight and a latent vector per feature. Dot products of the vectors weight pairwise interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, features: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        factor_sums = [features.times(factor) for factor in self.factors]
        interactions = sum(
            total**2 for total in factor_sums
        ) - features.squared().times((self.factors**2).sum(axis=0))
        return (
            sigmoid(self.bias + features.times(self.weights) + interactions / 2),
            factor_sums,
        )

    def predict(self, features: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(features)[0]

    def gradients(
        self, features: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        predictions, factor_sums = self._forward(features)
        errors = (predictions - labels) / features.height
        num_features = len(self.weights)
        sum_terms = np.reshape(
            [
                features.transposed_times(errors * total, num_features)
                for total in factor_sums
            ],
            self.factors.shape,
        )
        diagonal_terms = self.factors * features.squared().transposed_times(
            errors, num_features
        )
        return (
            errors.sum(keepdims=True),
            features.transposed_times(errors, num_features),
            sum_terms - diagonal_terms,
        )


def fit_factorization_machine(
    features: SparseRows,
    labels: np.ndarray,
    num_features: int,
    rank: int,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model to labels in [0, 1] with proximal AdaGrad. With ``rank`` 0 it reduces to logistic regression.

    With no training rows, every prediction is 0.25.
    """
    rng = np.random.default_rng(seed)
    bias = np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.5)])
    model = FactorizationMachine(
        bias,
        np.zeros(num_features),
        rng.normal(0, _FACTOR_INIT_SCALE, (rank, num_features)),
    )
    param_groups = (
        (model.bias, _WEIGHT_LEARNING_RATE, 0.0, 0.0),
        (model.weights, _WEIGHT_LEARNING_RATE, _L1_PENALTY, _L2_PENALTY),
        (model.factors, _FACTOR_LEARNING_RATE, 0.0, _FACTOR_L2_PENALTY),
    )
    squared_grad_sums = [np.full_like(params, 1e-8) for params, *_ in param_groups]
    for _ in range(_STEPS if len(features.values) else 0):
        batch_indices = rng.choice(
            len(labels), min(_BATCH_ROWS, len(labels)), replace=False
        )
        grads = model.gradients(features.take(batch_indices), labels[batch_indices])
        for (
            (params, learning_rate, l1_penalty, l2_penalty),
            grad,
            squared_grad_sum,
        ) in zip(param_groups, grads, squared_grad_sums):
            squared_grad_sum += grad**2
            step_size = learning_rate / np.sqrt(squared_grad_sum)
            updated = params - step_size * grad
            thresholded = np.maximum(
                np.abs(updated) - step_size * l1_penalty / len(labels), 0
            )
            params[:] = (
                np.sign(updated)
                * thresholded
                / (1 + step_size * l2_penalty / len(labels))
            )
    return model
