"""Gradient boosting for binary classification, using symmetric (oblivious) trees with one split per level."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from modelyard.llm.factorization import sigmoid

_BINS = 16
_DEPTH = 6
_LEARNING_RATE = 0.3
_L2_PENALTY = 5.0

# Approximate sample size for choosing each tree's splits. Rows are sampled in proportion to their absolute gradient.
_ROWS_PER_TREE = 3_000


class _Tree(NamedTuple):
    questions: list[tuple[int, float]]
    leaf_values: np.ndarray


def _compute_leaf_indices(
    features: np.ndarray, splits: list[tuple[int, float]]
) -> np.ndarray:
    leaves = np.zeros(features.shape[1], np.uint8)
    for feature, threshold in splits:
        leaves += leaves + (features[feature] > threshold)
    return leaves


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the predicted log-odds."""

    trees: list[_Tree]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each sample. ``features`` has shape ``(n_features, n_samples)``."""
        return sum(
            tree.leaf_values.take(_compute_leaf_indices(features, tree.questions))
            for tree in self.trees
        )


def _find_best_split(
    bins: np.ndarray, leaves: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[int, int]:
    """Return the feature and the bin to split after that maximize the second-order gain across all leaves."""
    shape = (len(bins), int(leaves.max(initial=0)) + 1, _BINS)
    histogram_indices = (
        (np.arange(len(bins))[:, None] * shape[1] + leaves) * _BINS + bins
    ).ravel()
    cum_grad, cum_hess = (
        np.bincount(histogram_indices, np.tile(values, len(bins)), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    gains = cum_grad**2 / (cum_hess + _L2_PENALTY) + (
        cum_grad[..., -1:] - cum_grad
    ) ** 2 / (cum_hess[..., -1:] - cum_hess + _L2_PENALTY)
    return divmod(int(gains.sum(axis=1)[:, :-1].argmax()), _BINS - 1)


def fit_trees(
    features: np.ndarray, labels: np.ndarray, num_trees: int = 100, seed: int = 0
) -> BoostedTrees:
    """Fit ``num_trees`` trees to boolean labels using Newton boosting on the log loss."""
    rng = np.random.default_rng(seed)
    quantiles = np.arange(1, _BINS - 1) / (_BINS - 1)
    thresholds = np.quantile(features, [0, *quantiles], axis=1, method="lower").T
    bins = np.array(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(thresholds, features)]
    )
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(num_trees):
        predictions = sigmoid(log_odds)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        sample_probs = np.minimum(
            np.abs(gradients) * _ROWS_PER_TREE / np.abs(gradients).sum(), 1
        )
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        weighted = (
            gradients[sample_idx] / sample_probs[sample_idx],
            hessians[sample_idx] / sample_probs[sample_idx],
        )
        sample_bins = bins[:, sample_idx]
        sample_features = features[:, sample_idx]
        splits = []
        for _ in range(_DEPTH):
            feature, bin_idx = _find_best_split(
                sample_bins, _compute_leaf_indices(sample_features, splits), *weighted
            )
            splits.append((feature, thresholds[feature, bin_idx]))
        leaves = _compute_leaf_indices(features, splits)
        grad_sums, hess_sums = (
            np.bincount(leaves, values, 2**_DEPTH) for values in (gradients, hessians)
        )
        trees.append(
            _Tree(splits, -_LEARNING_RATE * grad_sums / (hess_sums + _L2_PENALTY))
        )
        log_odds += trees[-1].leaf_values[leaves]
    return BoostedTrees(trees)
