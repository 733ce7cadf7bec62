"""Detection of terms that predict a label only in pairs, such as an insult and a group name.

A term's latent factors have zero gradient until an interaction updates them, and with millions of
terms, noise overwhelms an interaction long before training finds it. Pairs are therefore screened
directly with a score test: a pair is selected if the current model's residuals, summed over the
texts that contain both terms, differ significantly from zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from modelyard.llm.factorization import SparseRows

# Critical value of the squared score, for a false positive rate of one in 500 million pairs.
SIGNIFICANCE_THRESHOLD = 36.0

_TERMS_PER_BLOCK = 1024


class ResidualSample(NamedTuple):
    """Sampled row indices, with residuals and variances reweighted to represent all rows."""

    rows: np.ndarray
    errors: np.ndarray
    variances: np.ndarray

    @classmethod
    def drawn(
        cls, residuals: np.ndarray, sample_size: int, seed: int
    ) -> ResidualSample:
        """Draw up to ``sample_size`` rows by priority sampling (Duffield et al., 2007), which keeps sums unbiased."""
        magnitudes = np.abs(residuals)
        priorities = magnitudes / (
            1 - np.random.default_rng(seed).random(len(residuals))
        )
        order = np.argsort(-priorities)
        rows = np.sort(order[:sample_size])
        weights = np.maximum(
            magnitudes, priorities[order[sample_size:]].max(initial=1e-12)
        )
        variances = weights * np.maximum(weights, 1 - magnitudes)
        return cls(rows, (np.sign(residuals) * weights)[rows], variances[rows])

    def potentials(self) -> np.ndarray:
        """Return per-row values whose sum over a term's rows bounds the squared score of any pair with that term."""
        return self.errors**2 / self.variances


def find_interacting_columns(
    presence: SparseRows, n_columns: int, sample: ResidualSample
) -> np.ndarray:
    """Return a mask of the columns that belong to a significant pair. All pairs are tested, block by block."""

    def build_dense_block(start: int) -> np.ndarray:
        dense = np.zeros(
            (presence.height, min(_TERMS_PER_BLOCK, n_columns - start)), np.float32
        )
        in_block = (presence.columns >= start) & (
            presence.columns < start + _TERMS_PER_BLOCK
        )
        dense[presence.rows[in_block], presence.columns[in_block] - start] = 1
        return dense

    has_interaction = np.zeros(n_columns, bool)
    for left_start in range(0, n_columns, _TERMS_PER_BLOCK):
        residuals, variances = (
            build_dense_block(left_start).T * values.astype(np.float32)
            for values in (sample.errors, sample.variances)
        )
        for right_start in range(left_start, n_columns, _TERMS_PER_BLOCK):
            right_block = build_dense_block(right_start)
            left_indices, right_indices = np.nonzero(
                (residuals @ right_block) ** 2
                > SIGNIFICANCE_THRESHOLD * (variances @ right_block)
            )
            has_interaction[left_start + left_indices] = has_interaction[
                right_start + right_indices
            ] = True
    return has_interaction
