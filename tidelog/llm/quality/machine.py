"""A factorisation machine (Rendle, 2010) on sparse rows.

The parameter matrix has one row per feature: a linear weight followed by the feature's latent
factors. Two features interact through the inner product of their factors. The sum over all pairs
is half of ``(Σ vᵢxᵢ)² - Σ (vᵢxᵢ)²``, so scoring a row is linear in its feature count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidelog.llm.arrays import counts_to_offsets, list_parent_indices, concat_ranges
from tidelog.llm.trees import logistic

FACTOR_INIT_SCALE = 0.02


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and values in CSR layout. Every row must have at least one entry."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        counts = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], counts)
        return SparseRows(
            self.features[entries], self.values[entries], counts_to_offsets(counts)
        )


def init_parameters(num_features: int, rank: int, seed: int) -> np.ndarray:
    """Return zero weights and small random factors, since all-zero factors would get no gradient."""
    factors = np.random.default_rng(seed).normal(
        0, FACTOR_INIT_SCALE, (num_features, rank)
    )
    return np.column_stack([np.zeros(num_features), factors]).astype(np.float32)


def predict_logits(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the predicted logit for each row."""
    return _forward(parameters, rows)[0]


def gradient_step(
    parameters: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    learning_rate: float,
    weight_decay: float,
) -> None:
    """Take one in-place gradient step on the logistic loss for the features present in ``rows``."""
    logits, terms, row_sums = _forward(parameters, rows)
    row_indices = list_parent_indices(rows.offsets)
    entry_gradients = row_sums[row_indices] - terms
    entry_gradients[:, 0] = 1
    entry_gradients *= (
        ((logistic(logits) - labels) / len(labels))[row_indices] * rows.values
    )[:, None]
    active_features, inverse = np.unique(rows.features, return_inverse=True)
    gradient = np.stack(
        [np.bincount(inverse, column) for column in entry_gradients.T], axis=1
    )
    gradient /= max(np.linalg.norm(gradient), 1)
    parameters[active_features] -= learning_rate * (
        gradient + weight_decay * parameters[active_features]
    )


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logits, the per-entry terms (parameters times value), and their per-row sums."""
    starts = rows.offsets[:-1]
    terms = parameters.take(rows.features, axis=0) * rows.values[:, None]
    row_sums = np.add.reduceat(terms, starts, dtype=np.float64)
    squared_norms = np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
    interactions = np.square(row_sums[:, 1:]).sum(axis=1) - np.add.reduceat(
        squared_norms, starts, dtype=np.float64
    )
    return row_sums[:, 0] + interactions / 2, terms, row_sums
