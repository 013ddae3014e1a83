"""Small tree ensembles, fitted on bounded samples and used for batch inference inside tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

ROWS_PER_BATCH = 1024
HISTOGRAM_BINS = 32
LEAF_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees of equal depth; node ``n`` has children ``2n`` and ``2n + 1``.

    A row goes right if its feature exceeds the node's threshold. A node that does not split has
    an infinite threshold. All arrays have one row per tree.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def unsplit(cls, num_trees: int, depth: int) -> TreeEnsemble:
        """Create an ensemble with no splits that predicts 0 for every row."""
        shape = (num_trees, 2**depth)
        return cls(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape))

    def total(self, rows: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values across all trees for each row."""
        num_trees, num_leaves = self.leaves.shape
        tree_offsets = np.arange(num_trees) * num_leaves
        totals = np.zeros(len(rows))
        for start in range(0, len(rows), ROWS_PER_BATCH):
            batch = rows[start : start + ROWS_PER_BATCH]
            row_offsets = np.arange(0, batch.size, batch.shape[1])[:, None]
            node = np.ones((len(batch), num_trees), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                flat_idx = tree_offsets + node
                values = batch.take(row_offsets + self.features.take(flat_idx))
                node = 2 * node + (values > self.thresholds.take(flat_idx))
            totals[start : start + len(batch)] = self.leaves.take(
                tree_offsets + node - num_leaves
            ).sum(axis=1)
        return totals


def fit_isolation_trees(
    sample: np.ndarray,
    bounds: np.ndarray,
    num_trees: int,
    rows_per_tree: int,
    seed: int,
) -> TreeEnsemble:
    """Fit an isolation forest (Liu, Ting and Zhou, 2008) on features that share a scale.

    Split points are drawn uniformly over all sides of the node's bounding box, so a large deviation
    is isolated sooner than one that is merely rare. A row's total is its mean path length divided
    by the expected path length, and is well below 1 for anomalies. With fewer than two training
    rows, all totals are 1.

    ``bounds`` has two rows: the per-feature minimum and maximum over all rows that will be scored.
    Using the sample's own range would hide deviations that are too rare to be sampled.
    """
    subsample_size = min(rows_per_tree, len(sample))
    depth = math.ceil(math.log2(max(subsample_size, 1)))
    trees = TreeEnsemble.unsplit(num_trees, depth)
    rng = np.random.default_rng(seed)
    if subsample_size < 2:
        trees.leaves[:] = 1 / num_trees
        return trees

    def grow_subtree(
        tree: int, node: int, rows: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        level = node.bit_length() - 1
        if level == depth or (rows == rows[:1]).all():
            leaf = (node << depth - level) - 2**depth
            path_length = level + _average_path_length(len(rows))
            trees.leaves[tree, leaf] = (
                path_length / _average_path_length(subsample_size) / num_trees
            )
            return
        cumulative_ranges = (high - low).cumsum()
        point = rng.uniform(0, cumulative_ranges[-1])
        feature = cumulative_ranges.searchsorted(point)
        threshold = high[feature] - (cumulative_ranges[feature] - point)
        trees.features[tree, node], trees.thresholds[tree, node] = feature, threshold
        goes_right = rows[:, feature] > threshold
        is_split_feature = np.arange(len(low)) == feature
        grow_subtree(
            tree,
            2 * node,
            rows[~goes_right],
            low,
            np.where(is_split_feature, threshold, high),
        )
        grow_subtree(
            tree,
            2 * node + 1,
            rows[goes_right],
            np.where(is_split_feature, threshold, low),
            high,
        )

    for tree in range(num_trees):
        grow_subtree(
            tree,
            1,
            sample[rng.choice(len(sample), subsample_size, replace=False)],
            *bounds,
        )
    return trees


def _average_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return max(num_rows - 1, 0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
) -> TreeEnsemble:
    """Fit gradient-boosted trees with Newton steps on the logistic loss. Totals are log odds."""
    quantiles = np.arange(1, HISTOGRAM_BINS) / HISTOGRAM_BINS
    edges = np.array([np.quantile(np.unique(values), quantiles) for values in rows.T])
    bins = np.stack([np.searchsorted(*pair) for pair in zip(edges, rows.T)], axis=1)
    trees = TreeEnsemble.unsplit(num_trees, depth)
    margins = np.zeros(len(rows))
    for tree in range(num_trees):
        probabilities = logistic(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        node = np.ones(len(rows), np.int64)
        for width in (2**level for level in range(depth)):
            gains = _split_gains(node - width, width, bins, gradients, hessians)
            feature, edge = np.unravel_index(gains.argmax(axis=1), edges.shape)
            trees.features[tree, width : 2 * width] = feature
            trees.thresholds[tree, width : 2 * width] = np.where(
                gains.max(axis=1) > 1e-6, edges[feature, edge], np.inf
            )
            values = rows[np.arange(len(rows)), trees.features[tree, node]]
            node = 2 * node + (values > trees.thresholds[tree, node])
        leaf = node - 2**depth
        grad_sum, hess_sum = (
            np.bincount(leaf, weights, 2**depth) for weights in (gradients, hessians)
        )
        trees.leaves[tree] = (
            -learning_rate * grad_sum / (hess_sum + LEAF_L2_REGULARIZATION)
        )
        margins += trees.leaves[tree, leaf]
    return trees


def _split_gains(
    node: np.ndarray,
    num_nodes: int,
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the split gain of every feature and bin edge for each node in a tree level."""
    num_features = bins.shape[1]
    flat_bins = (
        (node[:, None] * num_features + np.arange(num_features)) * HISTOGRAM_BINS + bins
    ).ravel()
    shape = (num_nodes, num_features, HISTOGRAM_BINS)
    cum_grad, cum_hess = (
        np.bincount(flat_bins, np.repeat(weights, num_features), math.prod(shape))
        .reshape(shape)
        .cumsum(2)
        for weights in (gradients, hessians)
    )
    left = cum_grad**2 / (cum_hess + LEAF_L2_REGULARIZATION)
    right = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + LEAF_L2_REGULARIZATION
    )
    return (left + right - left[..., -1:])[..., :-1].reshape(num_nodes, -1)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
