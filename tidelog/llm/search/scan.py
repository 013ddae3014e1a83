"""Adaptive dimension scan that prunes candidates early using partial distances.

After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` dimensions
follows Beta(d/2, (D-d)/2). After each block, the partial distance is used to test the hypothesis
that a candidate is close enough to enter a query's top k (based on Gao and Long, 2023). Only
candidates that pass every test get an exact score, computed on the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

BLOCKS = 4
INTEGRATION_STEPS = 20_000
# Upper bound on pairs * dimensions processed in one scan step.
MAX_VALUES_PER_TILE = 2**22


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize non-zero vectors, returning the unit vectors and the original norms."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, (norms * max_abs)[:, 0]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, summing in dimension order so equal vectors tie exactly."""
    return (left * right).cumsum(axis=1)[:, -1]


@dataclass(frozen=True)
class BlockedVectors:
    """Vectors with their norms and their rotated unit vectors, split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]

    def __getitem__(self, index: np.ndarray | slice) -> BlockedVectors:
        blocks = [block[index] for block in self.blocks]
        return BlockedVectors(
            self.ids[index], self.originals[index], self.lengths[index], blocks
        )


class TopKAccumulator:
    """Running top ``k`` scores per query, with ties going to the smaller id."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge each candidate into the top ``k`` of the query given by ``query_indices``."""
        k = self.scores.shape[1]
        meets_threshold = scores >= self.scores[query_indices, -1]
        affected_queries = np.flatnonzero(np.bincount(query_indices[meets_threshold]))
        query_indices = np.concatenate(
            [query_indices[meets_threshold], np.repeat(affected_queries, k)]
        )
        ids = np.concatenate([ids[meets_threshold], self.ids[affected_queries].ravel()])
        scores = np.concatenate(
            [scores[meets_threshold], self.scores[affected_queries].ravel()]
        )
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], affected_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[affected_queries], self.ids[affected_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


@dataclass(frozen=True)
class DimensionScan:
    """A random rotation, block end offsets and the maximum squared-distance fraction at each."""

    rotation: np.ndarray
    ends: list[int]
    shares: list[float]

    @classmethod
    def of(cls, dimensions: int, significance: float, seed: int) -> DimensionScan:
        """Create a scan where each test prunes true neighbours at a rate up to ``significance``.

        The first block covers half the dimensions, since fewer are rarely enough to prune anything.
        """
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions,) * 2)
        )
        split_points = np.linspace(dimensions / 2, dimensions, BLOCKS, endpoint=False)
        ends = sorted({math.ceil(end) for end in split_points} - {dimensions})
        max_fractions = [
            _beta_quantile(end / 2, (dimensions - end) / 2, 1 - significance)
            for end in ends
        ]
        return cls(rotation.astype(np.float32), ends, max_fractions)

    def prepare(self, ids: np.ndarray, vectors: np.ndarray) -> BlockedVectors:
        """Normalize and rotate vectors, then split them into contiguous blocks for scanning."""
        unit_vectors, norms = normalize_vectors(vectors)
        blocks = np.hsplit(unit_vectors.astype(np.float32) @ self.rotation, self.ends)[
            : len(self.ends)
        ]
        return BlockedVectors(
            ids, vectors, norms, list(map(np.ascontiguousarray, blocks))
        )

    def scan(
        self,
        queries: BlockedVectors,
        query_indices: np.ndarray,
        candidates: BlockedVectors,
        top_k: TopKAccumulator,
    ) -> int:
        """Update ``top_k`` for the selected queries and return the number of pairs scored."""
        tile_size = max(math.isqrt(MAX_VALUES_PER_TILE // len(self.rotation)), 1)
        num_scored = 0
        for batch_indices in np.array_split(
            query_indices, math.ceil(len(query_indices) / tile_size)
        ):
            query_batch = queries[batch_indices]
            for chunk in (
                candidates[i : i + tile_size]
                for i in range(0, len(candidates.ids), tile_size)
            ):
                query_idx, candidate_idx = self._survivors(
                    query_batch, chunk, top_k.scores[batch_indices, -1]
                )
                scores = inner_products(
                    query_batch.originals[query_idx], chunk.originals[candidate_idx]
                )
                top_k.offer(batch_indices[query_idx], chunk.ids[candidate_idx], scores)
                num_scored += len(scores)
        return num_scored

    def _survivors(
        self,
        queries: BlockedVectors,
        candidates: BlockedVectors,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the pairs that pass every pruning test."""
        is_not_self = queries.ids[:, None] != candidates.ids
        if not self.ends:
            return np.nonzero(is_not_self)
        # Maximum squared distance between unit vectors that can still reach the query's score
        # threshold, with a tolerance for rounding error.
        radius = (
            2.0001 - 2 * (thresholds / queries.lengths)[:, None] / candidates.lengths
        )
        left = queries.blocks[0]
        right = candidates.blocks[0]
        partial_dist = (
            _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T
        )
        query_idx, candidate_idx = np.nonzero(
            (partial_dist <= self.shares[0] * radius) & is_not_self
        )
        partial_dist, radius = (
            partial_dist[query_idx, candidate_idx],
            radius[query_idx, candidate_idx],
        )
        for left, right, max_fraction in zip(
            queries.blocks[1:], candidates.blocks[1:], self.shares[1:]
        ):
            partial_dist += _squared_norms(
                left.take(query_idx, axis=0) - right.take(candidate_idx, axis=0)
            )
            passing_idx = np.flatnonzero(partial_dist <= max_fraction * radius)
            query_idx, candidate_idx, partial_dist, radius = (
                x[passing_idx] for x in (query_idx, candidate_idx, partial_dist, radius)
            )
        return query_idx, candidate_idx


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _beta_quantile(a: float, b: float, probability: float) -> float:
    """Compute a Beta quantile by integration, substituting x = sin^2(t) to avoid singularities."""
    step = math.pi / 2 / INTEGRATION_STEPS
    angles = (np.arange(INTEGRATION_STEPS) + 0.5) * step
    log_density = (2 * a - 1) * np.log(np.sin(angles)) + (2 * b - 1) * np.log(
        np.cos(angles)
    )
    cumulative_mass = np.exp(log_density - log_density.max()).cumsum()
    return (
        math.sin(
            (np.searchsorted(cumulative_mass, probability * cumulative_mass[-1]) + 1)
            * step
        )
        ** 2
    )
