"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash sketches.

See Moulton and Jiang (2018) for the similarity, and Ertl (2020) for the sketch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidelog.llm.arrays import (
    SPLITMIX_INCREMENT,
    hash_to_exponential,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
    splitmix64,
)
from tidelog.llm.words import TokenizedTexts

HASH_BITS = 50

Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Shingles:
    """Sorted, distinct shingle hashes and their weights for each text in a slice."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of ``width`` lowercased words. A shorter text becomes a single shingle.

        A shingle that occurs ``n`` times has weight ``1 + ln n``, so a repeated line counts for
        more without dominating the similarity.
        """
        words = TokenizedTexts.of(texts)
        lengths = np.diff(words.offsets)
        starts = counts_to_offsets(lengths + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words.hashes(ignore_case=True)
        window_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            window_hashes *= SPLITMIX_INCREMENT
            window_hashes += padded[offset : offset + len(window_hashes)]

        # Pack the text index into the high bits so that one sort groups the shingles of all texts.
        counts = np.maximum(lengths - width + 1, 1)
        prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << HASH_BITS
        hashes = (
            splitmix64(window_hashes[concat_ranges(starts[:-1], counts)])
            >> 64 - HASH_BITS
        )
        keys, frequencies = np.unique(
            np.repeat(prefixes[:-1], counts) | hashes, return_counts=True
        )
        return cls(
            keys & 2**HASH_BITS - 1,
            1 + np.log(frequencies),
            np.searchsorted(keys, prefixes),
        )

    def bags(self) -> list[Bag]:
        """Return ``(hashes, weights)`` for each text."""
        split_points = self.offsets[1:-1]
        return list(
            zip(
                np.split(self.hashes, split_points),
                np.split(self.weights, split_points),
            )
        )

    def sketches(self, size: int) -> np.ndarray:
        """Compute a ``size``-byte sketch per text. The fraction of equal bytes estimates similarity.

        Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each
        arrival goes to a random register, which stores one byte from its earliest arrival. Sampling
        stops for a shingle once its arrival time exceeds that of every register of its text, so
        most shingles in a long text need only one draw.
        """
        # Positive doubles sort like their bit patterns; the low eight bits store the sketch byte.
        registers = np.full((len(self.offsets) - 1, size), np.inf).view(np.uint64)
        doc_idx, seed, rate = (
            list_parent_indices(self.offsets),
            splitmix64(self.hashes),
            self.weights,
        )
        elapsed, n_draws = np.zeros(len(doc_idx)), 0
        while len(doc_idx):
            arrivals = np.arange(
                n_draws + 1, n_draws + 2 + n_draws // 3, dtype=np.uint64
            )
            draws = splitmix64(seed + SPLITMIX_INCREMENT * arrivals[:, None])
            times = elapsed + hash_to_exponential(draws).cumsum(axis=0)
            packed = (times / rate).view(np.uint64) >> 8 << 8 | draws & 0xFF
            register_idx = ((draws >> 8 & 0xFFFF) * size >> 16).view(np.int64)
            np.minimum.at(
                registers.reshape(-1),
                (doc_idx * size + register_idx).ravel(),
                packed.ravel(),
            )
            active = np.flatnonzero(packed[-1] < registers.max(axis=1)[doc_idx])
            doc_idx, seed, rate, elapsed = (
                x[active] for x in (doc_idx, seed, rate, times[-1])
            )
            n_draws += len(arrivals)
        return registers.astype(np.uint8)


def probability_jaccard(x_bag: Bag, y_bag: Bag) -> float:
    """Compute the exact probability Jaccard similarity of two bags of weighted shingles.

    This is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. If no
    shingle repeats, it equals the Jaccard similarity of the two sets.
    """
    (x_hashes, x_weights), (y_hashes, y_weights) = x_bag, y_bag
    positions = x_hashes.searchsorted(y_hashes)
    is_shared = x_hashes.take(positions, mode="clip") == y_hashes
    x = x_weights[positions[is_shared]]
    y = y_weights[is_shared]
    # When sorted by x/y, the maximum is the y term up to shingle i, and the x term after it.
    order = (x / y).argsort(kind="stable")
    x, y = x[order], y[order]
    x_terms = (x_weights.sum() - x.cumsum()) / x
    y_terms = (y_weights.sum() - y.sum() + y.cumsum()) / y
    return float((1 / (x_terms + y_terms)).sum())
