"""Calibrate score thresholds on any number of labelled rows using a small histogram."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count_if, floor, least, lit

SCORE_BINS = 1000


def score_histogram(
    df: DataFrame, score: Column, is_positive: Column, *keys: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` in each bin (``step``) of a score between 0 and 1."""
    score_bin = least(floor(score * SCORE_BINS), lit(SCORE_BINS - 1))
    return (
        df.select(*keys, score_bin.alias("step"), is_positive.alias("is_positive"))
        .groupBy(*keys, "step")
        .agg(
            count_if("is_positive").alias("positives"),
            count_if(~col("is_positive")).alias("negatives"),
        )
    )


def find_min_cost_threshold(
    histogram: Iterable[Row], false_positive_cost: float, default: float
) -> float:
    """Return the decision threshold with the lowest total cost, where a false negative costs 1.

    Scores at or above the threshold are classified as positive. If several thresholds tie, the
    middle one is chosen to leave a margin on both sides. Return ``default`` if either class is
    missing.
    """
    positives, negatives = np.zeros((2, SCORE_BINS + 1))
    for row in histogram:
        positives[row.step + 1], negatives[row.step + 1] = row.positives, row.negatives
    if not positives.any() or not negatives.any():
        return default
    costs = positives.cumsum() + false_positive_cost * (
        negatives.sum() - negatives.cumsum()
    )
    min_cost_bins = np.flatnonzero(costs == costs.min())
    return float(min_cost_bins[len(min_cost_bins) // 2] / SCORE_BINS)
