"""Multivariate anomaly detection over the four per-second metrics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, sqrt

from tidelog.plans.stats.metrics import to_stats_rows, counting_census
from tidelog.sinks.stats import METRICS
from tidelog.sources.requests import read_lines
from tidelog.workspace import materialize

# The square root (Anscombe) transform stabilizes count variance, as the Gaussian model assumes.
FEATURE_EXPRS = tuple(f"sqrt({name} + 0.375D)" for name in METRICS)


def fit_mahalanobis_distance(stats: DataFrame) -> Column:
    """Return an expression for a row's Mahalanobis distance from the mean of ``stats``."""
    means, covariances = stats.selectExpr(
        f"array({', '.join(f'avg({a})' for a in FEATURE_EXPRS)})",
        f"array({', '.join(f'covar_pop({a}, {b})' for a in FEATURE_EXPRS for b in FEATURE_EXPRS)})",
    ).first()
    if means[0] is None:
        return lit(0.0)
    # A small ridge term keeps distances finite when a metric has zero variance.
    covariance = np.reshape(covariances, (len(FEATURE_EXPRS), -1)) + 1e-3 * np.eye(
        len(FEATURE_EXPRS)
    )
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance))
    centered = [
        F.expr(expr) - mean for expr, mean in zip(FEATURE_EXPRS, means, strict=True)
    ]
    whitened = (
        sum(
            float(weight) * feature
            for weight, feature in zip(row, centered, strict=True)
        )
        for row in whitening_matrix
    )
    return sqrt(sum(value**2 for value in whitened))


def score_anomalies(stats: DataFrame, contamination: float = 0.001) -> DataFrame:
    """Add ``anomaly_score`` and flag roughly the top ``contamination`` fraction as ``is_anomaly``.

    The model is fitted once and then refitted without the outliers, so that incidents do not
    inflate the baseline variance.
    """

    def compute_threshold(score: Column) -> Column:
        (threshold,) = stats.agg(percentile_approx(score, 1 - contamination)).first()
        return lit(threshold).cast("double")

    initial_score = fit_mahalanobis_distance(stats)
    score = fit_mahalanobis_distance(
        stats.where(initial_score <= compute_threshold(initial_score))
    )
    return stats.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", col("anomaly_score") > compute_threshold(score)
    )


def metric_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the joint distribution of the four metrics and compute an anomaly score per second."""
    stats = to_stats_rows(counting_census().take(read_lines(spark, data_dir)))
    return score_anomalies(materialize(stats))


JOBS = [metric_anomaly_scores]
