"""Approximate quantiles and heavy hitters from fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tidelog.functions.columns import explode_rows, all_not_null
from tidelog.functions.fields import duration_ms
from tidelog.functions.times import MINUTE_MS, floor_to
from tidelog.sources.requests import read_lines, read_records

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# A frequent-items sketch that tracks k items has a count error below 4 / k of its input rows.
TRACKED_ITEMS_FACTOR = 4
MERGE_GROUPS = 256


def estimate_quantiles(requests: DataFrame) -> DataFrame:
    """Compute the exact count and approximate quantiles of valid response times per minute."""
    estimates = percentile_approx(
        "duration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        requests.withColumn("duration", duration_ms().cast("double"))
        .where(all_not_null("ts_ms", "duration"))
        .groupBy(floor_to("ts_ms", MINUTE_MS).alias("minute_ms"))
        .agg(
            count("*").alias("requests"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    requests: DataFrame,
    fields: Sequence[str] = ("ip_addr", "session_id", "url"),
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a field's non-null rows, in one pass.

    The count error is at most ``max_error`` of those rows, so the result may include false
    positives with a share as low as ``min_share - 2 * max_error``.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be positive and less than half of min_share")
    capacity = math.ceil(TRACKED_ITEMS_FACTOR / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    items = requests.select(
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        explode_rows({"field": lit(name), "item": name} for name in fields),
    )
    # Merge sketches in two stages so that no task receives a sketch from every input split.
    return (
        items.where(all_not_null("item"))
        .groupBy("field", "merge_group")
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k_accumulate(item, {capacity}) AS sketch"),
        )
        .groupBy("field")
        .agg(
            expr("sum(n) AS n"),
            expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        )
        .selectExpr("field", "n", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .where(col("count") >= (min_share - max_error) * col("n"))
        .selectExpr("field", "item", "count AS requests_estimate")
    )


def approx_response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-minute response time percentiles directly from the raw log lines."""
    return estimate_quantiles(read_lines(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses, sessions and URLs that account for a large share of traffic."""
    return find_heavy_hitters(read_records(spark, data_dir))


JOBS = [approx_response_time_quantiles, approx_heavy_hitters]
