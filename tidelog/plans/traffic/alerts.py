"""Alerts for traffic spikes and rate limit breaches.

Both deduplicate redelivered requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, sqrt

from tidelog.functions.columns import all_not_null
from tidelog.functions.times import SECOND_MS, next_tick
from tidelog.operators.trailing import with_trailing_sums
from tidelog.sources.requests import read_records


def find_spikes(
    requests: DataFrame,
    baseline_seconds: int = 300,
    z_threshold: int = 4,
    min_requests: int = 3,
) -> DataFrame:
    """Find seconds whose request count has a z-score above ``z_threshold``.

    The mean and standard deviation are computed over the preceding ``baseline_seconds``.
    """
    decimal_count = col("requests").cast("decimal(13)")
    counts_per_second = (
        requests.where(all_not_null("ts_ms"))
        .groupBy(next_tick("ts_ms", SECOND_MS).alias("ts_ms"))
        .agg(count_distinct("seq").alias("requests"))
        .withColumn("square", decimal_count * decimal_count)
    )
    trailing_sums = with_trailing_sums(
        counts_per_second,
        "ts_ms",
        baseline_seconds * SECOND_MS,
        {"total": "requests", "squares": "square"},
    )
    # With n baseline seconds, excess is n * (count - mean) and spread is (n * sd) squared. Both
    # are integers, so floating-point error cannot flag a count that is exactly on the threshold.
    n = baseline_seconds
    return (
        trailing_sums.withColumn(
            "before", expr("CAST(total - requests AS decimal(16))")
        )
        .withColumn("excess", expr(f"CAST({n} * requests - before AS decimal(18))"))
        .withColumn("spread", expr(f"{n} * (squares - square) - before * before"))
        .where(f"requests >= {min_requests} AND excess > 0")
        .where(f"excess * excess > {z_threshold**2} * spread")
        .select(
            "ts_ms",
            "requests",
            (col("before").cast("double") / n).alias("baseline_mean"),
            (sqrt("spread") / n).alias("baseline_sd"),
        )
    )


def find_rate_limit_breaches(
    requests: DataFrame, limit: int = 10, window_ms: int = 30_000
) -> DataFrame:
    """Find IP addresses with more than ``limit`` requests in any ``window_ms`` sliding window."""
    request_counts = (
        requests.where(all_not_null("ts_ms", "ip_addr"))
        .groupBy("ip_addr", "ts_ms")
        .agg(count_distinct("seq").alias("n"))
    )
    return (
        with_trailing_sums(
            request_counts, "ts_ms", window_ms, {"load": "n"}, by=["ip_addr"]
        )
        .groupBy("ip_addr")
        .agg(
            expr("sum(n) AS requests"),
            expr(f"sum(n) FILTER (WHERE load > {limit}) AS breaches"),
            expr("max(load) AS peak_load"),
            expr(f"min(ts_ms) FILTER (WHERE load > {limit}) AS first_breach_ms"),
        )
        .where(col("peak_load") > limit)
    )


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag seconds whose request count is far above the trailing five-minute baseline."""
    return find_spikes(read_records(spark, data_dir))


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client IP addresses that send more than 10 requests in any 30-second window."""
    return find_rate_limit_breaches(read_records(spark, data_dir))


JOBS = [traffic_spikes, rate_limit_breaches]
