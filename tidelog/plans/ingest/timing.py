"""Feed latency monitoring: shard lag, clock skew and broker stalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidelog.functions.columns import flag, all_not_null
from tidelog.functions.fields import is_in_arrival_tick, lag_ms
from tidelog.functions.times import HOUR_MS, floor_to
from tidelog.operators.intervals import count_in_ranges
from tidelog.operators.ordered import OrderedGroups, previous_non_null
from tidelog.operators.percentiles import exact_percentiles
from tidelog.settings import DEFAULT_SETTINGS, TIMEOUT_MS, MetricSettings
from tidelog.sources.requests import read_lines, read_records
from tidelog.workspace import materialize


def profile_lag(requests: DataFrame, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Compute exact lag percentiles and early and stale line counts per shard and arrival hour."""
    lags = requests.select(
        "shard", floor_to("arrived_ms", HOUR_MS).alias("hour_ms"), lag_ms().alias("lag")
    )
    profile = exact_percentiles(
        lags,
        by=["shard", "hour_ms"],
        value="lag",
        percents={"p50_lag_ms": 50, "p99_lag_ms": 99},
        sums={"ahead": flag(col("lag") < 0), "stale": flag(col("lag") > timeout_ms)},
    )
    return profile.selectExpr(
        "shard", "hour_ms", "n AS lines", "ahead", "stale", "p50_lag_ms", "p99_lag_ms"
    )


def find_clock_skew(
    requests: DataFrame,
    settings: MetricSettings = DEFAULT_SETTINGS,
    min_requests: int = 5,
) -> DataFrame:
    """Find IPs whose requests are mostly rejected by the counters, and report their median lag.

    Network latency makes some requests miss their tick, but only clock skew affects most of them.
    ``refused`` counts those requests; ``stale`` counts the ones too late to keep a session active.
    """
    lags = requests.where(all_not_null("ts_ms", "ip_addr")).select(
        "seq",
        "ip_addr",
        lag_ms().alias("lag"),
        is_in_arrival_tick(settings.tick_ms).alias("counts"),
    )
    ip_stats = exact_percentiles(
        lags.distinct(),
        by=["ip_addr"],
        value="lag",
        percents={"median_lag_ms": 50},
        sums={
            "refused": flag(~col("counts")),
            "stale": flag(col("lag") > settings.timeout_ms),
        },
    )
    return ip_stats.where(f"n >= {min_requests} AND 2 * refused > n").selectExpr(
        "ip_addr", "n AS requests", "median_lag_ms", "refused", "stale"
    )


def find_stalls(requests: DataFrame, min_gap_ms: int = 10_000) -> DataFrame:
    """Find long gaps between arrivals and count requests made during each that arrived after it.

    A gap with ``held_up`` requests indicates a broker stall; otherwise the site was just idle.
    """
    # A qualifying gap cannot fit in one bucket, so only a bucket's first and last arrivals matter.
    buckets = requests.groupBy(floor_to("arrived_ms", min_gap_ms).alias("slot")).agg(
        F.min("arrived_ms").alias("to_ms"), F.max("arrived_ms").alias("last_ms")
    )
    gaps = (
        OrderedGroups.of(materialize(buckets), keys=[], order=["slot"])
        .scan(from_ms=previous_non_null("last_ms"))
        .rows.where(f"to_ms - from_ms >= {min_gap_ms}")
    )
    # Nothing arrives during a gap, so any request made in it with positive lag arrived after it.
    delayed = requests.where(lag_ms() > 0).select("seq", "ts_ms").distinct()
    return count_in_ranges(gaps, delayed, "ts_ms").withColumnRenamed("count", "held_up")


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag per topic shard, to help choose the allowed lateness."""
    return profile_lag(read_lines(spark, data_dir))


def client_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose clock skew excludes their requests from the per-second counters."""
    return find_clock_skew(read_records(spark, data_dir))


def feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed gaps of ten seconds or more, with the number of requests delayed by each."""
    return find_stalls(read_records(spark, data_dir))


JOBS = [arrival_lag_profile, client_clock_offsets, feed_stalls]
