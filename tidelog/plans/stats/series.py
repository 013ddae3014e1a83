"""Individual per-tick time series, with breakdowns by section, URL prefix and timeout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from tidelog.functions.columns import earliest_peak_time, explode_rows, all_not_null
from tidelog.functions.fields import is_in_arrival_tick, is_error, is_sub
from tidelog.functions.times import HOUR_MS, floor_to, next_tick
from tidelog.operators.census import MetricSet, SessionGauge
from tidelog.operators.intervals import TickSpan
from tidelog.operators.sections import SectionLookup
from tidelog.plans.stats.metrics import to_stats_rows, standard_census
from tidelog.settings import DEFAULT_SETTINGS, TICK_MS, TIMEOUT_MS, MetricSettings
from tidelog.sinks.stats import METRICS
from tidelog.sources.requests import filter_session_requests, read_lines, read_records
from tidelog.sources.tables import read_table

SWEEP_TIMEOUTS_MS = (10_000, 30_000, 60_000, 300_000, 1_800_000)


def count_sessions(
    requests: DataFrame, output_col: str, span: TickSpan, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """Return the active session count at each tick of ``span`` as ``output_col``."""
    counts = MetricSet(span.tick_ms, {output_col: SessionGauge(timeout_ms)}).take(
        requests, span
    )
    return counts.select("ts_ms", col(output_col).cast("int"))


def count_requests(requests: DataFrame, span: TickSpan) -> DataFrame:
    """Count the requests arriving in each tick of ``span``.

    Requests whose event time falls outside their arrival tick are counted as ``dropped`` instead.
    """
    is_on_time = is_in_arrival_tick(span.tick_ms)
    counts = requests.groupBy(next_tick("arrived_ms", span.tick_ms).alias("ts_ms")).agg(
        count_if(is_on_time).alias("requests"), count_if(~is_on_time).alias("dropped")
    )
    return span.ticks(requests.sparkSession).join(counts, "ts_ms", "left").fillna(0)


def span_from_first_match(
    requests: DataFrame, condition: Column, tick_ms: int = TICK_MS
) -> TickSpan:
    """Return the tick span from the first request matching ``condition`` to the last overall."""
    first_match_ms, last_arrival_ms = requests.agg(
        F.min(when(condition, col("arrived_ms"))), F.max("arrived_ms")
    ).first()
    return TickSpan.covering(first_match_ms, last_arrival_ms, tick_ms)


def unpivot_stats(stats: DataFrame) -> DataFrame:
    """Unpivot wide stats rows into long-format samples ``(ts_ms, metric, metric_value)``."""
    return stats.select(
        "ts_ms",
        explode_rows(
            {"metric": lit(name.upper()), "metric_value": name} for name in METRICS
        ),
    )


def compute_metric_samples(
    requests: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the standard metrics in long format, each starting at its first matching request."""
    arrived_ms = col("arrived_ms")
    first_arrival_ms, first_sub_ms, first_error_ms, last_arrival_ms = requests.agg(
        F.min(arrived_ms),
        F.min(when(is_sub(settings.url_prefix), arrived_ms)),
        F.min(when(is_error(settings.error_status), arrived_ms)),
        F.max(arrived_ms),
    ).first()
    span = TickSpan.covering(first_arrival_ms, last_arrival_ms, settings.tick_ms)
    metric_start_ms = (
        when(col("metric") == "SUB_PER_SECOND", lit(first_sub_ms))
        .when(col("metric") == "ERROR_PER_SECOND", lit(first_error_ms))
        .otherwise(lit(first_arrival_ms))
    )
    samples = unpivot_stats(
        to_stats_rows(standard_census(settings).take(requests, span))
    )
    return samples.where(col("ts_ms") > metric_start_ms)


def count_by_prefix(
    requests: DataFrame, sections: SectionLookup, tick_ms: int = TICK_MS
) -> DataFrame:
    """Count on-time requests per tick and URL prefix, including those under nested prefixes."""
    longest_prefix_counts = (
        sections.with_longest_prefix(requests.where(is_in_arrival_tick(tick_ms)))
        .groupBy(next_tick("arrived_ms", tick_ms).alias("ts_ms"), "url_prefix")
        .count()
    )
    return (
        sections.under_all_prefixes(longest_prefix_counts)
        .groupBy("ts_ms", "url_prefix")
        .agg(F.sum("count").alias("requests"))
    )


def sessions_by_section(
    requests: DataFrame,
    sections: SectionLookup,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count active sessions per tick, grouped by the section of their latest request."""
    metric_set = MetricSet(
        settings.tick_ms,
        {"active_session": SessionGauge(settings.timeout_ms)},
        by=["section_name"],
    )
    counts = metric_set.take(
        sections.with_section(requests), TickSpan.of(requests, settings.tick_ms)
    )
    return counts.select("ts_ms", "section_name", col("active_session").cast("int"))


def sweep_timeouts(
    requests: DataFrame,
    timeouts_ms: Sequence[int] = SWEEP_TIMEOUTS_MS,
    tick_ms: int = TICK_MS,
) -> DataFrame:
    """Compute hourly peak and mean active sessions per timeout. All timeouts share a shuffle."""
    gauges = {f"within_{timeout}": SessionGauge(timeout) for timeout in timeouts_ms}
    unpivoted_gauges = explode_rows(
        {"timeout_ms": lit(gauge.timeout_ms).cast("bigint"), "sessions": name}
        for name, gauge in gauges.items()
    )
    return (
        MetricSet(tick_ms, gauges)
        .take(requests)
        .select("ts_ms", unpivoted_gauges)
        .groupBy("timeout_ms", floor_to("ts_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            F.max("sessions").alias("peak_sessions"),
            earliest_peak_time("sessions", "ts_ms").alias("peak_ts_ms"),
            avg("sessions").alias("mean_sessions"),
        )
    )


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions per second, using a 30-second inactivity timeout."""
    requests = filter_session_requests(read_records(spark, data_dir))
    return count_sessions(requests, "active_session", TickSpan.of(requests, TICK_MS))


def per_second_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests arriving in the same second as their event time, and the rest as dropped."""
    requests = read_records(spark, data_dir).where(all_not_null("ts"))
    return count_requests(requests, TickSpan.of(requests, TICK_MS))


def request_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard request_per_second metric, which actually counts active sessions."""
    requests = read_lines(spark, data_dir)
    return count_sessions(
        requests, "request_per_second", TickSpan.of(requests, TICK_MS)
    )


def sub_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count /sub requests per second, starting from the first one."""
    requests = read_lines(spark, data_dir)
    counts = count_requests(
        requests.where(is_sub()), span_from_first_match(requests, is_sub())
    )
    return counts.selectExpr("ts_ms", "CAST(requests AS int) AS sub_per_second")


def error_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each second, the sessions with an error in the last 30 seconds."""
    requests = read_lines(spark, data_dir)
    span = span_from_first_match(requests, is_error())
    return count_sessions(requests.where(is_error()), "error_sessions", span)


def tag_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export metrics from raw log lines as tagged samples, the input format of the merge step."""
    return unpivot_stats(
        to_stats_rows(standard_census().take(read_lines(spark, data_dir)))
    )


def union_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the four metrics as one tagged series, each starting at its first matching request."""
    return compute_metric_samples(
        filter_session_requests(read_records(spark, data_dir))
    )


def prefix_requests_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per second for every configured URL prefix."""
    sections = SectionLookup(read_table(spark, data_dir, "url_sections"))
    return count_by_prefix(read_records(spark, data_dir), sections)


def active_sessions_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions per second, grouped by the section of their latest request."""
    sections = SectionLookup(read_table(spark, data_dir, "url_sections"))
    return sessions_by_section(
        filter_session_requests(read_records(spark, data_dir)), sections
    )


def timeout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly peak and mean active sessions across candidate timeouts."""
    return sweep_timeouts(filter_session_requests(read_records(spark, data_dir)))


JOBS = [
    active_sessions,
    per_second_count,
    request_per_second,
    sub_per_second,
    error_sessions,
    tag_metric,
    union_metrics,
    prefix_requests_per_second,
    active_sessions_by_section,
    timeout_sweep,
]
