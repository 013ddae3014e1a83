"""Batch rebuild of the stats table from retained traffic logs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from tidelog.functions.columns import all_not_null
from tidelog.functions.lines import parse_lines
from tidelog.functions.times import MINUTE_MS
from tidelog.operators.census import MetricSet
from tidelog.operators.intervals import TickSpan
from tidelog.plans.stats.metrics import (
    to_stats_rows,
    counting_census,
    use_request_time_as_arrival,
    standard_census,
)
from tidelog.session import configured
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sinks.database import Database
from tidelog.sinks.quarantine import quarantine_table
from tidelog.sinks.stats import StatsTable
from tidelog.sources.requests import from_events, read_lines, with_arrival
from tidelog.sources.tables import read_table
from tidelog.workspace import cached, output_folder

EVENT_SETTINGS = MetricSettings(tick_ms=MINUTE_MS, timeout_ms=30 * MINUTE_MS)
SHORT_LIVED_CACHE_CONFIG = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def rebuild_stats(
    messages: DataFrame,
    output: str,
    census: MetricSet,
    horizon_ms: int | None = None,
    target: str | Database | None = None,
) -> DataFrame:
    """Upsert one stats row per tick, quarantine malformed lines, and return the stats table.

    Args:
        messages: messages retained in the log topic.
        output: directory for the quarantine table and, if ``target`` is unset, the stats table.
        census: the metric set to compute, from ``standard_census`` or ``counting_census``.
        horizon_ms: the last tick to write. Defaults to the tick of the last well-formed message.
        target: alternative destination for the stats table.
    """
    table = StatsTable(messages.sparkSession, target or f"{output}/stats")
    with _cache_and_quarantine(with_arrival(parse_lines(messages)), output, census) as (
        marks,
        span,
    ):
        if horizon_ms is not None and span.first_ms <= span.last_ms:
            span = replace(span, last_ms=horizon_ms - horizon_ms % census.tick_ms)
        table.upsert(to_stats_rows(census.count(marks, span)))
    return table.read()


def rebuild_from_archive(
    messages: DataFrame,
    output: str,
    census: MetricSet,
    target: str | Database | None = None,
) -> DataFrame:
    """Like ``rebuild_stats``, but use event time, for lines without usable arrival times."""
    table = StatsTable(messages.sparkSession, target or f"{output}/stats")
    with _cache_and_quarantine(
        use_request_time_as_arrival(parse_lines(messages)), output, census
    ) as (marks, _):
        table.upsert(to_stats_rows(census.count_busy(marks)))
    return table.read()


@contextmanager
def _cache_and_quarantine(
    parsed: DataFrame, output: str, census: MetricSet
) -> Iterator[tuple[DataFrame, TickSpan]]:
    """Quarantine malformed lines and yield the merged metric marks and their tick span.

    The input is scanned once, caching a narrow row per line. Only malformed lines keep their
    raw text.
    """
    quarantine_record = when(
        all_not_null("reason"), struct("seq", "shard", "line", "reason")
    ).alias("refused")
    valid_tick_ms = when(isnull("refused"), col("tick_ms") - 1)
    tick_bounds = Observation()
    with (
        configured(parsed.sparkSession, SHORT_LIVED_CACHE_CONFIG),
        cached(census.mark_each(parsed, quarantine_record)) as cached_rows,
    ):
        observed_rows = cached_rows.observe(
            tick_bounds,
            F.min(valid_tick_ms).alias("earliest_ms"),
            F.max(valid_tick_ms).alias("latest_ms"),
        )
        malformed = observed_rows.where(all_not_null("refused")).select("refused.*")
        quarantine_table(parsed.sparkSession, output).replace(malformed)
        marks = census.merge(cached_rows.where(isnull("refused")))
        yield marks, TickSpan.covering(**tick_bounds.get, tick_ms=census.tick_ms)


def stats_by_request_time(requests: DataFrame, census: MetricSet) -> DataFrame:
    """Compute metrics by event time, omitting ticks with no active sessions."""
    marks = census.merge(census.mark_each(use_request_time_as_arrival(requests)))
    return to_stats_rows(census.count_busy(marks))


def stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
    horizon_ms: int | None = None,
) -> DataFrame:
    """Rebuild the per-second stats table from raw log lines using the standard metrics."""
    messages = read_table(spark, data_dir, "weblog_lines")
    output_dir = output_folder(spark, output, "stats")
    return rebuild_stats(messages, output_dir, standard_census(settings), horizon_ms)


def stats_by_name(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
    horizon_ms: int | None = None,
) -> DataFrame:
    """Rebuild the stats table with per-second request and error counts, as column names imply."""
    messages = read_table(spark, data_dir, "weblog_lines")
    output_dir = output_folder(spark, output, "stats_by_name")
    return rebuild_stats(messages, output_dir, counting_census(settings), horizon_ms)


def stats_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second stats by event time, for archives without arrival times."""
    return stats_by_request_time(read_lines(spark, data_dir), counting_census())


def stats_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard metrics per minute from product events, with a 30-minute timeout."""
    requests = from_events(read_table(spark, data_dir, "events"))
    return to_stats_rows(standard_census(EVENT_SETTINGS).take(requests))


JOBS = [stats, stats_by_name, stats_event_time, stats_from_events]
