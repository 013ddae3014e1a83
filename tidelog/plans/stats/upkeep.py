"""Gap detection and backfill for the stats table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidelog.operators.intervals import count_in_ranges
from tidelog.operators.ordered import OrderedGroups, previous_non_null
from tidelog.plans.stats.metrics import to_stats_rows, standard_census
from tidelog.settings import DEFAULT_SETTINGS, TICK_MS, MetricSettings
from tidelog.sinks.stats import StatsTable, with_ts_ms
from tidelog.sources.requests import filter_session_requests, read_records, with_arrival
from tidelog.sources.tables import read_table
from tidelog.workspace import output_folder


def backfill(
    table: StatsTable, requests: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> None:
    """Backfill missing ticks in ``table`` from ``requests``, leaving existing rows unchanged."""
    computed_stats = to_stats_rows(standard_census(settings).take(requests))
    table.upsert(computed_stats.join(table.read(), "ts_ms", "left_anti"))


def find_outages(
    stats: DataFrame, messages: DataFrame, tick_ms: int = TICK_MS
) -> DataFrame:
    """Return each range of missing ticks between ``stats`` rows, with its message count."""
    existing_ticks = OrderedGroups.of(
        stats.select("ts_ms"), keys=[], order=["ts_ms"], drop_copies=True
    )
    # Each row covers the arrivals in the tick_ms interval preceding its timestamp.
    gaps = (
        existing_ticks.scan(from_ms=previous_non_null("ts_ms"))
        .rows.withColumn("to_ms", col("ts_ms") - tick_ms)
        .where(f"to_ms - from_ms >= {tick_ms}")
    )
    return count_in_ranges(gaps, with_arrival(messages), "arrived_ms").selectExpr(
        f"from_ms + {tick_ms} AS first_ms", "to_ms AS last_ms", "count AS messages"
    )


def stats_gap_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing seconds in a copy of the stats table from the request records."""
    table = StatsTable(
        spark, f"{output_folder(spark, output, 'stats_gap_backfill')}/stats"
    )
    existing_stats = read_table(spark, data_dir, "stats_store")
    table.seed(existing_stats)
    backfill(table, filter_session_requests(read_records(spark, data_dir)))
    existing_ticks = with_ts_ms(existing_stats).select(
        "ts_ms", lit(False).alias("backfilled")
    )
    return (
        table.read().join(existing_ticks, "ts_ms", "left").fillna({"backfilled": True})
    )


def stats_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in the stats table and the number of messages that arrived during each."""
    stats = with_ts_ms(read_table(spark, data_dir, "stats_store"))
    return find_outages(stats, read_table(spark, data_dir, "weblog_lines"))


JOBS = [stats_gap_backfill, stats_outages]
