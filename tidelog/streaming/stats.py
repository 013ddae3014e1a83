"""Streaming jobs that incrementally update the stats table.

The journal stores the metric set's intermediate rows (*marks*). A tick is written as soon as it is
known, and recomputed from the active marks if a later micro-batch affects it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, unix_millis, when

from tidelog.functions.columns import all_not_null
from tidelog.functions.fields import is_within_timeout
from tidelog.functions.lines import parse_lines
from tidelog.operators.census import MetricSet
from tidelog.operators.intervals import TickSpan
from tidelog.plans.stats.metrics import (
    COUNTED_COLUMNS,
    to_stats_rows,
    counting_census,
    use_request_time_as_arrival,
    standard_census,
)
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sinks.database import Database
from tidelog.sinks.parquet import ParquetTable
from tidelog.sinks.quarantine import quarantine_table
from tidelog.sinks.stats import StatsTable
from tidelog.sources.requests import from_records, filter_session_requests, with_arrival
from tidelog.sources.tables import read_table
from tidelog.streaming.job import await_batch
from tidelog.streaming.recount import MIN_TIME_MS, JournaledJob, BatchTimeBounds
from tidelog.streaming.replay import open_replay, replay
from tidelog.workspace import output_folder

# In live mode, a line that arrived longer ago than this is treated as backlog.
BACKLOG_MS = 60_000


class RecordStatsJob(JournaledJob):
    """Upserts one stats row per tick, including empty ticks, from a stream of request records.

    The table is ``<output>/stats`` unless ``target`` specifies another directory or a database.
    """

    reads = ("seq", "arrived_at", "ts", "session_id", "url", "response_code")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        metric_set: MetricSet,
        target: str | Database | None = None,
    ) -> None:
        super().__init__(spark, output)
        self.census = metric_set
        self.table = StatsTable(spark, target or f"{self.output}/stats")

    def plan(self, source: DataFrame) -> DataFrame:
        return filter_session_requests(from_records(source)).select(*COUNTED_COLUMNS)

    def advance(self, df: DataFrame, step: BatchTimeBounds) -> DataFrame:
        tick_ms = self.census.tick_ms
        from_ms = step.earliest_ms
        if step.before_ms != MIN_TIME_MS:
            from_ms = min(from_ms, step.before_ms + tick_ms)
        span = TickSpan.covering(from_ms, step.latest_ms, tick_ms)
        marks = self._marks_from(span.first_ms, df, step)
        self.table.upsert(to_stats_rows(self.census.count(marks, span)))
        return self.census.to_keep(marks)

    def _marks_from(
        self, time_ms: int, df: DataFrame, step: BatchTimeBounds
    ) -> DataFrame:
        new_marks = self.census.mark_each(df)
        bigint_cols = {
            name: lit(0).cast("bigint") for name in (*self.census.counters, "until_ms")
        }
        stored_marks = self.journal_since(
            time_ms, new_marks.withColumns(bigint_cols).schema
        )
        return step.cache(self.census.merge_new(new_marks, stored_marks))

    def result(self) -> DataFrame:
        return self.table.read()


class LineStatsJob(RecordStatsJob):
    """Upserts stats from the raw log topic. Malformed lines go to ``<output>/quarantine``."""

    reads = ("seq", "shard", "arrived_at", "line")

    @cached_property
    def quarantine(self) -> ParquetTable:
        """The table of malformed lines."""
        return quarantine_table(self.spark, self.output)

    def plan(self, source: DataFrame) -> DataFrame:
        return with_arrival(parse_lines(source)).selectExpr(
            *COUNTED_COLUMNS,
            "shard",
            "reason",
            "if(reason IS NULL, NULL, line) AS line",
        )

    def refusal(self) -> tuple[Column, ParquetTable]:
        return all_not_null("reason"), self.quarantine


class WallClockStatsJob(LineStatsJob):
    """Updates the stats table by wall-clock time (live mode), even while the topic is idle.

    A rate source emits a heartbeat every second to trigger a micro-batch and advance the clock.
    Recent lines keep the broker's arrival time. Backlog lines get the current time as their
    arrival time, so stale traffic never counts as live.
    """

    def plan(self, source: DataFrame) -> DataFrame:
        now = current_timestamp()
        lag_ms = unix_millis(now) - unix_millis("arrived_at")
        arrival = when(lag_ms.between(0, BACKLOG_MS), col("arrived_at")).otherwise(now)
        heartbeats = (
            source.sparkSession.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
        )
        lines = super().plan(source.withColumn("arrived_at", arrival))
        return lines.unionByName(
            heartbeats.select(unix_millis(now).alias("arrived_ms")),
            allowMissingColumns=True,
        )


class EventTimeStatsJob(RecordStatsJob):
    """Computes count metrics by event time, so a late request counts in its original tick.

    A request may arrive up to ``lateness_ms`` after its event time; later ones go to
    ``<output>/too_late``. Only the ticks affected by a micro-batch's own requests are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: MetricSettings = DEFAULT_SETTINGS,
        lateness_ms: int = 30_000,
    ) -> None:
        super().__init__(spark, output, counting_census(settings))
        self.settings = settings
        self.lateness_ms = lateness_ms
        schema = (
            "seq bigint, arrived_ms bigint, ts_ms bigint, session_id string, url string, "
            "response_code string"
        )
        self.too_late = ParquetTable(spark, f"{self.output}/too_late", schema)

    def refusal(self) -> tuple[Column, ParquetTable]:
        return ~is_within_timeout(self.lateness_ms), self.too_late

    def advance(self, df: DataFrame, step: BatchTimeBounds) -> DataFrame:
        marks = self._marks_from(
            step.earliest_ms - self.lateness_ms, use_request_time_as_arrival(df), step
        )
        tick_range_sql = f"sequence(tick_ms, tick_ms + {self.settings.timeout_ms}, {self.settings.tick_ms})"
        new_ticks = marks.where("is_new").select("tick_ms").distinct()
        affected_ticks = new_ticks.selectExpr(f"explode({tick_range_sql}) AS ts_ms")
        self.table.upsert(
            to_stats_rows(
                self.census.count_busy(marks).join(affected_ticks, "ts_ms", "left_semi")
            )
        )
        return self.census.to_keep(marks)


def stats_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
    target: str | Database | None = None,
) -> DataFrame:
    """Stream the raw lines, compute the four metrics and upsert one row per second."""
    output_dir = output_folder(spark, output, "stats_stream")
    job = LineStatsJob(spark, output_dir, standard_census(settings), target)
    return replay(read_table(spark, data_dir, "weblog_lines"), job)


def stats_stream_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream records into an existing stats table, stopping and restarting the job mid-stream.

    The restarted job recovers from the output directory alone and produces the same table as an
    uninterrupted run.
    """
    output_dir = output_folder(spark, output, "stats_stream_restart")
    initial_job = RecordStatsJob(spark, output_dir, standard_census())
    initial_job.table.seed(read_table(spark, data_dir, "stats_store"))
    with open_replay(
        read_table(spark, data_dir, "weblog_records"), initial_job
    ) as feed:
        feed.deliver_next()
        with initial_job.running(feed.stream, every="1 hour") as (query,):
            await_batch(query, 0)
            # The long trigger interval leaves this slice unread when the query stops.
            feed.deliver_next()
        restarted_job = RecordStatsJob(spark, output_dir, standard_census())
        restarted_job.catch_up(feed.stream)
        feed.run_to_end(restarted_job)
    return restarted_job.result()


def stream_stats_event_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the per-second stats by event time, with 30 seconds of allowed lateness."""
    job = EventTimeStatsJob(
        spark, output_folder(spark, output, "stream_stats_event_time")
    )
    return replay(read_table(spark, data_dir, "weblog_records"), job)


JOBS = [stats_stream, stats_stream_restart, stream_stats_event_time]
