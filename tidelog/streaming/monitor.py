"""Run several continuous jobs on one stream of the raw topic and summarize their tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from tidelog.functions.columns import all_not_null
from tidelog.functions.lines import parse_lines
from tidelog.functions.times import MINUTE_MS, floor_to
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sinks.parquet import ParquetTable
from tidelog.sinks.quarantine import quarantine_table
from tidelog.sources.tables import read_table
from tidelog.streaming.activity import get_session_activity, with_session_activity
from tidelog.streaming.alerts import ErrorStreakJob, UnrecoveredErrorJob, with_outcome
from tidelog.streaming.job import ForeachBatchJob
from tidelog.streaming.recount import GRACE_MS, admitted
from tidelog.streaming.replay import replay
from tidelog.streaming.sessions import NewSessionsJob
from tidelog.workspace import cached, output_folder

SUBJOB_NAMES = ("traffic", "new-sessions", "error-streaks", "unrecovered-errors")
OVERVIEW_COLUMNS = (
    "requests",
    "errors",
    "new_sessions",
    "streak_alerts",
    "unrecovered",
)


class SiteMonitorJob(ForeachBatchJob):
    """Parses each line once and passes the micro-batch to the subjobs selected in ``parts``.

    Each subjob writes to ``<output>/<part>`` and is idempotent per micro-batch, so stopping between
    subjobs neither loses nor duplicates data. Malformed lines go to ``<output>/quarantine``.
    """

    reads = ("seq", "shard", "arrived_at", "line")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        parts: Sequence[str] = SUBJOB_NAMES,
        settings: MetricSettings = DEFAULT_SETTINGS,
        grace_ms: int = GRACE_MS,
    ) -> None:
        if unknown := set(parts) - set(SUBJOB_NAMES):
            raise ValueError(
                f"unknown parts {sorted(unknown)}; choose from {SUBJOB_NAMES}"
            )
        super().__init__(spark, output)
        self.parts = parts
        self.settings = settings
        self.quarantine = quarantine_table(spark, self.output)
        traffic_dir, sessions_dir, streaks_dir, errors_dir = (
            f"{self.output}/{part}" for part in SUBJOB_NAMES
        )
        self.traffic = ParquetTable(
            spark, traffic_dir, "minute_ms bigint, requests bigint, errors bigint"
        )
        self.sessions = NewSessionsJob(spark, sessions_dir)
        self.streaks = ErrorStreakJob(spark, streaks_dir, settings)
        self.errors = UnrecoveredErrorJob(spark, errors_dir, settings, grace_ms)
        jobs = zip(SUBJOB_NAMES[1:], (self.sessions, self.streaks, self.errors))
        self._jobs = [job for part, job in jobs if part in parts]

    def plan(self, source: DataFrame) -> DataFrame:
        lines = with_outcome(parse_lines(source), self.settings).selectExpr(
            *("seq", "shard", "arrived_at", "arrived_ms", "failed", "reason"),
            "if(reason IS NULL, session_id, NULL) AS session_id",
            "if(reason IS NULL, NULL, line) AS line",
            "if(failed, url, NULL) AS url",
        )
        return with_session_activity(lines)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        load_id = self.load_id(batch_id)
        with admitted(
            batch, all_not_null("reason"), self.quarantine, load_id
        ) as arrivals:
            if "traffic" in self.parts:
                by_minute = arrivals.rows.where(all_not_null("minute_ms")).groupBy(
                    "minute_ms"
                )
                counts = by_minute.agg(
                    expr("count(*) requests"), expr("count_if(failed) errors")
                )
                self.traffic.append_batch(counts, load_id)
            # Spark reuses this cache for every subjob that queries the batch's session activity.
            with cached(get_session_activity(arrivals.rows)):
                for job in self._jobs:
                    job.receive(arrivals, batch_id)

    def finish(self) -> None:
        for job in self._jobs:
            job.finish()

    def result(self) -> DataFrame:
        """Return the subjobs' totals per arrival minute, with 0 for disabled subjobs."""

        def to_minute_counter(
            df: DataFrame, time_col: str, counter_name: str
        ) -> DataFrame:
            return df.select(
                floor_to(time_col, MINUTE_MS).alias("minute_ms"),
                lit(1).alias(counter_name),
            )

        tables = (
            self.traffic.read(),
            self.sessions.result(),
            to_minute_counter(self.streaks.result(), "alert_ms", "streak_alerts"),
            to_minute_counter(self.errors.result(), "arrived_ms", "unrecovered"),
        )
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
        )
        return combined.groupBy("minute_ms").agg(
            *(zeroifnull(F.sum(c)).alias(c) for c in OVERVIEW_COLUMNS)
        )


def stream_site_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parts: Sequence[str] = SUBJOB_NAMES,
) -> DataFrame:
    """Run the traffic, session and alert jobs together on the topic and aggregate per minute."""
    job = SiteMonitorJob(
        spark, output_folder(spark, output, "stream_site_monitor"), parts
    )
    return replay(read_table(spark, data_dir, "weblog_lines"), job)


JOBS = [stream_site_monitor]
