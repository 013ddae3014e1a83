"""Streaming session jobs: last activity, visit timeouts, and new versus returning sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from tidelog.functions.columns import flag, all_not_null
from tidelog.functions.fields import is_error, is_within_timeout
from tidelog.functions.times import MINUTE_MS
from tidelog.operators.visits import merge_into_visits
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sinks.parquet import (
    CHANGE_COLUMN,
    KeyedTable,
    compute_changes,
    materialize_changes,
    write_marked,
)
from tidelog.sources.requests import (
    from_messages,
    from_records,
    filter_session_requests,
    with_arrival,
)
from tidelog.sources.tables import read_table
from tidelog.streaming.activity import get_session_activity, with_session_activity
from tidelog.streaming.job import UpsertJob
from tidelog.streaming.recount import (
    MIN_TIME_MS,
    GRACE_MS,
    RetractableFindingsJob,
    JournaledJob,
    BatchTimeBounds,
)
from tidelog.streaming.replay import replay
from tidelog.workspace import output_folder


class LastSeenJob(UpsertJob):
    """Reads the raw topic and upserts each updated session into ``<output>/sessions``."""

    reads = ("seq", "arrived_at", "line")
    table_name = "sessions"
    schema = "session_id string, last_seen_ms bigint, last_url string, requests bigint"
    key = ("session_id",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: MetricSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, output)
        self.settings = settings

    def plan(self, source: DataFrame) -> DataFrame:
        last_request = F.max(struct("arrived_ms", "seq", "ts_ms", "url"))
        return (
            from_messages(source)
            .where(is_within_timeout(self.settings.timeout_ms))
            .groupBy("session_id")
            .agg(
                last_request["ts_ms"].alias("last_seen_ms"),
                last_request["url"].alias("last_url"),
                count("*").alias("requests"),
            )
        )


class VisitEndJob(RetractableFindingsJob):
    """Appends a visit to ``<output>/visits`` once no on-time request can extend it.

    The journal is a changelog of visits, including open ones, so a late request can merge two.
    """

    reads = ("seq", "arrived_at", "ts", "session_id", "response_code")
    key = "session_id"
    table_name = "visits"
    schema = "session_id string, start_ms bigint, expires_ms bigint, requests bigint, errors bigint"
    entry_schema = f"{schema}, until_ms bigint, {CHANGE_COLUMN} bigint"
    waits = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: MetricSettings = DEFAULT_SETTINGS,
        grace_ms: int = GRACE_MS,
    ) -> None:
        super().__init__(spark, output, grace_ms)
        self.settings = settings

    def plan(self, source: DataFrame) -> DataFrame:
        on_time = filter_session_requests(from_records(source)).where(
            is_within_timeout(self.settings.timeout_ms)
        )
        return on_time.select("arrived_ms", "ts_ms", "session_id", "response_code")

    def entries(self, df: DataFrame) -> DataFrame:
        expires_ms = col("ts_ms") + self.settings.timeout_ms
        return df.select(
            "session_id",
            col("ts_ms").alias("start_ms"),
            expires_ms.alias("expires_ms"),
            lit(1).alias("requests"),
            flag(is_error(self.settings.error_status)).alias("errors"),
            # A request made just as the visit expires may still arrive up to one timeout later.
            (expires_ms + self.settings.timeout_ms).alias("until_ms"),
            lit(None).cast("bigint").alias(CHANGE_COLUMN),
        )

    def findings(self, entries: DataFrame) -> DataFrame:
        requests = entries.where(isnull(CHANGE_COLUMN)).drop(CHANGE_COLUMN)
        intervals = materialize_changes(
            entries.where(all_not_null(CHANGE_COLUMN))
        ).unionByName(requests)
        timeout_ms = self.settings.timeout_ms
        visits = merge_into_visits(
            intervals.withColumn("end_ms", col("expires_ms") - timeout_ms),
            timeout_ms,
            {
                "expires_ms": F.max,
                "requests": F.sum,
                "errors": F.sum,
                "until_ms": F.max,
            },
        )
        return visits.select(*self.table.columns, col("until_ms").alias("due_ms"))

    def to_journal(
        self, new_entries: DataFrame, before: DataFrame, after: DataFrame
    ) -> DataFrame:
        return compute_changes(before, after).withColumnRenamed("due_ms", "until_ms")


class NewSessionsJob(JournaledJob):
    """Upserts per-minute counts of new and returning sessions into ``<output>/minutes``.

    Spark's state store tracks each session's active minutes, so micro-batch cost is independent of
    the number of known sessions. ``saved_sessions`` seeds the state in the first micro-batch.
    """

    reads = ("arrived_at", "session_id")

    def __init__(
        self, spark: SparkSession, output: str, saved_sessions: DataFrame | None = None
    ) -> None:
        super().__init__(spark, output)
        self.saved = saved_sessions
        schema = "minute_ms bigint, new_sessions bigint, returning_sessions bigint"
        self.table = KeyedTable(
            spark, f"{self.output}/minutes", schema, key=["minute_ms"]
        )

    def plan(self, source: DataFrame) -> DataFrame:
        requests = with_arrival(source).select(
            "session_id", "arrived_ms", lit(False).alias("failed")
        )
        if self.saved is None:
            return with_session_activity(requests)
        initial_state = self.saved.select(
            "session_id", lit(MIN_TIME_MS).alias("minute_ms")
        )
        if not self.checkpoint.exists("saved/_SUCCESS"):
            write_marked(initial_state, self.checkpoint.path("saved"))
        reader = source.sparkSession.readStream.schema(initial_state.schema)
        return with_session_activity(
            requests, reader.parquet(self.checkpoint.path("saved"))
        )

    def advance(self, df: DataFrame, step: BatchTimeBounds) -> DataFrame:
        # If the batch has a session's first minute, recheck the next: it may have counted as new.
        prior_first_sql = "slice(array_except(minutes, batch_minutes), 1, 1)"
        affected_minutes_sql = f"if(array_min(batch_minutes) = minutes[0], {prior_first_sql}, array()) || batch_minutes"
        new_entries = step.cache(
            get_session_activity(df)
            .withColumn("minute_ms", explode(expr(affected_minutes_sql)))
            .selectExpr(
                "session_id",
                "minute_ms = minutes[0] AS is_new",
                "minute_ms AS until_ms",
            )
        )
        from_ms = step.earliest_ms - step.earliest_ms % MINUTE_MS
        self.table.upsert(
            new_entries.union(self.journal_since(from_ms, new_entries.schema))
            .groupBy("session_id", col("until_ms").alias("minute_ms"))
            .agg(bool_and("is_new").alias("is_new"))
            .groupBy("minute_ms")
            .agg(
                expr("count_if(is_new) AS new_sessions"),
                expr("count_if(NOT is_new) AS returning_sessions"),
            )
        )
        return new_entries

    def result(self) -> DataFrame:
        return self.table.read()


def stream_session_last_seen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table with the time and URL of each session's last request."""
    job = LastSeenJob(spark, output_folder(spark, output, "stream_session_last_seen"))
    return replay(read_table(spark, data_dir, "weblog_lines"), job)


def stream_session_timeouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each visit once its session times out, merging visits that a late request connects."""
    job = VisitEndJob(spark, output_folder(spark, output, "stream_session_timeouts"))
    return replay(read_table(spark, data_dir, "weblog_records"), job)


def stream_new_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count new and returning sessions per minute, starting from the saved state."""
    saved_sessions = read_table(spark, data_dir, "saved_sessions")
    job = NewSessionsJob(
        spark, output_folder(spark, output, "stream_new_sessions"), saved_sessions
    )
    return replay(read_table(spark, data_dir, "weblog_records"), job)


JOBS = [stream_session_last_seen, stream_session_timeouts, stream_new_sessions]
