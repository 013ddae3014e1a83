"""Streaming alerts for sessions with consecutive or unrecovered errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lit, row_number, when
from pyspark.sql.types import StructType

from tidelog.functions.columns import explode_rows, all_not_null
from tidelog.functions.fields import is_error
from tidelog.functions.times import floor_to
from tidelog.operators.joins import lookup_join
from tidelog.operators.ordered import OrderedGroups, previous_non_null
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sources.requests import with_arrival
from tidelog.sources.tables import read_table
from tidelog.streaming.activity import get_session_activity, with_session_activity
from tidelog.streaming.recount import GRACE_MS, RetractableFindingsJob, BatchTimeBounds
from tidelog.streaming.replay import replay
from tidelog.workspace import output_folder


def with_outcome(requests: DataFrame, settings: MetricSettings) -> DataFrame:
    """Add ``arrived_ms`` and ``failed``, which is null if the status is missing or invalid."""
    return with_arrival(requests).withColumn("failed", is_error(settings.error_status))


def streak_heads(requests: DataFrame, length: int) -> DataFrame:
    """Return the first ``length`` errors of each streak of consecutive errors in a session.

    Adds ``nth``, the error's position in the streak, and ``first_seq``, the streak's first ``seq``.
    """
    order_cols = ["arrived_us", "seq"]
    errors = (
        OrderedGroups.of(requests, ["session_id"], order_cols, drop_copies=True)
        .derive(other=when(~col("failed"), col("seq")))
        .scan(began_after=previous_non_null("other"))
        .rows.where("failed")
    )
    # Spark applies the row number limit before the shuffle, so a long streak does not cause skew.
    streak_window = Window.partitionBy("session_id", "began_after").orderBy(*order_cols)
    return (
        errors.withColumn("nth", row_number().over(streak_window))
        .where(col("nth") <= length)
        .withColumn("first_seq", first("seq").over(streak_window))
        .drop("other", "began_after")
    )


class ErrorStreakJob(RetractableFindingsJob):
    """Appends one alert to ``<output>/alerts`` when a session has ``length`` consecutive errors.

    A session's history is read only if its new rows can extend or split an error streak.
    """

    reads = ("seq", "arrived_at", "session_id", "response_code")
    key = "session_id"
    entry_schema = "session_id string, arrived_us bigint, seq bigint, failed boolean, until_ms bigint"
    table_name = "alerts"
    schema = "alert_seq bigint, session_id string, first_seq bigint, alert_ms bigint"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: MetricSettings = DEFAULT_SETTINGS,
        length: int = 3,
    ) -> None:
        super().__init__(spark, output)
        self.settings = settings
        self.length = length

    def plan(self, source: DataFrame) -> DataFrame:
        df = with_session_activity(
            with_outcome(source, self.settings).drop("response_code")
        )
        # Keep all requests, but keep activity rows only for sessions that have ever had an error.
        return df.where("minutes IS NULL OR size(failed_minutes) > 0")

    def entries(self, batch: DataFrame) -> DataFrame:
        return batch.where(all_not_null("session_id", "arrived_ms")).selectExpr(
            "session_id",
            "unix_micros(arrived_at) AS arrived_us",
            "seq",
            "failed IS TRUE AS failed",
            "arrived_ms AS until_ms",
        )

    def needed_from(self, batch: DataFrame, bounds: BatchTimeBounds) -> DataFrame:
        """Return the sessions that need journal history, each with its lookback start ``from_ms``.

        A streak can only be extended or split if there is an error in the session's first minute in
        ``batch``, or between that and the end of the journal. The lookback covers up to ``length``
        active minutes and stops at the most recent error-free one.
        """
        last_ms = f"greatest(first_ms, {bounds.before_ms})"
        prior_minutes = expr("reverse(filter(minutes, m -> m < first_ms))")
        return (
            get_session_activity(batch)
            .where(f"exists(failed_minutes, m -> m >= first_ms AND m <= {last_ms})")
            .withColumn("past", F.slice(prior_minutes, 1, self.length))
            .withColumn(
                "calm_ms", expr("array_max(array_except(past, failed_minutes))")
            )
            .withColumn(
                "open", expr("filter(past, m -> calm_ms IS NULL OR m > calm_ms)")
            )
            .selectExpr("session_id", "least(first_ms, array_min(open)) AS from_ms")
            .where(col("from_ms") <= bounds.before_ms)
        )

    def history(self, batch: DataFrame, bounds: BatchTimeBounds) -> DataFrame:
        sessions = bounds.cache(self.needed_from(batch, bounds))
        (since_ms,) = sessions.agg(F.min("from_ms")).first()
        if since_ms is None:
            return self.entries(batch).limit(0)
        recent_entries = self.journal_since(
            since_ms, StructType.fromDDL(self.entry_schema)
        )
        return self.of_keys(recent_entries, sessions).where("until_ms >= from_ms")

    def findings(self, entries: DataFrame) -> DataFrame:
        alerts = streak_heads(entries, self.length).where(col("nth") == self.length)
        return alerts.withColumnsRenamed({"seq": "alert_seq", "until_ms": "alert_ms"})


def unrecovered(responses: DataFrame, timeout_ms: int) -> DataFrame:
    """Return the errors not followed by a success in the same session within ``timeout_ms``.

    With time buckets of ``timeout_ms``, each error needs checking against only two successes: the
    last in its own bucket and the first in the next. This avoids a pairwise self-join of requests.
    """
    bucketed = responses.withColumn("slot", floor_to("arrived_ms", timeout_ms))
    null_ms = lit(None).cast("bigint")
    bucket_rows = explode_rows(
        [
            {"slot": "slot", "here_ms": "arrived_ms", "next_ms": null_ms},
            {
                "slot": col("slot") - timeout_ms,
                "here_ms": null_ms,
                "next_ms": "arrived_ms",
            },
        ]
    )
    successes = (
        bucketed.where("NOT failed")
        .select("session_id", bucket_rows)
        .groupBy("session_id", "slot")
        .agg(
            F.max("here_ms").alias("last_here_ms"),
            F.min("next_ms").alias("first_next_ms"),
        )
    )
    errors = bucketed.where("failed")
    is_recovered = (
        f"last_here_ms > arrived_ms OR first_next_ms <= arrived_ms + {timeout_ms}"
    )
    return (
        lookup_join(
            errors.distinct(),
            successes,
            ["session_id", "slot"],
            small=False,
            probe=errors,
        )
        .where(f"({is_recovered}) IS NOT TRUE")
        .select(*responses.columns)
    )


class UnrecoveredErrorJob(RetractableFindingsJob):
    """Appends an error to ``<output>/errors`` once the timeout has passed without a success."""

    reads = ("seq", "arrived_at", "session_id", "url", "response_code")
    key = "session_id"
    table_name = "errors"
    schema = "seq bigint, session_id string, url string, arrived_ms bigint"
    entry_schema = f"{schema}, failed boolean, until_ms bigint"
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
        return with_outcome(source, self.settings).selectExpr(
            "seq", "session_id", "if(failed, url, NULL) AS url", "arrived_ms", "failed"
        )

    def entries(self, batch: DataFrame) -> DataFrame:
        return batch.where(all_not_null("session_id", "failed")).selectExpr(
            "seq",
            "session_id",
            "if(failed, url, NULL) AS url",
            "arrived_ms",
            "failed",
            f"arrived_ms + {self.settings.timeout_ms} AS until_ms",
        )

    def history(self, batch: DataFrame, bounds: BatchTimeBounds) -> DataFrame:
        """Read history only for responses that arrive at most one timeout after the journal ends.

        Later responses cannot affect any journal rows.
        """
        within_timeout = (
            col("arrived_ms") <= bounds.before_ms + self.settings.timeout_ms
        )
        return super().history(batch.where(within_timeout), bounds)

    def can_revise(self, bounds: BatchTimeBounds) -> bool:
        """Return whether any row is over ``grace_ms`` late and so could affect reported errors."""
        return bounds.earliest_ms < bounds.before_ms - self.grace_ms

    def findings(self, entries: DataFrame) -> DataFrame:
        return unrecovered(entries, self.settings.timeout_ms).withColumnRenamed(
            "until_ms", "due_ms"
        )


def stream_error_streaks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert once when a session has three consecutive errors."""
    job = ErrorStreakJob(spark, output_folder(spark, output, "stream_error_streaks"))
    return replay(read_table(spark, data_dir, "weblog_records"), job)


def stream_unrecovered_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report errors not followed by a successful response in the same session within 30 seconds."""
    job = UnrecoveredErrorJob(
        spark, output_folder(spark, output, "stream_unrecovered_errors")
    )
    return replay(read_table(spark, data_dir, "weblog_records"), job)


JOBS = [stream_error_streaks, stream_unrecovered_errors]
