"""Session state: last-seen timestamps persisted between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, unix_millis, when

from tidelog.functions.fields import is_error, is_within_timeout
from tidelog.operators.census import MetricSet, SessionGauge
from tidelog.operators.intervals import TickSpan
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sinks.parquet import KeyedTable, save
from tidelog.sources.requests import filter_session_requests, read_records
from tidelog.sources.tables import SCHEMAS, read_table
from tidelog.workspace import materialize, output_folder

STATE_IN_MILLIS = (
    "session_id",
    "unix_millis(last_seen) AS last_seen_ms",
    "unix_millis(last_error) AS last_error_ms",
)


def get_latest_session_times(
    requests: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the timestamps of each session's latest request and error, by arrival order.

    Only requests that arrived within the timeout are considered.
    """
    sort_key = struct("arrived_ms", "seq", "ts_ms")
    return (
        requests.where(is_within_timeout(settings.timeout_ms))
        .groupBy("session_id")
        .agg(
            F.max(sort_key).alias("last"),
            F.max(when(is_error(settings.error_status), sort_key)).alias("last_failed"),
        )
        .selectExpr(
            "session_id",
            "last.ts_ms AS last_seen_ms",
            "last.arrived_ms",
            "last_failed.ts_ms AS last_error_ms",
        )
    )


def merge_state(
    table: KeyedTable, requests: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the sessions in ``requests`` into ``table`` and return their IDs and ``outcome``."""
    changes = materialize(
        get_latest_session_times(requests, settings)
        .join(table.read(), "session_id", "left")
        .selectExpr(
            "session_id",
            "if(last_seen IS NULL, 'inserted', 'updated') AS outcome",
            "timestamp_millis(last_seen_ms) AS last_seen",
            "coalesce(timestamp_millis(last_error_ms), last_error) AS last_error",
        )
    )
    table.upsert(changes)
    return changes.select("session_id", "outcome")


def compute_live_state(
    saved_state: DataFrame,
    requests: DataFrame,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge ``requests`` into ``saved_state`` and drop expired sessions.

    Resuming from the pruned state produces the same counts as resuming from the full state.
    """
    merged_state = (
        get_latest_session_times(requests, settings)
        .join(saved_state, "session_id", "full")
        .selectExpr(
            "session_id",
            "coalesce(timestamp_millis(last_seen_ms), last_seen) AS last_seen",
            "coalesce(timestamp_millis(last_error_ms), last_error) AS last_error",
        )
    )
    span = TickSpan.of(requests, settings.tick_ms)
    if not span.length:
        return merged_state
    last_activity_ms = unix_millis(greatest("last_seen", "last_error"))
    return merged_state.where(last_activity_ms >= span.last_ms - settings.timeout_ms)


def resume_counts(
    saved_state: DataFrame,
    requests: DataFrame,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count active sessions and those with recent errors per tick, seeded by ``saved_state``."""
    metric_set = MetricSet(
        settings.tick_ms,
        {
            "active_session": SessionGauge(settings.timeout_ms),
            "error_sessions": SessionGauge(
                settings.timeout_ms, is_error(settings.error_status)
            ),
        },
    )
    span = TickSpan.of(requests, settings.tick_ms)
    saved_marks = metric_set.mark_saved(
        saved_state,
        {
            "active_session": unix_millis("last_seen"),
            "error_sessions": unix_millis("last_error"),
        },
        span.first_ms,
    )
    counts = metric_set.count(
        metric_set.merge(metric_set.mark_each(requests).unionByName(saved_marks)), span
    )
    return counts.select(
        "ts_ms", *(col(name).cast("int") for name in metric_set.gauges)
    )


def session_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each session's last-seen timestamp."""
    return get_latest_session_times(
        filter_session_requests(read_records(spark, data_dir))
    ).drop("last_error_ms")


def sessions_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume session counts from saved state so that sessions persist across restarts."""
    saved_state = read_table(spark, data_dir, "saved_sessions")
    return resume_counts(
        saved_state, filter_session_requests(read_records(spark, data_dir))
    )


def session_state_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new requests into a copy of the saved session state for the next run."""
    path = f"{output_folder(spark, output, 'session_state_merge')}/sessions"
    table = KeyedTable(spark, path, SCHEMAS["saved_sessions"], key=["session_id"])
    table.upsert(read_table(spark, data_dir, "saved_sessions"), load_id="saved")
    outcomes = merge_state(
        table, filter_session_requests(read_records(spark, data_dir))
    )
    return (
        table.read()
        .join(outcomes, "session_id", "left")
        .selectExpr(*STATE_IN_MILLIS, "coalesce(outcome, 'kept') AS outcome")
    )


def session_state_prune(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save only active sessions to prevent unbounded state growth."""
    saved_state = read_table(spark, data_dir, "saved_sessions")
    pruned_state = compute_live_state(
        saved_state, filter_session_requests(read_records(spark, data_dir))
    )
    path = f"{output_folder(spark, output, 'session_state_prune')}/sessions"
    return save(pruned_state, path).selectExpr(*STATE_IN_MILLIS)


JOBS = [
    session_last_seen,
    sessions_warm_start,
    session_state_merge,
    session_state_prune,
]
