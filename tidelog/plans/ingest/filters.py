"""Filter the request feed by section, status code and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.functions.fields import (
    is_in_arrival_tick,
    is_error,
    is_within_timeout,
    is_sub,
    lag_ms,
    status,
)
from tidelog.functions.lines import FIELDS
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sources.requests import read_records


def refused(
    requests: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return distinct requests excluded from sessions (``stale``) or counters (``off_second``)."""
    flagged = requests.select(
        "seq",
        lag_ms().alias("lag_ms"),
        (~is_within_timeout(settings.timeout_ms)).alias("stale"),
        (~is_in_arrival_tick(settings.tick_ms)).alias("off_second"),
    )
    return flagged.where("stale OR off_second").distinct()


def filter_sub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose URL starts with /sub."""
    return read_records(spark, data_dir).where(is_sub()).select("seq", *FIELDS)


def filter_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed requests, those with a numeric status code of 400 or higher."""
    failed = read_records(spark, data_dir).where(is_error())
    return failed.select("seq", "ts_ms", "url", "session_id", status().alias("status"))


def late_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that arrive within the timeout and therefore keep their session active."""
    return (
        read_records(spark, data_dir)
        .where(is_within_timeout())
        .select("seq", "arrived_ms", *FIELDS)
    )


def current_second_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests the counters include: those with event and arrival in the same second."""
    return (
        read_records(spark, data_dir)
        .where(is_in_arrival_tick())
        .select("seq", "arrived_ms", *FIELDS)
    )


def gate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late or clock-skewed requests excluded from the session counts or the counters."""
    return refused(read_records(spark, data_dir))


JOBS = [filter_sub, filter_error, late_gate, current_second_gate, gate_rejects]
