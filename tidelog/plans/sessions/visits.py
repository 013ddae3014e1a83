"""Sessionization of requests into visits, and hourly cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tidelog.functions.columns import flag, all_not_null
from tidelog.functions.fields import is_error, is_sub
from tidelog.functions.times import HOUR_MS, floor_to
from tidelog.operators.visits import merge_into_visits
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sinks.parquet import save
from tidelog.sources.requests import filter_session_requests, read_records
from tidelog.workspace import output_folder


def split_into_visits(
    requests: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per visit, splitting sessions at inactivity gaps longer than the timeout."""
    failed = is_error(settings.error_status).alias("failed")
    deduplicated = (
        requests.where(all_not_null("ts_ms", "session_id", "url"))
        .select("seq", "session_id", "ts_ms", "url", failed)
        .distinct()
    )
    request_struct = struct("ts_ms", "seq", "url")
    intervals = deduplicated.select(
        "session_id",
        col("ts_ms").alias("start_ms"),
        col("ts_ms").alias("end_ms"),
        request_struct.alias("entry"),
        request_struct.alias("exit"),
        lit(1).alias("requests"),
        flag(is_sub(settings.url_prefix)).alias("sub_requests"),
        flag(col("failed")).alias("errors"),
    )
    count_aggs = dict.fromkeys(["requests", "sub_requests", "errors"], F.sum)
    visits = merge_into_visits(
        intervals, settings.timeout_ms, {"entry": F.min, "exit": F.max, **count_aggs}
    )
    return visits.selectExpr(
        "session_id",
        "visit_no",
        "start_ms",
        "end_ms",
        "entry.url AS entry_url",
        "exit.url AS exit_url",
        *count_aggs,
    )


def hourly_retention(requests: DataFrame) -> DataFrame:
    """Compute the active session count and retention rate per hourly cohort and hour offset."""
    # In both windows, each partition has at most one row per hour.
    session_hours = requests.select(
        "session_id", floor_to("ts_ms", HOUR_MS).alias("hour_ms")
    ).distinct()
    cohort_size = F.max("sessions").over(Window.partitionBy("cohort_ms"))
    return (
        session_hours.withColumn(
            "cohort_ms", F.min("hour_ms").over(Window.partitionBy("session_id"))
        )
        .groupBy(
            "cohort_ms", expr(f"(hour_ms - cohort_ms) DIV {HOUR_MS} AS hours_later")
        )
        .agg(count("*").alias("sessions"))
        .withColumn("share", col("sessions") / cohort_size)
    )


def session_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split sessions into visits using a 30-second timeout and write the visits table."""
    output_dir = output_folder(spark, output, "session_visits")
    return save(
        split_into_visits(read_records(spark, data_dir)), f"{output_dir}/visits"
    )


def session_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly session retention, with cohorts defined by first-seen hour."""
    return hourly_retention(filter_session_requests(read_records(spark, data_dir)))


JOBS = [session_visits, session_retention]
