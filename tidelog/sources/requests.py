"""Normalize each traffic source to the request schema shared by all jobs.

A request has a sequence number ``seq``, the timestamps ``arrived_ms`` (broker's clock) and
``ts_ms`` (sender's clock), and the string fields ``ip_addr``, ``method``, ``url``,
``response_code``, ``response_time`` and ``session_id``. All conversions also support streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis, when

from tidelog.functions.columns import all_not_null
from tidelog.functions.lines import parse_lines
from tidelog.settings import SUB_PREFIX
from tidelog.sources.tables import read_table


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``arrived_ms``, the arrival time in epoch milliseconds."""
    return df.withColumn("arrived_ms", unix_millis("arrived_at"))


def from_records(records: DataFrame) -> DataFrame:
    """Convert already parsed records to requests, retaining ``ts`` and ``arrived_at``."""
    return with_arrival(records.withColumn("ts_ms", unix_millis("ts")))


def from_messages(messages: DataFrame) -> DataFrame:
    """Parse log topic messages into requests, dropping malformed lines."""
    return with_arrival(
        parse_lines(messages).where(all_not_null("ts_ms")).drop("line", "reason")
    )


def from_events(events: DataFrame) -> DataFrame:
    """Convert product events to requests: users become sessions, sign-ups become subscriptions."""
    event_type = col("event_type")
    return events.where(all_not_null("ts", "user_id")).select(
        col("event_id").alias("seq"),
        unix_millis("ts").alias("arrived_ms"),
        unix_millis("ts").alias("ts_ms"),
        when(event_type == "signup", SUB_PREFIX).otherwise("/").alias("url"),
        when(event_type == "error", "500").otherwise("200").alias("response_code"),
        col("user_id").alias("session_id"),
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``weblog_records`` as requests."""
    return from_records(read_table(spark, data_dir, "weblog_records"))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``weblog_lines`` as requests."""
    return from_messages(read_table(spark, data_dir, "weblog_lines"))


def filter_session_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a non-null ``ts_ms`` and ``session_id``."""
    return requests.where(all_not_null("ts_ms", "session_id"))
