"""Session IP address history, and grouping of sessions into visitors by shared IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from tidelog.functions.columns import flag, all_not_null
from tidelog.operators.components import connected_components
from tidelog.operators.joins import lookup_join
from tidelog.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    running_sum,
)
from tidelog.sources.requests import read_records
from tidelog.workspace import materialize

# Placeholder session IDs sent by clients without a cookie.
ANONYMOUS_IDS = ("", "-")
# An IP address with more sessions than this is treated as a gateway rather than a single visitor.
GATEWAY_SESSION_THRESHOLD = 20


def address_spans(requests: DataFrame) -> DataFrame:
    """Return one row per run of consecutive requests from the same IP address in a session."""
    columns = ["session_id", "ts_ms", "seq", "ip_addr"]
    sessions = OrderedGroups.of(
        requests.select(*columns).where(all_not_null(*columns)),
        keys=["session_id"],
        order=["ts_ms", "seq"],
        drop_copies=True,
    )
    with_span_numbers = (
        sessions.scan_first(
            came_from=previous_non_null("ip_addr"), next_ms=next_non_null("ts_ms")
        )
        .derive(moved=flag(~col("ip_addr").eqNullSafe(col("came_from"))))
        .scan(span_no=running_sum("moved"))
    )
    return (
        with_span_numbers.rows.groupBy("session_id", "span_no", "ip_addr")
        .agg(
            expr("min(ts_ms) AS from_ms"),
            expr("if(count(next_ms) = count(*), max(next_ms), NULL) AS to_ms"),
            expr("count(*) AS requests"),
        )
        .withColumn("span_no", col("span_no").cast("int"))
    )


def link_sessions(
    uses: DataFrame, gateway_sessions: int = GATEWAY_SESSION_THRESHOLD
) -> DataFrame:
    """Build edges ``(a, b)`` from each session to the minimum session ID of each IP it used.

    ``uses`` must contain distinct ``(session_id, ip_addr)`` pairs. Gateway IPs are excluded.
    Detecting one takes only ``gateway_sessions + 1`` rows, and Spark applies that limit before
    the shuffle.
    """
    ip_window = Window.partitionBy("ip_addr")
    return (
        uses.withColumn("nth", row_number().over(ip_window.orderBy("session_id")))
        .where(col("nth") <= gateway_sessions + 1)
        .select(
            col("session_id").alias("a"),
            F.min("session_id").over(ip_window).alias("b"),
            F.max("nth").over(ip_window).alias("sessions"),
        )
        .where(col("sessions") <= gateway_sessions)
        .drop("sessions")
    )


def group_visitors(
    requests: DataFrame, gateway_sessions: int = GATEWAY_SESSION_THRESHOLD
) -> DataFrame:
    """Group sessions into connected components by shared IP address.

    Return each session with the ID (the minimum session ID) and size of its group.
    """
    identified_requests = requests.where(
        all_not_null("ip_addr") & ~col("session_id").isin(*ANONYMOUS_IDS)
    )
    session_ips = materialize(
        identified_requests.select("session_id", "ip_addr").distinct()
    )
    components = connected_components(link_sessions(session_ips, gateway_sessions))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = lookup_join(components, groups, ["component"]).withColumnRenamed(
        "node", "session_id"
    )
    return (
        session_ips.select("session_id")
        .distinct()
        .join(members, "session_id", "left")
        .selectExpr(
            "session_id",
            "coalesce(group_id, session_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def session_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each session's IP address history to trace roaming or session hijacking."""
    return address_spans(read_records(spark, data_dir))


def visitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions transitively linked by shared IP addresses into likely visitors."""
    return group_visitors(read_records(spark, data_dir))


JOBS = [session_address_history, visitor_groups]
