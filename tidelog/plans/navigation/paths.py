"""Page engagement and navigation path analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
    struct,
    when,
)

from tidelog.functions.columns import flag, all_not_null
from tidelog.functions.fields import duration_ms, is_error, page
from tidelog.functions.times import SECOND_MS, exponential_bucket
from tidelog.operators.joins import lookup_join
from tidelog.operators.ordered import OrderedGroups, next_non_null, previous_non_null
from tidelog.plans.navigation.views import page_views
from tidelog.settings import TIMEOUT_MS
from tidelog.sources.requests import read_records
from tidelog.workspace import materialize


def measure_engagement(requests: DataFrame, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Compute views, entries, exits, bounces and mean dwell time per page."""
    views = page_views(requests, by_millis=True, page=page())
    view_metrics = views.scan(
        before_ms=previous_non_null("ts_ms"), next_ms=next_non_null("ts_ms")
    ).rows.selectExpr(
        "page",
        f"coalesce(ts_ms - before_ms > {timeout_ms}, true) AS enters",
        f"if(next_ms - ts_ms <= {timeout_ms}, next_ms - ts_ms, NULL) AS dwell_ms",
    )
    return view_metrics.groupBy("page").agg(
        expr("count(*) AS views"),
        expr("count_if(enters) AS entries"),
        expr("count_if(dwell_ms IS NULL) AS exits"),
        expr("count_if(enters AND dwell_ms IS NULL) AS bounces"),
        expr("avg(dwell_ms) AS mean_dwell_ms"),
    )


def profile_pauses(requests: DataFrame) -> DataFrame:
    """Build a histogram of gaps between a session's views, in buckets doubling from one second.

    ``share_within`` is the cumulative share of gaps that fall within a timeout of ``up_to_ms``.
    """
    views = page_views(requests, by_millis=True).scan(
        before_ms=previous_non_null("ts_ms")
    )
    histogram = (
        views.rows.where(all_not_null("before_ms"))
        .groupBy(
            exponential_bucket(expr("ts_ms - before_ms"), SECOND_MS).alias("up_to_ms")
        )
        .agg(count("*").alias("pauses"))
    )
    # An unpartitioned window is safe here because there are fewer than 64 buckets.
    return histogram.withColumn(
        "share_within",
        expr("sum(pauses) OVER (ORDER BY up_to_ms) / sum(pauses) OVER ()"),
    )


def measure_abandonment(requests: DataFrame, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Compute the exit rate by response outcome and exponential response time bucket.

    The timeout starts when the response completes, so a long wait is not counted as an exit.
    """
    views = page_views(
        requests, by_millis=True, failed=is_error(), duration=duration_ms()
    )
    visit_continues = col("next_ms") <= col("ts_ms") + col("duration") + timeout_ms
    return (
        views.scan(next_ms=next_non_null("ts_ms"))
        .rows.where(all_not_null("failed", "duration"))
        .groupBy(
            "failed", exponential_bucket("duration", first_ms=250).alias("up_to_ms")
        )
        .agg(
            count("*").alias("views"),
            (count("*") - count_if(visit_continues)).alias("exits"),
        )
        .withColumn("exit_share", expr("exits / views"))
    )


def count_transitions(requests: DataFrame) -> DataFrame:
    """Compute transitions, sessions, failures and outbound share per pair of consecutive pages."""
    views = page_views(requests, to_page=page(), failed=flag(is_error()))
    transitions = materialize(
        views.scan(from_page=previous_non_null("to_page"))
        .rows.where(all_not_null("from_page"))
        .groupBy("from_page", "to_page")
        .agg(
            count("*").alias("moves"),
            count_distinct("session_id").alias("sessions"),
            F.sum("failed").alias("failed"),
        )
    )
    totals = transitions.groupBy("from_page").agg(F.sum("moves").alias("moves_out"))
    return lookup_join(transitions, totals, ["from_page"]).selectExpr(
        *transitions.columns, "moves / moves_out AS share"
    )


def top_paths(requests: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` three-page paths by session count, ignoring page reloads."""
    sequences = (
        page_views(requests, page_2=page())
        .scan_first(came_from=previous_non_null("page_2"))
        .where("page_2 IS DISTINCT FROM came_from")
        .scan(page_1=previous_non_null("page_2"), page_3=next_non_null("page_2"))
    )
    path_cols = ["page_1", "page_2", "page_3"]
    sort_cols = [desc("sessions"), *path_cols]
    top_sequences = (
        sequences.rows.where(all_not_null(*path_cols))
        .groupBy(*path_cols)
        .agg(
            count_distinct("session_id").alias("sessions"),
            count("*").alias("occurrences"),
        )
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    return top_sequences.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def find_recoveries(requests: DataFrame) -> DataFrame:
    """For each error, find the session's next successful request for the same page, if any."""
    responses = (
        requests.where(all_not_null("ts_ms", "session_id", "url"))
        .select(
            "session_id",
            page().alias("page"),
            "ts_ms",
            "seq",
            is_error().alias("failed"),
        )
        .where(all_not_null("failed"))
    )
    attempts = OrderedGroups.of(
        responses, ["session_id", "page"], ["ts_ms", "seq"], drop_copies=True
    )
    return (
        attempts.derive(success=when(~col("failed"), struct("seq", "ts_ms")))
        .scan(recovery=next_non_null("success"))
        .rows.where("failed")
        .selectExpr(
            "seq",
            "session_id",
            "page",
            "recovery.seq AS recovered_seq",
            "recovery.ts_ms - ts_ms AS wait_ms",
        )
    )


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, entries, exits, bounces and time on page for every page."""
    return measure_engagement(read_records(spark, data_dir))


def think_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of think time between page views, to help size the timeout."""
    return profile_pauses(read_records(spark, data_dir))


def abandonment_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether visitors exit more often after slow or failed responses."""
    return measure_abandonment(read_records(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, with shares and failures, to identify broken links."""
    return count_transitions(read_records(spark, data_dir))


def top_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 100 three-page paths by session count."""
    return top_paths(read_records(spark, data_dir))


def error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed request, find when its session next loaded the same page successfully."""
    return find_recoveries(read_records(spark, data_dir))


JOBS = [
    page_engagement,
    think_time_profile,
    abandonment_by_speed,
    page_transitions,
    top_page_sequences,
    error_recovery,
]
