"""Detect faults that site-wide rates hide: latency regressions, page outages and double submits.

Redelivered requests are deduplicated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tidelog.functions.columns import explode_rows, all_not_null
from tidelog.functions.fields import duration_ms, is_error, page
from tidelog.functions.times import HOUR_MS, floor_to
from tidelog.operators.ordered import OrderedGroups, next_non_null, previous_non_null
from tidelog.operators.sections import SectionLookup
from tidelog.plans.sessions.addresses import ANONYMOUS_IDS
from tidelog.plans.traffic.service_levels import SERVER_ERROR_STATUS
from tidelog.sources.requests import read_records
from tidelog.sources.tables import read_table


def find_latency_shifts(
    requests: DataFrame,
    sections: SectionLookup,
    significance: float = 0.01,
    min_shift: float = 0.05,
) -> DataFrame:
    """Compare each section's latency distribution with the previous hour's, if both have data.

    ``slower_by`` is the one-sided Kolmogorov-Smirnov statistic: the largest decrease in the
    empirical CDF of response times. ``faster_by`` is the largest increase. A regression must be
    significant and also reach ``min_shift``, since high traffic makes any change significant.
    """
    histogram_df = (
        sections.with_section(requests)
        .withColumns({"duration": duration_ms(), "own_ms": floor_to("ts_ms", HOUR_MS)})
        .where(all_not_null("ts_ms", "duration"))
        .groupBy("own_ms", "section_name", "duration")
        .agg(count_distinct("seq").alias("count"))
    )
    comparison_rows = explode_rows(
        [
            {"hour_ms": "own_ms", "now": "count", "before": lit(0)},
            {"hour_ms": col("own_ms") + HOUR_MS, "now": lit(0), "before": "count"},
        ]
    )
    # Durations have at most six digits, which bounds the size of each window partition.
    window = Window.partitionBy("hour_ms", "section_name")
    current_cdf, previous_cdf = (
        try_divide(
            F.sum(name).over(window.orderBy("duration")), F.sum(name).over(window)
        )
        for name in ("now", "before")
    )
    sample_size_factor = 1 / col("requests") + 1 / col("previous_requests")
    ks_critical = sqrt(-math.log(significance) / 2 * sample_size_factor)
    return (
        histogram_df.select("section_name", "duration", comparison_rows)
        .withColumns(
            {"fall": previous_cdf - current_cdf, "rise": current_cdf - previous_cdf}
        )
        .where(all_not_null("fall"))
        .groupBy("hour_ms", "section_name")
        .agg(
            F.sum("now").alias("requests"),
            F.sum("before").alias("previous_requests"),
            F.max("fall").alias("slower_by"),
            F.max("rise").alias("faster_by"),
        )
        .withColumn(
            "is_regression", col("slower_by") >= greatest(ks_critical, lit(min_shift))
        )
    )


def find_page_outages(requests: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of consecutive server errors per page, across sessions and in event-time order.

    An outage ends at the page's next response that is not a server error; ``to_ms`` is null while
    it is ongoing. Requests without a valid status neither count toward nor end a run.
    """
    is_server_error = is_error(SERVER_ERROR_STATUS)
    served = when(~is_server_error, struct("ts_ms", "seq")).alias("served")
    responses_df = requests.where(
        all_not_null("ts_ms", "url") & is_server_error.isNotNull()
    ).select(page().alias("page"), "ts_ms", "seq", "session_id", served)
    return (
        OrderedGroups.of(responses_df, ["page"], ["ts_ms", "seq"], drop_copies=True)
        .scan(recovery=next_non_null("served"))
        .rows.where(isnull("served"))
        .groupBy("page", "recovery")
        .agg(
            F.min("ts_ms").alias("from_ms"),
            count("*").alias("failures"),
            count_distinct("session_id").alias("sessions"),
        )
        .where(col("failures") >= min_failures)
        .selectExpr(
            "page", "from_ms", "recovery.ts_ms AS to_ms", "failures", "sessions"
        )
    )


def find_double_submits(requests: DataFrame, within_ms: int = 5_000) -> DataFrame:
    """Count POSTs, duplicate submissions and accepted duplicates per page.

    A duplicate follows an accepted POST with the same session and URL within ``within_ms``, so a
    retry after a failure does not count. Anonymous requests are excluded because they may come
    from different visitors.
    """
    is_post = (col("method") == "POST") & ~col("session_id").isin(*ANONYMOUS_IDS)
    accepted_ms = when(~is_error(), col("ts_ms")).alias("accepted_ms")
    posts_df = requests.where(is_post & all_not_null("ts_ms", "url")).select(
        "session_id", "url", "ts_ms", "seq", accepted_ms
    )
    is_duplicate = col("ts_ms") - col("before_ms") <= within_ms
    return (
        OrderedGroups.of(
            posts_df, ["session_id", "url"], ["ts_ms", "seq"], drop_copies=True
        )
        .scan(before_ms=previous_non_null("accepted_ms"))
        .rows.groupBy(page().alias("page"))
        .agg(
            count("*").alias("posts"),
            count_if(is_duplicate).alias("repeats"),
            count_if(is_duplicate & all_not_null("accepted_ms")).alias(
                "accepted_again"
            ),
        )
    )


def latency_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hour-over-hour latency regressions for each section."""
    sections = SectionLookup(read_table(spark, data_dir, "url_sections"))
    return find_latency_shifts(read_records(spark, data_dir), sections)


def page_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals in which a page returned three or more consecutive server errors."""
    return find_page_outages(read_records(spark, data_dir))


def double_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the POSTs per page that a session resubmitted within five seconds of a success."""
    return find_double_submits(read_records(spark, data_dir))


JOBS = [latency_shifts, page_outages, double_submits]
