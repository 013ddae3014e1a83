"""Availability and latency SLO metrics per section. Redelivered requests are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, when

from tidelog.functions.columns import flag, all_not_null
from tidelog.functions.fields import duration_ms, is_error
from tidelog.functions.times import HOUR_MS, MINUTE_MS, floor_to
from tidelog.operators.sections import SectionLookup
from tidelog.operators.trailing import with_trailing_sums
from tidelog.sources.requests import read_records
from tidelog.sources.tables import read_table

# Only server errors count against an SLO; client errors do not.
SERVER_ERROR_STATUS = 500
BURN_WINDOWS_MINUTES = {"short": 5, "long": 60}


def burn_rates(
    requests: DataFrame,
    sections: SectionLookup,
    requests_per_failure: int = 200,
    alert_threshold: int = 6,
) -> DataFrame:
    """Compute error-budget burn rates over trailing windows, per section and minute.

    The budget is one failure in ``requests_per_failure``; a burn rate of 1 consumes exactly that.
    An alert fires when both windows exceed ``alert_threshold``: the long window shows that the
    impact is significant, and the short window that it is ongoing.
    """
    minutes_df = (
        sections.with_section(requests.where(all_not_null("ts_ms")))
        .select(
            "seq",
            "section_name",
            floor_to("ts_ms", MINUTE_MS).alias("minute_ms"),
            flag(is_error(SERVER_ERROR_STATUS)).alias("failed"),
        )
        .distinct()
        .groupBy("minute_ms", "section_name")
        .agg(count("*").alias("requests"), F.sum("failed").alias("failures"))
    )
    windowed_df = minutes_df.withColumn("cost", col("failures") * requests_per_failure)
    for name, window_minutes in BURN_WINDOWS_MINUTES.items():
        sums = {f"{name}_cost": "cost", f"{name}_budget": "requests"}
        lookback_ms = (window_minutes - 1) * MINUTE_MS
        windowed_df = with_trailing_sums(
            windowed_df, "minute_ms", lookback_ms, sums, by=["section_name"]
        )
    burn_exprs = (
        f"{name}_cost / {name}_budget AS {name}_burn" for name in BURN_WINDOWS_MINUTES
    )
    return windowed_df.selectExpr(*minutes_df.columns, *burn_exprs).withColumn(
        "is_alert", least("short_burn", "long_burn") > alert_threshold
    )


def apdex_scores(
    requests: DataFrame, sections: SectionLookup, target_ms: int = 1_500
) -> DataFrame:
    """Compute the Apdex score per hour and section, from 0 (all frustrated) to 1 (all satisfied).

    Responses within ``target_ms`` count as satisfied, and those within four times that count as
    tolerating, with half weight. Slower responses and server errors count as frustrated.
    """
    duration = col("duration")
    apdex_zone = (
        when(is_error(SERVER_ERROR_STATUS) | (duration > 4 * target_ms), "frustrated")
        .when(duration > target_ms, "tolerating")
        .otherwise("satisfied")
    )
    return (
        sections.with_section(requests)
        .withColumn("duration", duration_ms())
        .where(all_not_null("ts_ms", "duration"))
        .withColumns({"hour_ms": floor_to("ts_ms", HOUR_MS), "mood": apdex_zone})
        .select("seq", "hour_ms", "section_name", "mood")
        .distinct()
        .groupBy("hour_ms", "section_name")
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(mood = 'satisfied') AS satisfied"),
            expr("count_if(mood = 'tolerating') AS tolerating"),
        )
        .withColumn("apdex", expr("(satisfied + tolerating / 2) / requests"))
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each section's error-budget burn rate and flag when it should trigger an alert."""
    sections = SectionLookup(read_table(spark, data_dir, "url_sections"))
    return burn_rates(read_records(spark, data_dir), sections)


def section_apdex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each section's hourly Apdex score, a measure of user-perceived performance."""
    sections = SectionLookup(read_table(spark, data_dir, "url_sections"))
    return apdex_scores(read_records(spark, data_dir), sections)


JOBS = [error_budget_burn, section_apdex]
