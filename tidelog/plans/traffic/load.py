"""Site load metrics: request concurrency and response times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from tidelog.functions.columns import all_not_null
from tidelog.functions.fields import duration_ms
from tidelog.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS, floor_to, next_tick
from tidelog.operators.intervals import sum_per_segment
from tidelog.operators.percentiles import exact_percentiles
from tidelog.operators.sections import SectionLookup
from tidelog.sources.requests import read_records
from tidelog.sources.tables import read_table


def _filter_timed_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumn("duration", duration_ms()).where(
        all_not_null("ts_ms", "duration")
    )


def measure_concurrency(requests: DataFrame) -> DataFrame:
    """Compute peak concurrency and total in-flight time for each second with active requests."""
    intervals_df = (
        _filter_timed_requests(requests)
        .where("duration > 0")
        .select("seq", "ts_ms", "duration")
        .distinct()
        .selectExpr("ts_ms AS from_ms", "ts_ms + duration AS to_ms", "1 AS in_flight")
    )
    second_ticks = sequence(
        next_tick("from_ms", SECOND_MS),
        next_tick(col("to_ms") - 1, SECOND_MS),
        lit(SECOND_MS),
    )
    overlap_ms = least("to_ms", "ts_ms") - greatest("from_ms", col("ts_ms") - SECOND_MS)
    return (
        sum_per_segment(intervals_df, ["in_flight"], block_ms=MINUTE_MS)
        .where("in_flight > 0")
        .withColumn("ts_ms", explode(second_ticks))
        .groupBy("block", "ts_ms")
        .agg(
            F.max("in_flight").alias("peak_in_flight"),
            F.sum(col("in_flight") * overlap_ms).alias("busy_ms"),
        )
        .drop("block")
    )


def section_response_times(requests: DataFrame, sections: SectionLookup) -> DataFrame:
    """Compute the count, mean and exact percentiles of response times per hour and section."""
    deduplicated_df = (
        sections.with_section(_filter_timed_requests(requests))
        .select(
            "seq",
            floor_to("ts_ms", HOUR_MS).alias("hour_ms"),
            "section_name",
            "duration",
        )
        .distinct()
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    summary_df = exact_percentiles(
        deduplicated_df,
        ["hour_ms", "section_name"],
        "duration",
        percentiles,
        {"total": col("duration")},
    )
    return summary_df.selectExpr(
        "hour_ms", "section_name", "n AS requests", "total / n AS mean_ms", *percentiles
    )


def in_flight_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the number of concurrent requests in each second."""
    return measure_concurrency(read_records(spark, data_dir))


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly response-time percentiles for each site section."""
    sections = SectionLookup(read_table(spark, data_dir, "url_sections"))
    return section_response_times(read_records(spark, data_dir), sections)


JOBS = [in_flight_requests, response_time_percentiles]
