"""Content analytics: trending pages, query parameter usage and estimated cache hit rates.

All of these jobs deduplicate redelivered requests.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    substring_index,
    zeroifnull,
)

from tidelog.functions.columns import most_frequent, explode_rows, all_not_null
from tidelog.functions.fields import page, status
from tidelog.functions.times import HOUR_MS, floor_to
from tidelog.operators.sections import SectionLookup
from tidelog.sources.requests import read_records
from tidelog.sources.tables import read_table

CACHE_TTLS_MS = (10_000, 60_000, 600_000)


def find_rising_pages(requests: DataFrame, places: int = 10) -> DataFrame:
    """Return each hour's top ``places`` pages by hour-over-hour increase in requests.

    Hours up to and including that of the first arrival are excluded, as they have no baseline.
    """
    (first_arrival_ms,) = requests.agg(F.min("arrived_ms")).first()
    prev_hour_window = (
        Window.partitionBy("page").orderBy("hour_ms").rangeBetween(-HOUR_MS, -HOUR_MS)
    )
    # Spark applies the row_number limit before the shuffle, so no single task receives all pages.
    rank_window = Window.partitionBy("hour_ms").orderBy(desc("gain"), "page")
    return (
        requests.where(all_not_null("ts_ms", "url"))
        .groupBy(floor_to("ts_ms", HOUR_MS).alias("hour_ms"), page().alias("page"))
        .agg(count_distinct("seq").alias("requests"))
        .withColumn(
            "gain",
            col("requests") - zeroifnull(F.sum("requests").over(prev_hour_window)),
        )
        .where((col("gain") > 0) & (col("hour_ms") > first_arrival_ms))
        .select(
            "hour_ms",
            row_number().over(rank_window).alias("place"),
            "page",
            "requests",
            "gain",
        )
        .where(col("place") <= places)
    )


def count_parameters(requests: DataFrame, sections: SectionLookup) -> DataFrame:
    """Compute usage count, cardinality and most frequent value per section and query parameter.

    Names and values are not decoded or normalized. A parameter without ``=`` has an empty value.
    """
    with_query = (
        requests.where(col("url").contains("?")).select("seq", "url").distinct()
    )
    return (
        sections.with_section(with_query)
        .withColumn(
            "pair", expr("explode(split(substr(url, instr(url, '?') + 1), '&'))")
        )
        .where("pair <> ''")
        .withColumn("parameter", substring_index("pair", "=", 1))
        .withColumn("value", expr("substr(pair, length(parameter) + 2)"))
        .groupBy("section_name", "parameter", "value")
        .agg(count("*").alias("n"))
        .groupBy("section_name", "parameter")
        .agg(
            F.sum("n").alias("uses"),
            count("*").alias("distinct_values"),
            most_frequent("value", "n").alias("commonest_value"),
        )
    )


def estimate_cache_hits(
    requests: DataFrame, sections: SectionLookup, ttls_ms: Sequence[int] = CACHE_TTLS_MS
) -> DataFrame:
    """Count successful GETs and estimated shared-cache hits per TTL and section.

    The cache is assumed to be cleared at each multiple of its TTL, so every URL misses once per
    period in which it is requested. This is a lower bound on hits with per-entry expiration.
    """
    time_bucket = floor_to("ts_ms", math.gcd(*ttls_ms)).alias("slot_ms")
    ttl_periods = explode_rows(
        {
            "lifetime_ms": lit(ttl_ms).cast("bigint"),
            "period": floor_to("slot_ms", ttl_ms),
        }
        for ttl_ms in ttls_ms
    )
    cache_entries = (
        requests.where(
            all_not_null("ts_ms", "url") & (col("method") == "GET") & (status() == 200)
        )
        .groupBy("url", time_bucket)
        .agg(count_distinct("seq").alias("n"))
        .select("url", "n", ttl_periods)
        .groupBy("lifetime_ms", "period", "url")
        .agg(F.sum("n").alias("n"))
    )
    return (
        sections.with_section(cache_entries)
        .groupBy("lifetime_ms", "section_name")
        .agg(expr("sum(n) AS requests"), expr("sum(n - 1) AS hits"))
        .withColumn("hit_share", expr("hits / requests"))
    )


def rising_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hour's top ten pages by hour-over-hour increase in requests."""
    return find_rising_pages(read_records(spark, data_dir))


def query_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report query parameter usage and value cardinality for each section."""
    sections = SectionLookup(read_table(spark, data_dir, "url_sections"))
    return count_parameters(read_records(spark, data_dir), sections)


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each section's cache hit rate for several TTLs."""
    sections = SectionLookup(read_table(spark, data_dir, "url_sections"))
    return estimate_cache_hits(read_records(spark, data_dir), sections)


JOBS = [rising_pages, query_parameter_usage, cache_savings]
