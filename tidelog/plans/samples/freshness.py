"""Data freshness: the delay until each per-second stats row is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    unix_millis,
    when,
)

from tidelog.functions.columns import all_not_null
from tidelog.functions.times import MINUTE_MS, floor_to
from tidelog.plans.samples.merge import usable
from tidelog.sinks.stats import METRICS
from tidelog.sources.tables import read_table


def measure_freshness(samples: DataFrame, sla_ms: int = 200) -> DataFrame:
    """Summarize the delay from a row's timestamp to its fourth metric, per minute across runs."""
    first_arrivals = (
        F.min(when(col("metric") == name.upper(), unix_millis("arrived_at"))).alias(
            name
        )
        for name in METRICS
    )
    completed_ms = when(all_not_null(*METRICS), greatest(*METRICS))
    delay_ms = completed_ms - col("ts_ms")
    return (
        usable(samples)
        .groupBy("run_id", "ts_ms")
        .agg(*first_arrivals)
        .groupBy(floor_to("ts_ms", MINUTE_MS).alias("minute_ms"))
        .agg(
            count("*").alias("stats_rows"),
            count_if(isnull(completed_ms)).alias("incomplete"),
            count_if(delay_ms <= sla_ms).alias("on_time"),
            avg(delay_ms).alias("mean_delay_ms"),
            F.max(delay_ms).alias("max_delay_ms"),
            F.max(completed_ms - least(*METRICS)).alias("max_partial_ms"),
        )
    )


def stats_row_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how soon each second's four metrics arrive and how long its row stays incomplete."""
    return measure_freshness(read_table(spark, data_dir, "metric_samples"))


JOBS = [stats_row_freshness]
