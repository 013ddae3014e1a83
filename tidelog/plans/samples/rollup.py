"""Downsampling the per-second metrics for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tidelog.functions.columns import earliest_peak_time
from tidelog.functions.times import MINUTE_MS, floor_to, explode_periods
from tidelog.plans.samples.merge import largest_readings, read_samples
from tidelog.sinks.parquet import save
from tidelog.workspace import output_folder


def roll_up_metrics(readings: DataFrame) -> DataFrame:
    """Compute the count, mean and peak of each metric per minute, hour and day.

    Hours and days are aggregated from the minute rollups. Missing seconds do not count as zero.
    """
    minute_rollups = readings.groupBy(
        floor_to("ts_ms", MINUTE_MS).alias("minute_ms"), "metric"
    ).agg(
        count("*").alias("n"),
        F.sum("metric_value").alias("total"),
        F.max("metric_value").alias("peak"),
        earliest_peak_time("metric_value", "ts_ms").alias("peak_at"),
    )
    return (
        minute_rollups.select("*", explode_periods("minute_ms"))
        .groupBy("grain", "start_ms", "metric")
        .agg(
            F.sum("n").alias("seconds"),
            (F.sum("total") / F.sum("n")).alias("mean_value"),
            F.max("peak").alias("peak_value"),
            earliest_peak_time("peak", "peak_at").alias("peak_ts_ms"),
        )
    )


def metric_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample the per-second metrics to minute, hour and day tables."""
    rollups = roll_up_metrics(largest_readings(read_samples(spark, data_dir)))
    output_dir = output_folder(spark, output, "metric_rollup")
    return save(rollups, f"{output_dir}/rollups", partition_by=["grain"])


JOBS = [metric_rollup]
