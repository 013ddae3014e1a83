"""Spark session setup."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Workload tuning only; results do not depend on any of these settings.
RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative jobs and micro-batches repeatedly run the same generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tidelog",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions.

    Uses the session's setting, or one partition per core if it is unset in local mode.
    """
    key = "spark.sql.shuffle.partitions"
    if spark.conf.get(key, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(key))


def fixed_task_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the task count for a shuffle of ``row_count`` rows that Spark cannot coalesce.

    Every task reports metrics for its whole plan to the driver, which adds up over many stages. So
    use one task per ``min_rows`` only until every core has one, then one per ``max_rows``.
    """
    min_tasks = min(2 + row_count // min_rows, spark.sparkContext.defaultParallelism)
    return min(max(min_tasks, math.ceil(row_count / max_rows)), task_count(spark))


@contextmanager
def configured(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_config = {key: spark.conf.get(key, None) for key in config}
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
