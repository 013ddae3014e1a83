"""Sample completeness checks and reconciliation against the stats table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, isnull, when

from tidelog.functions.times import floor_to
from tidelog.plans.samples.merge import largest_readings, read_samples
from tidelog.plans.stats.series import unpivot_stats
from tidelog.settings import TICK_MS
from tidelog.sinks.stats import with_ts_ms
from tidelog.sources.tables import read_table


def audit_ticks(samples: DataFrame, tick_ms: int = TICK_MS) -> DataFrame:
    """Count duplicate and missing ticks per run and metric."""
    tick_counts = samples.groupBy(
        "run_id", "metric", floor_to("ts_ms", tick_ms).alias("tick")
    ).agg(count_distinct("seq").alias("n"))
    return tick_counts.groupBy("run_id", "metric").agg(
        expr("sum(n) AS samples"),
        expr("min(tick) AS first_ms"),
        expr("max(tick) AS last_ms"),
        expr("sum(n) - count(*) AS repeated"),
        expr(f"(max(tick) - min(tick)) DIV {tick_ms} + 1 - count(*) AS skipped"),
    )


def reconcile(samples: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each second and metric whose ``stats`` value is missing or not the maximum sample."""
    expected = largest_readings(samples).withColumnRenamed("metric_value", "expected")
    stored = unpivot_stats(stats).withColumnRenamed("metric_value", "stored")
    mismatch_type = (
        when(isnull("stored"), "missing")
        .when(col("stored") < col("expected"), "too_low")
        .otherwise("too_high")
    )
    return (
        expected.join(stored, ["ts_ms", "metric"], "left")
        .where("stored IS DISTINCT FROM expected")
        .withColumn("problem", mismatch_type)
    )


def sample_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often timer lag duplicated or skipped a second, per run and metric."""
    return audit_ticks(read_samples(spark, data_dir))


def stats_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or partially written stats rows by comparing the table with the samples."""
    stats = with_ts_ms(read_table(spark, data_dir, "stats_store"))
    return reconcile(read_samples(spark, data_dir), stats)


JOBS = [sample_tick_audit, stats_reconcile]
