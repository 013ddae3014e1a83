"""Approximate distinct counts from HyperLogLog sketches, mergeable across time grains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from tidelog.functions.columns import all_not_null
from tidelog.functions.times import MINUTE_MS, floor_to, next_tick, explode_periods
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sinks.parquet import save
from tidelog.sources.requests import filter_session_requests, read_records
from tidelog.workspace import output_folder

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LG_K = 14
TIMEOUTS_PER_BLOCK = 8


def _sketch(col_name: str) -> Column:
    """Aggregate non-null values into a sketch, hashing first because HLL skips empty strings."""
    return hll_sketch_agg(when(all_not_null(col_name), xxhash64(col_name)), SKETCH_LG_K)


def _merged_estimate(sketch_col: str) -> Column:
    """Aggregate sketches into a distinct count estimate that is independent of input order."""
    merged = hll_union_agg(sketch_col)
    # A sketch's estimate can depend on insertion order. An extra union removes that dependency.
    return hll_sketch_estimate(hll_union(merged, merged))


def estimate_active_sessions(
    requests: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of sessions with a request in the timeout window before each tick.

    Only sketches are shuffled, never session IDs. Adjacent ticks are co-located first so that the
    overlapping windows are merged map-side.
    """
    tick_ms = settings.tick_ms
    timeout_ms = settings.timeout_ms
    if timeout_ms < tick_ms or timeout_ms % tick_ms:
        raise ValueError("the time-out must be a whole number of ticks")
    tick_sketches = requests.groupBy(next_tick("ts_ms", tick_ms).alias("tick")).agg(
        _sketch("session_id").alias("sessions")
    )
    window_ends = sequence("tick", col("tick") + (timeout_ms - tick_ms), lit(tick_ms))
    return (
        tick_sketches.repartition(floor_to("tick", TIMEOUTS_PER_BLOCK * timeout_ms))
        .select(explode(window_ends).alias("ts_ms"), "sessions")
        .groupBy("ts_ms")
        .agg(_merged_estimate("sessions").alias("active_estimate"))
    )


def summarise_minutes(requests: DataFrame) -> DataFrame:
    """Compute per-minute request counts and sketches of session IDs and IP addresses."""
    return (
        requests.where(all_not_null("ts_ms"))
        .groupBy(floor_to("ts_ms", MINUTE_MS).alias("minute_ms"))
        .agg(
            count("*").alias("requests"),
            _sketch("session_id").alias("sessions"),
            _sketch("ip_addr").alias("addresses"),
        )
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up request counts and distinct session and IP estimates by minute, hour and day."""
    return (
        summaries.select("*", explode_periods("minute_ms"))
        .groupBy("grain", "start_ms")
        .agg(
            F.sum("requests").alias("requests"),
            _merged_estimate("sessions").alias("sessions_estimate"),
            _merged_estimate("addresses").alias("addresses_estimate"),
        )
    )


def approx_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active sessions per second in fixed memory."""
    return estimate_active_sessions(
        filter_session_requests(read_records(spark, data_dir))
    )


def approx_unique_sessions_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-minute sketches and use them to estimate distinct sessions and IPs per period."""
    output_dir = output_folder(spark, output, "approx_unique_sessions_rollup")
    summaries = summarise_minutes(read_records(spark, data_dir))
    return roll_up_summaries(save(summaries, f"{output_dir}/minute_summaries"))


JOBS = [approx_active_sessions, approx_unique_sessions_rollup]
