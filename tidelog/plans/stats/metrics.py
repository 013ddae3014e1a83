"""The two metric sets for the stats table, shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidelog.functions.fields import is_error, is_sub
from tidelog.operators.census import MetricSet, SessionGauge
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sinks.stats import METRICS

# The request columns required to compute either metric set.
COUNTED_COLUMNS = ("seq", "arrived_ms", "ts_ms", "session_id", "url", "response_code")


def standard_census(settings: MetricSettings = DEFAULT_SETTINGS) -> MetricSet:
    """Return the standard metric set, which existing dashboards depend on.

    Despite their names, ``request_per_second`` duplicates ``active_session``, and
    ``error_per_second`` counts the sessions whose last error has not yet timed out.
    """
    return MetricSet(
        settings.tick_ms,
        gauges={
            "active_session": SessionGauge(settings.timeout_ms),
            "error_per_second": SessionGauge(
                settings.timeout_ms, is_error(settings.error_status)
            ),
        },
        counters={"sub_per_second": is_sub(settings.url_prefix)},
    )


def counting_census(settings: MetricSettings = DEFAULT_SETTINGS) -> MetricSet:
    """Return the metric set that counts requests and errors per tick, as the column names imply."""
    return MetricSet(
        settings.tick_ms,
        gauges={"active_session": SessionGauge(settings.timeout_ms)},
        counters={
            "sub_per_second": is_sub(settings.url_prefix),
            "request_per_second": lit(True),
            "error_per_second": is_error(settings.error_status),
        },
    )


def to_stats_rows(counts: DataFrame) -> DataFrame:
    """Convert the output of either metric set to the stats table schema."""
    if "request_per_second" not in counts.columns:
        counts = counts.selectExpr("*", "active_session AS request_per_second")
    return counts.selectExpr(
        "ts_ms", *(f"CAST({name} AS int) AS {name}" for name in METRICS)
    )


def use_request_time_as_arrival(requests: DataFrame) -> DataFrame:
    """Set each request's arrival time to its event time."""
    return requests.withColumn("arrived_ms", col("ts_ms"))
