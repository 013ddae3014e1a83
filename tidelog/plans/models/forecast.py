"""Forecast the next minute's request count with a rolling median.

A median tracks the traffic level and is robust to short bursts. The best lookback window depends
on how noisy the site's traffic is, so its length is selected during training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, explode, expr, lit, sequence

from tidelog.functions.times import MINUTE_MS, floor_to
from tidelog.operators.intervals import TickSpan
from tidelog.sources.requests import read_records
from tidelog.workspace import materialize

LOOKBACK_MINUTES = (1, 2, 3, 5, 8, 13, 21)


def with_recent_medians(
    minute_counts: DataFrame, lookbacks: Sequence[int]
) -> DataFrame:
    """Add ``median_<n>``, the median of the previous n minutes, to each ``(minute_ms, actual)``."""
    offsets = explode(sequence(lit(0), lit(max(lookbacks))))
    return (
        minute_counts.withColumn("age", offsets)
        .groupBy(expr(f"minute_ms + age * {MINUTE_MS} AS minute_ms"))
        .agg(
            expr("max(actual) FILTER (WHERE age = 0) AS actual"),
            *(
                expr(
                    f"median(actual) FILTER (WHERE age BETWEEN 1 AND {n}) AS median_{n}"
                )
                for n in lookbacks
            ),
        )
        .where("actual IS NOT NULL")
    )


def choose_forecast(train_df: DataFrame, lookbacks: Sequence[int]) -> Column:
    """Return the rolling median column with the lowest absolute error on ``train_df``."""
    errors = train_df.selectExpr(
        *(f"coalesce(sum(abs(actual - median_{n})), 0)" for n in lookbacks)
    ).first()
    _, best_lookback = min(zip(errors, lookbacks, strict=True))
    return col(f"median_{best_lookback}")


def backtest(
    requests: DataFrame, lookbacks: Sequence[int] = LOOKBACK_MINUTES
) -> DataFrame:
    """Train on the first 75% of minutes and return one-step-ahead forecasts for the rest."""
    span = TickSpan.of(requests, MINUTE_MS)
    counts = requests.groupBy(floor_to("arrived_ms", MINUTE_MS).alias("minute_ms")).agg(
        count_distinct("seq").alias("actual")
    )
    time_spine = span.ticks(requests.sparkSession).selectExpr(
        f"ts_ms - {MINUTE_MS} AS minute_ms"
    )
    minute_counts = time_spine.join(counts, "minute_ms", "left").fillna(0)
    history = materialize(with_recent_medians(minute_counts, lookbacks))
    is_test = col("minute_ms") >= span.last_ms - span.length // 4 * MINUTE_MS
    forecast = choose_forecast(history.where(~is_test), lookbacks)
    return history.where(is_test).select(
        "minute_ms", "actual", forecast.alias("forecast")
    )


def request_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast request volume one minute ahead, for capacity planning and alert thresholds."""
    return backtest(read_records(spark, data_dir))


JOBS = [request_forecast]
