"""Sessionization: split sessions into visits at inactivity gaps longer than a timeout."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tidelog.functions.times import floor_to


def merge_into_visits(
    intervals: DataFrame,
    timeout_ms: int,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge intervals ``(session_id, start_ms, end_ms)`` that are at most ``timeout_ms`` apart.

    An interval is a single request or a previously computed visit. ``measures`` maps each
    additional column to its aggregate function, such as ``F.sum`` or ``F.max``. The result also
    includes ``visit_no``, numbered from 1 within each session.

    Intervals that start in the same ``timeout_ms`` bucket always belong to the same visit, so they
    are pre-aggregated map-side. The window then processes one row per bucket, even for hot keys.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {"start_ms": F.min, "end_ms": F.max, **measures}.items()
    ]
    time_bucket = floor_to("start_ms", max(timeout_ms, 1)).alias("_slot")
    window = Window.partitionBy("session_id").orderBy("_slot")
    prev_end = F.max("end_ms").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.groupBy("session_id", time_bucket)
        .agg(*agg_exprs)
        .withColumn(
            "_opens", when(col("start_ms") - prev_end <= timeout_ms, 0).otherwise(1)
        )
        .withColumn("visit_no", F.sum("_opens").over(window).cast("int"))
        .groupBy("session_id", "visit_no")
        .agg(*agg_exprs)
    )
