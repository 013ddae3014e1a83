"""Exact percentiles of integers, without shuffling a group's values into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from tidelog.workspace import materialize

BUCKET_BITS = 14


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each group's row count ``n``, named percentiles of ``value``, and named ``sums``.

    Percentile p is the value at position ``ceil(n * p / 100)`` in ascending order. Neither ``by``
    nor ``value`` may be null.

    Rows are aggregated to counts per value, in buckets of width ``2 ** BUCKET_BITS``. A value's
    rank is the count in all lower buckets plus a running count within its own bucket.
    """
    sum_exprs = [F.sum(expr).alias(name) for name, expr in (sums or {}).items()]
    counts = materialize(
        df.groupBy(*by, value).agg(count("*").alias("_rows"), *sum_exprs)
    )
    histogram = counts.withColumn("_band", shiftright(value, BUCKET_BITS))
    group_window = Window.partitionBy(*by)
    bucket_offsets = (
        histogram.groupBy(*by, "_band")
        .agg(F.sum("_rows").alias("_in_band"))
        .select(
            *by,
            "_band",
            (
                F.sum("_in_band").over(group_window.orderBy("_band")) - col("_in_band")
            ).alias("_below"),
            F.sum("_in_band").over(group_window).alias("_in_group"),
        )
    )
    bucket_window = Window.partitionBy(*by, "_band").orderBy(value)
    ranked = histogram.join(bucket_offsets, [*by, "_band"]).withColumn(
        "_rank", col("_below") + F.sum("_rows").over(bucket_window)
    )
    return ranked.groupBy(*by).agg(
        F.sum("_rows").alias("n"),
        *(
            F.min(
                when(F.expr(f"_rank * 100 >= _in_group * {percent}"), col(value))
            ).alias(name)
            for name, percent in percents.items()
        ),
        *(F.sum(name).alias(name) for name in sums or ()),
    )
