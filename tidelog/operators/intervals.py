"""Sweep-line sums of overlapping intervals, without exploding each interval into timestamps.

An interval ``[from_ms, to_ms)`` adds its weight at its start and subtracts it at its end, so
the total at any time is a running sum. The timeline is partitioned into blocks, and an interval
is reopened at the start of each block it extends into. Each block is then summed independently,
so no task processes the whole timeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from tidelog.functions.columns import any_of, explode_rows
from tidelog.functions.times import MINUTE_MS, floor_to, next_tick

MIN_TICKS_PER_BLOCK = 1_024
MAX_BLOCKS_PER_SPAN = 512


@dataclass(frozen=True)
class TickSpan:
    """The ticks from ``first_ms`` to ``last_ms`` inclusive; empty if ``last_ms < first_ms``."""

    first_ms: int
    last_ms: int
    tick_ms: int

    @classmethod
    def covering(
        cls, earliest_ms: int | None, latest_ms: int | None, tick_ms: int
    ) -> TickSpan:
        """Return the span from the tick after ``earliest_ms`` to the tick after ``latest_ms``."""
        if earliest_ms is None or latest_ms is None:
            return cls(0, -tick_ms, tick_ms)
        first_ms, last_ms = (
            (ms // tick_ms + 1) * tick_ms for ms in (earliest_ms, latest_ms)
        )
        return cls(first_ms, last_ms, tick_ms)

    @classmethod
    def of(cls, requests: DataFrame, tick_ms: int) -> TickSpan:
        """Return the span covering all arrival times in ``requests``. Triggers a Spark job."""
        earliest, latest = requests.selectExpr(
            "min(arrived_ms)", "max(arrived_ms)"
        ).first()
        return cls.covering(earliest, latest, tick_ms)

    @property
    def end_ms(self) -> int:
        """The first tick after the span."""
        return self.last_ms + self.tick_ms

    @property
    def length(self) -> int:
        """The number of ticks."""
        return max(0, (self.end_ms - self.first_ms) // self.tick_ms)

    def ticks(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``ts_ms`` row per tick."""
        return spark.range(self.first_ms, self.end_ms, self.tick_ms).toDF("ts_ms")


def sum_per_segment(
    intervals: DataFrame, weights: Sequence[str], block_ms: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return segments ``[from_ms, to_ms)`` over which a group's summed ``weights`` are constant.

    No segment crosses a multiple of ``block_ms``. The result is partitioned by ``by`` and the
    ``block`` column, so grouping by those needs no further shuffle.
    """
    deltas = explode_rows(
        [
            {"first": "from_ms", "last": "from_ms", "sign": lit(1)},
            {"first": "to_ms", "last": "to_ms", "sign": lit(-1)},
            {
                "first": next_tick("from_ms", block_ms),
                "last": floor_to("to_ms", block_ms),
                "sign": lit(1),
            },
        ]
    )
    # Pre-aggregate intervals that cross the same blocks before exploding them per block.
    change_points = (
        intervals.select(*by, *weights, deltas)
        .where("first <= last")
        .groupBy(*by, "first", "last")
        .agg(*(expr(f"sum(sign * `{name}`) AS `{name}`") for name in weights))
        .withColumn("from_ms", explode(sequence("first", "last", lit(block_ms))))
        .withColumn("block", floor_to("from_ms", block_ms))
    )
    block_window = Window.partitionBy(*by, "block").orderBy("from_ms")
    return change_points.select(
        *by,
        "block",
        "from_ms",
        coalesce(lead("from_ms").over(block_window), col("block") + block_ms).alias(
            "to_ms"
        ),
        *(F.sum(name).over(block_window).alias(name) for name in weights),
    ).where("from_ms < to_ms")


def sum_per_tick(
    intervals: DataFrame, weights: Sequence[str], span: TickSpan, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the ``weights`` of tick-aligned intervals at each tick ``ts_ms`` of ``span``.

    Without ``by``, every tick has a row. With it, a group has rows only where a sum is nonzero.
    """
    start = lit(span.first_ms).cast("bigint")
    end = lit(span.end_ms).cast("bigint")
    clipped = intervals.select(
        greatest("from_ms", start).alias("from_ms"),
        least("to_ms", end).alias("to_ms"),
        *weights,
        *by,
    )
    if not by:
        one_row = intervals.sparkSession.range(1, numPartitions=1)
        clipped = clipped.union(one_row.select(start, end, *(lit(0) for _ in weights)))
    block_ms = (
        max(MIN_TICKS_PER_BLOCK, span.length // MAX_BLOCKS_PER_SPAN) * span.tick_ms
    )
    segments = sum_per_segment(clipped.where("from_ms < to_ms"), weights, block_ms, by)
    filtered = (
        _filter_nonzero(segments, weights)
        if by
        else segments.where(col("from_ms") < end)
    )
    return _explode_ticks(filtered, span.tick_ms, [*by, *weights])


def sum_per_nonzero_tick(
    intervals: DataFrame, weights: Sequence[str], tick_ms: int
) -> DataFrame:
    """Sum ``weights`` per tick, omitting all-zero ticks. Intended for short intervals."""
    segments = sum_per_segment(intervals, weights, MIN_TICKS_PER_BLOCK * tick_ms)
    return _explode_ticks(_filter_nonzero(segments, weights), tick_ms, weights)


def count_in_ranges(ranges: DataFrame, df: DataFrame, time_col: str) -> DataFrame:
    """Return the ``count`` of ``df`` rows in each of the disjoint ``ranges [from_ms, to_ms)``.

    This is a range join binned by minute. Each bin holds few ranges, and rows are pre-aggregated
    to one count per millisecond, which bounds the size of a bin.
    """
    minutes = sequence(floor_to("from_ms", MINUTE_MS), col("to_ms") - 1, lit(MINUTE_MS))
    counts_per_ms = df.groupBy(col(time_col).alias("at_ms")).count()
    same_minute = col("minute_ms") == floor_to("at_ms", MINUTE_MS)
    return (
        ranges.select("from_ms", "to_ms", explode(minutes).alias("minute_ms"))
        .join(
            counts_per_ms,
            same_minute & expr("from_ms <= at_ms AND at_ms < to_ms"),
            "left",
        )
        .groupBy("from_ms", "to_ms")
        .agg(expr("coalesce(sum(count), 0) AS count"))
    )


def _filter_nonzero(segments: DataFrame, weights: Sequence[str]) -> DataFrame:
    return segments.where(any_of(col(name) != 0 for name in weights))


def _explode_ticks(
    segments: DataFrame, tick_ms: int, columns: Sequence[str]
) -> DataFrame:
    return segments.select(
        expr(f"explode(sequence(from_ms, to_ms - 1, {tick_ms})) AS ts_ms"), *columns
    )
