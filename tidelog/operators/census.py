"""Active session and request counts per tick, for any number of metrics in one pass.

Requests are first aggregated into activity *markers*, one row per session and tick. The
aggregation is combined map-side, so the downstream window sees at most one row per tick even for
a skewed session. Each marker keeps its session active over an interval of ticks that ends at the
timeout or at the session's next marker, and the intervals are then summed over time.
Markers can be merged in any order, so streaming jobs can add them one micro-batch at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tidelog.functions.columns import any_of, explode_rows, flag
from tidelog.functions.fields import is_in_arrival_tick, is_within_timeout
from tidelog.functions.times import next_tick
from tidelog.operators.intervals import TickSpan, sum_per_nonzero_tick, sum_per_tick


@dataclass(frozen=True)
class SessionGauge:
    """Counts sessions whose latest request matching ``where`` is at most ``timeout_ms`` old.

    The latest request is determined by arrival time, not event time. Requests that are already
    older than the timeout on arrival are ignored.
    """

    timeout_ms: int
    where: Column | None = None

    def admits(self) -> Column:
        """Return a predicate for requests that renew their session."""
        within_timeout = is_within_timeout(self.timeout_ms)
        return within_timeout if self.where is None else within_timeout & self.where


@dataclass(frozen=True)
class MetricSet:
    """A set of per-tick metrics. A request is first counted at the tick after its arrival.

    Attributes:
        tick_ms: interval between ticks.
        gauges: session counts, keyed by output column.
        counters: request predicates, keyed by output column. A request is counted once, at its
            arrival tick, and only if its event time falls within that tick.
        by: request columns to group the gauges by; a session's latest request sets its group.
    """

    tick_ms: int
    gauges: Mapping[str, SessionGauge]
    counters: Mapping[str, Column] = field(default_factory=dict)
    by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.by and self.counters:
            raise ValueError("only gauges can be split by columns")

    def take(self, requests: DataFrame, span: TickSpan | None = None) -> DataFrame:
        """Compute the metrics at each tick of ``span``, by default from first to last arrival."""
        markers = self.merge(self.mark_each(requests))
        return self.count(markers, span or TickSpan.of(requests, self.tick_ms))

    def mark_each(self, requests: DataFrame, *extra_columns: Column) -> DataFrame:
        """Return one unmerged marker per request, with any ``extra_columns``."""
        return requests.select(*self._mark, *extra_columns)

    def mark_saved(
        self,
        sessions: DataFrame,
        last_seen_ms: Mapping[str, Column],
        first_tick_ms: int,
    ) -> DataFrame:
        """Return one unmerged marker per saved session that is active at ``first_tick_ms``.

        ``last_seen_ms`` maps each gauge to the event time of a session's latest request.
        """
        null_long = lit(None).cast("bigint")
        last_requests = {
            name: when(
                last_seen_ms[name] + gauge.timeout_ms >= first_tick_ms,
                struct(
                    null_long.alias("arrived_ms"),
                    null_long.alias("seq"),
                    last_seen_ms[name].alias("ts_ms"),
                ),
            )
            for name, gauge in self.gauges.items()
        }
        return sessions.select(
            "session_id",
            lit(first_tick_ms - self.tick_ms).cast("bigint").alias("tick_ms"),
            *(request.alias(name) for name, request in last_requests.items()),
            *(lit(0).alias(name) for name in self.counters),
        ).where(any_of(isnotnull(name) for name in self.gauges))

    def merge(self, markers: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate to one marker per session and tick, and add its end tick as ``<gauge>_to``.

        ``extra_aggs`` are aggregate expressions for any additional columns.
        """
        # Requests are roughly in arrival order, so putting the tick first makes the sort cheap.
        merged = markers.groupBy("tick_ms", "session_id").agg(
            *self._totals, *extra_aggs
        )
        # Flatten the struct fields so that count-only plans do not shuffle the structs again.
        fields = (
            f"{name}.{c} AS {name}_{c}"
            for name in self.gauges
            for c in ("ts_ms", *self.by)
        )
        return merged.selectExpr("*", *fields).withColumns(self._ends)

    def count(self, merged: DataFrame, span: TickSpan) -> DataFrame:
        """Compute the metrics from merged markers at each tick ``ts_ms`` of ``span``."""
        return sum_per_tick(self._intervals(merged), self._metrics, span, self.by)

    def count_busy(self, merged: DataFrame) -> DataFrame:
        """Compute the metrics at each tick ``ts_ms`` where at least one is nonzero."""
        return sum_per_nonzero_tick(
            self._intervals(merged), self._metrics, self.tick_ms
        )

    def merge_new(self, new_markers: DataFrame, state: DataFrame) -> DataFrame:
        """Like ``merge``, for ``new_markers`` and the ``state`` returned earlier by ``to_keep``."""
        return self.merge(
            new_markers.unionByName(state, allowMissingColumns=True), *self._new_totals
        )

    def to_keep(self, merged: DataFrame) -> DataFrame:
        """Return the markers to append to state after ``merge_new``, each with its ``until_ms``.

        A marker is retained until both it and the marker it replaced have timed out. The markers
        retained at a tick are therefore sufficient to compute that tick and later ones.
        """
        return (
            merged.withColumn("until_ms", self._until)
            .where(self._adds_to_kept)
            .selectExpr(
                "session_id",
                "tick_ms",
                *self.gauges,
                *(f"{name}_new AS {name}" for name in self.counters),
                "until_ms",
            )
        )

    @property
    def _metrics(self) -> list[str]:
        return [*self.gauges, *self.counters]

    # Cached because each column takes several JVM calls to build and every micro-batch needs them.
    @cached_property
    def _mark(self) -> list[Column]:
        request = struct("arrived_ms", "seq", "ts_ms", *self.by)
        on_time = is_in_arrival_tick(self.tick_ms)
        return [
            col("session_id"),
            next_tick("arrived_ms", self.tick_ms).alias("tick_ms"),
            *(
                when(gauge.admits(), request).alias(name)
                for name, gauge in self.gauges.items()
            ),
            *(
                flag(on_time & predicate).alias(name)
                for name, predicate in self.counters.items()
            ),
        ]

    @cached_property
    def _totals(self) -> list[Column]:
        return [
            *(F.max(name).alias(name) for name in self.gauges),
            *(F.sum(name).alias(name) for name in self.counters),
        ]

    @cached_property
    def _new_totals(self) -> list[Column]:
        is_new = isnull("until_ms")
        return [
            bool_or(is_new).alias("is_new"),
            F.max("until_ms").alias("kept_until_ms"),
            *(
                F.sum(flag(is_new) * col(name)).alias(f"{name}_new")
                for name in self.counters
            ),
        ]

    @cached_property
    def _until(self) -> Column:
        session_window = Window.partitionBy("session_id").orderBy("tick_ms")
        expiry_times = [col("tick_ms"), col("kept_until_ms")]
        for name, gauge in self.gauges.items():
            previous_ts_ms = expr(f"lag({name}_ts_ms) IGNORE NULLS").over(
                session_window
            )
            expiry_ms = greatest(f"{name}_ts_ms", previous_ts_ms) + gauge.timeout_ms
            expiry_times.append(when(isnotnull(name), expiry_ms))
        return greatest(*expiry_times)

    @cached_property
    def _adds_to_kept(self) -> Column:
        has_activity = [
            *map(isnotnull, self.gauges),
            *(col(name) > 0 for name in self.counters),
        ]
        return any_of(has_activity) & expr("is_new OR until_ms > kept_until_ms")

    @cached_property
    def _ends(self) -> dict[str, Column]:
        return {f"{name}_to": self._end(name) for name in self.gauges}

    def _end(self, gauge: str) -> Column:
        last_seen_ms = col(f"{gauge}_ts_ms")
        next_marker_tick = expr(
            f"lead(nvl2({gauge}_ts_ms, tick_ms, NULL)) IGNORE NULLS"
        ).over(Window.partitionBy("session_id").orderBy("tick_ms"))
        expiry_tick = next_tick(
            last_seen_ms + self.gauges[gauge].timeout_ms, self.tick_ms
        )
        return when(isnotnull(last_seen_ms), least(next_marker_tick, expiry_tick))

    def _intervals(self, merged: DataFrame) -> DataFrame:
        """Explode each marker into a weighted interval per gauge and a single tick for counters."""
        return merged.select(*self._interval).where("from_ms < to_ms")

    @cached_property
    def _interval(self) -> list[Column]:
        zeros = dict.fromkeys(self._metrics, lit(0))
        intervals = [
            {
                "to_ms": f"{name}_to",
                **zeros,
                name: lit(1),
                **{c: f"{name}_{c}" for c in self.by},
            }
            for name in self.gauges
        ]
        if self.counters:
            has_counts = any_of(col(name) > 0 for name in self.counters)
            end_ms = when(has_counts, col("tick_ms") + self.tick_ms)
            intervals.append(
                {"to_ms": end_ms, **zeros, **{name: name for name in self.counters}}
            )
        return [col("tick_ms").alias("from_ms"), explode_rows(intervals)]
