"""Skew-tolerant window functions over groups of any size.

``Window.partitionBy(session)`` sorts a whole session in one task, and one session can be a
third of the traffic. ``OrderedGroups`` splits such groups into range buckets, with boundaries
taken from a small sample. Windows are evaluated per bucket, and the contribution of the other
buckets is joined from a table with one summary row per bucket. The sample only affects the
boundaries, never the result, and all rows are shuffled once, as for a plain window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tidelog.functions.columns import all_of, flag
from tidelog.session import task_count
from tidelog.workspace import materialize

BUCKETS_PER_TASK = 4
SAMPLED_ROWS_PER_BUCKET = 16
# Limits the sample size, as well as the boundaries and summary table sent to every executor.
MAX_BOUNDARIES = 100_000

_BUCKET_COLUMN = "_piece"


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed per bucket and combined across a group.

    Attributes:
        column: the input column.
        within: the per-bucket function, given a column and an ordered window.
        summary: the aggregate of a bucket, given a column and the rows' sort key.
        across: the other buckets' contribution, given their summaries and a window over them.
        combine: merges the results of ``within`` and ``across``; either may be null.
        counts_copies: whether duplicate rows would change the summary.
    """

    column: str
    within: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    counts_copies: bool = False


def previous_non_null(column: str) -> WindowScan:
    """Return a scan for the nearest non-null value before the current row."""
    return _neighbour_scan(column, "lag", max_by)


def next_non_null(column: str) -> WindowScan:
    """Return a scan for the nearest non-null value after the current row."""
    return _neighbour_scan(column, "lead", min_by)


def running_max(column: str) -> WindowScan:
    """Return a scan for the maximum up to and including the current row."""
    return _running_scan(column, F.max, greatest, counts_copies=False)


def running_sum(column: str) -> WindowScan:
    """Return a scan for the sum up to and including the current row."""
    return _running_scan(
        column, F.sum, lambda a, b: coalesce(a + b, a, b), counts_copies=True
    )


def _neighbour_scan(
    column: str, function_name: str, aggregate: Callable[..., Column]
) -> WindowScan:
    def nearest_non_null(name: str, window: WindowSpec) -> Column:
        return expr(f"{function_name}(`{name}`) IGNORE NULLS").over(window)

    def summarise_bucket(name: str, sort_key: Column) -> Column:
        return aggregate(name, when(isnotnull(name), sort_key))

    return WindowScan(
        column, nearest_non_null, summarise_bucket, nearest_non_null, coalesce
    )


def _running_scan(
    column: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    counts_copies: bool,
) -> WindowScan:
    def aggregate_up_to(offset: int) -> Callable[[str, WindowSpec], Column]:
        return lambda name, window: aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, offset)
        )

    return WindowScan(
        column,
        aggregate_up_to(0),
        lambda name, _: aggregate(name),
        aggregate_up_to(-1),
        combine,
        counts_copies,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group. Create one with ``OrderedGroups.of``."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _is_cut: Column | None
    # The rows before deduplication, which can be summarised without a shuffle.
    _with_copies: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        drop_copies: bool = False,
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``. Triggers a count and a sample of the key and order columns.

        The ``order`` columns must be non-null integers that uniquely identify a row in its group.
        With ``drop_copies``, each group is deduplicated on those columns.
        """
        group_hash = xxhash64(*keys) if keys else lit(0).cast("bigint")
        sort_key = array(group_hash, *(col(name).cast("bigint") for name in order))
        boundaries = _sample_boundaries(df, sort_key)
        if drop_copies and len(set(boundaries)) < len(boundaries):
            # One row has enough duplicates to fill a bucket, so reduce them before the window shuffle.
            df = df.distinct()
        is_split = group_hash.isin(sorted({boundary[0] for boundary in boundaries}))
        bucketed = assign_range_buckets(
            df, when(is_split, sort_key), boundaries, _BUCKET_COLUMN
        )
        groups = cls(
            bucketed, tuple(keys), tuple(order), is_split if boundaries else None
        )
        return groups._without_copies() if drop_copies else groups

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._rows.drop(_BUCKET_COLUMN)

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows by ``condition``. Later scans see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition), _with_copies=None)

    def derive(self, **columns: Column) -> OrderedGroups:
        """Add non-window columns."""
        return replace(self, _rows=self._rows.withColumns(columns), _with_copies=None)

    def scan(self, **scans: WindowScan) -> OrderedGroups:
        """Add window columns, each computed over the row's whole group."""
        return self._scan(scans, keep=lambda summaries: summaries)

    def scan_first(self, **scans: WindowScan) -> OrderedGroups:
        """Like ``scan``, for columns that a later scan depends on.

        The summaries are materialized eagerly. Otherwise the later scan's summaries would
        recompute them, and every chained scan would double the size of the query plan.
        """
        return self._scan(scans, keep=materialize)

    def _scan(
        self, scans: dict[str, WindowScan], keep: Callable[[DataFrame], DataFrame]
    ) -> OrderedGroups:
        window = self._piece_window()
        df = self._rows.withColumns(
            {name: scan.within(scan.column, window) for name, scan in scans.items()}
        )
        if self._is_cut is not None:
            same_bucket = all_of(
                col(name).eqNullSafe(col(f"_other.{name}"))
                for name in (*self._keys, _BUCKET_COLUMN)
            )
            combined_cols = {
                name: scan.combine(col(name), col(f"_other.{name}"))
                for name, scan in scans.items()
            }
            other_buckets = broadcast(keep(self._other_pieces(scans)))
            df = (
                df.join(other_buckets, same_bucket, "left")
                .withColumns(combined_cols)
                .drop("_other")
            )
        return replace(self, _rows=df, _with_copies=None)

    def _piece_window(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, _BUCKET_COLUMN).orderBy(*self._order)

    def _without_copies(self) -> OrderedGroups:
        window = self._piece_window()
        is_duplicate = all_of(
            lag(name).over(window).eqNullSafe(col(name)) for name in self._order
        )
        deduplicated = (
            self._rows.withColumn("_is_copy", is_duplicate)
            .where("NOT _is_copy")
            .drop("_is_copy")
        )
        return replace(self, _rows=deduplicated, _with_copies=self._rows)

    def _other_pieces(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Return the rest of the group's contribution per bucket (at most ``2 * MAX_BOUNDARIES`` rows)."""
        source = self._with_copies
        if source is None or any(scan.counts_copies for scan in scans.values()):
            source = self._rows
        sort_key = struct(*self._order)
        summaries = (
            source.where(self._is_cut)
            .groupBy(*self._keys, _BUCKET_COLUMN)
            .agg(
                *(
                    scan.summary(scan.column, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        group_window = Window.partitionBy(*self._keys).orderBy(_BUCKET_COLUMN)
        contributions = [
            scan.across(name, group_window).alias(name) for name, scan in scans.items()
        ]
        return summaries.select(*self._keys, _BUCKET_COLUMN, *contributions).select(
            struct("*").alias("_other")
        )


def _sample_boundaries(df: DataFrame, sort_key: Column) -> list[tuple[int, ...]]:
    """Return sorted boundaries ``(group, order...)`` that split large groups into even buckets."""
    num_buckets = min(
        BUCKETS_PER_TASK * task_count(df.sparkSession), MAX_BOUNDARIES // 2
    )
    fraction = min(1.0, num_buckets * SAMPLED_ROWS_PER_BUCKET / max(df.count(), 1))
    sample = sorted(
        tuple(key) for (key,) in df.select(sort_key).sample(fraction, 0).collect()
    )
    step = SAMPLED_ROWS_PER_BUCKET
    groups = (list(group) for _, group in groupby(sample, key=lambda key: key[0]))
    return [boundary for group in groups for boundary in group[step - 1 :: step]][
        :MAX_BOUNDARIES
    ]


def assign_range_buckets(
    df: DataFrame,
    sort_key: Column,
    boundaries: Sequence[Sequence[int]],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the number of sorted ``boundaries`` at or before the row's sort key.

    This is a binary search. Each step embeds only its own possible pivots, so each boundary
    appears once in the query plan.
    """
    bucket_id = col(output_col)
    df = df.withColumns({"_position": sort_key, output_col: lit(0)})
    for stride in (2**bit for bit in reversed(range(len(boundaries).bit_length()))):
        pivots = json.dumps(boundaries[stride - 1 :: 2 * stride])
        pivot = get(from_json(lit(pivots), "array<array<bigint>>"), bucket_id)
        df = df.withColumn(output_col, 2 * bucket_id + flag(col("_position") >= pivot))
    return df.drop("_position")
