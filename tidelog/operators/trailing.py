"""Rolling sums over a trailing time window, with long series partitioned across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from tidelog.functions.times import floor_to

WINDOWS_PER_BLOCK = 16


def with_trailing_sums(
    series: DataFrame,
    time_col: str,
    lookback_ms: int,
    sums: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a rolling sum over ``[time - lookback_ms, time]`` for each ``name: column`` in ``sums``.

    ``series`` must have at most one row per group and millisecond. It is partitioned into time
    blocks to bound each task's sort, and rows near the end of a block are replicated to the next.
    """
    block_ms = WINDOWS_PER_BLOCK * max(lookback_ms, 1)
    source_block = floor_to(time_col, block_ms)
    last_block = floor_to(col(time_col) + lookback_ms, block_ms)
    block_window = Window.partitionBy(*by, "_block").orderBy(time_col)
    # Two cumulative frames cost one pass each; a sliding frame would be recomputed for every row.
    cumulative_frame = block_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_frame = block_window.rangeBetween(
        Window.unboundedPreceding, -lookback_ms - 1
    )
    trailing_sums = {
        name: F.sum(column).over(cumulative_frame)
        - coalesce(F.sum(column).over(expired_frame), lit(0))
        for name, column in sums.items()
    }
    return (
        series.withColumn(
            "_block", explode(sequence(source_block, last_block, lit(block_ms)))
        )
        .withColumns(trailing_sums)
        .where(col("_block") == source_block)
        .drop("_block")
    )
