"""Joins that handle data skew by broadcasting or salting."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tidelog.session import task_count

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_FIELD = 16
SAMPLED_ROWS_PER_TASK = 500
SALT_COLUMN = "_salt"


class HotKeys:
    """Detects and salts join keys that hold more than one task's share of the rows.

    There cannot be more hot keys than tasks. They are detected by sampling, which only affects
    partitioning, never the join result. If there are no hot keys, rows are left unchanged.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        num_tasks = task_count(df.sparkSession)
        num_rows = max(df.count(), 1)
        samples_per_task = min(math.ceil(num_rows / num_tasks), SAMPLED_ROWS_PER_TASK)
        # Cast so that keys on the other side of the join hash the same even with a narrower type.
        key_hash = xxhash64(
            *(col(key).try_cast(df.schema[key].dataType) for key in keys)
        )
        sample = df.select(key_hash.alias("key")).sample(
            min(1.0, samples_per_task * num_tasks / num_rows), seed=0
        )
        hot_counts = dict(
            sample.groupBy("key")
            .count()
            .where(col("count") > samples_per_task)
            .collect()
        )
        self._is_hot = key_hash.isin(sorted(hot_counts)) if hot_counts else None
        self._salts = (
            2 * math.ceil(max(hot_counts.values()) / samples_per_task)
            if hot_counts
            else 1
        )
        self.join_keys = [*keys, SALT_COLUMN] if hot_counts else list(keys)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign a salt to each row with a hot key.

        The salt is a hash of the row's values and input partition, so duplicate rows are also
        distributed, and a retried task assigns the same salts as before.
        """
        if self._is_hot is None:
            return df
        hashable_cols = [
            name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
        ]
        salt = pmod(F.hash(*hashable_cols, spark_partition_id()), self._salts)
        return df.withColumn(SALT_COLUMN, when(self._is_hot, salt).otherwise(0))

    def replicate(self, other_df: DataFrame) -> DataFrame:
        """Replicate hot-key rows on the other side of the join, once per salt value."""
        if self._is_hot is None:
            return other_df
        max_salt = when(self._is_hot, self._salts - 1).otherwise(0)
        return other_df.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))


def fits_broadcast(table: DataFrame, max_bytes: float = math.inf) -> bool:
    """Scan ``table`` to estimate whether it is small enough to broadcast.

    ``max_bytes`` can lower the limit below ``MAX_BROADCAST_BYTES``.
    """
    row_text = concat_ws("", *(col(name).cast("string") for name in table.columns))
    row_bytes = octet_length(row_text) + BYTES_PER_FIELD * len(table.columns)
    (total_bytes,) = table.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= min(max_bytes, MAX_BROADCAST_BYTES)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    small: bool | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to a lookup ``table`` with one row per key.

    The table is broadcast if it is small enough; otherwise the hot keys of ``df`` are salted.
    Pass ``small`` to reuse the result of ``fits_broadcast``. If ``df`` is the output of a shuffle,
    pass the pre-shuffle DataFrame as ``probe`` so that hot key detection avoids that shuffle.
    """
    if fits_broadcast(table) if small is None else small:
        return df.join(broadcast(table), list(keys), "left")
    hot_keys = HotKeys(df if probe is None else probe, keys)
    return (
        hot_keys.spread(df)
        .join(hot_keys.replicate(table), hot_keys.join_keys, "left")
        .drop(SALT_COLUMN)
    )
