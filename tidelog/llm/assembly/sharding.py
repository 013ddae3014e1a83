"""Assign rows to shards using hierarchical weighted rendezvous hashing.

A key is routed from region to rack to node. At each level, every child gets an exponentially
distributed score from a hash of the key and the child's name, with its weight as the rate, and the
lowest score wins. Changing weights therefore only moves rows into or out of the affected subtrees.

A node either holds a shard or is vacant. When a key maps to a vacant node, it is retried with an
increased score for that region and unchanged scores for the others. Shards thus receive rows in
proportion to their weights regardless of how many nodes are vacant. A shard added to a vacant node
or a new region takes its share evenly from all other shards, and no other rows move.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    dense_rank,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tidelog.functions.columns import ColumnOrName
from tidelog.llm.arrays import SPLITMIX_INCREMENT, hash_to_exponential, splitmix64
from tidelog.llm.tables import pack_rows, unpack_rows
from tidelog.operators.joins import SALT_COLUMN, HotKeys
from tidelog.session import task_count
from tidelog.workspace import materialize

STRIPES_PER_TASK = 8
ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class ShardNode:
    """A leaf node in a rack. ``shard`` is ``None`` if the node is vacant."""

    shard: int | None
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """Nodes grouped by region and rack name. A group's weight is the sum of its node weights."""

    regions: Mapping[str, Mapping[str, Sequence[ShardNode]]]

    def __post_init__(self) -> None:
        racks = [rack for region in self.regions.values() for rack in region.values()]
        if not (all(self.regions.values()) and all(racks) and self.shards()):
            raise ValueError(
                "a tree needs a shard, and must not have empty regions or racks"
            )
        if not all(0 < node.weight < math.inf for rack in racks for node in rack):
            raise ValueError(
                "weights must be positive; to drain a shard, leave its berth vacant"
            )

    @classmethod
    def even(
        cls, num_shards: int, racks_per_region: int = 4, berths: int = 5
    ) -> ShardTree:
        """Build a tree of equal-weight shards numbered from 0, with ``berths`` nodes per rack."""

        def build_rack(rack_idx: int) -> list[ShardNode]:
            shard_ids = range(rack_idx * berths, (rack_idx + 1) * berths)
            return [
                ShardNode(shard if shard < num_shards else None) for shard in shard_ids
            ]

        def build_region(region_idx: int) -> dict[str, list[ShardNode]]:
            return {
                f"rack-{i}": build_rack(region_idx * racks_per_region + i)
                for i in range(racks_per_region)
            }

        return cls(
            {
                f"region-{n}": build_region(n)
                for n in range(math.ceil(num_shards / (racks_per_region * berths)))
            }
        )

    def shards(self) -> set[int]:
        """Return the ids of all shards."""
        racks = (rack for region in self.regions.values() for rack in region.values())
        return {node.shard for rack in racks for node in rack} - {None}

    def shard_of(self, key: ColumnOrName) -> Column:
        """Return the shard for a key of any type, based on its string value. Null keys are valid."""

        def assign_shards(hashes):
            return pa.array(self.place(hashes.to_numpy().view(np.uint64)))

        return arrow_udf(assign_shards, "int")(xxhash64(concat_ws("", key)))

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id for each hashed key."""
        weights = {
            name: sum(map(_total_weight, racks.values()))
            for name, racks in self.regions.items()
        }
        scores = np.stack(
            [_rendezvous_score(keys, name, weight) for name, weight in weights.items()]
        )
        attempts = np.zeros(scores.shape, np.uint64)
        shards = np.full(len(keys), -1, np.int32)
        pending = np.arange(len(keys))
        while len(pending):
            selected_regions = scores[:, pending].argmin(axis=0)
            for region_idx, (name, weight) in enumerate(weights.items()):
                row_idx = pending[selected_regions == region_idx]
                attempts[region_idx, row_idx] += 1
                salted_keys = (
                    keys[row_idx] + SPLITMIX_INCREMENT * attempts[region_idx, row_idx]
                )
                shards[row_idx] = self._descend(name, salted_keys)
                scores[region_idx, row_idx] += _rendezvous_score(
                    salted_keys, name, weight
                )
            pending = pending[shards[pending] < 0]
        return shards

    def _descend(self, region: str, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard id within a region, or -1 if it maps to a vacant node."""
        racks = {
            f"{region}/{name}": nodes for name, nodes in self.regions[region].items()
        }
        selected_racks = _rendezvous_select(
            keys, {path: _total_weight(nodes) for path, nodes in racks.items()}
        )
        shards = np.empty(len(keys), np.int32)
        for rack_idx, (path, nodes) in enumerate(racks.items()):
            weights = {f"{path}/{i}": node.weight for i, node in enumerate(nodes)}
            rack_shards = np.array(
                [-1 if node.shard is None else node.shard for node in nodes]
            )
            shards[selected_racks == rack_idx] = rack_shards[
                _rendezvous_select(keys[selected_racks == rack_idx], weights)
            ]
        return shards


def _total_weight(berths: Sequence[ShardNode]) -> float:
    return sum(node.weight for node in berths)


def _rendezvous_score(keys: np.ndarray, path: str, weight: float) -> np.ndarray:
    return (
        hash_to_exponential(
            splitmix64(keys ^ np.uint64(xxhash.xxh3_64_intdigest(path.encode())))
        )
        / weight
    )


def _rendezvous_select(keys: np.ndarray, weights: Mapping[str, float]) -> np.ndarray:
    return np.argmin(
        [_rendezvous_score(keys, path, weight) for path, weight in weights.items()],
        axis=0,
    )


def with_shards(
    df: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    shuffle_by: Sequence[str] = (),
    rows_per_part: int | None = None,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` (position within the shard) columns.

    The shard depends only on ``key`` and the tree, so other columns may be null or of any size.
    Slots are consecutive from 0, ordered by a hash of the key and the ``shuffle_by`` columns. Rows
    with the same key, including null, go to the same shard. If their ``shuffle_by`` values also
    match, their relative order is undefined. Empty input yields an empty result.

    Slots are assigned per stripe (a bucket of the hash range), so no task has to sort a whole
    shard. A hot key with more than one task's share of rows is salted across extra stripes, which
    follow its original stripe.

    Setting ``rows_per_part`` also adds a ``part`` column, numbered from 0 within each shard. A part
    groups whole stripes totalling about that many consecutive slots. Each part is in a single
    partition, so it can be written without another shuffle.
    """
    stripes_per_shard = math.ceil(
        STRIPES_PER_TASK * task_count(df.sparkSession) / len(tree.shards())
    )
    sort_key = shiftrightunsigned(xxhash64(lit("slot"), key, *shuffle_by), 1)
    sharded_df = pack_rows(df, shard=tree.shard_of(key), order=sort_key)
    hot_keys = HotKeys(sharded_df, ["order"])
    salt_expr = "0"
    if SALT_COLUMN in hot_keys.join_keys:
        sharded_df = materialize(hot_keys.spread(sharded_df))
        salt_expr = SALT_COLUMN
    stripe_expr = f"struct(order DIV {(2**63 - 1) // stripes_per_shard} AS number, {salt_expr} AS salt)"
    sharded_df = sharded_df.withColumn("stripe", expr(stripe_expr))
    stripe_keys = ["shard", "stripe"]

    # This table is small, with one row per stripe: a few per task and at least one per shard.
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stripe"))
    offsets_df = (
        sharded_df.groupBy(*stripe_keys)
        .count()
        .withColumn("start", running_count - col("count"))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        expr(f"start DIV {rows_per_part or 1}")
    )
    part_window = Window.partitionBy("shard", "part")
    parts_df = offsets_df.withColumn("part", dense_rank().over(shard_window) - 1)
    parts_df = parts_df.withColumn("first_slot", F.min("start").over(part_window))

    slot = (
        col("first_slot") + row_number().over(part_window.orderBy("start", "order")) - 1
    )
    numbered_df = sharded_df.join(broadcast(parts_df), stripe_keys, "left").withColumn(
        "slot", slot
    )
    added_columns = ("shard", "slot", "part") if rows_per_part else ("shard", "slot")
    return unpack_rows(numbered_df, **{name: col(name) for name in added_columns})


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int | None = ROWS_PER_FILE
) -> None:
    """Write ``with_shards`` output to a new directory, partitioned as ``shard=<n>/part=<m>``.

    Each part is one sorted Parquet file with ``rows_per_file`` consecutive slots. This replaces any
    existing ``part`` column and requires a shuffle. Pass ``None`` to write the parts just created
    by ``with_shards`` without repartitioning.
    """
    if rows_per_file is not None:
        parts_df = sharded_df.withColumn("part", expr(f"slot DIV {rows_per_file}"))
        sharded_df = parts_df.repartition("shard", "part")
    sorted_df = sharded_df.sortWithinPartitions("shard", "part", "slot")
    sorted_df.write.partitionBy("shard", "part").parquet(path)
