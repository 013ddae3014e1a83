"""Cluster similar rows within groups of any size, without materializing all pairs.

Each task processes a *tile*, a bounded subset of one group, and emits only a spanning forest of
its similar rows. Most groups fit in one tile. Large groups are split into blocks that share a few
anchor rows, which connects a large cluster of near-duplicates in linear time. Rows left outside
the group's largest component are then compared against all of its blocks, so no edge between two
components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from tidelog.functions.columns import most_frequent
from tidelog.llm.arrays import SLICE_BYTES, map_texts
from tidelog.operators.components import connected_components
from tidelog.operators.joins import lookup_join
from tidelog.session import task_count
from tidelog.workspace import loop_tables

ANCHORS = 8

# Takes a row index and candidate row indices, and returns the candidates similar to that row.
Matcher = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. These affect how work is partitioned, never the result.

    Attributes:
        block_rows: target rows per block; a tile has one or two blocks.
        block_bytes: target bytes per block.
        links: edge count at which distributed graph contraction stops. At least one round always
            runs.
    """

    block_rows: int = 1024
    block_bytes: int = 8 * 2**20
    links: int = 10_000


def find_similar_components(
    members_df: DataFrame, matcher: Callable[[pa.Table], Matcher], limits: TaskLimits
) -> DataFrame:
    """Return ``(node, component)`` for each node that is similar to another in any of its groups.

    ``members_df`` must have a ``group``, a binary ``node``, the columns that ``matcher`` reads from
    its input table, and their size in ``bytes``.
    """

    def build_spanning_forests(tiles_df: DataFrame) -> DataFrame:
        df = tiles_df.select(
            "tile", "side", "label", *members_df.drop("group", "bytes").columns
        )
        df = df.repartition(task_count(members_df.sparkSession), "tile")
        link_tiles = partial(_link_tiles, matcher=matcher)
        return map_texts(
            df.sortWithinPartitions("tile", "node"), link_tiles, "a binary, b binary"
        )

    find_components = partial(
        connected_components, finish=_join_in_one_task, finish_at=limits.links
    )
    min_row_bytes = max(limits.block_bytes // limits.block_rows, 1)
    with loop_tables(members_df.sparkSession) as store:
        rows_df = store(
            members_df.withColumn("bytes", greatest("bytes", lit(min_row_bytes)))
        )
        group_sizes_df = rows_df.groupBy("group").agg(
            count("*").alias("size"),
            ceil(F.sum("bytes") / limits.block_bytes).alias("blocks"),
        )
        large_groups_df = store(group_sizes_df.where("blocks > 1"))
        rows_df = lookup_join(rows_df, large_groups_df, ["group"])
        components_df = find_components(
            build_spanning_forests(_assign_block_tiles(rows_df))
        )
        if large_groups_df.isEmpty():
            return components_df

        labeled_df = lookup_join(rows_df.where("blocks > 1"), components_df, ["node"])
        labeled_df = store(
            labeled_df.withColumn("label", coalesce("component", "node"))
        )
        cross_edges_df = build_spanning_forests(
            _cross_block_tiles(
                labeled_df, store(_largest_components(labeled_df, limits))
            )
        )
        return find_components(
            cross_edges_df.union(components_df.select("node", "component"))
        )


def _assign_block_tiles(df: DataFrame) -> DataFrame:
    """Hash each row to one block of its group, and replicate anchor rows to every block."""
    is_anchor = pmod(xxhash64("group", "node"), col("size")) < ANCHORS
    block_ids = (
        when(isnull("blocks"), array(lit(0)))
        .when(is_anchor, sequence(lit(0), col("blocks") - 1))
        .otherwise(array(pmod(xxhash64("node", "group"), col("blocks"))))
    )
    return df.withColumn("block", explode(block_ids)).withColumns(
        {"tile": xxhash64("group", "block"), "side": lit(0), "label": col("node")}
    )


def _largest_components(labeled_df: DataFrame, limits: TaskLimits) -> DataFrame:
    """Find the largest component (``core``) of each group that has more than one.

    ``inner`` and ``outer`` are the block counts needed for that component and for the other rows.
    """
    largest_bytes = F.max("bytes")
    other_bytes = F.sum("bytes") - F.max("bytes")
    return (
        labeled_df.groupBy("group", "label")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("group")
        .agg(
            most_frequent("label", "bytes").alias("core"),
            ceil(largest_bytes / limits.block_bytes).alias("inner"),
            ceil(other_bytes / limits.block_bytes).alias("outer"),
        )
        .where("outer > 0")
    )


def _cross_block_tiles(
    labeled_df: DataFrame, largest_components_df: DataFrame
) -> DataFrame:
    """Build a tile for each pair of blocks in a group, unless both are in its largest component."""
    in_largest = col("label") == col("core")
    node_hash = xxhash64("node")
    inner, outer, block, partner = map(col, ("inner", "outer", "block", "partner"))
    block_id = when(in_largest, outer + pmod(node_hash, inner)).otherwise(
        pmod(node_hash, outer)
    )
    partner_ids = sequence(lit(0), when(in_largest, outer).otherwise(outer + inner) - 1)
    return (
        lookup_join(labeled_df, largest_components_df, ["group"])
        .where(isnotnull("core"))
        .withColumn("block", block_id)
        .withColumn("partner", explode(partner_ids))
        .withColumn(
            "tile", xxhash64("group", least(block, partner), greatest(block, partner))
        )
        .withColumn("side", signum(block - partner).cast("int"))
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], matcher: Callable[[pa.Table], Matcher]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(batches):
        tiles, sides, find_matches = (
            table["tile"].to_numpy(),
            table["side"].to_numpy(),
            matcher(table),
        )
        labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        tile_offsets = [0, *np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, len(table)]
        edges = [
            edge
            for start, stop in pairwise(tile_offsets)
            for edge in _spanning_forest(
                np.arange(start, stop), labels, sides, find_matches
            )
        ]
        if edges:
            endpoints = [table["node"].take(indices) for indices in np.array(edges).T]
            yield from pa.table(endpoints, ["a", "b"]).to_batches()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into small tables, never splitting a tile across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(SLICE_BYTES * len(batch) // max(batch.nbytes, 1), 1)
        for chunk in (
            batch[start : start + step] for start in range(0, len(batch), step)
        ):
            tiles = chunk["tile"].to_numpy()
            if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
                yield pa.Table.from_batches([*buffer, chunk[:last_tile_start]])
                buffer = []
            buffer.append(chunk[last_tile_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _spanning_forest(
    row_indices: np.ndarray,
    labels: np.ndarray,
    sides: np.ndarray,
    find_matches: Matcher,
) -> Iterator[tuple[int, int]]:
    """Yield edges that connect all similar rows in a tile. Visited rows are not compared again.

    Skips pairs with the same label, which are already connected, and pairs on the same nonzero
    side, which are compared in another tile.
    """
    unvisited, frontier = row_indices, []
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            continue
        row = frontier.pop()
        is_connected = labels[unvisited] == labels[row]
        matches = find_matches(
            row, unvisited[~is_connected & (sides[unvisited] * sides[row] <= 0)]
        )
        yield from ((row, other) for other in matches)
        is_connected[np.searchsorted(unvisited, matches)] = True
        frontier.extend(unvisited[is_connected])
        unvisited = unvisited[~is_connected]


def _join_in_one_task(links: DataFrame) -> DataFrame:
    return links.coalesce(1).mapInArrow(_union_find, "node binary, component binary")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[bytes, bytes] = {}

    def find_root(node: bytes) -> bytes:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "component": list(map(find_root, parents))}
        )
