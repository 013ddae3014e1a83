"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the neighbour with the smallest hash, shrinking the graph
by a constant factor on average. The number of iterations is logarithmic in a component's size,
rather than proportional to its diameter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from tidelog.functions.columns import explode_rows
from tidelog.operators.joins import fits_broadcast, lookup_join
from tidelog.workspace import loop_tables, materialize


def connected_components(
    links: DataFrame,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    finish_at: int = 0,
) -> DataFrame:
    """Return ``(node, component)`` for the undirected edges ``links (a, b)``, ignoring self-loops.

    Each component is identified by one of its nodes. ``finish`` is an equivalent algorithm that
    is faster on small graphs. It takes over once an iteration leaves at most ``finish_at`` edges,
    so it only ever receives a contracted graph.
    """
    with loop_tables(links.sparkSession) as checkpoint:
        links = checkpoint(_simplify_edges(links))
        levels: list[tuple[DataFrame, bool]] = []
        can_broadcast = False
        while not levels or not links.isEmpty():
            is_last = finish is not None and bool(levels) and links.count() <= finish_at
            labels = materialize(
                finish(links)
                if is_last
                else _choose_representatives(links, len(levels))
            )
            # The node count shrinks every iteration, so once a table can be broadcast, later ones can.
            can_broadcast = can_broadcast or fits_broadcast(labels)
            levels.append((labels, can_broadcast))
            if is_last:
                break
            links = checkpoint(
                _simplify_edges(
                    _relabel_nodes(
                        _relabel_nodes(links, "a", *levels[-1]), "b", *levels[-1]
                    )
                )
            )

    components, can_broadcast = levels.pop()
    while levels:
        labels, can_broadcast_labels = levels.pop()
        components = materialize(
            _relabel_nodes(labels, "component", components, can_broadcast)
        )
        can_broadcast = can_broadcast_labels
    return components


def _simplify_edges(links: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        links.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    )
    candidates = links.select(
        least(*hashed_endpoints).alias("best"),
        explode_rows([{"node": "a"}, {"node": "b"}]),
    )
    return candidates.groupBy("node").agg(F.min("best")["name"].alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, components: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    labels = components.selectExpr(f"node AS {column}", "component AS _new")
    joined = lookup_join(df, labels, [column], can_broadcast)
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)
