"""Message passing on directed graphs, for shortest paths and linear systems.

The edges are partitioned and cached once. Each step joins one value per node to the edges without
reshuffling them, and shuffles only the map-side combined result. Several steps run as one job,
a *pass*, whose result is checkpointed.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tidelog.functions.columns import all_not_null
from tidelog.operators.joins import HotKeys, lookup_join
from tidelog.session import configured, fixed_task_count
from tidelog.workspace import cached, loop_tables, materialize

MIN_EDGES_PER_TASK = 20_000
MAX_EDGES_PER_TASK = 1_000_000
LEVELS_PER_PASS = 8
STEPS_PER_PASS = 12
MAX_PASS_HISTORY = 12


class Graph:
    """A graph partitioned and cached for iterative algorithms. Create one with ``open_graph``."""

    def __init__(self, edges: DataFrame, hot_keys: HotKeys) -> None:
        self._edges = edges
        self._hubs = hot_keys

    def send(self, node_values: DataFrame) -> DataFrame:
        """Join each node's row in ``node_values`` to its outgoing edges on ``sender``."""
        messages = self._hubs.replicate(node_values.withColumnRenamed("node", "sender"))
        return self._edges.join(messages.hint("merge"), self._hubs.join_keys)


@contextmanager
def open_graph(edges: DataFrame) -> Iterator[Graph]:
    """Yield the graph of ``edges (sender, node, ...)``, with high-degree senders salted.

    Inside the context, the shuffle partition count is fixed to suit the graph. Adaptive execution
    is disabled because it would run each step as a separate job and lose the co-partitioning.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    num_partitions = fixed_task_count(
        spark, edges.count(), MIN_EDGES_PER_TASK, MAX_EDGES_PER_TASK
    )
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with configured(spark, conf_overrides):
        hot_keys = HotKeys(edges, ["sender"])
        partitioned_edges = hot_keys.spread(edges).repartition(*hot_keys.join_keys)
        with cached(
            partitioned_edges.sortWithinPartitions(*hot_keys.join_keys)
        ) as cached_edges:
            yield Graph(cached_edges, hot_keys)


def compress_chains(
    edges: DataFrame, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Connect each node with in-degree 1 directly to the start of its chain.

    A crawler paging through an archive creates a chain of thousands of such nodes, each of which
    would take a step. Pointer jumping doubles the hops covered with every join. ``combine`` gives
    the ``weight`` of two consecutive edges. Chain nodes must not contribute a value of their own.
    """
    chains = materialize(
        edges.groupBy("node")
        .agg(
            expr("min(sender) AS start"),
            expr("min(weight) AS reach"),
            expr("count(*) n"),
        )
        .where("n = 1")
        .drop("n")
    )
    updates = {
        "sender": coalesce("start", "sender"),
        "weight": coalesce("reach", "weight"),
    }
    with_starts = lookup_join(edges, _resolve_chain_starts(chains, combine), ["node"])
    return with_starts.withColumns(updates).select(*edges.columns)


def _resolve_chain_starts(
    chains: DataFrame, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Resolve each ``(node, start, reach)`` to the start of its chain by pointer jumping."""
    with loop_tables(chains.sparkSession) as checkpoint:
        num_unresolved = chains.count()
        while num_unresolved:
            jumps = checkpoint(
                lookup_join(chains, chains.toDF("start", "further", "extra"), ["start"])
            )
            chains = jumps.select(
                "node",
                coalesce("further", "start").alias("start"),
                coalesce(combine(col("reach"), col("extra")), "reach").alias("reach"),
            )
            num_updated = jumps.where(all_not_null("further")).count()
            # If no node was resolved, the remaining ones all trace back to unreachable cycles.
            num_unresolved = num_updated if num_updated < num_unresolved else 0
        return materialize(chains)


def shortest_paths(edges: DataFrame, root: str | None) -> DataFrame:
    """Return ``(node, depth, via)`` for nodes reachable from ``root`` by ``edges (sender, node)``.

    ``via`` is the smallest predecessor on a shortest path. There is no limit on the depth.
    """
    weighted_edges = edges.where(col("node") != root).selectExpr(
        "*", "sender AS via", "1L AS weight"
    )
    visited = edges.sparkSession.sql(
        "SELECT string(:root) AS node, 0L AS depth, string(NULL) AS via, 0 AS step",
        {"root": root},
    )
    steps_done = 0
    with open_graph(compress_chains(weighted_edges, operator.add)) as graph:
        # Only nodes whose depth was updated in the latest step still need to propagate it.
        while not visited.where(col("step") == steps_done).isEmpty():
            visited = materialize(_search_pass(graph, visited, steps_done))
            steps_done += LEVELS_PER_PASS
    return visited.drop("step")


def _search_pass(graph: Graph, visited: DataFrame, steps_done: int) -> DataFrame:
    """Run a pass and return each node's minimum ``depth`` and the ``step`` that first found it."""
    candidate = struct(expr("depth + weight AS depth"), "via")
    frontier = visited.where(col("step") == steps_done)
    for step in range(steps_done + 1, steps_done + LEVELS_PER_PASS + 1):
        messages = graph.send(frontier.select("node", "depth")).groupBy("node")
        shortest = messages.agg(F.min(candidate).alias("best")).select("node", "best.*")
        frontier = materialize(shortest, eager=False)
        visited = visited.union(frontier.withColumn("step", lit(step)))
    return visited.groupBy("node").agg(
        expr("min(depth) AS depth"),
        expr("min(struct(depth, via)).via AS via"),
        expr("min(struct(depth, step)).step AS step"),
    )


def solve(graph: Graph, constants: DataFrame, is_settled: Column) -> DataFrame:
    """Solve ``value = constant + sum(weight * sender's value)`` for ``constants (node, constant)``.

    The constants must decay to zero under repeated propagation. The solver stops once
    ``is_settled``, a convergence predicate on ``value`` and ``residual``, holds at every node, and
    returns ``(node, value)`` for the nodes that have a constant or are reachable from one.

    Plain fixed-point iteration would take millions of passes on a nearly closed cycle. Each pass
    therefore records its ``gain`` in value and ``drop`` in residual, and is followed by the linear
    combination of recent passes that minimises the residual (Anderson acceleration).
    """
    state = constants.selectExpr(
        "node", "0D AS value", "CAST(constant AS double) AS residual"
    )
    # Co-partition with the step results to sum them in place, without separate tasks per step.
    state = materialize(state.repartition("node"))
    pass_ids = range(0)
    while not state.where(~is_settled).isEmpty():
        pass_ids = range(pass_ids.stop + 1)[-MAX_PASS_HISTORY:]
        state = _extrapolate(
            materialize(_advance_without_extrapolation(graph, state, pass_ids)),
            pass_ids,
        )
    return state.select("node", "value")


def _advance_without_extrapolation(
    graph: Graph, state: DataFrame, pass_ids: range
) -> DataFrame:
    """Run the last pass in ``pass_ids``. Each step accumulates the residual and propagates it."""
    residuals = [state.select("node", "residual")]
    for _ in range(STEPS_PER_PASS):
        messages = graph.send(residuals[-1]).groupBy("node")
        next_residual = messages.agg(expr("sum(weight * residual) AS residual"))
        residuals.append(materialize(next_residual, eager=False))
    gains = reduce(DataFrame.union, residuals[:-1]).toDF("node", "gain")
    combined = (
        state.withColumnRenamed("residual", "before")
        .unionByName(gains, allowMissingColumns=True)
        .unionByName(residuals[-1], allowMissingColumns=True)
    )
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0D) AS {name}")
        for name in combined.drop("node").columns
    )
    return (
        combined.groupBy("node")
        .agg(*sum_exprs)
        .selectExpr(
            "node",
            "value + gain AS value",
            "residual",
            *(f"{name}_{n}" for n in pass_ids[:-1] for name in ("gain", "drop")),
            f"gain AS gain_{pass_ids[-1]}",
            f"before - residual AS drop_{pass_ids[-1]}",
        )
    )


def _extrapolate(state: DataFrame, pass_ids: range) -> DataFrame:
    """Apply the least-squares combination of the given passes and record it in the last one."""
    coeffs = _least_squares(state, [f"drop_{n}" for n in pass_ids], "residual")
    gain, drop = (
        expr(
            " + ".join(
                f"({coeff:.17e}D) * {name}_{n}" for coeff, n in zip(coeffs, pass_ids)
            )
        )
        for name in ("gain", "drop")
    )
    last_pass = pass_ids[-1]
    deltas = {
        "value": gain,
        "residual": -drop,
        f"gain_{last_pass}": gain,
        f"drop_{last_pass}": drop,
    }
    return state.withColumns(
        {name: col(name) + delta for name, delta in deltas.items()}
    )


def _least_squares(df: DataFrame, columns: list[str], target: str) -> np.ndarray:
    """Return the coefficients of the least-squares fit of ``target`` on ``columns``."""
    sums = df.selectExpr(
        *(f"sum({a} * {b})" for a in (*columns, target) for b in columns)
    )
    dot_products = np.reshape(sums.first(), (-1, len(columns)))
    if not np.isfinite(dot_products).all():
        raise ArithmeticError(
            "the values grow without bound; the edge weights must let them fade"
        )
    # Later columns are many orders of magnitude smaller, so scale every column to unit norm.
    norms = np.sqrt(np.diag(dot_products))
    norms[norms == 0] = 1
    scaled_gram = dot_products[:-1] / np.outer(norms, norms)
    return (
        np.linalg.lstsq(scaled_gram, dot_products[-1] / norms, rcond=1e-12)[0] / norms
    )
