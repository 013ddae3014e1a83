"""Graph analysis of the site, with pages as nodes and observed transitions as edges."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from tidelog.functions.columns import most_frequent
from tidelog.functions.fields import page
from tidelog.operators.graph import shortest_paths, open_graph, compress_chains, solve
from tidelog.operators.joins import lookup_join
from tidelog.operators.ordered import next_non_null, previous_non_null
from tidelog.plans.navigation.views import page_views
from tidelog.settings import SUB_PREFIX
from tidelog.sources.requests import read_records
from tidelog.workspace import materialize

# On a short log, a random walk with cycles can be much longer than the log itself.
MIN_WALK_LENGTH = 100_000
# Below this value, doubles underflow before the relative tolerance can be met.
MIN_PROBABILITY = 1e-290


class SiteGraph:
    """Page transition graph, materialized once for reuse across analyses.

    Attributes:
        pages: ``(page, views, entries, reloads, moves_out)``; ``entries`` counts the sessions
            that start on the page, and ``moves_out`` counts the transitions to other pages.
        links: ``(page, to_page, moves)`` edges, excluding self-loops.
    """

    def __init__(self, requests: DataFrame) -> None:
        views = page_views(requests, page=page())
        transitions = materialize(
            views.scan(
                to_page=next_non_null("page"), seq_before=previous_non_null("seq")
            )
            .rows.groupBy("page", "to_page")
            .agg(
                expr("count(*) AS moves"),
                expr("count_if(seq_before IS NULL) AS entries"),
            )
        )
        self.links = transitions.where("page <> to_page").drop("entries")
        self.pages = materialize(
            transitions.groupBy("page").agg(
                expr("sum(moves) AS views"),
                expr("sum(entries) AS entries"),
                expr("sum(if(page = to_page, moves, 0)) AS reloads"),
                expr("sum(if(page <> to_page, moves, 0)) AS moves_out"),
            )
        )

    def rank(self, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
        """Compute PageRank as ``(page, score)``, with each score within the relative ``tolerance``.

        Dangling nodes and teleportation both distribute score uniformly, so they only rescale
        the solution of ``value = 1 + damping * inflow``. A residual of at most r in that system
        bounds each value's relative error by r, and normalizing to a sum of 1 at most doubles it.
        """
        edges = self._links_with_page().select(
            col("page").alias("sender"),
            col("to_page").alias("node"),
            (damping * col("moves") / col("moves_out")).alias("weight"),
        )
        nodes = self.pages.selectExpr("page AS node", "1 AS constant")
        with open_graph(edges) as graph:
            values = solve(graph, nodes, is_settled=F.abs("residual") <= tolerance / 2)
        (total,) = values.agg(F.sum("value")).first()
        return values.select(
            col("node").alias("page"), (col("value") / total).alias("score")
        )

    def reach_probability(
        self, prefix: str = SUB_PREFIX, tolerance: float = 1e-4
    ) -> DataFrame:
        """Return ``(page, views, probability)`` for a random walk reaching ``prefix`` before exit.

        A probability's relative error is at most the relative residual times the mean length of
        the walks that reach the target. The convergence threshold is low enough that walks as
        long as the entire log stay within the relative ``tolerance``.
        """
        (max_walk_length,) = self.pages.selectExpr(
            f"greatest(sum(views), {MIN_WALK_LENGTH})"
        ).first()
        scale = greatest(F.abs("value"), lit(MIN_PROBABILITY))
        has_converged = F.abs("residual") * max_walk_length <= tolerance * scale
        is_target = col("page").startswith(prefix)
        # Propagate probability backward along edges. Reloads only delay the walk, so exclude them.
        edges = (
            self._links_with_page()
            .where(~is_target)
            .selectExpr(
                "to_page AS sender",
                "page AS node",
                "moves / (views - reloads) AS weight",
            )
        )
        targets = self.pages.where(is_target).selectExpr(
            "page AS node", "1 AS constant"
        )
        with open_graph(compress_chains(materialize(edges), operator.mul)) as graph:
            values = solve(graph, targets, has_converged)
        probability = when(is_target, 1.0).otherwise(
            expr("least(greatest(value, 0D), 1D)")
        )
        return self.pages.join(values.toDF("page", "value"), "page", "left").select(
            "page", "views", probability.alias("probability")
        )

    def depths(self) -> DataFrame:
        """Return ``(page, depth, via_page)`` for the shortest paths from the top entry page."""
        (root,) = self.pages.agg(most_frequent("page", "entries")).first()
        edges = self.links.selectExpr("page AS sender", "to_page AS node")
        reachable = shortest_paths(edges, root).selectExpr(
            "node AS page", "int(depth) AS depth", "via AS via_page"
        )
        return self.pages.select("page").join(reachable, "page", "left")

    def _links_with_page(self) -> DataFrame:
        return lookup_join(self.links, self.pages, ["page"])


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return SiteGraph(read_records(spark, data_dir)).rank()


def sub_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor on each page reaches /sub before exiting."""
    return SiteGraph(read_records(spark, data_dir)).reach_probability()


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the top entry page, to identify hard-to-reach pages."""
    return SiteGraph(read_records(spark, data_dir)).depths()


JOBS = [page_rank, sub_reach_probability, link_depth]
