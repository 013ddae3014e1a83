"""Test graph jobs against dense linear algebra and on graphs where a fixed iteration count fails."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, record, make_requests_df
from tests.comparing import run_sql_definition, sorted_rows
from tidelog.operators.components import connected_components
from tidelog.operators.graph import open_graph, solve
from tidelog.plans.navigation.site_graph import (
    SiteGraph,
    page_rank,
    sub_reach_probability,
)
from tidelog.session import configured


def count_moves(data_dir: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the pages, their view counts and the matrix of page-to-page transition counts."""
    steps = sorted_rows(
        run_sql_definition("page_steps", data_dir).select(["page", "next_page"])
    )
    index = {page: n for n, page in enumerate({page for page, _ in steps})}
    views = np.zeros(len(index))
    transitions = np.zeros((len(index), len(index)))
    for page, next_page in steps:
        views[index[page]] += 1
        if next_page is not None:
            transitions[index[page], index[next_page]] += 1
    return list(index), views, transitions


def make_site_graph(spark, **sessions: list[str]) -> SiteGraph:
    views = [(session, url) for session, urls in sessions.items() for url in urls]
    records = [
        record(n, n, session_id=session, url=url)
        for n, (session, url) in enumerate(views)
    ]
    return SiteGraph(make_requests_df(spark, records))


@pytest.mark.parametrize("folder", ["odd_site", "medium_sample"])
def test_page_rank_matches_exact_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pages, _, transitions = count_moves(data_dir)
    np.fill_diagonal(transitions, 0)
    transitions[transitions.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * (transitions / transitions.sum(axis=1, keepdims=True)).T
    exact = np.linalg.solve(
        np.eye(len(pages)) - damped_transitions, np.full(len(pages), 0.15 / len(pages))
    )
    scores = dict(page_rank(spark, data_dir).collect())
    assert scores == pytest.approx(dict(zip(pages, exact)), rel=5e-4)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["odd_site", "medium_sample"])
def test_reach_probability_matches_exact_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pages, views, transitions = count_moves(data_dir)
    is_goal = np.array([page.startswith("/sub") for page in pages])
    transitions[is_goal] = 0
    exact = np.linalg.solve(np.eye(len(pages)) - transitions / views[:, None], is_goal)
    result = sub_reach_probability(spark, data_dir).collect()
    assert {row.page: row.views for row in result} == dict(zip(pages, views))
    assert {row.page: row.probability for row in result} == pytest.approx(
        dict(zip(pages, exact)), rel=1e-4
    )


def test_reach_probability_converges_on_cycle_with_low_exit_probability(spark):
    graph = make_site_graph(
        spark, a=["/x", "/y"] * 2_000 + ["/sub"], b=["/y"], c=["/sub", "/dead", "/end"]
    )
    probabilities = {
        row.page: row.probability for row in graph.reach_probability().collect()
    }
    half = pytest.approx(0.5, rel=1e-4)
    assert probabilities == {
        "/x": half,
        "/y": half,
        "/sub": 1.0,
        "/dead": 0.0,
        "/end": 0.0,
    }


def test_reach_probability_converges_on_random_walk_over_health_check_pages(spark):
    health_check_urls = Random(0).choices([f"/check{n}" for n in range(30)], k=50_000)
    graph = make_site_graph(
        spark,
        a=[*health_check_urls, "/out", "/sub"],
        b=["/out"],
        c=["/x", "/y", "/x", "/sub"],
    )
    result = sorted_rows(graph.reach_probability())
    assert [row[-1] for row in result] == pytest.approx([0.5] * 31 + [1] * 3, rel=1e-4)


def test_small_probabilities_retain_relative_precision(spark):
    chain = [f"/p{n}" for n in range(30)]
    bounce_sessions = {f"leaves{n}at{page}": [page] for page in chain for n in range(9)}
    result = (
        make_site_graph(spark, a=[*chain, "/sub"], **bounce_sessions)
        .reach_probability()
        .collect()
    )
    expected = {page: 0.1 ** (30 - n) for n, page in enumerate([*chain, "/sub"])}
    assert {row.page: row.probability for row in result} == pytest.approx(
        expected, rel=1e-4, abs=0
    )


@pytest.mark.parametrize(("length", "walks_back"), [(3_000, False), (20, True)])
def test_depth_has_no_limit(spark, length, walks_back):
    chain = [f"/p{n:04}" for n in range(length)]
    walk = chain + chain[::-1] * walks_back
    graph = make_site_graph(
        spark, a=walk, b=chain[:1], c=["/loop", "/loop2", "/loop", chain[5]]
    )
    assert sorted_rows(graph.depths()) == [
        ("/loop", None, None),
        ("/loop2", None, None),
        (chain[0], 0, None),
        *(
            (page, depth, parent)
            for depth, (parent, page) in enumerate(pairwise(chain), 1)
        ),
    ]


def test_depth_uses_shortest_path_over_long_chain(spark):
    long_path = [f"/a{n}" for n in range(40)]
    short_path = [f"/b{n}" for n in range(12)]
    graph = make_site_graph(
        spark,
        a=["/", *long_path, "/end", "/last"],
        b=["/", *short_path, "/end"],
        c=short_path[::-1],
    )
    assert sorted_rows(graph.depths())[-2:] == [
        ("/end", 13, "/b11"),
        ("/last", 14, "/end"),
    ]


def test_reach_probability_propagates_along_long_chain(spark):
    chain = [f"/p{n:04}" for n in range(3_000)]
    result = sorted_rows(
        make_site_graph(spark, a=[*chain, "/sub"], b=[chain[999]]).reach_probability()
    )
    assert [row[-1] for row in result] == pytest.approx([0.5] * 1_000 + [1] * 2_001)


def test_salting_skewed_hub_preserves_ranks_and_depths(spark):
    graph = make_site_graph(
        spark, **{f"s{n}": ["/", f"/leaf{n:03}"] for n in range(300)}
    )
    hub_score = 1 / (301 + 0.85)
    assert [score for _, score in sorted_rows(graph.rank())] == pytest.approx(
        [hub_score] + [(1 - hub_score) / 300] * 300, rel=5e-4
    )
    assert [row[1:] for row in sorted_rows(graph.depths())] == [(0, None)] + [
        (1, "/")
    ] * 300


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = [f"c{n}" for n in Random(0).sample(range(20_000), 20_000)]
    star = [f"s{n}" for n in range(200)]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        ("x", "y"),
        ("y", "x"),
    ]
    components_df = connected_components(make_df(spark, "a string, b string", edges))
    nodes_by_component = {}
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        sorted(star),
        ["x", "y"],
    ]


def test_small_graph_partition_count_matches_default_parallelism(spark):
    edges_df = spark.range(200_000).selectExpr("id AS sender", "id + 1 AS node")
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}), open_graph(
        edges_df
    ) as graph:
        messages_df = graph.send(spark.range(5).toDF("node"))
        assert (
            messages_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
        )


def test_solver_sums_iterations_without_increasing_tasks_per_stage(spark):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    nodes_df = spark.range(2, numPartitions=1).selectExpr("id AS node", "1 AS constant")
    with open_graph(
        nodes_df.selectExpr("1 - node AS sender", "node", "0.5D AS weight")
    ) as graph:
        sc.setLocalProperty("spark.jobGroup.id", "solve")
        solution_df = solve(graph, nodes_df, F.abs("residual") < 1e-6)
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("solve"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) == 2
    assert dict(sorted_rows(solution_df)) == pytest.approx({0: 2, 1: 2})
