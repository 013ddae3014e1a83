"""Tests for near-duplicate detection against exact all-pairs similarity."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tidelog.llm import queries
from tidelog.llm.dedup import linking
from tidelog.llm.dedup.linking import TaskLimits
from tidelog.llm.dedup.near_copies import drop_near_duplicates, with_duplicate_clusters
from tidelog.llm.dedup.sketches import Shingles, probability_jaccard
from tidelog.operators import joins


def shingle_weights(text: str) -> dict:
    words = text.lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x: dict, y: dict) -> float:
    shared = x.keys() & y.keys()
    if not shared:
        return 0.0
    weights = np.array([(x.get(j, 0), y.get(j, 0)) for j in x | y])
    return sum(1 / (weights / (x[i], y[i])).max(axis=1).sum() for i in shared)


def expected_clusters(texts: dict[int, str]) -> dict[int, int]:
    bags, clusters = {n: shingle_weights(text) for n, text in texts.items()}, {
        n: n for n in texts
    }
    for a, b in combinations(texts, 2):
        low, high = sorted((clusters[a], clusters[b]))
        if low != high and similarity(bags[a], bags[b]) >= 0.8 - 1e-9:
            clusters = {
                n: low if label == high else label for n, label in clusters.items()
            }
    return clusters


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def families() -> dict[int, str]:
    """Return near-threshold variants, a chain of edits, exact duplicates and unrelated texts."""
    rng, edit_chain = Random(3), [prose(2)]
    for _ in range(14):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [apply_random_edits(prose(1), rng.randint(1, 4), rng) for _ in range(70)]
    texts = [
        *variants,
        *edit_chain,
        *[prose(3)] * 40,
        prose(3).upper(),
        *map(prose, range(10, 25)),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_probability_jaccard_and_sketch_estimate_match_reference():
    rng = Random(0)
    text_params = [(bias, size) for bias in (1, 3) for size in (9, 60, 900)]
    texts = [
        " ".join(rng.choices("ab", [1, bias], k=size)) for bias, size in text_params
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    bags = shingles.bags()
    sketches = shingles.sketches(4096)
    for a, b in combinations(range(len(texts)), 2):
        expected = similarity(shingle_weights(texts[a]), shingle_weights(texts[b]))
        assert probability_jaccard(bags[a], bags[b]) == pytest.approx(expected)
        assert (sketches[a] == sketches[b]).mean() == pytest.approx(expected, abs=0.035)


def test_sketches_are_independent_of_batching():
    texts = [prose(1, sentences=400), "two words", prose(2)]
    unbatched = [Shingles.of(pa.array([text]), 5).sketches(192)[0] for text in texts]
    assert np.array_equal(Shingles.of(pa.array(texts), 5).sketches(192), unbatched)


def test_clusters_match_all_pairs_reference(spark, families):
    rows = with_duplicate_clusters(documents(spark, families.items())).collect()
    expected = expected_clusters(families)
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert {row.class_id: row.class_size for row in rows} == Counter(expected.values())


def test_splitting_groups_across_tasks_preserves_clusters(spark, families, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    limits = TaskLimits(block_rows=6, links=60)
    deduped_rows = drop_near_duplicates(
        documents(spark, families.items()), limits=limits
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        set(expected_clusters(families).values())
    )


def test_clusters_pairs_without_collecting_edges_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(
        linking, "_join_in_one_task", lambda _: pytest.fail("links were gathered")
    )
    docs = documents(spark, [(n, prose(n // 2) + " End." * (n % 2)) for n in range(20)])
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == list(
        range(0, 20, 2)
    )


def test_sample_corpus_clusters_match_reference(spark, small_sample):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(small_sample, "documents")
    }
    clusters_df = queries.near_duplicate_clusters(spark, small_sample).select(
        "doc_id", "class_id"
    )
    assert dict(clusters_df.collect()) == expected_clusters(texts)


def test_handles_edge_case_rows(spark):
    long_near_duplicate = (11, prose(7, sentences=40_000) + " The end.", "web")
    docs = with_conflicting_columns(
        documents(
            spark, [*edge_case_rows(), long_near_duplicate, (None, prose(6), None)]
        )
    )
    clustered_rows = (
        with_duplicate_clusters(docs)
        .select("doc_id", "class_id", "class_size")
        .collect()
    )
    assert Counter(map(tuple, clustered_rows)) == Counter(
        [
            (1, 1, 3),
            (2, 1, 3),
            (3, 1, 3),
            (-7, -7, 2),
            (11, -7, 2),
            (8, 8, 1),
            (9, 9, 1),
        ]
        + [(4, 4, 2), (5, 5, 1), (None, None, 2)] * 2
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 4, 5, 5, None, -7, 8, 9]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
