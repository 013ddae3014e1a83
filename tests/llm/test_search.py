"""Test nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import read_sample_table, with_conflicting_columns
from tidelog.llm import queries
from tidelog.llm.search.neighbours import IndexSettings, VectorIndex
from tidelog.llm.search.scan import TopKAccumulator, DimensionScan


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<float>")


def brute_force_knn(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(
            np.array(list(vectors.values())) * vectors[query_id], axis=1
        )[:, -1]
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in zip(vectors, scores)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank + 1, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k])
        ]
    return rows


def recall(actual: list, expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with their exact score."""
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    hits = {(row[0], *row[2:]) for row in actual} & {
        (row[0], *row[2:]) for row in expected
    }
    return len(hits) / len(expected)


def test_scan_prunes_most_candidates_with_high_recall():
    scan = DimensionScan.of(128, significance=0.005, seed=0)
    vectors = scan.prepare(
        np.arange(8000), np.random.default_rng(0).normal(size=(8000, 128))
    )
    top_k = TopKAccumulator(50, 10)
    assert scan.scan(vectors, np.arange(50), vectors, top_k) < 0.2 * 50 * 8000
    expected_ids = (-vectors.originals[:50] @ vectors.originals.T).argsort()[:, 1:11]
    assert np.mean([np.isin(*pair) for pair in zip(expected_ids, top_k.ids)]) > 0.98


def test_recall_on_sample_embeddings(spark, large_sample):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_table(large_sample, "embeddings")
    }
    expected = brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 20)
    assert (
        recall(queries.nearest_embeddings(spark, large_sample).collect(), expected)
        >= 0.9
    )


def test_recall_across_cells_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12, 24))[np.arange(1500) % 12] + rng.normal(
        size=(1500, 24)
    )
    points *= rng.lognormal(sigma=0.5, size=(1500, 1))
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    df = table(spark, vectors.items())
    index = VectorIndex.build(df, IndexSettings(cell_rows=200, batch_rows=40))
    actual = sorted(index.search(df.where("vec_id % 10 = 0"), 20).collect())
    assert index.sizes.sum() == 1500
    assert recall(actual, brute_force_knn(vectors, range(0, 1500, 10), 20)) >= 0.9
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_saved_index_is_searchable_without_refitting(spark, output):
    vectors = dict(
        enumerate(np.random.default_rng(2).random((12, 4), np.float32).tolist())
    )
    df = table(spark, vectors.items())
    settings = IndexSettings(seed=5)
    VectorIndex.build(df, settings).save(output)
    loaded = VectorIndex.load(spark, output)
    assert loaded.settings == settings
    assert sorted(map(tuple, loaded.search(df, 20).collect())) == brute_force_knn(
        vectors, vectors, 20
    )


def test_search_ignores_invalid_and_duplicate_rows(spark):
    valid_vectors = {
        -20: [1.0, 2.0, 0.0],
        1: [1.0, 0.0, 0.0],
        2: [1.0, 0.0, 0.0],
        3: [-(2.0**100), 0.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, np.nan, 1.0],
        [-np.inf, 1.0, 1.0],
    ]
    extra_rows = [(None, [1.0, 1.0, 1.0]), (2, [1.0]), (1, valid_vectors[1])]
    df = with_conflicting_columns(
        table(
            spark,
            [*valid_vectors.items(), *enumerate(invalid_vectors, 10), *extra_rows],
        )
    )
    actual = VectorIndex.build(df).search(df, 20).collect()
    assert sorted(map(tuple, actual)) == brute_force_knn(
        valid_vectors, valid_vectors, 20
    )


@pytest.mark.parametrize("vectors", [{}, {0: [1.0]}, {0: [1.0], 1: [-3.0], 2: [2.0]}])
def test_search_handles_empty_and_small_tables(spark, vectors):
    df = table(spark, vectors.items())
    index = VectorIndex.build(df)
    assert sorted(map(tuple, index.search(df, 1).collect())) == brute_force_knn(
        vectors, vectors, 1
    )
    assert index.search(df.limit(0), 1).collect() == []
