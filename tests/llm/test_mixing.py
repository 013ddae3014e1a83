"""Tests for source mixing against hand-computed targets and a reference water-filling algorithm."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_sample_table,
    with_conflicting_columns,
)
from tidelog.llm import queries
from tidelog.llm.assembly.mixing import (
    MixConfig,
    cycled_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tidelog.operators import joins


def expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(names, cycle([5, 2, 1]))), {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if weights[name] * scale > 3 * sizes[name]
        }
        if not capped:
            return targets | {name: weight * scale for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_follows_targets(plan: list, rows: list[tuple]) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    for row in plan:
        sampled_sizes[row.source] += row.size * row.copies
    assert len(plan) == len(rows) and all(0 <= row.copies <= 3 for row in plan)
    assert {row.source: row.source_size for row in plan} == dict(sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(
        expected_targets(sizes)
    )
    for source, target in expected_targets(sizes).items():
        size_by_doc_id = Counter()
        for row in plan:
            size_by_doc_id[row.doc_id] += row.size * (row.source == source)
        assert abs(sampled_sizes[source] - target) <= max(size_by_doc_id.values()) / 2


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources = ["a"] * 2 + ["b"] * 15 + ["c"] * 83
    docs = documents(
        spark, [(n, "ten " * 10, source) for n, source in enumerate(sources)]
    )
    mixed_rows = mix_documents(docs, queries.STANDARD_MIX).collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 6, "b": 45, "c": 49}


def test_mix_size_is_capped_by_max_epochs(spark):
    docs = documents(spark, [(n, "word", ["a", "b", None][n % 3]) for n in range(30)])
    mixed_df = mix_documents(
        docs, MixConfig(named_weights({"a": 1, None: 9}), share=9, max_epochs=1.5)
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 15, None: 15}


def test_mix_of_skewed_sources_is_deterministic_per_seed(spark, monkeypatch):
    sources = ["hot"] * 30 + ["Z", "é", "￿", "😀", None, *(f"s{n}" for n in range(26))]
    rows = [(n, "w " * (1 + n % 23), sources[n % len(sources)]) for n in range(3000)]
    plan = sorted(plan_mix(documents(spark, rows), queries.STANDARD_MIX).collect())
    assert_follows_targets(plan, rows)
    reseeded_config = MixConfig(cycled_weights([5, 2, 1]), seed=1)
    assert sorted(plan_mix(documents(spark, rows), reseeded_config).collect()) != plan
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert (
        sorted(
            plan_mix(documents(spark, rows[::-1], 7), queries.STANDARD_MIX).collect()
        )
        == plan
    )


def test_sample_corpus_mix_matches_targets(spark, small_sample):
    docs = read_sample_table(small_sample, "documents")
    rows = [(doc["doc_id"], doc["text"], doc["source"]) for doc in docs]
    plan = queries.source_mix(spark, small_sample).collect()
    assert_follows_targets(plan, rows)
    assert all(row.taken == row.size * row.copies for row in plan)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    plan = plan_mix(docs, queries.STANDARD_MIX).collect()
    assert_follows_targets(plan, edge_case_rows())
    mixed_df = mix_documents(docs, queries.STANDARD_MIX)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_handles_empty_input(spark):
    assert mix_documents(documents(spark, []), queries.STANDARD_MIX).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        named_weights({"a": -1})
