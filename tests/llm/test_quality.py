"""Test rule statistics against a Python reference, and both models' accuracy on unlabelled rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tidelog.llm import queries
from tidelog.llm.quality.classifier import (
    QualityModel,
    TrainingConfig,
    fit_quality_model,
)
from tidelog.llm.quality.labels import get_unanimous_labels
from tidelog.llm.quality.machine import SparseRows, predict_logits
from tidelog.llm.quality.rules import (
    RuleSettings,
    evaluate_documents,
    filter_passing_documents,
)
from tidelog.llm.quality.statistics import count_structure
from tidelog.llm.thresholds import find_min_cost_threshold
from tidelog.llm.words import WORD_PATTERN, TokenizedTexts

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FAST_TRAINING_CONFIG = TrainingConfig(buckets=4096, shards=2, passes=2)


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def graded() -> list[tuple[int, str, int]]:
    """Return labelled synthetic prose, with every tenth text corrupted in one of three ways."""
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
        str.upper,
    ]
    return [
        (n, prose(n), 1) if n % 10 else (n, corruptions[n % 3](prose(n)), 0)
        for n in range(600)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab#é😀    \n\n\r\t\x0b\x1c", max_size=80), min_size=1)
)
def test_structure_counts_match_python_reference(texts):
    counts = count_structure(
        TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    )
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(plain_counts, texts)
    )


def test_base_rules_at_boundary_values(spark):
    def make_text(distinct: int, repeated: int) -> str:
        return " ".join([*(f"w{n}" for n in range(distinct)), *["again"] * repeated])

    docs = documents(
        spark,
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
        ),
    )
    verdicts = sorted(evaluate_documents(docs, make_labels_df(spark, [])).collect())
    assert [row.base_failed for row in verdicts] == [True, False, False, True]


def test_forest_rejects_unlabelled_corrupted_text_and_keeps_prose(spark, graded):
    docs = documents(spark, [row[:2] for row in graded])
    labels = make_labels_df(spark, [(n, quality) for n, _, quality in graded[:200]])
    passing_ids = sorted(
        row.doc_id for row in filter_passing_documents(docs, labels).collect()
    )
    assert passing_ids == [n for n, _, quality in graded if quality]


@pytest.mark.parametrize("seed", range(3))
def test_forest_rejects_outlier_too_rare_to_be_sampled(spark, seed):
    # Synthetic prose with one uppercase outlier. Each seed samples a third of the corpus.
    docs = documents(
        spark, [(0, prose(0).upper()), *((n, prose(n)) for n in range(1, 3840))]
    )
    rule_settings = RuleSettings(trees=20, rows_per_tree=64, seed=seed)
    outlier, *inliers = sorted(
        evaluate_documents(docs, make_labels_df(spark, []), rule_settings).collect()
    )
    assert not outlier.base_failed and not outlier.kept
    assert all(row.kept for row in inliers)


def test_threshold_uses_midpoint_and_is_cost_sensitive():
    def make_histogram(*bins):
        return [Row(step=step, positives=pos, negatives=neg) for step, pos, neg in bins]

    assert (
        find_min_cost_threshold(make_histogram((199, 0, 5), (800, 5, 0)), 1, 0.9) == 0.5
    )
    mixed = make_histogram((100, 0, 5), (500, 2, 1), (900, 5, 0))
    assert (
        find_min_cost_threshold(mixed, 1, 0)
        < 0.5
        < find_min_cost_threshold(mixed, 3, 0)
    )
    assert find_min_cost_threshold(make_histogram((100, 0, 5)), 1, 0.9) == 0.9


def test_rules_on_sample_corpus(spark, medium_sample):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, medium_sample).collect()
    }
    for doc in read_sample_table(medium_sample, "documents"):
        assert tuple(
            verdicts[doc["doc_id"]][name] for name in BASE_COUNTS
        ) == plain_counts(doc["text"])
    pairs = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in read_sample_table(medium_sample, "labels")
    ]
    assert (
        np.mean([row.kept == quality for row, quality in pairs if not row.base_failed])
        > 0.98
    )


def test_rules_handle_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    labels = make_labels_df(spark, [(4, 1)])
    verdicts = evaluate_documents(docs, labels).collect()
    assert Counter(row[:6] for row in verdicts) == Counter(
        (doc_id, *plain_counts(text)) for doc_id, text, _ in edge_case_rows()
    )
    passing_df = filter_passing_documents(docs, labels)
    assert passing_df.columns == docs.columns
    assert Counter(row.doc_id for row in passing_df.collect()) == Counter(
        [4, 4, 5, 5, None, -7]
    )


def test_keeps_only_valid_unanimous_labels(spark):
    rows = [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (3, None), (4, 7), (None, 0)]
    assert get_unanimous_labels(make_labels_df(spark, rows)).collect() == [(1, 1)]


def test_linear_time_logits_match_pairwise_sum():
    parameters = np.random.default_rng(0).normal(size=(9, 4))
    entries = [(2, 0.5), (7, -1.0), (3, 2.0), (8, 1.5)]
    expected = sum(parameters[i, 0] * x for i, x in entries) + sum(
        parameters[i, 1:] @ parameters[j, 1:] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    rows = SparseRows(*map(np.array, zip(*entries, (0, 1.0))), np.array([0, 4, 5]))
    assert predict_logits(parameters, rows) == pytest.approx(
        [expected, parameters[0, 0]]
    )


def test_factorization_machine_learns_word_metadata_interaction(spark):
    rng = Random(0)
    rows = [
        (n, rng.choice(["red", "blue"]), rng.choice(["web", None])) for n in range(200)
    ]
    expected = {n: int((text == "red") == (source is None)) for n, text, source in rows}
    docs = documents(spark, rows)
    labels = make_labels_df(spark, list(expected.items())[:120])
    scored_df = fit_quality_model(
        docs, labels, ["source"], FAST_TRAINING_CONFIG
    ).with_scores(docs)
    assert {row.doc_id: round(row.score) for row in scored_df.collect()} == expected


def test_saved_model_reproduces_scores_and_requires_metadata_columns(
    spark, graded, output
):
    docs = documents(spark, [row[:2] for row in graded[:40]])
    labels = make_labels_df(spark, [(n, quality) for n, _, quality in graded])
    model = fit_quality_model(docs, labels, ["source"], FAST_TRAINING_CONFIG)
    model.save(spark, output)
    loaded = QualityModel.load(spark, output, ["source"])
    assert sorted(loaded.with_scores(docs).collect()) == sorted(
        model.with_scores(docs).collect()
    )
    with pytest.raises(ValueError, match="1 metadata"):
        QualityModel.load(spark, output)


def test_training_is_independent_of_partition_count(spark, graded):
    labels = make_labels_df(spark, [(n, quality) for n, _, quality in graded])
    texts = [row[:2] for row in graded[:100]]
    first, second = (
        fit_quality_model(documents(spark, texts, n), labels, (), FAST_TRAINING_CONFIG)
        for n in (1, 5)
    )
    assert np.array_equal(first.parameters, second.parameters)


def test_classifier_accuracy_on_held_out_sample(spark, medium_sample):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table(medium_sample, "labels")
    }
    rows = queries.quality_scores(spark, medium_sample).collect()
    assert len(rows) == len(read_sample_table(medium_sample, "documents"))
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95


def test_classifier_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    labels = make_labels_df(spark, [(1, 0), (4, 1), (5, 1), (-7, 1), (8, 0), (99, 1)])
    scored_df = fit_quality_model(docs, labels, (), FAST_TRAINING_CONFIG).with_scores(
        docs
    )
    assert scored_df.columns == docs.columns
    rows = scored_df.collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1
    untrained_model = fit_quality_model(
        docs, make_labels_df(spark, []), (), FAST_TRAINING_CONFIG
    )
    assert {row.score for row in untrained_model.with_scores(docs).collect()} == {0.5}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    labels = make_labels_df(spark, [(1, 1)])
    assert filter_passing_documents(docs, labels).collect() == []
    assert fit_quality_model(docs, labels).with_scores(docs).collect() == []
