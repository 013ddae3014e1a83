"""Tests for passage deduplication against a brute-force search over all sentence spans."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    prose,
    random_sentence,
    with_conflicting_columns,
)
from tidelog.llm.dedup.passages import SpanRule, remove_repeated_passages
from tidelog.operators import joins


def expected_remaining_words(texts: list[str], rule: SpanRule) -> list[list[str]]:
    seen, results = set(), []
    for text in texts:
        sentences = [
            tuple(part.split())
            for part in re.split(r"(?<=\.) |\n", text)
            if part.split()
        ]
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                num_words = sum(map(len, span))
                if num_words >= rule.long_words or (
                    len(span) >= rule.sentences and num_words >= rule.words
                ):
                    removed.update(range(start, end) if span in seen else ())
                    seen.add(span)
        results.append(
            [
                word
                for n, words in enumerate(sentences)
                if n not in removed
                for word in words
            ]
        )
    return results


def run_passage_dedup(spark, rows, rule=SpanRule()) -> dict:
    return {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows), rule).collect()
    }


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(sentences=2, words=1)])
def test_removed_spans_match_brute_force_reference(spark, rule):
    rng = Random(1)
    sentence_pool = [
        random_sentence(rng, rng.choice([1, 2, 9, 14, 29, 55])) for _ in range(60)
    ]
    starts_per_doc = ([rng.randrange(60) for _ in range(4)] for _ in range(50))
    texts = [
        "\n".join(" ".join(sentence_pool[i : i + rng.randint(1, 7)]) for i in starts)
        for starts in starts_per_doc
    ]
    actual = run_passage_dedup(spark, enumerate(texts), rule)
    assert [actual[n].text.split() for n in range(50)] == expected_remaining_words(
        texts, rule
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].removed_words == len(text.split()) - len(
            actual[doc_id].text.split()
        )
        assert actual[doc_id].removed_chars == len(text) - len(actual[doc_id].text)


def test_keeps_passage_in_lowest_doc_id_and_preserves_line_breaks(spark):
    passage = prose(1, sentences=8)
    actual = run_passage_dedup(
        spark,
        [(9, f"Before. {passage}\nAfter."), (2, f"{passage} Mine."), (10, passage)],
    )
    assert [actual[n].text for n in (2, 9, 10)] == [
        f"{passage} Mine.",
        "Before.\nAfter.",
        "",
    ]


def test_removes_inner_sentences_of_passage_embedded_mid_sentence(spark):
    first, *inner, last = (
        random_sentence(Random(n), num_words)
        for n, num_words in enumerate([14, 8, 8, 8, 14])
    )
    passage = " ".join([first, *inner, last[:-1]])
    rows = [(1, f"He said {passage} and left."), (2, f"Quote {passage} unquote.")]
    sentence_level_result = run_passage_dedup(spark, rows, SpanRule(sure_words=None))
    assert sentence_level_result[2].text == f"Quote {first} {last[:-1]} unquote."
    actual = run_passage_dedup(spark, rows)
    assert actual[1].text == rows[0][1]
    assert actual[2].removed_words >= 40
    assert re.fullmatch("Quote .*unquote.", actual[2].text)


def repeated_ngram_positions(texts: list[list[str]], ngram_size: int) -> list[set[int]]:
    """Return, for each text, the word positions covered by a previously seen n-gram."""
    seen, results = set(), []
    for words in texts:
        results.append(set())
        for start in range(len(words) - ngram_size + 1):
            if (ngram := tuple(words[start : start + ngram_size])) in seen:
                results[-1].update(range(start, start + ngram_size))
            seen.add(ngram)
    return results


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(long_words=25, sure_words=25)])
@pytest.mark.parametrize("stops", [0, 0.03, 0.1])
def test_removes_long_passages_regardless_of_sentence_and_line_boundaries(
    spark, rule, stops
):
    rng = Random(2)

    def make_unique_words(prefix: str, num_words: int) -> list[str]:
        return [
            f"{prefix}-{n}" + "." * (rng.random() < stops) for n in range(num_words)
        ]

    passage_pool = [
        make_unique_words(f"shared{n}", rng.choice([19, 30, 51, 51, 52, 60, 200]))
        for n in range(60)
    ]
    texts = [
        make_unique_words(f"before{n}", n % 7)
        + rng.choice(passage_pool)
        + make_unique_words(f"after{n}", n % 11)
        for n in range(300)
    ]
    wrapped_texts = (
        "".join(word + rng.choice(" " * 30 + "\n") for word in text) for text in texts
    )
    actual = run_passage_dedup(spark, enumerate(wrapped_texts), rule)
    must_detect, may_remove = (
        repeated_ngram_positions(texts, size) for size in (rule.sure_words, rule.words)
    )
    margin = rule.sure_words - rule.long_words
    assert sum(map(bool, must_detect)) > 100
    for doc_id, words in enumerate(texts):
        remaining_words = set(actual[doc_id].text.split())
        removed = {i for i, word in enumerate(words) if word not in remaining_words}
        must_remove = {
            i
            for i in must_detect[doc_id]
            if {i - margin, i + margin} <= must_detect[doc_id]
        }
        assert must_remove <= removed <= may_remove[doc_id]
        assert not must_detect[doc_id] or len(removed) >= rule.long_words


def test_rejects_sure_words_less_than_long_words():
    with pytest.raises(ValueError, match="sure_words"):
        SpanRule(long_words=40, sure_words=39)


def test_preserves_short_boilerplate(spark):
    rows = [
        (n, f"{prose(n)}\nHome. About us. Sign in. All rights reserved.")
        for n in range(5)
    ]
    assert {n: row.text for n, row in run_passage_dedup(spark, rows).items()} == dict(
        rows
    )


def test_deduplicates_frequent_passage_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    passage = random_sentence(Random(0), 60)
    actual = run_passage_dedup(
        spark, [(n, f"Number {n}.\n{passage}") for n in range(600)]
    )
    assert [n for n, row in actual.items() if row.text != f"Number {n}."] == [0]


def test_edge_case_rows_are_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result_df = remove_repeated_passages(docs)
    assert result_df.columns == [*docs.columns, "removed_words", "removed_chars"]
    rows = result_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(edge_case_rows())
    assert {
        (row.cuts, row["a.b"], row.removed_words, row.removed_chars) for row in rows
    } == {("mine", "mine", 0, 0)}


def test_detects_duplicate_at_end_of_long_text_and_orders_null_id_last(spark):
    long_text = prose(1, sentences=40_000)
    passage = prose(2)
    actual = run_passage_dedup(
        spark, [(None, passage), (1, passage), (2, f"{long_text}\n{passage}")]
    )
    assert (actual[None].text, actual[1].text, actual[2].text) == (
        "",
        passage,
        long_text,
    )


def test_handles_empty_input_and_null_text(spark):
    assert run_passage_dedup(spark, []) == {}
    assert run_passage_dedup(spark, [(1, None)])[1].text is None
