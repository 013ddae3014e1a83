"""Deduplicate passages using a sliding window over sentences.

A *span* is a sequence of consecutive sentences long enough not to repeat by chance. The shortest
spans that start and end at each sentence are hashed and joined across the corpus; a longer
duplicate passage is covered by the shortest spans within it. Only hashes are shuffled to find
duplicates, and a span shared by many documents is reduced to its earliest document before the
shuffle. The set of duplicates grows with the corpus, so it is never broadcast; hot keys are salted
instead.

A passage that is pasted mid-sentence or has no punctuation may contain no sentence-aligned span.
To catch these, *anchored* spans are also extracted, whose start positions are content-defined
(mod-sampling; see Groot Koerkamp and Pibiri, 2024).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    length,
    when,
)

from tidelog.llm.arrays import (
    SPLITMIX_INCREMENT,
    map_texts,
    list_parent_indices,
    concat_ranges,
    splitmix64,
    make_text_udf,
    text_slices,
)
from tidelog.llm.tables import pack_rows, document_join_key, unpack_rows
from tidelog.llm.words import WORD_PATTERN, TokenizedTexts
from tidelog.operators.joins import lookup_join
from tidelog.workspace import loop_tables, materialize

SPAN_SCHEMA = (
    "rank bigint, version bigint, span bigint, start int, stop int, is_echo boolean"
)

# Span (starts, stops, hashes), with positions given as word offsets into a slice of texts.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for a sequence of sentences to qualify as a span.

    Attributes:
        sentences: minimum number of sentences in a span.
        words: minimum number of words in a span, which excludes greetings, menus and footers.
        long_words: word count at which a sequence qualifies regardless of its sentence count.
        sure_words: every window of this many words contains an anchored span of ``long_words``,
            regardless of sentence boundaries. If ``None``, only whole sentences are removed.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 40
    sure_words: int | None = 51

    def __post_init__(self) -> None:
        if min(self.sentences, self.words, self.long_words) < 1:
            raise ValueError(f"all lengths must be positive: {self}")
        if self.sure_words is not None and self.sure_words < self.long_words:
            raise ValueError(f"sure_words must be at least long_words: {self}")


def remove_repeated_passages(
    docs_df: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove from ``text`` every sentence in a span that occurred earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id`` (nulls last), or earlier in the same text.
    Spans match if their sentences have the same words, ignoring whitespace. A duplicate of at least
    ``sure_words`` words is also removed from sentences it only partly covers, leaving at most
    ``sure_words - long_words`` words at either end.

    All rows are returned, with ``removed_words`` and ``removed_chars`` added or overwritten. Texts
    without duplicates, including null and empty ones, are unchanged; a fully duplicated text
    becomes empty. Rows with the same id are not deduplicated against each other, so duplicate rows
    stay identical. Texts are searched in full, regardless of length.
    """
    keyed_df = docs_df.select(document_join_key().alias("key"), "text").selectExpr(
        "key[0] AS rank", "key[1] AS version", "CAST(text AS string) AS text"
    )
    with loop_tables(docs_df.sparkSession) as store:
        spans_df = store(
            map_texts(keyed_df, partial(_extract_span_batches, rule=rule), SPAN_SCHEMA)
        )
        span_ranks_df = spans_df.groupBy("span").agg(
            F.min("rank").alias("first"), F.max("rank").alias("last")
        )
        duplicate_spans_df = store(span_ranks_df.where("first < last").drop("last"))
        cuts_df = materialize(
            lookup_join(spans_df, duplicate_spans_df, ["span"], small=False)
            .where("is_echo OR rank > first")
            .groupBy(array("rank", "version").alias("key"))
            .agg(collect_set(array("start", "stop")).alias("cuts"))
        )

    text = col("row.text").cast("string")
    remove_spans_udf = make_text_udf(_remove_spans, "text string, words bigint")
    df = lookup_join(
        pack_rows(docs_df, key=document_join_key()), cuts_df, ["key"], small=False
    )
    df = df.withColumn("left", remove_spans_udf(when(isnotnull("cuts"), text), "cuts"))
    return unpack_rows(
        df,
        text=coalesce("left.text", text),
        removed_words=col("left.words"),
        removed_chars=when(isnull("cuts"), 0)
        .otherwise(length(text) - length("left.text"))
        .cast("bigint"),
    )


def _extract_span_batches(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield each span's hash and word range, and whether it occurred earlier in the same text."""
    for docs in (
        batch[part] for batch in batches for part in text_slices(batch["text"])
    ):
        words = TokenizedTexts.of(docs["text"])
        word_hashes = words.hashes()
        extractors = (
            [_sentence_spans]
            if rule.sure_words is None
            else [_sentence_spans, _anchored_spans]
        )
        start, stop, hashes = map(
            np.concatenate,
            zip(*(extract(words, word_hashes, rule) for extract in extractors)),
        )
        doc_idx = np.searchsorted(words.offsets, start, "right") - 1
        yield pa.record_batch(
            {
                "rank": docs["rank"].take(doc_idx),
                "version": docs["version"].take(doc_idx),
                "span": hashes.view(np.int64),
                "start": (start - words.offsets[doc_idx]).astype(np.int32),
                "stop": (stop - words.offsets[doc_idx]).astype(np.int32),
                "is_echo": pd.Series(hashes + doc_idx.view(np.uint64))
                .duplicated()
                .to_numpy(),
            }
        )


def _sentence_spans(words: TokenizedTexts, items: np.ndarray, rule: SpanRule) -> Spans:
    """Return the sentence-aligned spans in order. ``items`` holds the word hashes."""
    offsets = words.sentence_offsets()
    starts, ends = _shortest_spans(
        offsets, np.searchsorted(offsets, words.offsets), rule
    )
    sentence_hashes = _run_hashes(items, offsets[:-1], offsets[1:])
    return offsets[starts], offsets[ends], _run_hashes(sentence_hashes, starts, ends)


def _anchored_spans(words: TokenizedTexts, items: np.ndarray, rule: SpanRule) -> Spans:
    """Sample a span from each window of ``sure_words`` words, and return the spans in order.

    A window's anchor is its n-gram with the lowest hash, and its span starts a whole number of
    strides before the anchor, so identical windows select the same span. Adjacent windows usually
    do too, giving about one span per stride.
    """
    stride = rule.sure_words - rule.long_words + 1
    anchor_words = (rule.long_words - 1) % stride + 1
    positions = np.arange(len(items) - anchor_words + 1)
    sort_keys = _window_hashes(items, positions, anchor_words) << 32 | positions.view(
        np.uint64
    )
    minimizers = _sliding_minima(sort_keys, rule.sure_words - anchor_words + 1)
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - rule.sure_words + 1, 0)
    )
    anchors = minimizers[window_starts].astype(np.uint32)
    starts = np.flatnonzero(
        np.bincount(window_starts + (anchors - window_starts) % stride)
    )
    return (
        starts,
        starts + rule.long_words,
        _window_hashes(items, starts, rule.long_words),
    )


def _shortest_spans(
    sentence_offsets: np.ndarray, text_offsets: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest spans that start or end at each sentence.

    ``sentence_offsets`` are measured in words and ``text_offsets`` in sentences. Returns the start
    and exclusive end sentence indices of the spans, in order.
    """
    doc_idx = list_parent_indices(text_offsets)
    sentence_idx = np.arange(len(doc_idx))
    words_bound, long_words_bound = (
        np.searchsorted(sentence_offsets, sentence_offsets[:-1] + n)
        for n in (rule.words, rule.long_words)
    )
    ends = np.minimum(
        np.maximum(sentence_idx + rule.sentences, words_bound), long_words_bound
    )
    words_bound, long_words_bound = (
        np.searchsorted(sentence_offsets, sentence_offsets[1:] - n, "right") - 1
        for n in (rule.words, rule.long_words)
    )
    starts = np.maximum(
        np.minimum(sentence_idx + 1 - rule.sentences, words_bound), long_words_bound
    )
    forward = (sentence_idx << 32 | ends)[ends <= text_offsets[doc_idx + 1]]
    backward = (starts << 32 | sentence_idx + 1)[starts >= text_offsets[doc_idx]]
    spans = np.sort(np.concatenate([forward, backward]))
    return np.divmod(spans[np.diff(spans, prepend=-1) > 0], 2**32)


def _run_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each non-empty range of item hashes."""
    positions = concat_ranges(0, ends - starts)
    mixed = splitmix64(
        items[concat_ranges(starts, ends - starts)]
        + positions.view(np.uint64) * SPLITMIX_INCREMENT
    )
    return np.add.reduceat(mixed, np.flatnonzero(positions == 0))


def _window_hashes(items: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash fixed-width windows. Memory use is independent of ``width``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes *= SPLITMIX_INCREMENT
        hashes += items[offset:].take(starts)
    return splitmix64(hashes)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values, doubling the coverage on each pass."""
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    results = [
        (
            (None, 0)
            if text is None
            else _remove_word_ranges(text, spans.values.flatten().to_numpy())
        )
        for text, spans in zip(texts.to_pylist(), cuts)
    ]
    return pa.array(results, pa.struct({"text": pa.string(), "words": pa.int64()}))


def _remove_word_ranges(text: str, bounds: np.ndarray) -> tuple[str, int]:
    """Remove word ranges, given as a flat ``start, stop, start, stop, ...`` array.

    Returns the remaining text and the number of words removed.
    """
    parts = re.split(f"({WORD_PATTERN})", text)
    n_gaps = len(parts) // 2 + 1
    deltas = np.bincount(bounds[::2], minlength=n_gaps) - np.bincount(
        bounds[1::2], minlength=n_gaps
    )
    is_removed = deltas.cumsum() > 0
    for start, stop in 2 * np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(
        -1, 2
    ):
        # Keep the whitespace from the side with more newlines, so that lines are not merged.
        is_interior = start > 0 and stop < len(parts) - 1
        separator = max(
            parts[start], parts[stop], key=lambda whitespace: whitespace.count("\n")
        )
        parts[start : stop + 1] = [
            separator if is_interior else "",
            *[""] * (stop - start),
        ]
    return "".join(parts), int(is_removed.sum())
