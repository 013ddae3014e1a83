"""Counts that describe the structure of a text, and the ratios that quality models read."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit

from tidelog.llm.arrays import list_sums, list_parent_indices
from tidelog.llm.words import TokenizedTexts

SYMBOL = r"[#*$%&|<>]"
SHORT_WORD_CHARS = 3

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that match SYMBOL",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has more than once",
    "n_lines": "lines with a word",
    "n_symbol_words": "words with a symbol",
    "n_short_words": "words of at most SHORT_WORD_CHARS code points",
    "n_shouted_words": "longer words without a lower-case letter, but with a capital",
    "n_letterless_words": "words without a letter",
}
# Each ratio's numerator and denominator, and an allowance that is added to the latter: one
# repeated footer says little about a short text.
RATIOS = {
    "word_brevity": ("n_words", "word_chars", 0),
    "symbols": ("n_symbols", "word_chars", 0),
    "symbol_words": ("n_symbol_words", "n_words", 0),
    "duplicate_lines": ("n_dup_lines", "n_lines", 20),
    "repeated_words": ("n_repeat_words", "n_words", 200),
    "short_words": ("n_short_words", "n_words", 0),
    "shouted_words": ("n_shouted_words", "n_words", 0),
    "letterless_words": ("n_letterless_words", "n_words", 0),
}


def count_structure(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text."""
    entries = words.vocabulary
    lengths = words.spread(pc.utf8_length(entries))
    symbols = words.spread(pc.count_substring_regex(entries, SYMBOL))
    is_short = lengths <= SHORT_WORD_CHARS
    by_word = {
        "word_chars": lengths,
        "n_symbols": symbols,
        "n_symbol_words": symbols > 0,
        "n_repeat_words": _in_repeated_window(words),
        "n_short_words": is_short,
        "n_shouted_words": words.spread(pc.utf8_is_upper(entries)) & ~is_short,
        "n_letterless_words": ~words.matching(r"\pL"),
    }
    line_offsets = words.lines.offsets.to_numpy()
    has_word = np.diff(words.line_offsets) > 0
    line_codes = words.lines.flatten().dictionary_encode().indices.to_numpy()
    seen_before = (
        pd.Series(list_parent_indices(line_offsets) << 32 | line_codes)
        .duplicated()
        .to_numpy()
    )
    counts = {
        "n_words": np.diff(words.offsets),
        "n_lines": list_sums(has_word, line_offsets),
        "n_dup_lines": list_sums(has_word & seen_before, line_offsets),
        **{name: list_sums(values, words.offsets) for name, values in by_word.items()},
    }
    return {name: counts[name] for name in COUNTS}


def structure_ratios(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """A row with the ``RATIOS`` for each text. All lie between 0, as for an empty text, and 1."""
    ratios = [
        counts[part] / np.maximum(counts[whole] + allowance, 1)
        for part, whole, allowance in RATIOS.values()
    ]
    return np.stack(ratios, axis=1)


def ratio_columns() -> list[Column]:
    """The same as ``structure_ratios``, for a table with the ``COUNTS`` as columns."""
    return [
        col(part) / greatest(col(whole) + allowance, lit(1))
        for part, whole, allowance in RATIOS.values()
    ]


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """For each word, whether it lies in a three-word window that its text has twice or more."""
    codes = words.codes
    owner = list_parent_indices(words.offsets)
    base = len(words.vocabulary)
    # Numbering the pairs first keeps the windows' keys exact within 64 bits.
    pairs, _ = pd.factorize((owner[:-2] * base + codes[:-2]) * base + codes[1:-1])
    is_whole = owner[:-2] == owner[2:]
    windows = pd.Series(np.where(is_whole, pairs * base + codes[2:], -1))
    repeats = windows.duplicated(keep=False).to_numpy() & is_whole
    covered = np.zeros(len(codes), bool)
    for place in range(3):
        covered[place : place + len(repeats)] |= repeats
    return covered
