"""Encode texts as token ids with sentence boundaries."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tidelog.llm.arrays import counts_to_offsets, concat_ranges
from tidelog.llm.words import SENTENCE_END_PATTERN, TokenizedTexts

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_IDS = 8_000_000
WORDS_PER_CALL = 256
WORD_SEPARATOR = " \x01 "
# Used to detect whether a word's encoding depends on surrounding whitespace or adjacent words.
PROBE_TEXT = " It's  a\tprobe:\n\n12 34 's - - É \u0301x. It's a end.\r\n"
# A plain word consists of Latin-1 letters (all non-combining) and may end in a punctuation mark.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
PUNCTUATION = ".,;:!?"
PLAIN_WORD_PATTERN = f"^[{LETTERS}]+[{PUNCTUATION}]?$"

Encode = Callable[[str], list[int]]


@dataclass(frozen=True)
class Tokens:
    """Concatenated token ids for a batch of texts, with text offsets and sentence boundaries."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_bounds: np.ndarray


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition from ``path``, or the default in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def get_encoder(definition: str) -> TextEncoder | WordEncoder:
    """Return the fastest encoder that reproduces the tokenizer's ids on ``PROBE_TEXT``."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = TextEncoder(tokenizer)
    word_encoder = WordEncoder(tokenizer)
    probe = pa.array([PROBE_TEXT])
    return (
        word_encoder
        if np.array_equal(word_encoder(probe).ids, text_encoder(probe).ids)
        else text_encoder
    )


class TextEncoder:
    """Encodes whole texts. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._sentence_end = re.compile(
            rf"{SENTENCE_END_PATTERN.removesuffix('$')}(?=\s)|\n"
        )

    def __call__(self, texts: pa.Array) -> Tokens:
        ids, bounds, offsets = [], [], [0]
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            sentence_ends = [match.end() for match in self._sentence_end.finditer(text)]
            bounds.append(
                offsets[-1]
                + np.searchsorted(
                    [start for start, _ in encoding.offsets], sentence_ends
                )
            )
            ids.append(np.array(encoding.ids, "<u4"))
            offsets.append(offsets[-1] + len(encoding))
        return Tokens(np.concatenate(ids), np.array(offsets), np.concatenate(bounds))


class WordEncoder:
    """Encodes words through a bounded cache. Requires a tokenizer that discards whitespace."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._encode_any = partial(_encode_text, tokenizer)
        self._encode_plain = build_fast_word_encoder(tokenizer) or self._encode_any
        self._divider_ids = self._encode_any(WORD_SEPARATOR)
        self._forget()

    def __call__(self, texts: pa.Array) -> Tokens:
        words = TokenizedTexts.of(texts)
        cache_idx = self._entries(words.vocabulary.cast(pa.string()))
        starts = self._offsets[cache_idx]
        lengths = (self._offsets[cache_idx + 1] - starts)[words.codes]
        token_offsets = counts_to_offsets(lengths)
        ids = self._ids.take(concat_ranges(starts[words.codes], lengths))
        return Tokens(
            ids, token_offsets[words.offsets], token_offsets[words.sentence_offsets()]
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding and caching any misses."""
        if len(self._known) > MAX_CACHED_WORDS or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        word_idx = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), PLAIN_WORD_PATTERN)
        )
        cache_idx[misses[is_plain]] = self._learn(
            words.take(misses[is_plain]), self._encode_plain
        )
        cache_idx[misses[~is_plain]] = self._learn(
            words.take(misses[~is_plain]), self._encode_any
        )
        return cache_idx

    def _learn(self, new_words: pa.Array, encode: Encode) -> np.ndarray:
        """Encode and cache ``new_words``, and return their cache indices."""
        words = new_words.to_numpy(zero_copy_only=False)
        batch_starts = range(0, len(new_words), WORDS_PER_CALL)
        encoded_batches = [
            self._encode(words[i : i + WORDS_PER_CALL].tolist(), encode)
            for i in batch_starts
        ]
        ids, lengths = map(
            np.concatenate, zip((self._ids, np.diff(self._offsets)), *encoded_batches)
        )
        self._known = pa.concat_arrays([self._known, new_words])
        self._ids, self._offsets = ids, counts_to_offsets(lengths)
        return np.arange(len(self._known) - len(new_words), len(self._known))

    def _encode(
        self, words: list[str], encode: Encode
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word.

        Encoding one separator-joined string is faster than encoding each word, but only works if
        no word contains the separator's token id.
        """
        if len(self._divider_ids) == 1:
            ids = np.array(encode(WORD_SEPARATOR.join(["", *words, ""])), "<u4")
            is_separator = ids == self._divider_ids[0]
            if is_separator.sum() == len(words) + 1:
                return ids[~is_separator], np.diff(np.flatnonzero(is_separator)) - 1
        ids_per_word = [np.array(self._encode_any(word), "<u4") for word in words]
        return np.concatenate(ids_per_word), np.array(list(map(len, ids_per_word)))


def build_fast_word_encoder(tokenizer: Tokenizer) -> Encode | None:
    """Build a fast encoder for plain words and separators, or return None if a probe's ids differ.

    Normalization and pre-tokenization take as long as the model itself. For plain words they reduce
    to a per-character mapping, so a translation table replaces them and only the model runs.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if normalizer is None or pre_tokenizer is None:
        return None

    def preprocess_char(char: str) -> str:
        pieces = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(char))
        return " " * (char in PUNCTUATION) + "".join(piece for piece, _ in pieces)

    table = str.maketrans(
        {char: preprocess_char(char) for char in LETTERS + PUNCTUATION + WORD_SEPARATOR}
        | {" ": " "}
    )
    model = Tokenizer(tokenizer.model)
    model.pre_tokenizer = WhitespaceSplit()

    def encode(text: str) -> list[int]:
        return _encode_text(model, text.translate(table))

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    endings = (f"a{letter}{mark}" for letter in LETTERS for mark in PUNCTUATION)
    probe = WORD_SEPARATOR.join(
        [LETTERS, *endings, *filter(re.compile(PLAIN_WORD_PATTERN).match, added_tokens)]
    )
    return encode if encode(probe) == _encode_text(tokenizer, probe) else None


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
