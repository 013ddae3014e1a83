"""Tokenize a batch of texts into words, lines and sentences.

A word is a run of characters other than ASCII whitespace. Words are dictionary-encoded, so
expensive operations run once per distinct word and the results are looked up by index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidelog.llm.arrays import counts_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SENTENCE_END_PATTERN = r"""[.!?…。！？]["')\]»”’]*$"""


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts, in their original order.

    Attributes:
        vocabulary: the distinct words.
        codes: the vocabulary index of each word.
        offsets: the start offset of each text in ``codes``, followed by the final end offset.
        lines: the lines of each text.
        line_offsets: like ``offsets``, but per line.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    lines: pa.ListArray
    line_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``, treating nulls as empty strings."""
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        tokens = pc.ascii_split_whitespace(lines.flatten())
        encoded = tokens.flatten().dictionary_encode()
        # Leading or trailing whitespace on a line produces an empty token.
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        line_offsets = counts_to_offsets(is_word)[tokens.offsets.to_numpy()]
        codes = encoded.indices.to_numpy()[is_word].astype(np.int64)
        offsets = line_offsets[lines.offsets.to_numpy()]
        return cls(encoded.dictionary, codes, offsets, lines, line_offsets)

    def spread(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.codes]

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the words that contain a match for the regex ``pattern``."""
        return self.spread(pc.match_substring_regex(self.vocabulary, pattern))

    def hashes(self, ignore_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocabulary = pc.utf8_lower(self.vocabulary) if ignore_case else self.vocabulary
        vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]

    def sentence_offsets(self) -> np.ndarray:
        """Return sentence offsets into ``codes``, split at terminal punctuation and line ends."""
        is_boundary = np.concatenate([[True], self.matching(SENTENCE_END_PATTERN)])
        is_boundary[self.line_offsets] = True
        return np.flatnonzero(is_boundary)
