"""Tests for sequence packing, using exact round trips and a brute-force search over cut points."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, compress, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tidelog.llm import queries
from tidelog.llm.assembly import tokens
from tidelog.llm.assembly.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tidelog.session import configured

EDGE_CASE_CHARS = "aZ1's.é\u0301ΣΑİ中😀 \xa0\x01\x1c\x85\u2028\t\n\r\x0b\x0c"
SMALL_PACKING_CONFIG = PackingConfig(window=256, block_bytes=20_000, run_bytes=60_000)


def reference_token_ids(
    texts: list[str | None], path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer(path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def assert_round_trip(
    pieces: list, rows: list[tuple], window: int, path: str | None = None
) -> None:
    """Assert that reading the sequences in order reconstructs every document's token IDs."""
    sequence_lengths = defaultdict(int)
    reconstructed = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and len(piece.ids) == 4 * piece.length > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert max(sequence_lengths.values()) <= window
    expected = zip(rows, reference_token_ids([row[1] for row in rows], path))
    assert Counter(
        (doc_id, size, tuple(ids)) for doc_id, size, ids in reconstructed
    ) == Counter((row[0], len(ids), tuple(ids)) for row, ids in expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_cuts_minimize_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts: list[int]) -> float:
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(cuts)
        )

    cut_masks = product([False, True], repeat=len(steps) - 1)
    min_cost = min(
        compute_cost([0, *compress(positions[1:], mask), positions[-1]])
        for mask in cut_masks
    )
    assert (
        compute_cost(find_optimal_cuts(positions, list(penalties.values()), 10))
        == min_cost
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = tokens.read_tokenizer()
    return tokens.get_encoder(tokenizer_json), tokens.TextEncoder(
        Tokenizer.from_str(tokenizer_json)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS), min_size=1))
def test_word_encoder_matches_text_encoder(encoders, texts):
    assert isinstance(encoders[0], tokens.WordEncoder)
    actual, expected = (encode(pa.array(texts)) for encode in encoders)
    assert (actual.ids.tolist(), actual.offsets.tolist()) == (
        expected.ids.tolist(),
        expected.offsets.tolist(),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.from_regex(tokens.PLAIN_WORD_PATTERN, fullmatch=True)
        | st.text(EDGE_CASE_CHARS),
        min_size=1,
    )
)
def test_plain_word_fast_path_matches_text_encoder(encoders, words):
    actual, expected = (encode(pa.array([" ".join(words)])) for encode in encoders)
    assert actual.ids.tolist() == expected.ids.tolist()


def test_fast_path_is_disabled_if_it_would_miss_added_token():
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer())
    assert tokens.build_fast_word_encoder(tokenizer) is not None
    tokenizer.add_tokens(["bakedilomu"])
    assert tokens.build_fast_word_encoder(tokenizer) is None


def test_word_cache_reset_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 100)
    for texts in (pa.array([prose(seed)]) for seed in range(5)):
        assert np.array_equal(encoders[0](texts).ids, encoders[1](texts).ids)


def test_preserves_order_regardless_of_partitioning_and_batch_size(spark):
    rows = [(3 * n, prose(n, sentences=1 + n % 17)) for n in range(400)]
    pieces = sorted(
        pack_documents(documents(spark, rows), packing=SMALL_PACKING_CONFIG).collect()
    )
    assert_round_trip(pieces, rows, SMALL_PACKING_CONFIG.window)
    assert pieces == sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 1
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            sorted(
                pack_documents(
                    documents(spark, rows, 5), packing=SMALL_PACKING_CONFIG
                ).collect()
            )
            == pieces
        )


def test_distributes_heavily_duplicated_rows_across_runs(spark):
    duplicate_counts = {(200, prose(1, sentences=8)): 600, (None, None): 9000}
    rows = [
        *((n, prose(n, sentences=6)) for n in range(1, 400, 2)),
        *Counter(duplicate_counts).elements(),
    ]
    pieces = pack_documents(
        documents(spark, rows), packing=SMALL_PACKING_CONFIG
    ).collect()
    assert_round_trip(pieces, rows, SMALL_PACKING_CONFIG.window)
    for (doc_id, _), num_copies in duplicate_counts.items():
        first_pieces = [
            piece for piece in pieces if piece.doc_id == doc_id and piece.start == 0
        ]
        assert sorted(piece["copy"] for piece in first_pieces) == list(
            range(num_copies)
        )
        assert (
            max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values())
            < num_copies / 2
        )
    repacked = pack_documents(
        documents(spark, rows[::-1], 5), packing=SMALL_PACKING_CONFIG
    ).collect()
    assert Counter(repacked) == Counter(pieces)


def test_splits_documents_at_sentence_boundaries(spark):
    pieces = pack_documents(documents(spark, [(1, prose(1, sentences=2000))])).collect()
    last_ids = {np.frombuffer(piece.ids, "<u4")[-1] for piece in pieces}
    assert last_ids == set(reference_token_ids(["."])[0])


def test_supports_whitespace_sensitive_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [
        (0, None),
        (1, "  two  spaces \n"),
        *((n, prose(n, sentences=40)) for n in range(2, 9)),
    ]
    pieces = pack_documents(
        documents(spark, rows), path, SMALL_PACKING_CONFIG
    ).collect()
    assert_round_trip(pieces, rows, SMALL_PACKING_CONFIG.window, path)


def test_handles_edge_case_rows(spark):
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    ).collect()
    assert_round_trip(pieces, edge_case_rows(), 2048)
    assert {piece.doc_id for piece in pieces if piece["copy"] == 1} == {4}


def test_sequences_are_padded(spark):
    pieces_df = pack_documents(
        documents(spark, [(1, "a b"), (2, None), (3, "c")]),
        packing=SMALL_PACKING_CONFIG,
    )
    (row,) = assemble_sequences(pieces_df, window=8, pad_id=9).collect()
    assert (row.length, row.offsets) == (6, [0, 3, 4])
    assert np.frombuffer(row.ids, "<u4").tolist() == sum(
        reference_token_ids(["a b", "", "c"]), []
    ) + [9, 9]


def test_sample_corpus_has_low_padding_overhead(spark, small_sample):
    docs = read_sample_table(small_sample, "documents")
    token_ids = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids([doc["text"] for doc in docs]),
        )
    )
    pieces = queries.packed_pieces(spark, small_sample).collect()
    for piece in pieces:
        expected_ids = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.97 * 2048 * len({piece.sequence_id for piece in pieces})


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []
