"""Pack documents into fixed-length training sequences, preserving document order.

The corpus is range-partitioned by id into *runs* of roughly equal byte size, one per task. This is
the only shuffle of the text. Each task reads its run in *blocks*, tokenizes each block once, and
finds the minimum-cost cuts by dynamic programming. A *hot key*, whose duplicate rows exceed the run
size, is split across several runs. Runs and blocks depend only on the data, so the output is the
same on any cluster.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
)

from tidelog.llm.arrays import (
    as_binary,
    as_matrix,
    map_texts,
    counts_to_offsets,
    concat_ranges,
)
from tidelog.llm.assembly.tokens import Tokens, get_encoder, read_tokenizer
from tidelog.llm.tables import document_join_key, text_or_empty
from tidelog.operators.ordered import assign_range_buckets
from tidelog.workspace import materialize

PIECE_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
# Caps the number of run boundaries. Larger corpora get longer runs, but the block size is fixed.
MAX_RUNS = 50_000
SAMPLED_ROWS_PER_RUN = 512
MAX_SAMPLED_ROWS = 1_600_000
MAX_BUNDLE_COPIES = 2**20
ROW_BYTES = 16
RUN_SHIFT = 32


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing. Cut penalties are in equivalent padding tokens.

    Attributes:
        window: maximum number of tokens per sequence.
        end_id: EOS token id appended to each document.
        document_penalty: cost of splitting a document at a sentence boundary.
        sentence_penalty: cost of splitting within a sentence; only long sentences can be split.
        stride: number of tokens between candidate cuts within a long sentence.
        block_bytes: bytes of text packed at a time. Each block may leave one sequence underfilled.
        run_bytes: target bytes of text per task.
    """

    window: int = 2048
    end_id: int = 1
    document_penalty: int = 16
    sentence_penalty: int = 96
    stride: int = 16
    block_bytes: int = 4 * 2**20
    run_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if (
            not 1 <= self.stride <= self.window
            or min(self.block_bytes, self.run_bytes) < 1
        ):
            raise ValueError(
                f"sizes must be positive, and the stride fit the window: {self}"
            )


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize ``docs_df (doc_id, text)``, split it into pieces, and assign them to sequences.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in sequence ``sequence_id``. ``ids`` stores the token ids as little-endian
    32-bit integers. Every token is in exactly one piece. Sequence ids increase in document order
    but are not consecutive.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text. Null or
    empty text yields only the EOS token, and long text spans multiple sequences. Duplicate rows are
    all packed and numbered by ``copy``. Each block is sorted by ``copy``, so duplicates are packed
    in successive passes over the block rather than back to back. Other columns are ignored, and
    empty input yields no pieces.
    """
    keyed_df = docs_df.select(
        col("doc_id").cast("bigint"),
        document_join_key().alias("key"),
        text_or_empty().alias("text"),
    )
    pack_partition = partial(
        _pack_run, definition=read_tokenizer(tokenizer_path), packing=packing
    )
    return map_texts(
        _partition_by_run(keyed_df, packing.run_bytes), pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``length``, piece ``offsets`` and ``ids`` padded to ``window``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequence_tokens = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            col("pieces.offset").alias("offsets"),
            rpad(sequence_tokens, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
        )
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Choose the cut ``positions`` that minimize padding plus penalties, including both endpoints.

    Positions must be ascending and at most ``window`` apart. Total padding is one window per
    sequence minus the fixed token count, so a cut costs ``window`` plus its penalty plus the lowest
    cost in the preceding window. A monotonic queue provides that minimum in constant time.
    """
    min_queue = deque([(0, positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while min_queue[0][1] < position - window:
            min_queue.popleft()
        cost, predecessors[position] = min_queue[0]
        cost += window + penalty
        while min_queue and min_queue[-1][0] >= cost:
            min_queue.pop()
        min_queue.append((cost, position))
    cuts = [positions[-1]]
    while cuts[-1] != positions[0]:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _row_bytes() -> Column:
    return octet_length("text").cast("bigint") + ROW_BYTES


def _partition_by_run(df: DataFrame, run_bytes: int) -> DataFrame:
    """Create one sorted partition per ``run``, appending the first copy number to each ``key``."""
    sizes_df = materialize(
        df.groupBy("key").agg(
            F.max(_row_bytes()).alias("size"), count("*").alias("copies")
        )
    )
    total_bytes, max_duplicate_bytes = sizes_df.selectExpr(
        "coalesce(sum(size * copies), 0)", "coalesce(max(size * (copies - 1)), 0)"
    ).first()
    run_bytes = max(run_bytes, total_bytes // MAX_RUNS)
    boundaries = _sample_run_boundaries(sizes_df, total_bytes, run_bytes)

    bundles_df = df.withColumns({"first": lit(0).cast("bigint"), "copies": lit(1)})
    if max_duplicate_bytes > run_bytes:
        # Safe to broadcast: each hot key fills a run, so there are fewer hot keys than runs.
        hot_keys_df = broadcast(
            sizes_df.where(f"size * (copies - 1) > {run_bytes}").select("key")
        )
        bundles_df = bundles_df.join(hot_keys_df, "key", "left_anti").unionByName(
            _bundle_duplicates(df.join(hot_keys_df, "key", "left_semi"), run_bytes)
        )
    bundles_df = bundles_df.withColumn("key", array_append("key", col("first")))
    return (
        assign_range_buckets(bundles_df, col("key"), boundaries, "run")
        .repartitionById(len(boundaries) + 1, "run")
        .sortWithinPartitions(*(col("key")[i] for i in range(3)))
        .withColumn("each", explode(array_repeat(lit(0), col("copies"))))
        .select("doc_id", "key", "text", "run")
    )


def _sample_run_boundaries(
    sizes_df: DataFrame, total_bytes: int, run_bytes: int
) -> list[list[int]]:
    """Estimate run boundaries (key and copy number) from a size-weighted hash sample."""
    sample_interval = (
        max(run_bytes // SAMPLED_ROWS_PER_RUN, total_bytes // MAX_SAMPLED_ROWS) + 1
    )
    sampled_df = sizes_df.where(
        f"pmod(xxhash64(key), {sample_interval}) < size * copies"
    )
    sample = sampled_df.selectExpr(
        "concat(key, array(size, copies)) AS entry"
    ).toArrow()["entry"]
    rank, version, size, copies = np.unique(as_matrix(sample, 4), axis=0).T
    byte_offsets = counts_to_offsets(np.maximum(size * copies, sample_interval))
    run_offsets = np.arange(run_bytes, byte_offsets[-1], run_bytes)
    row_idx = np.searchsorted(byte_offsets, run_offsets, "right") - 1
    copy_idx = np.minimum(
        (run_offsets - byte_offsets[row_idx]) // size[row_idx], copies[row_idx] - 1
    )
    return np.unique(
        np.column_stack([rank[row_idx], version[row_idx], copy_idx]), axis=0
    ).tolist()


def _bundle_duplicates(duplicates_df: DataFrame, run_bytes: int) -> DataFrame:
    """Collapse duplicates into bundles, each representing ``copies`` rows numbered from ``first``.

    A bundle covers at most one run. Rows are counted with map-side aggregation, so the duplicates
    of a hot key are never all shuffled to one task.
    """
    copies_per_run = greatest(floor(run_bytes / _row_bytes()), lit(1))
    bundle_size = least(copies_per_run, lit(MAX_BUNDLE_COPIES))
    return (
        duplicates_df.groupBy(*duplicates_df.columns)
        .count()
        .withColumn("first", explode(sequence(lit(0), col("count") - 1, bundle_size)))
        .withColumn(
            "copies", least(bundle_size, col("count") - col("first")).cast("int")
        )
        .drop("count")
    )


def _pack_run(
    batches: Iterator[pa.RecordBatch], definition: str, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    encode, num_sequences = get_encoder(definition), 0
    chunks = _split_into_blocks(_with_copy_numbers(batches), packing.block_bytes)
    for _, block in groupby(chunks, key=lambda chunk: chunk[0]):
        docs = pa.concat_batches([batch for _, batch in block]).sort_by("copy")
        tokens = _append_eos(encode(docs["text"]), packing.end_id)
        cuts = np.array(
            find_optimal_cuts(*_candidate_cuts(tokens, packing), packing.window)
        )
        yield _build_pieces_batch(
            docs, tokens, cuts, (docs["run"][0].as_py() << RUN_SHIFT) + num_sequences
        )
        num_sequences += len(cuts) - 1
        pa.default_memory_pool().release_unused()


def _with_copy_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``copy`` column numbering the rows of each key. Equal keys must be adjacent."""
    last_key, copy_number = None, 0
    for batch in batches:
        copy_numbers = []
        for key in as_matrix(batch["key"], 3).tolist():
            last_key, copy_number = key, copy_number + 1 if key == last_key else key[-1]
            copy_numbers.append(copy_number)
        yield batch.append_column("copy", pa.array(copy_numbers, pa.int64()))


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at each multiple of ``block_bytes``, yielding ``(block_id, chunk)`` pairs."""
    bytes_read = 0
    for batch in batches:
        byte_offsets = bytes_read + counts_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        block_ids, starts = np.unique(
            byte_offsets[:-1] // block_bytes, return_index=True
        )
        for block_id, (start, stop) in zip(block_ids, pairwise([*starts, len(batch)])):
            yield block_id, batch[start:stop]
        bytes_read = byte_offsets[-1]


def _append_eos(tokens: Tokens, eos_id: int) -> Tokens:
    """Append ``eos_id`` to each text as part of its last sentence."""
    inner_bounds = tokens.sentence_bounds[
        ~np.isin(tokens.sentence_bounds, tokens.offsets)
    ]
    return Tokens(
        np.insert(tokens.ids, tokens.offsets[1:], eos_id),
        tokens.offsets + np.arange(len(tokens.offsets)),
        inner_bounds + np.searchsorted(tokens.offsets[1:], inner_bounds),
    )


def _candidate_cuts(
    tokens: Tokens, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end, in ascending order, and their penalties."""
    bounds = np.sort(np.concatenate([tokens.offsets, tokens.sentence_bounds]))
    lengths = np.diff(bounds)
    is_long = lengths > min(packing.sentence_penalty, packing.window)
    counts = (lengths[is_long] - 1) // packing.stride
    mid_sentence_cuts = np.repeat(
        bounds[:-1][is_long], counts
    ) + packing.stride * concat_ranges(1, counts)

    penalties = np.full(len(tokens.ids) + 1, -1, np.int32)
    penalties[mid_sentence_cuts] = packing.sentence_penalty
    penalties[bounds] = packing.document_penalty
    penalties[tokens.offsets] = 0
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _build_pieces_batch(
    docs: pa.RecordBatch, tokens: Tokens, cuts: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    bounds = np.union1d(cuts, tokens.offsets)
    starts = bounds[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(offsets, starts, "right") - 1
        for offsets in (tokens.offsets, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "copy": docs["copy"].take(doc_idx),
            "start": starts - tokens.offsets[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(tokens.offsets)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
            "ids": as_binary(tokens.ids, bounds),
        }
    )
