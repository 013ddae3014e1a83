"""NumPy and Arrow helpers for executor-side code: hashing, ragged arrays and batch slicing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 4096
BATCH_BYTES = 3_900_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_to_exponential(hashes: np.ndarray) -> np.ndarray:
    """Map the high 40 bits of each hash to a positive exponential sample with mean 1."""
    return -np.log(((hashes >> 24).view(np.int64) + 0.5) * 2.0**-40)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list in a ragged array of integers or booleans. Empty lists sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a NumPy matrix with one row per list."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each list in a ragged array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices bounded by bytes and rows. An oversized text gets its own slice."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop_by_bytes = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + SLICE_BYTES, "right"
                )
            )
            - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks and would otherwise retain their peak batch memory.
    pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func(texts, *others)`` to one slice at a time."""

    def apply_in_slices(*columns):
        slices = text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(c[row_slice] for c in columns)) for row_slice in slices]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_slices, return_type)


def map_texts(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size limit suited to text data."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two slices, unless the session already sets a limit.

    Each batch is held off-heap in both the JVM and Python, so Spark's 64 MB default costs hundreds
    of MB per task. The setting cannot be restored afterwards because it is read at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
