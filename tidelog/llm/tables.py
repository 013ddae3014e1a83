"""Corpus table schemas and readers, plus helpers for operators that preserve input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which has the columns in ``SCHEMAS`` and possibly more."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))


def document_join_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return array(document_sort_key(), xxhash64(text_or_empty()))


def sample_by_hash(
    df: DataFrame, row_hash: Column, sample_size: int, row_count: int
) -> DataFrame:
    """Deterministically sample the ``sample_size`` rows with the lowest 64-bit ``row_hash``.

    A limit alone would send that many rows from every partition to one task, so rows whose hash is
    well above the cutoff expected for ``row_count`` input rows are filtered out first.
    """
    fraction = min((2 * sample_size + 100) / max(row_count, 1), 1)
    return (
        df.where(row_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(row_hash)
        .limit(sample_size)
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    working_cols = (value.alias(name) for name, value in columns.items())
    return df.select(struct("*").alias("row"), *working_cols)


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Reverse ``pack_rows`` and add ``columns``, replacing same-named columns in place."""
    new_cols = {name.lower(): value.alias(name) for name, value in columns.items()}
    field_names = df.schema["row"].dataType.names
    row_cols = [
        new_cols.pop(name.lower(), col("row")[name].alias(name)) for name in field_names
    ]
    return df.select(*row_cols, *new_cols.values())
