"""Queries that run each operator on a corpus directory with production settings.

Every query takes ``(spark, data_dir)``. Large outputs are reduced to digests for comparing runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    sha2,
    transform,
)

from tidelog.llm.assembly.mixing import MixConfig, cycled_weights, plan_mix
from tidelog.llm.assembly.packing import pack_documents
from tidelog.llm.assembly.sharding import (
    ROWS_PER_FILE,
    ShardTree,
    with_shards,
    write_shards,
)
from tidelog.llm.dedup.near_copies import with_duplicate_clusters
from tidelog.llm.dedup.passages import remove_repeated_passages
from tidelog.llm.privacy.detector import PiiDetector
from tidelog.llm.privacy.patterns import BASE_KINDS
from tidelog.llm.quality.classifier import fit_quality_model
from tidelog.llm.quality.rules import evaluate_documents
from tidelog.llm.search.neighbours import VectorIndex
from tidelog.llm.tables import read_corpus_table, text_or_empty
from tidelog.workspace import output_folder

STANDARD_MIX = MixConfig(cycled_weights([5, 2, 1]), share=1.0, max_epochs=3.0)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUERY_EVERY = 20
NEIGHBOURS = 20
FOLDS = 5
PASSING_SCORE = 0.3


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and report the removals per document."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return with_checksums(pack_documents(_read_texts(spark, data_dir))).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that a data loader can verify the packed pieces."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target in the standard mix."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), STANDARD_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def shard_placement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to ``<output>/shards``, read them back and return their shard metadata.

    ``grown_shard`` is the document's shard assignment if one more shard were added. ``output``
    defaults to a new directory under ``spark.checkpoint.dir``.
    """
    path = f"{output_folder(spark, output, 'shard_placement')}/shards"
    docs = _read_texts(spark, data_dir)
    sharded_df = with_shards(docs, ShardTree.even(SHARDS), rows_per_part=ROWS_PER_FILE)
    write_shards(sharded_df, path, rows_per_file=None)
    written_df = spark.read.schema(sharded_df.schema).parquet(path)
    return written_df.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        ShardTree.even(SHARDS + 1).shard_of("doc_id").alias("grown_shard"),
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its smallest document id."""
    return with_duplicate_clusters(_read_texts(spark, data_dir)).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings by inner product, using every twentieth one as a query."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_EVERY == 0)
    return VectorIndex.build(vectors).search(queries, NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model with one of five label folds held out, then score every document."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    size_bucket = floor(log2(octet_length(text_or_empty()) + 1))
    model = fit_quality_model(docs, labels.where(~is_held_out), metadata=[size_bucket])
    predicted = (col("score") >= PASSING_SCORE).cast("int")
    return model.with_scores(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and keep/drop decision."""
    return evaluate_documents(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, plus a list of all spans."""
    docs = _read_texts(spark, data_dir)
    spans_df = PiiDetector.fit(docs).with_spans(docs)
    count_exprs = (
        f"CAST(size(filter(base, s -> s.kind = '{k}')) AS bigint) AS n_{k}"
        for k in BASE_KINDS
    )
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    ).select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_spans(spans_col: str) -> Column:
    parts = transform(
        spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")
