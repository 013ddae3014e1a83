"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the corpus directory. Every stage except the last preserves the document schema.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidelog.llm.assembly.mixing import mix_documents
from tidelog.llm.assembly.packing import pack_documents
from tidelog.llm.dedup.near_copies import drop_near_duplicates
from tidelog.llm.privacy.detector import PiiDetector
from tidelog.llm.quality.rules import filter_passing_documents
from tidelog.llm.queries import STANDARD_MIX, with_checksums
from tidelog.llm.tables import read_corpus_table
from tidelog.session import build_session
from tidelog.workspace import output_folder


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicates are either all kept or all dropped.
    """
    return filter_passing_documents(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII in every row and recompute ``n_chars``, which is null for null text."""
    redacted_df = PiiDetector.fit(docs).redact(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share.

    Upsampled rows keep their original IDs.
    """
    return mix_documents(docs, STANDARD_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, of any length, into pieces of token IDs. ``copy`` indexes duplicate rows."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", remove_near_copies),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty corpus produces an empty result.

    Each stage is written to ``<output>/<name>`` and read back, so losing an executor recomputes at
    most part of one stage. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_folder(spark, output, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus, args.output)
