"""Session-level sampling, which keeps sessions intact so that session metrics remain valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64

from tidelog.functions.columns import all_not_null
from tidelog.sinks.parquet import save
from tidelog.sources.tables import read_table
from tidelog.workspace import output_folder

_HASH_BUCKETS = 2**30


def choose_sessions(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for about ``fraction`` of sessions, sampled by hashing the ID and seed."""
    hash_bucket = pmod(xxhash64(lit(seed), "session_id"), _HASH_BUCKETS)
    return df.where(
        all_not_null("session_id") & (hash_bucket < fraction * _HASH_BUCKETS)
    )


def sample_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic session sample (10% by default) and count requests per session."""
    sampled = choose_sessions(
        read_table(spark, data_dir, "weblog_records"), fraction, seed
    )
    saved_sample = save(
        sampled, f"{output_folder(spark, output, 'sample_sessions')}/sample"
    )
    return saved_sample.groupBy("session_id").agg(count("*").alias("requests"))


JOBS = [sample_sessions]
