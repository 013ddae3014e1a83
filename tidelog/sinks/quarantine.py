"""Quarantine table for messages that cannot be parsed, each with its failure reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tidelog.sinks.parquet import ParquetTable

QUARANTINE_SCHEMA = "seq bigint, shard int, line string, reason string"


def select_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the rows from ``parse_lines`` that failed to parse."""
    return parsed_df.where(isnull("ts_ms"))


def quarantine_table(spark: SparkSession, output_dir: str) -> ParquetTable:
    """Return the quarantine table in a job's output directory."""
    return ParquetTable(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)
