"""Parse the raw topic. Each message becomes either a request or a quarantined line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace, trim

from tidelog.functions.columns import all_not_null
from tidelog.functions.lines import FIELDS, parse_lines, replace_timestamp
from tidelog.functions.times import parse_zoned
from tidelog.sinks.quarantine import select_malformed, quarantine_table
from tidelog.sources.requests import read_lines
from tidelog.sources.tables import read_table
from tidelog.workspace import output_folder


def repair_quarantined_lines(quarantined: DataFrame) -> DataFrame:
    """Recover requests from unambiguously repairable lines, along with their original ``fault``.

    Tabs and repeated spaces collapse to one space, and timestamps with an offset or without seconds
    are normalized to UTC. Truncated lines and lines without a time zone are not recovered.
    """
    normalized_line = trim(regexp_replace("line", r"[ \t]+", " "))
    time_ms = parse_zoned(expr("split_part(line, ' ', 2)"))
    repaired = (
        quarantined.select(
            "seq", col("reason").alias("fault"), normalized_line.alias("line")
        )
        .withColumn("time_ms", time_ms)
        .withColumn("line", replace_timestamp(col("line"), col("time_ms")))
    )
    return (
        parse_lines(repaired)
        .where(all_not_null("ts_ms"))
        .select("seq", "fault", *FIELDS)
    )


def parse_weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed log line into its seven fields."""
    return read_lines(spark, data_dir).select("seq", *FIELDS)


def quarantine_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every unparseable line and its failure reason to a quarantine table."""
    table = quarantine_table(spark, output_folder(spark, output, "quarantine_lines"))
    table.replace(
        select_malformed(parse_lines(read_table(spark, data_dir, "weblog_lines")))
    )
    return table.read()


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover requests from malformed lines with only whitespace or timestamp format errors."""
    return repair_quarantined_lines(
        select_malformed(parse_lines(read_table(spark, data_dir, "weblog_lines")))
    )


JOBS = [parse_weblog, quarantine_lines, repair_quarantine]
