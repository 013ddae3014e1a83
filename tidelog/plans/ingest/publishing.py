"""Producer jobs: serialize requests as log lines or display text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tidelog.functions.columns import all_not_null
from tidelog.functions.lines import (
    FIELDS,
    display_text,
    render_line,
    unrenderable_reason,
)
from tidelog.sinks.parquet import ParquetTable
from tidelog.sinks.topic import publish_lines
from tidelog.sources.messages import TEXT_SCHEME, read_messages
from tidelog.sources.requests import read_records
from tidelog.workspace import output_folder


def render(requests: DataFrame) -> DataFrame:
    """Return ``(seq, line)`` for each request that round-trips through the log line format."""
    return requests.where(isnull(unrenderable_reason())).select(
        "seq", render_line().alias("line")
    )


def publish(requests: DataFrame, destination: str, rejects_path: str) -> None:
    """Publish requests as log lines and append unrenderable ones to a rejects table."""
    validated = requests.select("seq", *FIELDS, unrenderable_reason().alias("reason"))
    rejects_table = ParquetTable(requests.sparkSession, rejects_path, validated.schema)
    rejects_table.append(validated.where(all_not_null("reason")))
    publish_lines(render(requests), destination)


def publish_weblog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish request records as log lines to a text directory and read the lines back."""
    output_dir = output_folder(spark, output, "publish_weblog")
    destination = f"{TEXT_SCHEME}{output_dir}/lines"
    publish(read_records(spark, data_dir), destination, f"{output_dir}/rejects")
    return read_messages(spark, destination).select("line")


def render_weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the log line of each publishable request record, without sending it."""
    return render(read_records(spark, data_dir))


def describe_weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request record as display text, for log viewers and exports."""
    requests = read_records(spark, data_dir).where(all_not_null("ts"))
    return requests.select("seq", display_text().alias("description"))


JOBS = [publish_weblog, render_weblog, describe_weblog]
