"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidelog.storage import Storage

SCHEMAS = {
    "weblog_lines": "seq bigint, shard int, arrived_at timestamp, line string",
    "weblog_records": (
        "seq bigint, arrived_at timestamp, ip_addr string, ts timestamp, method string, "
        "url string, response_code string, response_time string, session_id string"
    ),
    "metric_samples": (
        "seq bigint, run_id bigint, arrived_at timestamp, ts_ms bigint, metric string, "
        "metric_value int"
    ),
    "stats_store": (
        "ts timestamp, active_session int, sub_per_second int, request_per_second int, "
        "error_per_second int"
    ),
    "saved_sessions": "session_id string, last_seen timestamp, last_error timestamp",
    "session_labels": "session_id string, is_robot int",
    "url_sections": "url_prefix string, section_name string",
    # Event times are stored without a time zone; declaring them as ``timestamp`` reads them as UTC.
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string",
}
FILE_OPTIONS = {
    # By default a file stream skips files that are over a week older than its newest file.
    "maxFileAge": "36500d",
    # Subdirectories added later, such as new date partitions, must not change the schema.
    "recursiveFileLookup": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a directory or a single file as a streaming DataFrame."""
    if Storage(spark, path).is_file():
        # File streams accept only directories and globs, so rewrite the file name as a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return spark.readStream.load(path, file_format, schema, **FILE_OPTIONS)
