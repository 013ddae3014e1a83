"""Exactly-once ingestion of the raw log topic into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lag, struct, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter

from tidelog.functions.columns import all_not_null
from tidelog.functions.lines import TEXT_FIELDS, parse_lines
from tidelog.functions.times import MINUTE_MS, floor_to, utc_date, utc_hour
from tidelog.sinks.quarantine import QUARANTINE_SCHEMA, select_malformed
from tidelog.sources.messages import TEXT_SCHEME, read_messages
from tidelog.sources.requests import with_arrival
from tidelog.sources.tables import SCHEMAS, read_table
from tidelog.storage import Storage
from tidelog.streaming.job import StreamJob
from tidelog.streaming.recount import RetractableFindingsJob
from tidelog.streaming.replay import replay
from tidelog.workspace import output_folder

REQUESTS_FOLDER = "weblog_records.parquet"
QUARANTINE_FOLDER = "quarantine"


class IngestJob(StreamJob):
    """Appends each message to ``<output>/weblog_records.parquet`` or to ``<output>/quarantine``.

    Both are written by Spark's file sink, whose log lets ``spark.read.parquet`` see each message
    exactly once. Requests are laid out by UTC date and hour, and the batch jobs take ``output``
    as their data folder.
    """

    reads = ("seq", "shard", "arrived_at", "line")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._tables = Storage(spark, self.output)
        for name in (REQUESTS_FOLDER, QUARANTINE_FOLDER):
            self._tables.make_folder(name)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = parse_lines(source)
        requests = parsed.where(all_not_null("ts_ms")).select(
            "seq",
            "arrived_at",
            timestamp_millis("ts_ms").alias("ts"),
            *TEXT_FIELDS,
            utc_date("ts_ms").alias("date"),
            utc_hour("ts_ms").alias("hour"),
        )
        request_writer = requests.writeStream.partitionBy("date", "hour")
        quarantine_writer = (
            select_malformed(parsed)
            .select("seq", "shard", "line", "reason")
            .writeStream
        )
        return {
            "requests": request_writer.format("parquet").option(
                "path", self._tables.path(REQUESTS_FOLDER)
            ),
            "quarantine": quarantine_writer.format("parquet").option(
                "path", self._tables.path(QUARANTINE_FOLDER)
            ),
        }

    def requests(self) -> DataFrame:
        """Read the request table."""
        schema = f"{SCHEMAS['weblog_records']}, date date, hour int"
        return self.spark.read.schema(schema).parquet(
            self._tables.path(REQUESTS_FOLDER)
        )

    def quarantine(self) -> DataFrame:
        """Read the malformed lines and their quarantine reasons."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(
            self._tables.path(QUARANTINE_FOLDER)
        )

    def result(self) -> DataFrame:
        """Return each message's outcome: ``ok`` or its quarantine reason."""
        accepted = self.requests().selectExpr(
            "seq", "'ok' AS outcome", "unix_millis(ts) AS ts_ms", "url", "session_id"
        )
        quarantined = self.quarantine().selectExpr("seq", "reason AS outcome")
        return accepted.unionByName(quarantined, allowMissingColumns=True)

    def inventory(self) -> DataFrame:
        """Return line and session counts per hour, plus the number of quarantined lines."""
        hourly_counts = (
            self.requests()
            .groupBy("date", "hour")
            .agg(
                count("*").alias("lines"),
                count_distinct("session_id").alias("sessions"),
            )
            .selectExpr(
                "concat(date, 'T', lpad(hour, 2, '0')) AS bucket", "lines", "sessions"
            )
        )
        quarantine_counts = self.quarantine().selectExpr(
            "'quarantine' AS bucket", "count(*) AS lines", "0L AS sessions"
        )
        return hourly_counts.unionByName(quarantine_counts.where("lines > 0"))


def load_log_files(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Ingest new text files from ``input_dir`` and return the hourly and quarantine counts."""
    job = IngestJob(spark, output)
    job.catch_up(read_messages(spark, f"{TEXT_SCHEME}{input_dir}", streaming=True))
    return job.inventory()


def deduplicate_messages(messages: DataFrame, lookback_ms: int) -> DataFrame:
    """Drop messages whose line already arrived within the preceding ``lookback_ms``.

    Only the first occurrence of a line in each ``lookback_ms`` bucket can be kept, so duplicates
    are aggregated on the map side and the window function sees one row per line and bucket.
    """
    buckets = messages.groupBy(
        "line", floor_to("arrived_ms", lookback_ms).alias("slot")
    ).agg(
        F.min(struct("arrived_ms", "seq")).alias("first"),
        F.max("arrived_ms").alias("last_ms"),
    )
    prev_seen_ms = lag("last_ms").over(Window.partitionBy("line").orderBy("slot"))
    return (
        buckets.withColumn("seen_ms", prev_seen_ms)
        .where(f"seen_ms IS NULL OR first.arrived_ms - seen_ms > {lookback_ms}")
        .select("first.seq", "first.arrived_ms", "line")
    )


class DeduplicateMessagesJob(RetractableFindingsJob):
    """Appends messages to ``<output>/messages``, dropping duplicates caused by sender retries.

    A line is compared only with those that arrived within the preceding ``lookback_ms``.
    """

    reads = ("seq", "arrived_at", "line")
    key = "line_hash"
    table_name = "messages"
    schema = "seq bigint, arrived_ms bigint, line string"
    entry_schema = f"{schema}, line_hash bigint, until_ms bigint"

    def __init__(
        self, spark: SparkSession, output: str, lookback_ms: int = MINUTE_MS
    ) -> None:
        super().__init__(spark, output)
        self.memory_ms = lookback_ms

    def plan(self, source: DataFrame) -> DataFrame:
        return (
            with_arrival(source)
            .where(all_not_null("line"))
            .select("seq", "arrived_ms", "line")
        )

    def entries(self, batch: DataFrame) -> DataFrame:
        return batch.selectExpr(
            "*",
            "xxhash64(line) AS line_hash",
            f"arrived_ms + {self.memory_ms} AS until_ms",
        )

    def findings(self, entries: DataFrame) -> DataFrame:
        return deduplicate_messages(entries, self.memory_ms)


def stream_ingest_weblog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the topic into request and quarantine tables, exactly once across restarts."""
    job = IngestJob(spark, output_folder(spark, output, "stream_ingest_weblog"))
    return replay(read_table(spark, data_dir, "weblog_lines"), job)


def stream_drop_resent_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate lines that senders retried, using a one-minute lookback."""
    job = DeduplicateMessagesJob(
        spark, output_folder(spark, output, "stream_drop_resent_lines")
    )
    return replay(read_table(spark, data_dir, "weblog_lines"), job)


JOBS = [stream_ingest_weblog, stream_drop_resent_lines]
