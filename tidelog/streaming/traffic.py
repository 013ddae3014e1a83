"""Streaming traffic metrics, aggregated over arrival-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    unix_millis,
)

from tidelog.functions.columns import all_not_null
from tidelog.functions.fields import duration_ms, is_error, page
from tidelog.functions.times import SECOND_MS, next_tick
from tidelog.operators.sections import SectionLookup
from tidelog.operators.trailing import with_trailing_sums
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sinks.parquet import KeyedTable
from tidelog.sources.requests import with_arrival
from tidelog.sources.tables import read_table
from tidelog.streaming.job import UpsertJob
from tidelog.streaming.recount import JournaledJob, BatchTimeBounds
from tidelog.streaming.replay import replay
from tidelog.workspace import cached, output_folder


class SectionTrafficJob(UpsertJob):
    """Upserts request count, error count and mean response time per minute and section.

    Duplicate deliveries are included.
    """

    reads = ("arrived_at", "url", "response_code", "response_time")
    table_name = "minutes"
    schema = "minute_ms bigint, section_name string, requests bigint, errors bigint, mean_ms double"
    key = ("minute_ms", "section_name")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        section_lookup: SectionLookup,
        settings: MetricSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, output)
        self.sections = section_lookup
        self.settings = settings

    def plan(self, source_df: DataFrame) -> DataFrame:
        return (
            self.sections.with_section(source_df)
            .groupBy(F.window("arrived_at", "1 minute"), "section_name")
            .agg(
                count("*").alias("requests"),
                count_if(is_error(self.settings.error_status)).alias("errors"),
                avg(duration_ms()).alias("mean_ms"),
            )
            .withColumn("minute_ms", unix_millis("window.start"))
        )


class RateLimitJob(JournaledJob):
    """Upserts IP addresses that exceed ``limit`` requests within ``window_ms``.

    A trailing window is evaluated at every arrival, so bursts are detected at any offset.
    Duplicate deliveries count once. ``<output>/offenders`` stores the peak rolling request count
    reached during the second before ``end_ms``.
    """

    reads = ("seq", "arrived_at", "ip_addr")

    def __init__(
        self, spark: SparkSession, output: str, limit: int = 10, window_ms: int = 30_000
    ) -> None:
        super().__init__(spark, output)
        self.limit = limit
        self.window_ms = window_ms
        schema = "end_ms bigint, ip_addr string, requests bigint"
        self.table = KeyedTable(
            spark, f"{self.output}/offenders", schema, ["end_ms", "ip_addr"]
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        return with_arrival(source_df.where(all_not_null("ip_addr"))).drop("arrived_at")

    def advance(self, batch_df: DataFrame, bounds: BatchTimeBounds) -> DataFrame:
        new_entries_df = batch_df.withColumn(
            "until_ms", col("arrived_ms") + self.window_ms
        )
        from_ms = bounds.earliest_ms - bounds.earliest_ms % SECOND_MS
        arrival_counts_df = (
            new_entries_df.union(self.journal_since(from_ms, new_entries_df.schema))
            .groupBy("ip_addr", "arrived_ms")
            .agg(count_distinct("seq").alias("n"))
        )
        rolling_counts_df = with_trailing_sums(
            arrival_counts_df, "arrived_ms", self.window_ms, {"load": "n"}, ["ip_addr"]
        )
        self.table.upsert(
            rolling_counts_df.where(f"arrived_ms >= {from_ms} AND load > {self.limit}")
            .groupBy(next_tick("arrived_ms", SECOND_MS).alias("end_ms"), "ip_addr")
            .agg(F.max("load").alias("requests"))
        )
        return new_entries_df

    def result(self) -> DataFrame:
        return self.table.read()


class TopPagesJob(UpsertJob):
    """Upserts the most requested pages per sliding window, with a one-minute slide interval.

    Spark counts requests per page and window and emits only the updated counts. Counts never
    decrease, so ranking those updates together with a window's stored top pages is sufficient.
    """

    reads = ("arrived_at", "url")
    table_name = "top_pages"
    schema = "end_ms bigint, place int, page string, requests bigint"
    key = ("end_ms", "place")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        places: int = 10,
        window_minutes: int = 5,
    ) -> None:
        super().__init__(spark, output)
        self.places = places
        self.window_minutes = window_minutes
        # Every micro-batch reads the table, so it is compacted often.
        self.table.max_commits = 24

    def plan(self, source_df: DataFrame) -> DataFrame:
        views_df = source_df.where(all_not_null("url")).select(
            "arrived_at", page().alias("page")
        )
        window = F.window("arrived_at", f"{self.window_minutes} minutes", "1 minute")
        return (
            views_df.groupBy(window, "page")
            .agg(count("*").alias("requests"))
            .selectExpr("unix_millis(window.end) AS end_ms", "page", "requests")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._leaders(batch_df)) as top_updates_df:
            (min_end_ms,) = top_updates_df.agg(F.min("end_ms")).first()
            if min_end_ms is None:
                return
            existing_df = self.table.read().where(col("end_ms") >= min_end_ms)
            grouped = top_updates_df.unionByName(existing_df).groupBy("end_ms", "page")
            self.table.upsert(
                self._leaders(grouped.agg(F.max("requests").alias("requests")))
            )

    def _leaders(self, counts_df: DataFrame) -> DataFrame:
        # Spark applies the limit on the row number before the shuffle, so no task gets all pages.
        rank_window = Window.partitionBy("end_ms").orderBy(desc("requests"), "page")
        ranked_df = counts_df.withColumn("place", row_number().over(rank_window))
        return ranked_df.where(col("place") <= self.places)


def stream_section_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream per-minute traffic, error and response time metrics for each site section."""
    sections = SectionLookup(read_table(spark, data_dir, "url_sections"))
    job = SectionTrafficJob(
        spark, output_folder(spark, output, "stream_section_traffic"), sections
    )
    return replay(read_table(spark, data_dir, "weblog_records"), job)


def stream_rate_limit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag IP addresses with more than 10 requests in 30 seconds for throttling."""
    job = RateLimitJob(spark, output_folder(spark, output, "stream_rate_limit"))
    return replay(read_table(spark, data_dir, "weblog_records"), job)


def stream_top_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the ten most requested pages over a five-minute window that slides every minute."""
    job = TopPagesJob(spark, output_folder(spark, output, "stream_top_pages"))
    return replay(read_table(spark, data_dir, "weblog_records"), job)


JOBS = [stream_section_traffic, stream_rate_limit, stream_top_pages]
