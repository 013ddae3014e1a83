"""An hourly page-traffic table maintained through incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidelog.functions.columns import flag, all_not_null
from tidelog.functions.fields import is_error, page
from tidelog.functions.times import HOUR_MS, floor_to
from tidelog.sinks.parquet import KeyedTable
from tidelog.sources.loads import RequestLedger, iter_new_loads
from tidelog.workspace import materialize, output_folder

KEY_COLUMNS = ["hour_ms", "page"]
SCHEMA = "hour_ms bigint, page string, requests bigint, errors bigint, last_arrived_ms bigint"
MAX_LISTED_HOURS = 1_000


def count_pages(views_df: DataFrame) -> DataFrame:
    """Aggregate request count, error count and latest arrival time per hour and page."""
    return views_df.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("requests"),
        F.sum("failed").alias("errors"),
        F.max("arrived_ms").alias("last_arrived_ms"),
    )


class PageTrafficTable:
    """The ``page_traffic`` table in a folder, with a ledger for deduplicating requests.

    Loads may overlap or arrive out of order: a request is counted in the first load containing it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, f"{folder}/page_traffic", SCHEMA, KEY_COLUMNS)
        ledger_columns = "hour_ms bigint, page string, failed int"
        self._counted = RequestLedger(
            spark, f"{folder}/counted_requests", ledger_columns
        )

    def merge(self, load_df: DataFrame, load_id: str) -> None:
        """Merge a load into the affected hours, however old. Skip loads already processed."""
        views_df = load_df.where(all_not_null("ts_ms", "url")).select(
            "seq",
            "arrived_ms",
            floor_to("ts_ms", HOUR_MS).alias("hour_ms"),
            page().alias("page"),
            flag(is_error()).alias("failed"),
        )
        self._counted.admit(views_df, load_id)
        for pending_df, pending_load_id in self._counted.missing_from(self.table):
            self._add(pending_df, pending_load_id)

    def _add(self, views_df: DataFrame, load_id: str) -> None:
        new_df = materialize(count_pages(views_df))
        existing_df = self.table.read()
        # Filter on the load's hours so that predicate pushdown can skip the rest of the table.
        hours = new_df.select("hour_ms").distinct().take(MAX_LISTED_HOURS + 1)
        if len(hours) <= MAX_LISTED_HOURS:
            existing_df = existing_df.where(
                col("hour_ms").isin([hour for (hour,) in hours])
            )
        joined_df = new_df.alias("new").join(
            existing_df.alias("old"), KEY_COLUMNS, "left"
        )
        totals_df = joined_df.selectExpr(
            *KEY_COLUMNS,
            "new.requests + coalesce(old.requests, 0) AS requests",
            "new.errors + coalesce(old.errors, 0) AS errors",
            "greatest(new.last_arrived_ms, old.last_arrived_ms) AS last_arrived_ms",
        )
        self.table.upsert(totals_df.sortWithinPartitions("hour_ms"), load_id)


def page_traffic_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Merge new loads into the hourly page-traffic table, including late-arriving requests."""
    folder = output_folder(spark, output, "page_traffic_incremental")
    traffic = PageTrafficTable(spark, folder)
    for load_df, load_id in iter_new_loads(
        spark, data_dir, f"{folder}/loaded_files", loads
    ):
        traffic.merge(load_df, load_id)
    return traffic.table.read()


JOBS = [page_traffic_incremental]
