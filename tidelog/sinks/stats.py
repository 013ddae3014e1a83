"""The stats table: four metrics per tick, keyed by the timestamp ``ts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis, unix_millis

from tidelog.sinks.database import Database, DatabaseTable
from tidelog.sinks.parquet import KeyedTable
from tidelog.sources.tables import SCHEMAS

# The metric columns, in table order. A sample is tagged with its column's name in upper case.
METRICS = ("active_session", "sub_per_second", "request_per_second", "error_per_second")


def with_ts_ms(stats: DataFrame) -> DataFrame:
    """Replace the ``ts`` key of stored stats rows with ``ts_ms``, in epoch milliseconds."""
    return stats.select(unix_millis("ts").alias("ts_ms"), *METRICS)


class StatsTable:
    """The stats table, backed by a Parquet directory or a database."""

    def __init__(self, spark: SparkSession, location: str | Database) -> None:
        schema = SCHEMAS["stats_store"]
        if isinstance(location, Database):
            self.stored = DatabaseTable(spark, location, "stats", schema, key=["ts"])
        else:
            self.stored = KeyedTable(spark, location, schema, key=["ts"])

    def seed(self, initial_stats: DataFrame) -> None:
        """Initialize the table with rows from another stats table, only if it is empty."""
        if self.stored.read().isEmpty():
            self.stored.upsert(initial_stats)

    def upsert(self, stats: DataFrame) -> None:
        """Upsert ``(ts_ms, metrics...)`` rows by timestamp, overwriting all metrics on a match."""
        self.stored.upsert(
            stats.select(timestamp_millis("ts_ms").alias("ts"), *METRICS)
        )

    def read(self) -> DataFrame:
        """Read the table as ``(ts_ms, metrics...)``."""
        return with_ts_ms(self.stored.read())
