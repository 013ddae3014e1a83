"""An incrementally loaded star schema of requests for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from tidelog.functions.fields import page
from tidelog.operators.joins import fits_broadcast, lookup_join
from tidelog.operators.sections import SectionLookup
from tidelog.sinks.parquet import KeyedTable
from tidelog.sources.loads import RequestLedger, iter_new_loads
from tidelog.sources.tables import read_table
from tidelog.workspace import output_folder

UNKNOWN_KEY = 0
FACT_COLUMNS = (
    "ts_ms bigint, page_key bigint, session_key bigint, ip_addr string, method string, "
    "response_code string, response_time string"
)
PAGE_SCHEMA = "page_key bigint, page string, section_name string"
SESSION_SCHEMA = "session_key bigint, session_id string, session_requests bigint, session_first_ms bigint"


class Warehouse:
    """The ``requests`` fact table and the ``pages`` and ``sessions`` dimensions in one directory.

    Key 0 is each dimension's unknown member. Other surrogate keys are written before any fact
    references them and never change. Every step is idempotent, so a failed load can be retried.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sections: SectionLookup
    ) -> None:
        self.sections = sections
        self.facts = RequestLedger(spark, f"{folder}/requests", FACT_COLUMNS)
        self.pages = KeyedTable(
            spark, f"{folder}/pages", PAGE_SCHEMA, ["page_key", "page"]
        )
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", SESSION_SCHEMA, ["session_key", "session_id"]
        )

    def merge(self, batch: DataFrame, load_id: str) -> None:
        """Merge a batch into the warehouse, skipping loads and requests already ingested."""
        if not self.facts.has_load(load_id):
            batch = batch.withColumn("page", page())
            new_pages = _new_dimension_rows(batch, self.pages).withColumn(
                "url", col("page")
            )
            self.pages.upsert(self.sections.with_section(new_pages))
            null_totals = dict.fromkeys(
                ["session_requests", "session_first_ms"], lit(None)
            )
            self.sessions.upsert(
                _new_dimension_rows(batch, self.sessions).withColumns(null_totals)
            )
            self.facts.admit(batch, load_id, self._with_keys)
        for facts, pending_load_id in self.facts.missing_from(self.sessions):
            self.sessions.upsert(self._totals_with(facts), pending_load_id)

    def validate(self) -> None:
        """Check referential integrity: raise unless each fact has exactly one row per dimension."""
        for dim in (self.pages, self.sessions):
            key = dim.key[0]
            unique = dim.read().groupBy(key).count().where("count = 1")
            violations = (
                self.facts.read()
                .select(key)
                .distinct()
                .join(unique, key, "left_anti")
                .take(3)
            )
            if violations:
                raise ValueError(
                    f"facts lack their one dimension row, such as {violations}"
                )

    def joined(self) -> DataFrame:
        """Join the fact table to the page and session dimensions."""
        df = facts = self.facts.read().select("seq", "ts_ms", "page_key", "session_key")
        can_broadcast = {
            dim: fits_broadcast(dim.versions()) for dim in (self.pages, self.sessions)
        }
        # Join broadcast dimensions last so that their columns are never shuffled.
        for dim in sorted(can_broadcast, key=can_broadcast.get):
            df = lookup_join(df, dim.read(), dim.key[:1], can_broadcast[dim], facts)
        return df.select(
            "seq", "ts_ms", *self.pages.schema.names, *self.sessions.schema.names
        )

    def _with_keys(self, batch: DataFrame) -> DataFrame:
        # The join salt reads every column, so Spark cannot prune those the fact table omits.
        fact_cols = (name for name in self.facts.schema.names if name in batch.columns)
        df = batch = batch.select(*fact_cols, "page", "session_id")
        for dim in (self.pages, self.sessions):
            key, natural_key = dim.key
            can_broadcast = fits_broadcast(dim.versions().select(natural_key, key))
            df = lookup_join(
                df,
                dim.read().select(natural_key, key),
                [natural_key],
                can_broadcast,
                batch,
            )
            df = df.fillna(UNKNOWN_KEY, [key])
        return df

    def _totals_with(self, facts: DataFrame) -> DataFrame:
        return (
            facts.where(col("session_key") != UNKNOWN_KEY)
            .groupBy("session_key")
            .agg(count("*").alias("added"), F.min("ts_ms").alias("first_ms"))
            .join(self.sessions.read(), "session_key")
            .withColumn(
                "session_requests", expr("coalesce(session_requests, 0) + added")
            )
            .withColumn("session_first_ms", least("session_first_ms", "first_ms"))
        )


def _new_dimension_rows(batch: DataFrame, dim: KeyedTable) -> DataFrame:
    """Return natural keys missing from a dimension, with surrogate keys above its current max."""
    (key, natural_key), existing = dim.key, dim.versions()
    max_key = existing.agg(F.max(key)).first()[0] or UNKNOWN_KEY
    incoming = batch.select(natural_key).distinct()
    new_rows = incoming.join(
        existing, incoming[natural_key].eqNullSafe(existing[natural_key]), "left_anti"
    )
    new_key = monotonically_increasing_id() + max_key + 1
    return new_rows.withColumn(
        key, when(isnull(natural_key), UNKNOWN_KEY).otherwise(new_key)
    )


def load_request_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Load new requests into a fact table, with stable surrogate keys for pages and sessions."""
    folder = output_folder(spark, output, "load_request_warehouse")
    warehouse = Warehouse(
        spark, folder, SectionLookup(read_table(spark, data_dir, "url_sections"))
    )
    for batch, load_id in iter_new_loads(
        spark, data_dir, f"{folder}/loaded_files", loads
    ):
        warehouse.merge(batch, load_id)
    warehouse.validate()
    return warehouse.joined()


JOBS = [load_request_warehouse]
