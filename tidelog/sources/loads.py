"""Incremental loading of the request table, processing each file and request once."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidelog.sinks.parquet import ParquetTable
from tidelog.sources.requests import from_records
from tidelog.sources.tables import SCHEMAS
from tidelog.workspace import materialize


def iter_new_loads(
    spark: SparkSession, data_dir: str, manifest_dir: str, num_ranges: int
) -> Iterator[tuple[DataFrame, str]]:
    """Yield ``(requests, load_id)`` for new or modified files, split by arrival time.

    At most ``num_ranges`` loads are yielded. The files are recorded in ``manifest_dir`` only after
    the last load is consumed, so they are reprocessed after a failed run.
    """
    manifest = ParquetTable(
        spark, manifest_dir, "path string, length bigint, modificationTime timestamp"
    )
    listing = spark.read.load(f"{data_dir}/weblog_records.parquet", "binaryFile")
    file_metadata = listing.select(*manifest.schema.names)
    new_files = materialize(
        file_metadata.join(manifest.read(), file_metadata.columns, "left_anti")
    )
    # Collecting is safe: Spark lists these files on the driver anyway in order to read them.
    file_rows = sorted(new_files.collect())
    if not file_rows:
        return
    reader = spark.read.schema(SCHEMAS["weblog_records"])
    requests = from_records(reader.parquet(*(file.path for file in file_rows)))
    digest = hashlib.sha256(repr(file_rows).encode()).hexdigest()[:16]
    min_ms, max_ms = (
        ms or 0 for ms in requests.agg(F.min("arrived_ms"), F.max("arrived_ms")).first()
    )
    bounds = {
        min_ms + (max_ms + 1 - min_ms) * n // num_ranges for n in range(num_ranges + 1)
    }
    for start, end in pairwise(sorted(bounds)):
        in_range = f"arrived_at >= timestamp_millis({start}) AND arrived_at < timestamp_millis({end})"
        yield requests.where(in_range), f"{digest}_{start}_{end}"
    manifest.append(new_files)


class RequestLedger(ParquetTable):
    """A request table with one row per ``seq``, including its ``arrived_ms`` and ``load_id``."""

    def __init__(self, spark: SparkSession, path: str, columns: str) -> None:
        super().__init__(
            spark, path, f"seq bigint, arrived_ms bigint, {columns}, load_id string"
        )

    def admit(
        self,
        requests: DataFrame,
        load_id: str,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Deduplicate the requests and append those not already in the table.

        Duplicates share an arrival time, so only existing rows in the load's time range are
        checked. ``enrich`` adds the expensive columns, which are not needed to compute that range.
        """
        if self.has_load(load_id):
            return
        min_ms, max_ms = requests.agg(F.min("arrived_ms"), F.max("arrived_ms")).first()
        existing = self.read().where(col("arrived_ms").between(min_ms, max_ms))
        incoming = enrich(requests).select(*existing.drop("load_id").columns)
        new_requests = incoming.distinct().join(existing, "seq", "left_anti")
        self.append(new_requests.withColumn("load_id", lit(load_id)), load_id)

    def missing_from(
        self, downstream_table: ParquetTable
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield ``(rows, load_id)`` for each load not yet applied to ``downstream_table``."""
        for load_id in sorted(self.loads() - downstream_table.loads()):
            yield self.read().where(col("load_id") == load_id), load_id
