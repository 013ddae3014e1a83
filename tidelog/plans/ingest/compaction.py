"""Small-file compaction of hourly partitions, to keep reads fast as the request table grows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    row_number,
    unix_millis,
)

from tidelog.functions.columns import all_not_null
from tidelog.functions.times import HOUR_MS, floor_to
from tidelog.operators.joins import BYTES_PER_FIELD
from tidelog.sinks.parquet import write_marked
from tidelog.sources.tables import SCHEMAS
from tidelog.storage import Storage
from tidelog.workspace import materialize, unique_name

ROWS_PER_FILE = 4_000_000
# Each file is sorted by one task in memory, where rows take about ten times their on-disk size.
SORTED_BYTES_PER_FILE = 256 * 2**20
MIN_ROWS_PER_FILE = 100_000
# Overhead that duplicates may add to a task's sort: roughly what dropping the hour column saves.
MAX_SORT_DUPLICATE_RATIO = 0.03
CONCURRENT_HOURS = 4


@dataclass(frozen=True)
class HourPartitionStats:
    """Statistics for an hourly partition before compaction.

    Attributes:
        requests: Number of distinct ``seq`` values.
        size: Estimated in-memory size of the distinct requests, in bytes.
        most_copies: Maximum number of duplicates of any request, excluding the original.
    """

    hour_ms: int | None
    files_before: int
    rows_before: int
    requests: int
    size: int
    most_copies: int


class HourlyRequestTable:
    """A request table partitioned by UTC arrival hour, stored as ``write=<name>/hour_ms=<ms>``.

    A write becomes visible once Spark adds its ``_SUCCESS`` marker. A compaction records which
    writes it replaces in a partition, so the swap is atomic and concurrent loads are preserved.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._files = Storage(spark, path)

    def append(self, requests: DataFrame) -> None:
        """Append a batch of ``weblog_records``."""
        hour_ms = floor_to(unix_millis("arrived_at"), HOUR_MS)
        self._write(requests.withColumn("hour_ms", hour_ms), "load")

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(
            [folder for folders in self._hours().values() for folder in folders]
        )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[HourPartitionStats]:
        """Deduplicate and rewrite partitions with new loads, and return their pre-compaction stats.

        Replaced files are never read again. They are deleted if this instance wrote them.
        """

        def compact_partition(folders: list[str]) -> HourPartitionStats:
            df = self._scan(folders)
            stats = _collect_hour_stats(df, _parse_partition_hour(folders[0]))
            deduped = _deduplicate_hour(
                df, stats, _target_file_count(stats, rows_per_file)
            )
            self._write(
                deduped.sortWithinPartitions("hour_ms", "arrived_at"), "merged", folders
            )
            for folder in folders:
                self._files.release(folder)
            return stats

        pending = [
            dirs for dirs in self._hours().values() if any("=load-" in d for d in dirs)
        ]
        with ThreadPoolExecutor(CONCURRENT_HOURS) as pool:
            return list(pool.map(compact_partition, pending))

    def _hours(self) -> dict[str, list[str]]:
        """Map each hourly partition to its committed directories, excluding replaced ones."""
        committed = set(self._files.names("write=*/_SUCCESS"))
        markers = (
            path.split("/_replaces/")
            for path in self._files.matches("write=*/_replaces/*/*")
        )
        replaced = {folder for write_dir, folder in markers if write_dir in committed}
        folders_by_hour = defaultdict(list)
        for folder in self._files.matches("write=*/hour_ms=*"):
            write_dir, hour_dir = folder.split("/")
            if write_dir in committed and folder not in replaced:
                folders_by_hour[hour_dir].append(folder)
        return folders_by_hour

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{SCHEMAS['weblog_records']}, hour_ms bigint"
        reader = self.spark.read.schema(schema).option("basePath", self._files.root)
        if not folders:
            # Use an empty file scan so that the ``_metadata`` column is still available.
            return self.spark.read.schema(schema).parquet()
        return reader.parquet(*map(self._files.path, folders)).drop("write")

    def _write(
        self, df: DataFrame, kind: str, replaced_folders: Sequence[str] = ()
    ) -> None:
        write_dir = f"write={unique_name(kind)}"
        path = self._files.claim(write_dir)
        for folder in replaced_folders:
            self._files.make_folder(f"{write_dir}/_replaces/{folder}")
        write_marked(df, path, ["hour_ms"])


def _parse_partition_hour(folder: str) -> int | None:
    """Parse the hour from a partition path, or return None for the null arrival time partition."""
    value = folder.rpartition("=")[2]
    return int(value) if value.lstrip("-").isdigit() else None


def _collect_hour_stats(df: DataFrame, hour_ms: int | None) -> HourPartitionStats:
    """Collect a partition's statistics in one pass, for both file sizing and reporting."""
    row_text = concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
    row_bytes = octet_length(row_text) + BYTES_PER_FIELD * len(df.columns)
    seq_stats = df.groupBy("seq").agg(
        count("*").alias("rows"), F.max(row_bytes).alias("bytes")
    )
    totals = seq_stats.agg(
        F.sum("rows"), count("*"), F.sum("bytes"), F.max("rows") - 1
    ).first()
    return HourPartitionStats(hour_ms, len(df.inputFiles()), *totals)


def _target_file_count(hour: HourPartitionStats, rows_per_file: int) -> int:
    """Compute a partition's output file count from its request count and in-memory size.

    The size-based count is capped so that it never produces tiny files or adds to the file count.
    """
    max_files = min(math.ceil(hour.requests / MIN_ROWS_PER_FILE), hour.files_before)
    files_by_size = min(math.ceil(hour.size / SORTED_BYTES_PER_FILE), max_files)
    return max(math.ceil(hour.requests / rows_per_file), files_by_size)


def _deduplicate_hour(
    df: DataFrame, hour: HourPartitionStats, num_files: int
) -> DataFrame:
    """Deduplicate an hour's rows and repartition them into one partition per output file.

    Duplicates are normally dropped during the sort that each file already requires. If they would
    inflate that sort too much, a separate shuffle removes them using map-side aggregation.
    """
    duplicates_per_file = (
        hour.rows_before - hour.requests
    ) / num_files + hour.most_copies
    if duplicates_per_file > MAX_SORT_DUPLICATE_RATIO * hour.requests / num_files:
        return df.distinct().repartition(num_files, "seq")
    rows = df.drop("hour_ms").repartition(num_files, "seq")
    window = Window.partitionBy("arrived_at", *rows.drop("arrived_at").columns).orderBy(
        "seq"
    )
    deduped = (
        rows.withColumn("nth", row_number().over(window)).where("nth = 1").drop("nth")
    )
    return deduped.withColumn("hour_ms", lit(hour.hour_ms).cast("bigint"))


def compact_and_report(table: HourlyRequestTable) -> DataFrame:
    """Compact a table and report each partition's row and file counts before and after."""
    schema = pa.schema(
        dict.fromkeys(("hour_ms", "rows_before", "files_before"), pa.int64())
    )
    compaction_stats = pa.Table.from_pylist(
        [asdict(stats) for stats in table.compact()], schema
    )
    stats_before = table.spark.createDataFrame(compaction_stats)
    stats_after = materialize(
        table.read()
        .withColumn("starts_file", col("_metadata.row_index") == 0)
        .where(all_not_null("hour_ms"))
        .groupBy("hour_ms")
        .agg(
            count("*").alias("rows_after"),
            count_distinct("session_id").alias("sessions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count_if("starts_file").alias("files_after"),
        )
    )
    # Partitions that were not rewritten have the same counts before and after.
    return stats_after.join(stats_before, "hour_ms", "left").select(
        "hour_ms",
        coalesce("rows_before", "rows_after").alias("rows_before"),
        *("rows_after", "sessions", "first_seq", "last_seq"),
        coalesce("files_before", "files_after").alias("files_before"),
        "files_after",
    )
