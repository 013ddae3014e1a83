"""Parquet tables whose writes can be retried after a crash without losing or duplicating rows.

Every write goes to a new folder ``generation=<g>/commit=<n>`` and is committed once Spark adds its
``_SUCCESS`` marker. The cost of a write therefore depends only on its own rows, and a failed write
leaves the table unchanged. Overwriting the table starts a new generation; older generations are
never read again. Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import LongType, StructField, StructType

from tidelog.storage import Storage

# Compact a keyed table after this many commits to bound read amplification.
COMMITS_PER_GENERATION = 256
# Large tables defer compaction until there is one commit per this many bytes, which bounds the
# amortized compaction cost per write.
COMPACTED_BYTES_PER_COMMIT = 256 * 2**20
# Tiered compaction of streaming commits: how many to merge at once, and the number of levels.
COMMITS_PER_MERGE = 8
MERGE_LEVELS = 5
CHANGE_COLUMN = "_change"

_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def write_marked(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` as Parquet to a new folder and add a ``_SUCCESS`` marker on completion."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(folder, mode="append", partitionBy=list(partition_by) or None)


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class ParquetTable:
    """A Parquet table that supports appends and full overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._files = Storage(spark, path)
        self._last_commits: dict[int, int] = {}
        self._outdated: list[str] = []

    def loads(self) -> set[str]:
        """Return the IDs of the committed loads."""
        done_ids = set(self._files.names("_loads/*/done"))
        return done_ids | set(
            filter(self.has_load, set(self._files.names("_loads/*")) - done_ids)
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""
        if not _LOAD_ID_PATTERN.fullmatch(load_id):
            raise ValueError(
                f"a load id holds only letters, digits and '_.-', not {load_id!r}"
            )
        markers = self._files.names(f"_loads/{load_id}/*")
        return "done" in markers or any(
            self._files.exists(f"{marker.replace(',', '/')}/_SUCCESS")
            for marker in markers
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append ``rows``. This is a no-op if ``load_id`` has already been committed."""
        if load_id is None:
            self._write(rows, self._next_commit())
        elif not self.has_load(load_id):
            # Record the commit path first, for recovery after a crash before the "done" marker.
            commit = self._next_commit()
            self._files.make_folder(f"_loads/{load_id}/{commit.replace('/', ',')}")
            self._write(rows, commit)
            self._files.make_folder(f"_loads/{load_id}/done")

    def append_batch(self, rows: DataFrame, load_id: str) -> None:
        """Append a streaming micro-batch and compact recent commits to limit the folder count.

        Only the latest micro-batch can be replayed, so earlier load IDs are discarded.
        """
        if not self._files.exists(f"_loads/{load_id}"):
            self._files.claim(f"_loads/{load_id}")
        self.append(rows, load_id)
        for stale_id in set(self._files.names("_loads/*")) - {load_id}:
            self._files.release(f"_loads/{stale_id}")
        self._merge_recent()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``.

        The previous generation is retained for active readers. The one before that is deleted
        if this instance created it.
        """
        previous_generation = self._generation()
        folder = f"generation={max(self._files.numbers('generation=*'), default=0) + 1}"
        self._files.claim(folder)
        self._write(rows, f"{folder}/commit=0")
        self._files.release(f"generation={previous_generation - 1}")

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._scan(self._commits()).select(*self.schema.names)

    def read_from(self, min_value: int) -> DataFrame:
        """Read partitions whose value is at least ``min_value``, without listing other files."""
        commits = set(self._commits())
        folders = self._files.matches(
            f"generation=*/commit=*/{self._partition_by[0]}=*"
        )
        partitions = [
            f
            for f in folders
            if f.rpartition("/")[0] in commits
            and _parse_partition_value(f) >= min_value
        ]
        return self._scan(partitions).select(*self.schema.names)

    def _generation(self) -> int:
        return max(self._files.numbers("generation=*/commit=0/_SUCCESS"), default=0)

    def _commits(self) -> list[str]:
        """Return the completed commits not superseded by compaction, oldest first."""
        markers = self._files.matches(f"generation={self._generation()}/commit=*/_*")
        parts = [marker.rpartition("/") for marker in markers]
        merged_from = {
            commit: int(name[6:]) for commit, _, name in parts if name[:6] == "_from-"
        }
        completed_commits = (commit for commit, _, name in parts if name == "_SUCCESS")
        active_commits, upper_bound = [], math.inf
        for commit in sorted(
            completed_commits, key=_parse_partition_value, reverse=True
        ):
            if _parse_partition_value(commit) < upper_bound:
                active_commits.append(commit)
                upper_bound = merged_from.get(commit, _parse_partition_value(commit))
        return active_commits[::-1]

    def _merge_recent(self) -> None:
        """Compact the latest commits if each covers a similar number of writes.

        Commits superseded by the previous compaction are deleted only now, to let readers finish.
        """
        commits = self._commits()
        commit_numbers = [-1, *map(_parse_partition_value, commits)][
            -COMMITS_PER_MERGE - 1 :
        ]
        levels = [
            int(math.log(b - a, COMMITS_PER_MERGE)) for a, b in pairwise(commit_numbers)
        ]
        if len(levels) == COMMITS_PER_MERGE and levels[0] <= levels[-1] < MERGE_LEVELS:
            sources = commits[-COMMITS_PER_MERGE:]
            target = self._next_commit()
            self._files.make_folder(f"{target}/_from-{commit_numbers[0] + 1}")
            self._write(
                self._scan(sources).hint("rebalance", *self._partition_by), target
            )
            for commit in self._outdated:
                self._files.release(commit)
            self._outdated = []
            self._merge_recent()
            self._outdated += sources

    def _last_commit(self, generation: int) -> int:
        """Return the highest commit number in use, cached to avoid a listing on every write."""
        last_commit = self._last_commits.get(generation)
        if last_commit is None:
            last_commit = max(
                self._files.numbers(f"generation={generation}/commit=*"), default=0
            )
        while self._files.exists(f"generation={generation}/commit={last_commit + 1}"):
            last_commit += 1
        self._last_commits = {generation: last_commit}
        return last_commit

    def _next_commit(self) -> str:
        generation = self._generation()
        commit = f"generation={generation}/commit={self._last_commit(generation) + 1}"
        # Create the folder first to reserve the commit number, even if this attempt fails.
        self._files.claim(commit)
        self._files.make_folder(commit)
        return commit

    def _write(self, rows: DataFrame, commit: str) -> None:
        typed_df = rows.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )
        write_marked(typed_df, self._files.path(commit), self._partition_by)

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("commit", LongType())])
        if not commits:
            null_cols = [lit(None).cast(f.dataType).alias(f.name) for f in schema]
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self._files.root)
        return reader.parquet(*(self._files.path(commit) for commit in commits))


class KeyedTable(ParquetTable):
    """A merge-on-read table that returns the most recently written row for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        max_commits: int = COMMITS_PER_GENERATION,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.max_commits = max_commits

    def upsert(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Upsert ``rows``, whose keys must be unique, and compact the table when due."""
        self.append(rows, load_id)
        if self._is_due_for_compaction():
            self.replace(self.read().sortWithinPartitions(*self.key))

    def read(self) -> DataFrame:
        """Return the latest row per key. Filters on key columns are pushed down to the scan."""
        commits = self._commits()
        df = self._scan(commits)
        if len(commits) > 1:
            value_cols = [name for name in self.schema.names if name not in self.key]
            df = df.groupBy(*self.key).agg(
                *(expr(f"max_by(`{name}`, commit) AS `{name}`") for name in value_cols)
            )
        return df.select(*self.schema.names)

    def versions(self) -> DataFrame:
        """Return current rows and superseded versions not yet compacted, without a shuffle."""
        return super().read()

    def _write(self, rows: DataFrame, commit: str) -> None:
        self._files.make_folder(f"_key/{','.join(self.key)}")
        super()._write(rows, commit)

    def _is_due_for_compaction(self) -> bool:
        generation = self._generation()
        commit_count = self._last_commit(generation)
        if commit_count < self.max_commits:
            return False
        compacted_bytes = self._files.size(f"generation={generation}/commit=0")
        return commit_count * COMPACTED_BYTES_PER_COMMIT >= compacted_bytes


class ChangeTable(ParquetTable):
    """A changelog table in which ``_change`` is 1 for an insert and -1 for a retraction."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, f"{schema}, {CHANGE_COLUMN} bigint")
        self.columns = self.schema.names[:-1]

    def read(self) -> DataFrame:
        """Return the current rows after applying all changes."""
        return materialize_changes(super().read())


def compute_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the inserts and retractions that transform ``before`` into ``after``."""
    return _net_changes(
        before.withColumn(CHANGE_COLUMN, lit(-1)).unionByName(
            after.withColumn(CHANGE_COLUMN, lit(1))
        )
    )


def materialize_changes(changes: DataFrame) -> DataFrame:
    """Collapse a changelog into the rows with a nonzero net change."""
    return _net_changes(changes).drop(CHANGE_COLUMN)


def _net_changes(changes: DataFrame) -> DataFrame:
    totals_df = changes.groupBy(*changes.drop(CHANGE_COLUMN).columns).agg(
        F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN)
    )
    return totals_df.where(col(CHANGE_COLUMN) != 0)


def read_current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the table at ``path``, detecting the table type automatically."""
    storage = Storage(spark, path)
    raw_df = spark.read.parquet(path)
    if not storage.names("generation=*"):
        return raw_df
    schema = raw_df.drop("generation", "commit").schema
    key_markers = storage.names("_key/*")
    if key_markers:
        return KeyedTable(spark, path, schema, key_markers[0].split(",")).read()
    df = ParquetTable(spark, path, schema).read()
    return materialize_changes(df) if CHANGE_COLUMN in df.columns else df


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the table read back from storage."""
    table = ParquetTable(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    return table.read()
