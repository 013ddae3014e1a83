"""Streaming jobs that journal their input and recompute the results each micro-batch affects.

Spark's built-in stateful operators are used wherever they can express a job. They cannot when a
result depends on the order of a session's requests and any row may be late: a watermark drops such
rows, and a per-key state function sends all rows of a hot session through one Python task.

These jobs append a narrow projection of each micro-batch to a *journal*, a regular table
partitioned by the last time at which each row can affect a result. A micro-batch reads back only
the rows still relevant at its earliest arrival, applies the batch operators, and writes the
changes. A late row only extends the lookback, so the result matches a batch run regardless of how
the input is batched or ordered.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from tidelog.functions.times import HOUR_MS, floor_to
from tidelog.operators.joins import fits_broadcast, lookup_join
from tidelog.sinks.parquet import ChangeTable, ParquetTable, compute_changes
from tidelog.streaming.job import ForeachBatchJob
from tidelog.workspace import cached

log = logging.getLogger(__name__)

MIN_TIME_MS = -(2**61)
MAX_TIME_MS = 2**61
# How long a job waits for lagging shards before it reports the absence of an event.
GRACE_MS = 60_000
# Keys are rebroadcast for each micro-batch, which is only worthwhile for a small key set.
MAX_BROADCAST_KEY_BYTES = 2**20


@dataclass(frozen=True)
class BatchTimeBounds:
    """A micro-batch's earliest arrival, and the stream's latest arrival before and after it."""

    load_id: str
    earliest_ms: int
    before_ms: int
    latest_ms: int
    cleanup: ExitStack = field(default_factory=ExitStack)

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the micro-batch has been processed."""
        return self.cleanup.enter_context(cached(df))


@dataclass(frozen=True)
class BatchArrivals:
    """The valid rows of a micro-batch, and their earliest and latest arrival times, if any."""

    rows: DataFrame
    earliest_ms: int | None
    latest_ms: int | None


@contextmanager
def admitted(
    batch: DataFrame, unfit: Column, side_table: ParquetTable | None, load_id: str
) -> Iterator[BatchArrivals]:
    """Cache a micro-batch, append rows matching ``unfit`` to ``side_table`` and yield the rest."""
    unfit = unfit.eqNullSafe(True)
    with cached(batch):
        valid_arrival = when(~unfit, col("arrived_ms"))
        earliest_ms, latest_ms, rejected_count = batch.agg(
            F.min(valid_arrival), F.max(valid_arrival), count_if(unfit)
        ).first()
        if rejected_count:
            side_table.append_batch(batch.where(unfit), load_id)
        yield BatchArrivals(batch.where(~unfit), earliest_ms, latest_ms)


class JournaledJob(ForeachBatchJob):
    """Base class for jobs that keep a journal in ``<output>/journal``.

    A journal partition ``until_hour=<ms>`` is read only to process rows that arrived before the end
    of that hour. It may be expired once no shard can lag that far.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._journal_path = f"{self.output}/journal"
        self._journal: ParquetTable | None = None

    @abstractmethod
    def plan(self, source: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs, including ``arrived_ms``."""

    def refusal(self) -> tuple[Column, ParquetTable | None]:
        """Return the predicate for rejected rows and the table that stores them."""
        return lit(False), None

    @abstractmethod
    def advance(self, df: DataFrame, step: BatchTimeBounds) -> DataFrame:
        """Write the changes caused by ``df`` and return its journal entries, with ``until_ms``."""

    def journal_since(self, time_ms: int, schema: StructType) -> DataFrame:
        """Read earlier micro-batches' journal entries with ``until_ms`` at or after ``time_ms``."""
        recent = self._journal_of(schema).read_from(time_ms - time_ms % HOUR_MS)
        return recent.where(col("until_ms") >= time_ms).drop("until_hour")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self._refuse_if_finished(self._latest_before(batch_id))
        with admitted(batch, *self.refusal(), self.load_id(batch_id)) as arrivals:
            self.receive(arrivals, batch_id)

    def receive(self, arrivals: BatchArrivals, batch_id: int) -> None:
        """Process one micro-batch. The journal is written last and acts as the commit marker."""
        before_ms = self._latest_before(batch_id)
        self._refuse_if_finished(before_ms)
        if arrivals.earliest_ms is None:
            return
        latest_ms = max(before_ms, arrivals.latest_ms)
        step = BatchTimeBounds(
            self.load_id(batch_id), arrivals.earliest_ms, before_ms, latest_ms
        )
        self._take(arrivals.rows, step)
        self._note_latest(batch_id, step.latest_ms)
        log.info(
            "%s: batch %d done, arrivals up to %d",
            self.output,
            batch_id,
            step.latest_ms,
        )

    def _refuse_if_finished(self, before_ms: int) -> None:
        if before_ms == MAX_TIME_MS:
            raise RuntimeError(
                f"the job in {self.output} was finished and takes no more input"
            )

    def _take(self, df: DataFrame, step: BatchTimeBounds) -> None:
        if not ParquetTable(self.spark, self._journal_path, StructType()).has_load(
            step.load_id
        ):
            with step.cleanup:
                entries = self.advance(df, step)
                by_hour = entries.withColumn(
                    "until_hour", floor_to("until_ms", HOUR_MS)
                )
                self._journal_of(entries.schema).append_batch(by_hour, step.load_id)

    def _journal_of(self, schema: StructType) -> ParquetTable:
        if self._journal is None:
            table_schema = StructType(list(schema)).add("until_hour", "long")
            self._journal = ParquetTable(
                self.spark, self._journal_path, table_schema, ["until_hour"]
            )
        return self._journal

    def _latest_before(self, batch_id: int) -> int:
        markers = (
            map(int, name.split("_")) for name in self.checkpoint.names("latest/*")
        )
        return max(
            (time_ms for marker_id, time_ms in markers if marker_id < batch_id),
            default=MIN_TIME_MS,
        )

    def _note_latest(self, batch_id: int, time_ms: int) -> None:
        """Write a ``<batch>_<time>`` marker. Keep the previous one for micro-batch retries."""
        marker = f"latest/{batch_id:012d}_{time_ms}"
        if not self.checkpoint.exists(marker):
            self.checkpoint.claim(marker)
            self.checkpoint.make_folder(marker)
        for name in self.checkpoint.names("latest/*")[:-2]:
            self.checkpoint.release(f"latest/{name}")


class RetractableFindingsJob(JournaledJob):
    """Emits findings per ``key`` and retracts those that a late row invalidates.

    Only the keys affected by a micro-batch are recomputed. Their findings are computed with and
    without the new rows, and the difference is appended to a ``ChangeTable``.

    Attributes:
        key: the grouping column.
        entry_schema: the schema of the journal.
        table_name: the subdirectory of the output directory that stores the findings.
        schema: the schema of a finding.
        waits: whether findings have a ``due_ms``, which arrival time must pass by ``grace_ms``
            before they are emitted. It is the earliest ``until_ms`` of their journal entries.
    """

    key: str
    entry_schema: str
    table_name: str
    schema: str
    waits = False

    def __init__(
        self, spark: SparkSession, output: str, grace_ms: int = GRACE_MS
    ) -> None:
        super().__init__(spark, output)
        self.grace_ms = grace_ms
        self.table = ChangeTable(spark, f"{self.output}/{self.table_name}", self.schema)

    @abstractmethod
    def entries(self, df: DataFrame) -> DataFrame:
        """Convert new rows to journal entries."""

    @abstractmethod
    def findings(self, entries: DataFrame) -> DataFrame:
        """Compute the findings for the given journal entries."""

    def history(self, df: DataFrame, step: BatchTimeBounds) -> DataFrame:
        """Read the journal entries relevant to the new rows or to findings that become due."""
        affected = self.entries(df)
        since_ms = step.earliest_ms
        if self.waits:
            since_ms = min(since_ms, step.before_ms - self.grace_ms)
        recent = self.journal_since(since_ms, StructType.fromDDL(self.entry_schema))
        if self.waits:
            becomes_due = col("until_ms").between(
                step.before_ms - self.grace_ms, step.latest_ms - self.grace_ms
            )
            affected = affected.unionByName(recent.where(becomes_due))
        return self.of_keys(recent, step.cache(affected.select(self.key).distinct()))

    def of_keys(self, entries: DataFrame, keys: DataFrame) -> DataFrame:
        """Join ``entries`` to the cached ``keys`` and return the matches, with columns of both."""
        keys = keys.withColumn("is_touched", lit(True))
        is_small = fits_broadcast(keys, MAX_BROADCAST_KEY_BYTES)
        joined = lookup_join(
            entries,
            keys if is_small else keys.hint("merge"),
            [self.key],
            small=is_small,
        )
        return joined.where("is_touched")

    def can_revise(self, step: BatchTimeBounds) -> bool:
        """Return whether the micro-batch's history can contain findings already written."""
        return True

    def to_journal(
        self, new_entries: DataFrame, before: DataFrame, after: DataFrame
    ) -> DataFrame:
        """Return the rows to journal, given the new entries and the findings before and after."""
        return new_entries

    def advance(self, df: DataFrame, step: BatchTimeBounds) -> DataFrame:
        new_entries = self.entries(df)
        old_entries = step.cache(self.history(df, step).select(*new_entries.columns))

        after = self.findings(old_entries.union(new_entries))
        before = self.findings(old_entries) if self.can_revise(step) else after.limit(0)
        changes = compute_changes(
            self._due(before, step.before_ms), self._due(after, step.latest_ms)
        )
        if not step.cache(changes).isEmpty():
            self.table.append_batch(changes, step.load_id)
        return self.to_journal(new_entries, before, after)

    def finish(self) -> None:
        """Flush the findings that are not yet due and mark the job as finished."""
        before_ms = self._latest_before(MAX_TIME_MS)
        if before_ms == MAX_TIME_MS:
            return
        if self.waits:
            due_ms = before_ms - self.grace_ms
            recent = self.journal_since(due_ms, StructType.fromDDL(self.entry_schema))
            pending = self._due(
                self.findings(recent).where(col("due_ms") >= due_ms), MAX_TIME_MS
            )
            self.table.append(compute_changes(pending.limit(0), pending), "end")
        self.checkpoint.make_folder(f"latest/-1_{MAX_TIME_MS}")

    def result(self) -> DataFrame:
        return self.table.read()

    def _due(self, findings: DataFrame, latest_ms: int) -> DataFrame:
        if self.waits:
            findings = findings.where(col("due_ms") < latest_ms - self.grace_ms)
        return findings.select(*self.table.columns)
