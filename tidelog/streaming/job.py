"""Base classes for streaming jobs: query lifecycle, checkpoint recovery and exactly-once writes."""

from __future__ import annotations

import hashlib
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidelog.session import configured, task_count
from tidelog.sinks.parquet import KeyedTable
from tidelog.storage import Storage
from tidelog.workspace import unique_name

POLL_SECONDS = 0.05
# Applied to each query unless already set on the Spark session.
STREAM_DEFAULTS = {
    # Keyed state may outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Aggregates run in update mode, where a batch without input has nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Every micro-batch runs the same plans, so compile their generated code only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Micro-batches are cached too briefly for compression to be worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one ``output`` directory.

    A job created on the output directory of a previous run resumes from that run's checkpoint.

    Attributes:
        reads: the required source columns.
    """

    reads: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output.rstrip("/")
        self.checkpoint = Storage(spark, f"{self.output}/checkpoint")
        self._writing = threading.Lock()
        self._stopping = False

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def finish(self) -> None:
        """Signal the end of input and flush any pending results."""

    def has_run(self) -> bool:
        """Return whether the output directory contains a checkpoint from a previous run."""
        return self.checkpoint.exists("queries")

    def pin_settings(self, *settings: object) -> None:
        """Store a hash of the job class and ``settings`` in the checkpoint; raise on a mismatch."""
        digest = hashlib.sha256(
            repr((type(self).__name__, settings)).encode()
        ).hexdigest()
        marker = f"settings-{digest[:16]}"
        if set(self.checkpoint.names("settings-*")) - {marker}:
            raise ValueError(
                f"{self.output} holds state that was built under other settings"
            )
        self.checkpoint.make_folder(marker)

    @contextmanager
    def running(
        self, source: DataFrame, every: str | None
    ) -> Iterator[list[StreamingQuery]]:
        """Run the queries with trigger interval ``every`` for the duration of a ``with`` block.

        If ``every`` is None, the queries process the currently available data and then terminate.
        """
        spark = source.sparkSession
        trigger = {"processingTime": every} if every else {"availableNow": True}
        config = {
            name: spark.conf.get(name, value) for name, value in STREAM_DEFAULTS.items()
        }
        config["spark.sql.shuffle.partitions"] = str(task_count(spark))
        self._stopping = False
        with ExitStack() as cleanup:
            queries = []
            with configured(spark, config):
                for name, writer in self.writers(source.select(*self.reads)).items():
                    path = self.checkpoint.path(f"queries/{name}")
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=path)
                    )
                    cleanup.callback(self._stop, queries[-1])
            yield queries

    def run(self, source: DataFrame, every: str | None = "1 second") -> None:
        """Run until all queries terminate. If one fails, the others are stopped."""
        with self.running(source, every) as queries:
            while queries:
                queries = [
                    query
                    for query in queries
                    if not query.awaitTermination(POLL_SECONDS)
                ]

    def catch_up(self, source: DataFrame) -> None:
        """Process all data currently available in ``source``, then stop."""
        self.run(source, every=None)

    def _stop(self, query: StreamingQuery) -> None:
        """Wait for any in-flight write, prevent new writes, then stop ``query``.

        Spark cannot interrupt a write cleanly.
        """
        with self._writing:
            self._stopping = True
        query.stop()


class ForeachBatchJob(StreamJob):
    """A job that writes with ``foreachBatch`` because it needs more than a plain append."""

    @abstractmethod
    def plan(self, source: DataFrame) -> DataFrame:
        """Build the streaming transformation whose new and updated rows are passed to ``write``."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as Spark retries the batch after a failure."""

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        def write_with_lock(batch: DataFrame, batch_id: int) -> None:
            with self._writing:
                if self._stopping:
                    raise InterruptedError(
                        f"stopping; batch {batch_id} is left to the next run"
                    )
                self.write(batch, batch_id)

        writer = self.plan(source).writeStream.outputMode("update")
        return {"main": writer.foreachBatch(write_with_lock)}

    def load_id(self, batch_id: int) -> str:
        """Return the idempotency key for a micro-batch append. A new checkpoint gets new keys."""
        return f"{self._stream_name}-{batch_id}"

    @cached_property
    def _stream_name(self) -> str:
        if not self.checkpoint.names("stream-*"):
            self.checkpoint.make_folder(unique_name("stream"))
        return self.checkpoint.names("stream-*")[0]


class UpsertJob(ForeachBatchJob):
    """A streaming aggregate, kept in Spark's state store, whose changed rows are upserted.

    There is no watermark, so late data is never dropped.

    Attributes:
        table_name: the table's subdirectory within the output directory.
        schema: the table's schema.
        key: the table's primary key columns.
    """

    table_name: str
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = KeyedTable(
            spark, f"{self.output}/{self.table_name}", self.schema, self.key
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def result(self) -> DataFrame:
        return self.table.read()


def await_batch(query: StreamingQuery, batch_id: int) -> None:
    """Wait until ``query`` reports progress for ``batch_id`` or terminates. Raise if it fails."""
    while not query.awaitTermination(POLL_SECONDS):
        progress = query.lastProgress
        if progress and progress.batchId >= batch_id:
            return
