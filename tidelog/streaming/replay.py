"""Replay a retained table through a streaming job in arrival order.

A file stream reads whole files, and a table's files can be in any order. The columns that the job
reads are therefore first range-partitioned by arrival time into *slices* of about equal row count,
which are fed to the stream one at a time. No row is added, changed or dropped.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, percentile_approx, unix_millis

from tidelog.operators.ordered import assign_range_buckets
from tidelog.session import configured, fixed_task_count, task_count
from tidelog.sources.tables import stream_files
from tidelog.storage import Storage
from tidelog.streaming.job import StreamJob
from tidelog.workspace import scratch_folder

SLICES_SETTING = "spark.tidelog.replay.minSlices"
DEFAULT_MIN_SLICES = 3
# Larger tables are split into more slices to keep each micro-batch sized to the cluster.
MAX_ROWS_PER_TASK = 1_000_000
# Spark cannot coalesce state store partitions, so a small replay starts with fewer.
MIN_ROWS_PER_TASK = 10_000
SLICING_CONFIG = {
    # Small row groups let many tasks read one slice in parallel.
    "parquet.block.size": str(4 * 2**20),
    # A task that covers few slices writes them concurrently instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


class ReplayFeed:
    """Feeds a table to a file stream, one range of ``arrived_at`` at a time.

    Attributes:
        stream: the streaming DataFrame of the rows delivered so far.
        tasks: the number of shuffle partitions, sized for one slice.
    """

    def __init__(self, retained: DataFrame, folder: str) -> None:
        spark = retained.sparkSession
        self._files = Storage(spark, folder)
        self._files.make_folder("arrived")
        self.stream = stream_files(spark, self._files.path("arrived"), retained.schema)

        num_rows = retained.count()
        num_slices = max(
            int(spark.conf.get(SLICES_SETTING, str(DEFAULT_MIN_SLICES))),
            math.ceil(num_rows / (MAX_ROWS_PER_TASK * task_count(spark))),
        )
        self.tasks = fixed_task_count(
            spark, num_rows // num_slices, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
        )
        if num_rows:
            arrived_ms = unix_millis("arrived_at")
            quantiles = [(n + 1) / num_slices for n in range(num_slices)]
            (bounds,) = retained.agg(
                percentile_approx(arrived_ms, quantiles, 20 * num_slices)
            ).first()
            sliced = assign_range_buckets(
                retained, array(arrived_ms), [[ms] for ms in bounds[:-1]], "slice"
            )
            with configured(spark, SLICING_CONFIG):
                sliced.write.partitionBy("slice").parquet(self._files.path("due"))
        self._due = deque(self._files.numbers("due/slice=*"))

    def deliver_next(self) -> bool:
        """Add the next slice to the stream. Return False if none is left."""
        if not self._due:
            return False
        slice_id = self._due.popleft()
        self._files.move(f"due/slice={slice_id}", f"arrived/{slice_id}")
        return True

    def run_to_end(self, job: StreamJob) -> None:
        """Run ``job`` on each remaining slice as a micro-batch, resuming from its checkpoint."""
        while self.deliver_next():
            job.catch_up(self.stream)
        job.finish()


@contextmanager
def open_replay(retained: DataFrame, job: StreamJob) -> Iterator[ReplayFeed]:
    """Yield a feed of ``retained`` for a new ``job``, and delete the staged copy on exit."""
    if job.has_run():
        raise FileExistsError(
            f"a replay needs a new output folder, but {job.output} is in use"
        )
    with scratch_folder(job.spark, "replay") as folder:
        feed = ReplayFeed(retained.select(*job.reads), folder)
        with configured(job.spark, {"spark.sql.shuffle.partitions": str(feed.tasks)}):
            yield feed


def replay(retained: DataFrame, job: StreamJob) -> DataFrame:
    """Run a new ``job`` over all of ``retained`` and return its result.

    The job is stopped after every micro-batch and resumed from its checkpoint for the next.
    """
    with open_replay(retained, job) as feed:
        feed.run_to_end(job)
    return job.result()
