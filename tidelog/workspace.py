"""Helpers for keeping intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidelog.session import is_local
from tidelog.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tidelog-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(purpose: str) -> str:
    """Return a unique folder name prefixed with ``purpose``."""
    return f"{purpose}-{uuid.uuid4().hex[:16]}"


def output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return a job's output path: ``output`` if given, else a unique path in the shared folder."""
    return (output or f"{shared_folder(spark)}/{unique_name(purpose)}").rstrip("/")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder in shared storage and delete it when the ``with`` block exits."""
    storage = Storage(spark, shared_folder(spark))
    name = unique_name(purpose)
    folder = storage.claim(name)
    try:
        yield folder
    finally:
        storage.release(name)


def materialize(rows: DataFrame, eager: bool = True) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage with a reliable checkpoint.

    If ``eager`` is false, the query plan is truncated now and computation is left to the next job.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint(eager)


@contextmanager
def loop_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to temporary Parquet files and reads it back.

    The function and its results are valid only within the ``with`` block.

    Use this instead of ``materialize`` for iterative self-joins. A checkpoint inherits its plan's
    size estimate, which each iteration squares, until the planner spends hours multiplying it.
    A Parquet table's estimate comes from its file sizes.
    """
    with scratch_folder(spark, "loop") as folder:

        def write_and_reload(df: DataFrame) -> DataFrame:
            path = f"{folder}/{unique_name('pass')}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield write_and_reload


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
