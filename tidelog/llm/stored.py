"""Save and load fitted model parameters on any storage that Spark can access."""

from __future__ import annotations

from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write a new Parquet table with one row per array. Nothing is pickled."""

    def serialize(array: ArrayLike) -> bytes:
        buffer = BytesIO()
        np.save(buffer, array, allow_pickle=False)
        return buffer.getvalue()

    table = pa.table(
        {"name": list(arrays), "content": list(map(serialize, arrays.values()))}
    )
    spark.createDataFrame(table).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``, keyed by name."""
    rows = spark.read.parquet(path).collect()
    return {row.name: np.load(BytesIO(row.content), allow_pickle=False) for row in rows}
