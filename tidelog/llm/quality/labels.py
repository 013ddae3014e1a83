"""Validation and deduplication of quality labels for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, quality)`` row for each document whose labels are all 0 or all 1.

    Rows with a null ID, or a null or non-binary label, are ignored. Duplicate rows count once.
    """
    return (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .where("lowest = highest")
        .selectExpr("doc_id", "CAST(lowest AS int) AS quality")
    )
