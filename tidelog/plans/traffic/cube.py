"""Hourly traffic cube for the dashboard, including all subtotals.

Distinct session counts are not additive, so ``DataFrame.cube`` would shuffle each session once per
subtotal it belongs to. Instead, the 36 combinations of area, verb and outcome are encoded as a
bitmask. Each session is shuffled once per hour with the bitmask of its combinations, and is counted
in every cube row whose bitmask overlaps it.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    when,
    zeroifnull,
)

from tidelog.functions.columns import explode_rows, all_not_null
from tidelog.functions.fields import is_error
from tidelog.functions.times import HOUR_MS, floor_to
from tidelog.sources.requests import read_records

# Labels shown on the dashboard. The last label of each dimension is the catch-all.
DIMENSIONS = {
    "area": ("/main", "/doc", "/sub", "other"),
    "verb": ("GET", "POST", "other"),
    "outcome": ("error", "ok", "unknown"),
}
SUBTOTAL_LABEL = "all"


def hourly_cube(requests: DataFrame) -> DataFrame:
    """Count requests and distinct sessions by hour, area, method and outcome.

    Subtotals are labelled ``all``.
    """
    encoded_requests = (
        requests.where(all_not_null("ts_ms"))
        .withColumns(
            {"hour_ms": floor_to("ts_ms", HOUR_MS), "bit": _combination_index()}
        )
        .withColumn("bits", expr("shiftleft(1L, bit)"))
    )
    request_counts = encoded_requests.groupBy("hour_ms", "bits").agg(
        count_distinct("seq").alias("requests")
    )
    session_counts = (
        encoded_requests.where(all_not_null("session_id"))
        .groupBy("hour_ms", "session_id")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("hour_ms", "bits")
        .agg(count("*").alias("sessions"))
    )
    return (
        request_counts.unionByName(session_counts, allowMissingColumns=True)
        .select("*", _explode_cube_rows())
        .where("bits & covered_bits <> 0")
        .groupBy("hour_ms", *DIMENSIONS)
        .agg(
            F.sum("requests").alias("requests"),
            zeroifnull(F.sum("sessions")).alias("sessions"),
        )
    )


def _combination_index() -> Column:
    """Return the index of a request's labels in the Cartesian product of ``DIMENSIONS``."""
    predicates = {
        "area": col("url").startswith,
        "verb": lambda label: col("method") == label,
        "outcome": lambda label: is_error() == (label == "error"),
    }
    index = lit(0)
    for dimension, (*labels, _) in DIMENSIONS.items():
        matches = (
            when(predicates[dimension](label), i) for i, label in enumerate(labels)
        )
        index = index * len(DIMENSIONS[dimension]) + coalesce(
            *matches, lit(len(labels))
        )
    return index


def _explode_cube_rows() -> Column:
    """Return a generator column with each possible cube row's labels and ``covered_bits`` mask."""
    masks_by_labels: dict[tuple[str, ...], int] = {}
    for bit, combination in enumerate(product(*DIMENSIONS.values())):
        for labels in product(*((label, SUBTOTAL_LABEL) for label in combination)):
            masks_by_labels[labels] = masks_by_labels.get(labels, 0) | 1 << bit
    return explode_rows(
        dict(zip([*DIMENSIONS, "covered_bits"], map(lit, [*labels, mask]), strict=True))
        for labels, mask in masks_by_labels.items()
    )


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly requests and sessions by site area, method and outcome, with subtotals."""
    return hourly_cube(read_records(spark, data_dir))


JOBS = [traffic_cube]
