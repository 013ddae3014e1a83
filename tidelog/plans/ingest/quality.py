"""Field-level data quality profiling for the request feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lit

from tidelog.functions.columns import explode_rows
from tidelog.functions.fields import duration_ms, status
from tidelog.functions.lines import TEXT_FIELDS
from tidelog.functions.times import HOUR_MS, floor_to
from tidelog.sources.requests import read_records


def _is_invalid(field: str) -> Column:
    if field == "response_code":
        return isnull(status())
    if field == "response_time":
        return isnull(duration_ms())
    return col(field).contains(" ")


def profile_fields(requests: DataFrame) -> DataFrame:
    """Count null, empty, invalid and distinct values per text field and arrival hour."""
    unpivoted = requests.select(
        floor_to("arrived_ms", HOUR_MS).alias("hour_ms"),
        explode_rows(
            {"field": lit(name), "value": name, "invalid": _is_invalid(name)}
            for name in TEXT_FIELDS
        ),
    )
    return (
        unpivoted.groupBy("hour_ms", "field", "value", "invalid")
        .agg(count("*").alias("n"))
        .groupBy("hour_ms", "field")
        .agg(
            expr("sum(n) AS total"),
            expr("sum(if(value IS NULL, n, 0)) AS null_values"),
            expr("sum(if(value = '', n, 0)) AS empty_values"),
            expr("sum(if(value <> '' AND invalid, n, 0)) AS invalid_values"),
            expr("count(value) AS distinct_values"),
            expr("max(length(value)) AS max_length"),
        )
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly null, empty and invalid value counts for each field of the request feed."""
    return profile_fields(read_records(spark, data_dir))


JOBS = [field_quality_profile]
