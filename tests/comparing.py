"""Helpers for comparing query results with each other and with their SQL definitions."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tidelog.definitions import load_sql_definition
from tidelog.sources.tables import SCHEMAS


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition in ``<name>.sql`` and return its result."""
    return run_sql(data_dir, load_sql_definition(name))


def assert_results_equal(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, allowing for floating-point rounding."""
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    exact_cols = [field.name for field in actual.schema if field.type != pa.float64()]
    float_cols = [name for name in actual.schema.names if name not in exact_cols]
    actual_values, expected_values = (
        Counter(sorted_rows(table.select(exact_cols))) for table in (actual, expected)
    )
    assert (
        not actual_values - expected_values
    ), f"unexpected rows such as {list(actual_values - expected_values)[:3]}"
    assert (
        not expected_values - actual_values
    ), f"missing rows such as {list(expected_values - actual_values)[:3]}"
    for name in float_cols:
        actual_values, expected_values = (
            [row[-1] for row in sorted_rows(table.select([*exact_cols, name]))]
            for table in (actual, expected)
        )
        assert actual_values == [
            x if x is None else pytest.approx(x, rel=1e-9) for x in expected_values
        ], name


def assert_matches_sql_definition(result: DataFrame, name: str, data_dir: str) -> None:
    assert_results_equal(result, run_sql_definition(name, data_dir))
