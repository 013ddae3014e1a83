"""Test the JDBC sink using the embedded Derby database bundled with Spark."""

from __future__ import annotations

import sqlite3
from contextlib import closing, contextmanager
from dataclasses import replace
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.builders import make_df, sample
from tests.comparing import assert_matches_sql_definition, sorted_rows
from tidelog.session import configured
from tidelog.sinks.database import Database, DatabaseTable, upsert_statement
from tidelog.sinks.stats import METRICS, StatsTable
from tidelog.streaming.stats import stats_stream

SCHEMA = "id bigint, n int"


@pytest.fixture
def database(spark):
    return replace(Database.embedded(spark), retry_wait_s=0)


@pytest.fixture
def outage(monkeypatch):
    """Return a function that makes the first N JDBC writes fail after writing their rows."""
    original_jdbc, attempts = DataFrameWriter.jdbc, []

    def inject_failures(failures: int) -> list[str]:
        def flaky_jdbc(writer, url, table, *args):
            original_jdbc(writer, url, table, *args)
            attempts.append(table)
            if len(attempts) <= failures:
                raise PySparkException("connection lost")

        monkeypatch.setattr(DataFrameWriter, "jdbc", flaky_jdbc)
        return attempts

    return inject_failures


def test_upserts_span_multiple_write_batches(spark, database):
    for start, n in ((0, 1), (300, 2), (300, 2)):
        updates_df = spark.range(start, start + 450).selectExpr("id", f"{n} AS n")
        DatabaseTable(spark, database, "counts", SCHEMA, key=["id"]).upsert(updates_df)
    stored_df = DatabaseTable(spark, database, "counts", SCHEMA, key=["id"]).read()
    assert sorted_rows(stored_df) == [
        (key, 1 if key < 300 else 2) for key in range(750)
    ]


def test_write_is_retried_five_times(spark, database, outage):
    table = DatabaseTable(spark, database, "counts", SCHEMA, key=["id"])
    attempts = outage(failures=5)
    table.upsert(make_df(spark, SCHEMA, [(1, 1)]))
    assert len(attempts) == 6
    assert sorted_rows(table.read()) == [(1, 1)]


def test_exhausted_retries_leave_table_unchanged(spark, database, outage):
    table = DatabaseTable(spark, database, "counts", SCHEMA, key=["id"])
    outage(failures=6)
    with pytest.raises(PySparkException, match="connection lost"):
        table.upsert(make_df(spark, SCHEMA, [(1, 1)]))
    assert sorted_rows(table.read()) == []


@pytest.mark.parametrize(
    ("vendor", "same_syntax"), [("mysql", sqlite3), ("postgresql", duckdb)]
)
def test_vendor_upsert_statement_inserts_and_updates(vendor, same_syntax):
    with closing(same_syntax.connect(":memory:")) as connection:
        for name, values in {
            "counts": "(1, 1), (2, 1)",
            "stage": "(2, 0), (3, 5)",
        }.items():
            connection.execute(f"CREATE TABLE {name} (id INT PRIMARY KEY, n INT)")
            connection.execute(f"INSERT INTO {name} VALUES {values}")
        connection.execute(
            upsert_statement(vendor, "counts", "stage", ["id", "n"], ["id"])
        )
        stored = connection.execute("SELECT * FROM counts ORDER BY id").fetchall()
    assert stored == [(1, 1), (2, 0), (3, 5)]


def test_connection_settings_load_from_session_and_repr_hides_password(spark):
    # The URL and password are dummy values for this test.
    settings = {"url": "jdbc:mysql://db.invalid/site", "password": "made-up"}
    with configured(spark, {f"spark.tidelog.jdbc.{k}": v for k, v in settings.items()}):
        database = Database.from_settings(spark)
    assert (database.vendor, database.properties) == ("mysql", {"password": "made-up"})
    assert "made-up" not in repr(database)


def test_rows_are_preserved_across_dst_fall_back(spark, database):
    jvm_timezone = spark._jvm.java.util.TimeZone
    original_timezone = jvm_timezone.getDefault()
    # Daylight saving time in Berlin ended at 01:00 UTC on 26 October 2025, repeating a local hour.
    rows = [(1_761_440_400_000 + n * 1_800_000, n, 0, 0, 0) for n in range(-2, 5)]
    jvm_timezone.setDefault(jvm_timezone.getTimeZone("Europe/Berlin"))
    try:
        table = StatsTable(spark, database)
        table.upsert(
            make_df(spark, f"ts_ms bigint, {' int, '.join(METRICS)} int", rows)
        )
        assert sorted_rows(table.read()) == rows
    finally:
        jvm_timezone.setDefault(original_timezone)
    assert sorted_rows(table.read()) == rows


def test_writes_issue_no_ddl_and_load_configured_driver(spark, database, monkeypatch):
    db_with_driver = replace(
        database, properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    )
    DatabaseTable(spark, db_with_driver, "counts", SCHEMA, key=["id"])
    statement_types = set()
    original_statement = DatabaseTable._statement

    @contextmanager
    def spy_statement(table):
        with original_statement(table) as statement:
            yield SimpleNamespace(
                execute=lambda sql: (
                    statement_types.add(sql.split()[0]),
                    statement.execute(sql),
                )
            )

    monkeypatch.setattr(DatabaseTable, "_statement", spy_statement)
    DatabaseTable(spark, db_with_driver, "counts", SCHEMA, key=["id"]).upsert(
        make_df(spark, SCHEMA, [(1, 1)])
    )
    assert statement_types == {"SELECT", "MERGE", "DELETE"}
    with pytest.raises(Exception, match="no.Such"):
        DatabaseTable(
            spark,
            replace(database, properties={"driver": "no.Such"}),
            "t",
            SCHEMA,
            ["id"],
        )


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseTable(spark, database, "t; DROP TABLE t", SCHEMA, key=["id"])


def test_streaming_job_writes_to_database(spark, database, odd_site):
    assert_matches_sql_definition(
        stats_stream(spark, odd_site, target=database), "stats", odd_site
    )
