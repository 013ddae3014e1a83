"""Tests for failure recovery and idempotency of Parquet tables and their batch jobs."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.builders import T0, FakeTopic, make_df, record, make_requests_df
from tests.comparing import assert_matches_sql_definition, sorted_rows
from tidelog import catalog
from tidelog.plans.ingest.publishing import publish_weblog
from tidelog.plans.sessions.state import session_state_merge
from tidelog.plans.traffic.pages import PageTrafficTable
from tidelog.sinks import parquet
from tidelog.sinks.parquet import KeyedTable, ParquetTable
from tidelog.storage import Storage

SCHEMA = "id bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def failing_rows(spark):
    return spark.range(8).withColumn(
        "value", expr("if(id = 7, raise_error('lost'), 'partial')")
    )


def test_upsert_replaces_entire_rows(spark, output, rows):
    table = KeyedTable(spark, output, SCHEMA, key=["id"])
    assert sorted_rows(table.read()) == []
    table.upsert(rows((1, "a"), (2, "b")))
    snapshot = table.read()
    table.upsert(rows((2, None), (3, "c")))
    assert sorted_rows(table.read()) == [(1, "a"), (2, None), (3, "c")]
    assert sorted_rows(snapshot) == [(1, "a"), (2, "b")]


def test_append_is_idempotent_after_failed_load(spark, output, rows, failing_rows):
    with pytest.raises(Exception, match="lost"):
        ParquetTable(spark, output, SCHEMA).append(failing_rows, "load-1")
    for _ in range(2):
        ParquetTable(spark, output, SCHEMA).append(rows((1, "a")), "load-1")
    assert sorted_rows(ParquetTable(spark, output, SCHEMA).read()) == [(1, "a")]


def test_failed_replace_leaves_table_unchanged(spark, output, rows, failing_rows):
    table = ParquetTable(spark, output, SCHEMA)
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_rows)
    table.append(rows((2, "b")))
    assert sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_compaction_preserves_rows_and_committed_load_ids(spark, output, rows):
    table = KeyedTable(spark, output, SCHEMA, key=["id"], max_commits=2)
    for n in range(4):
        table.upsert(rows((0, f"v{n}"), (n + 1, "x")), f"load-{n}")
    table.upsert(rows((0, "v0")), "load-0")
    assert sorted_rows(table.read()) == [
        (0, "v3"),
        (1, "x"),
        (2, "x"),
        (3, "x"),
        (4, "x"),
    ]
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 1


def test_large_table_is_not_compacted_after_few_writes(
    spark, output, rows, monkeypatch
):
    monkeypatch.setattr(parquet, "COMPACTED_BYTES_PER_COMMIT", 10)
    table = KeyedTable(spark, output, SCHEMA, key=["id"], max_commits=1)
    table.replace(rows((1, "a")))
    base_files = set(table.read().inputFiles())
    table.upsert(rows((2, "b")))
    assert base_files < set(table.read().inputFiles())


def test_directory_count_stays_bounded_over_many_appends(spark, output):
    table = ParquetTable(spark, output, "id bigint")
    for n in range(200):
        table.append_batch(spark.range(n, n + 1, numPartitions=1), f"batch-{n}")
        assert len(list(Path(output).glob("*/*"))) < 40
    ParquetTable(spark, output, "id bigint").append_batch(
        spark.range(199, 200), "batch-199"
    )
    assert sorted_rows(table.read()) == [(n,) for n in range(200)]


def test_release_deletes_only_claimed_directories(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    storage = Storage(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        storage.claim("theirs")
    Path(storage.claim("ours")).mkdir()
    storage.release("theirs")
    storage.release("ours")
    assert storage.names("*") == ["theirs"]


@pytest.mark.parametrize(
    "name",
    [
        "stats",
        "quarantine_lines",
        "stats_gap_backfill",
        "metric_rollup",
        "page_traffic_incremental",
    ],
)
def test_job_rerun_is_idempotent(spark, odd_site, output, name):
    job = catalog.jobs()[name]
    job(spark, odd_site, output)
    assert_matches_sql_definition(job(spark, odd_site, output), name, odd_site)


def test_repeated_merge_preserves_session_times(spark, odd_site, output):
    first_result = sorted_rows(
        session_state_merge(spark, odd_site, output).drop("outcome")
    )
    assert (
        sorted_rows(session_state_merge(spark, odd_site, output).drop("outcome"))
        == first_result
    )


def test_late_request_updates_its_event_hour_once(spark, output):
    traffic = PageTrafficTable(spark, output)
    traffic.merge(make_requests_df(spark, [record(1, 0)]), "first")
    late_df = make_requests_df(spark, [record(2, 9e6, lag=9e6, response_code="500")])
    traffic.merge(late_df, "second")
    traffic.merge(late_df, "second")
    assert sorted_rows(traffic.table.read()) == [
        (T0 - 52 * 60_000, "/main", 2, 1, T0 + 9_000_000)
    ]


def test_incremental_load_counts_new_files_regardless_of_arrival_time(
    spark, output, tmp_path
):
    source = FakeTopic(spark, tmp_path / "weblog_records.parquet", "weblog_records")
    first_record = record(1, 1000.2)
    for batch, expected_total in (
        ([first_record], 1),
        ([record(2, 1000.7), record(3, 2000)], 3),
        ([first_record, record(4, 0)], 4),
    ):
        source.send(*batch)
        result = catalog.jobs()["page_traffic_incremental"](
            spark, str(tmp_path), output
        )
        assert sorted_rows(result.select("requests")) == [(expected_total,)]


def test_unpublishable_records_are_rejected_with_reason(spark, site, output):
    overrides = [
        {},
        {"method": None},
        {"url": ""},
        {"url": "/a b"},
        {"session_id": "a\r"},
    ]
    data_dir = site(
        weblog_records=[record(n, 0, **fields) for n, fields in enumerate(overrides)]
    )
    assert publish_weblog(spark, data_dir, output).count() == 1
    assert sorted_rows(
        spark.read.parquet(f"{output}/rejects").select("seq", "reason")
    ) == [
        (1, "missing_field"),
        (2, "empty_field"),
        (3, "separator_in_field"),
        (4, "separator_in_field"),
    ]
