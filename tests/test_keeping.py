"""Tests for the request warehouse, hourly table compaction and the pseudonymized export."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, udf

from tests.builders import make_df, record, make_requests_df
from tests.comparing import assert_matches_sql_definition, sorted_rows
from tidelog.operators.sections import SectionLookup
from tidelog.plans.ingest import compaction
from tidelog.plans.ingest.compaction import HourlyRequestTable, compact_and_report
from tidelog.plans.ingest.sharing import export_pseudonymous_log, network, pseudonymize
from tidelog.plans.ingest.warehouse import Warehouse, load_request_warehouse
from tidelog.sources.tables import SCHEMAS

NETWORKS = {
    "192.0.2.255": "192.0.2.0/24",
    "2001:DB8::7": "2001:db8:0::/48",
    "2001:0db8:00a0:0:0:0:0:1": "2001:db8:a0::/48",
    "::": "0:0:0::/48",
    "::2:3:4:5:6:7:8": "0:2:3::/48",
    "1::": "1:0:0::/48",
    **dict.fromkeys(
        [
            "192.0.2.256",
            "192.0.02.1",
            "192.0.2.1\n",
            "1::2::3",
            ":::",
            "1:2:3",
            "",
            None,
        ]
    ),
    **dict.fromkeys(
        ["1:2:3:4::5:6:7:8", "::ffff:192.0.2.1", "fe80::1%eth0", ":1::", "12345::"]
    ),
}


@pytest.fixture
def load(spark):
    return lambda *rows: make_df(spark, SCHEMAS["weblog_records"], rows)


def test_warehouse_round_trips_all_requests(spark, odd_site, output):
    joined_df = load_request_warehouse(spark, odd_site, output)
    assert_matches_sql_definition(
        joined_df.drop("page_key", "session_key"), "warehouse_requests", odd_site
    )
    for columns in (("page_key", "page"), ("session_key", "session_id")):
        keys, values = zip(*sorted_rows(joined_df.select(*columns).distinct()))
        assert len(set(keys)) == len(set(values)) == len(keys) and (
            keys[0],
            values[0],
        ) == (0, None)
    assert sorted_rows(load_request_warehouse(spark, odd_site, output)) == sorted_rows(
        joined_df
    )


def test_retry_completes_failed_merge_and_preserves_surrogate_keys(
    spark, output, monkeypatch
):
    warehouse = Warehouse(
        spark, output, SectionLookup(make_df(spark, SCHEMAS["url_sections"], []))
    )
    warehouse.merge(make_requests_df(spark, [record(1, 5)]), "first")
    keys = sorted_rows(warehouse.joined().select("page_key", "session_key"))
    second_batch_df = make_requests_df(
        spark, [record(1, 5), record(2, 0), record(3, 0, url="/a", session_id="0")]
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Warehouse, "_totals_with")
        warehouse.merge(second_batch_df, "second")
    for _ in range(2):
        warehouse.merge(second_batch_df, "second")
    session_df = (
        warehouse.joined()
        .where("seq < 3")
        .select("page_key", "session_key", "session_requests")
    )
    assert sorted_rows(session_df) == [(*keys[0], 2)] * 2
    warehouse.validate()
    warehouse.pages.replace(warehouse.pages.read().limit(1))
    with pytest.raises(ValueError, match="dimension"):
        warehouse.validate()


def test_compaction_deduplicates_and_skips_compacted_hours(spark, output, load):
    table = HourlyRequestTable(spark, output)
    assert sorted_rows(compact_and_report(table)) == []
    table.append(load(record(1, 0, url=None), record(2, 4e6)))
    table.append(load(record(1, 0, url=None)))
    assert [row[1:] for row in sorted_rows(compact_and_report(table))] == [
        (2, 1, 1, 1, 1, 2, 1),
        (1, 1, 1, 2, 2, 1, 1),
    ]
    files = set(Path(output).rglob("*.parquet"))
    table.append(load(record(3, 4e6)))
    table.compact()
    assert len(files) == 2 and len(files & set(Path(output).rglob("*.parquet"))) == 1
    assert sorted_rows(table.read().select("seq", "url")) == [
        (1, None),
        (2, "/main"),
        (3, "/main"),
    ]


def test_compaction_tolerates_interruption_and_concurrent_append(
    spark, output, load, monkeypatch
):
    table = HourlyRequestTable(spark, output)
    original_write = compaction.write_marked
    table.append(load(record(1, 0), record(1, 0)))

    def write_and_interrupt(df, path, partition_by):
        original_write(df, path, partition_by)
        Path(path, "_SUCCESS").unlink()
        raise InterruptedError

    def write_with_concurrent_append(*args):
        monkeypatch.setattr(compaction, "write_marked", original_write)
        HourlyRequestTable(spark, output).append(load(record(2, 0)))
        original_write(*args)

    monkeypatch.setattr(compaction, "write_marked", write_and_interrupt)
    with pytest.raises(InterruptedError):
        table.compact()
    assert sorted_rows(table.read().select("seq")) == [(1,), (1,)]
    monkeypatch.setattr(compaction, "write_marked", write_with_concurrent_append)
    table.compact()
    assert sorted_rows(table.read().select("seq")) == [(1,), (2,)]


def test_ip_addresses_are_truncated_to_network_prefix(spark):
    addresses_df = make_df(
        spark, "address string", [(address,) for address in NETWORKS]
    )
    assert (
        dict(sorted_rows(addresses_df.select("address", network(col("address")))))
        == NETWORKS
    )


def test_pseudonyms_are_deterministic_per_session_and_secret(spark, site, capsys):
    sessions = ["a", "a", "A", "", None]
    rows = [
        record(n, 0, session_id=session, url="/x?y")
        for n, session in enumerate(sessions)
    ]
    data_dir = site(weblog_records=[*rows, rows[0]])
    # These are dummy secrets for this test.
    first_export, repeat_export, other_secret_export = (
        sorted_rows(export_pseudonymous_log(spark, data_dir, secret=secret))
        for secret in ("made-up", "made-up", "other")
    )
    pseudonyms = [row[-1] for row in first_export]
    assert first_export == repeat_export and {row[4] for row in first_export} == {"/x"}
    assert [pseudonyms.index(p) for p in pseudonyms] == [0, 0, 2, 3, 4] and len(
        pseudonyms[3]
    ) == 32
    assert set(pseudonyms) & {row[-1] for row in other_secret_export} == {None}
    pseudonymize(make_requests_df(spark, rows), "made-up").explain("extended")
    assert "made-up" not in capsys.readouterr().out


@pytest.mark.parametrize(("url_length", "files"), [(1, 1), (1_000, 2), (100_000, 3)])
def test_compaction_splits_hour_exceeding_sort_size_limit(
    spark, output, load, monkeypatch, url_length, files
):
    monkeypatch.setattr(compaction, "SORTED_BYTES_PER_FILE", 50_000)
    monkeypatch.setattr(compaction, "MIN_ROWS_PER_FILE", 10)
    table = HourlyRequestTable(spark, output)
    requests_df = load(*(record(n, n, url="/" * url_length) for n in range(60)))
    for _ in range(3):
        table.append(requests_df.coalesce(1))
    report_df = compact_and_report(table).select(
        "rows_after", "files_before", "files_after"
    )
    assert sorted_rows(report_df) == [(60, 3, files)]
    assert sorted_rows(table.read().drop("hour_ms")) == sorted_rows(requests_df)


def test_compaction_reads_new_rows_three_times_and_compacted_rows_once(
    spark, output, load
):
    table = HourlyRequestTable(spark, output)
    read_count = spark.sparkContext.accumulator(0)
    table.append(load(record(1, 0)))
    table.compact()
    table.append(load(record(2, 4e6), record(3, 8e6)))

    def count_read() -> bool:
        read_count.add(1)
        return True

    original_scan = table._scan
    count_read_udf = udf(count_read, "boolean").asNondeterministic()
    table._scan = lambda paths: original_scan(paths).where(count_read_udf())
    assert [row[1:] for row in sorted_rows(compact_and_report(table))] == [
        (1, 1, 1, seq, seq, 1, 1) for seq in (1, 2, 3)
    ]
    assert read_count.value == 1 + 2 * 3


@pytest.mark.parametrize(("copies", "shuffles"), [(1, 1), (100, 2)])
def test_compaction_adds_shuffle_only_for_many_duplicates(
    spark, output, load, monkeypatch, capsys, copies, shuffles
):
    table = HourlyRequestTable(spark, output)
    requests = [record(n, -n) for n in range(400)]
    table.append(load(*requests))
    table.append(load(*requests[:1] * copies))
    write_spy = Mock(wraps=compaction.write_marked)
    monkeypatch.setattr(compaction, "write_marked", write_spy)
    table.compact(rows_per_file=200)
    write_spy.call_args.args[0].explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort ")) == (shuffles, 1)
    assert sorted_rows(table.read().drop("hour_ms")) == sorted_rows(load(*requests))
    file_seqs = [
        pq.read_table(file)["seq"].to_pylist()
        for file in Path(output).rglob("*.parquet")
    ]
    assert [seqs == sorted(seqs, reverse=True) for seqs in file_seqs] == [True, True]


@pytest.mark.parametrize("others", [0, 400])
def test_compaction_drops_only_exact_duplicates_in_edge_case_rows(
    spark, output, load, others
):
    mostly_null_row = {
        **dict.fromkeys(record(0, 0)),
        "arrived_at": record(0, 0)["arrived_at"],
    }
    null_arrival_row = {**record(2, 0), "arrived_at": None}
    edge_rows = [
        mostly_null_row,
        null_arrival_row,
        record(1, 0),
        record(1, 0, url=""),
        record(1, 0, session_id=None),
    ]
    other_rows = [record(1, -2e12), *(record(-n, n) for n in range(others))]
    table = HourlyRequestTable(spark, output)
    table.append(load(*edge_rows, *other_rows).coalesce(1))
    table.append(load(*edge_rows).coalesce(1))
    report_df = compact_and_report(table).drop("hour_ms", "first_seq", "last_seq")
    assert sorted_rows(report_df) == [
        (1, 1, 1, 1, 1),
        (8 + others, 4 + others, 1, 2, 1),
    ]
    assert sorted_rows(table.read().drop("hour_ms")) == sorted_rows(
        load(*edge_rows, *other_rows)
    )
