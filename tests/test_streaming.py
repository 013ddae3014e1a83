"""Tests for streaming jobs: restarts, replayed micro-batches, late data and state eviction."""

from __future__ import annotations

import time
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tests.builders import T0, FakeTopic, format_log_line, logged, make_message, record
from tests.comparing import assert_matches_sql_definition, sorted_rows
from tidelog import MetricSettings
from tidelog.operators import joins
from tidelog.plans.stats.metrics import standard_census
from tidelog.session import configured, fixed_task_count
from tidelog.sinks.parquet import read_current_rows
from tidelog.sources.messages import read_messages
from tidelog.sources.requests import read_records
from tidelog.streaming import recount
from tidelog.streaming.alerts import ErrorStreakJob, UnrecoveredErrorJob
from tidelog.streaming.ingest import DeduplicateMessagesJob, IngestJob, load_log_files
from tidelog.streaming.job import await_batch
from tidelog.streaming.monitor import SiteMonitorJob
from tidelog.streaming.replay import ReplayFeed
from tidelog.streaming.sessions import VisitEndJob
from tidelog.streaming.slow_answers import stream_slow_answers
from tidelog.streaming.standing import CONTINUOUS_JOBS, Deployment
from tidelog.streaming.stats import (
    EventTimeStatsJob,
    LineStatsJob,
    RecordStatsJob,
    WallClockStatsJob,
    stats_stream,
)
from tidelog.streaming.traffic import RateLimitJob


@pytest.fixture
def records(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "records", "weblog_records")


@pytest.fixture
def lines(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "lines", "weblog_lines")


def delete_checkpoint_commit(output: str, batch_id: int) -> None:
    """Delete a micro-batch's checkpoint commit to simulate a crash just after its writes."""
    for commits_dir in Path(output).glob("checkpoint/queries/*/commits"):
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def read_retained_journal_rows(job, min_arrival_ms: int):
    """Return the journal rows that a micro-batch with this earliest arrival time would read."""
    return job.spark.read.parquet(f"{job.output}/journal").where(
        f"until_ms >= {T0 + min_arrival_ms}"
    )


def spy_on_findings(job) -> list[list[int]]:
    """Patch ``job.findings`` and return a list that records each call's input ``seq`` values."""
    calls, original_findings = [], job.findings

    def findings_spy(entries):
        calls.append([seq for (seq,) in sorted_rows(entries.select("seq"))])
        return original_findings(entries)

    job.findings = findings_spy
    return calls


def make_error_batches(make_row, rng: Random) -> list[list[dict]]:
    """Build error-heavy micro-batches with about 10% of rows out of order, plus an empty batch."""
    batches = [[] for _ in range(4)]
    for seq in range(900):
        arrival_ms = 10_000 * rng.randrange(120)
        session_id = rng.choice(
            [None, "hot", *(f"s{rng.randrange(60)}" for _ in range(6))]
        )
        # The invalid status is synthetic test data.
        status = rng.choice(["500"] * 6 + ["200", "200", "5xx", None])
        batch_index = rng.randrange(4) if rng.random() < 0.1 else arrival_ms // 300_000
        batches[batch_index].append(
            make_row(seq, arrival_ms, session_id=session_id, response_code=status)
        )
    return [*batches[:2], [], *batches[2:]]


def test_writes_idle_seconds_and_evicts_expired_sessions(spark, output, lines):
    job = LineStatsJob(spark, output, standard_census())
    job.catch_up(lines.send(make_message(1, 0, "cut off")))
    assert sorted_rows(job.result()) == []
    job.catch_up(lines.send(logged(2, 500)))
    assert sorted_rows(job.result()) == [(T0 + 1000, 1, 0, 1, 0)]
    job.catch_up(lines.send(logged(3, 39_500, session_id="b")))
    assert [row[1] for row in sorted_rows(job.result())] == [1] * 30 + [0] * 9 + [1]
    assert sorted_rows(
        read_retained_journal_rows(job, 39_500).select("session_id")
    ) == [("b",)]
    assert sorted_rows(job.quarantine.read()) == [(1, 1, "cut off", "too_few_tokens")]


def test_crash_between_output_and_state_commit_writes_no_duplicates(
    spark, output, lines
):
    class CrashingJob(DeduplicateMessagesJob):
        def advance(self, df, step):
            super().advance(df, step)
            raise RuntimeError("machine lost")

    stream = lines.send(make_message(1, 0, "x"), make_message(2, 500_000, "y"))
    with pytest.raises(Exception, match="machine lost"):
        CrashingJob(spark, output).catch_up(stream)
    job = DeduplicateMessagesJob(spark, output)
    job.catch_up(stream)
    assert sorted_rows(job.result()) == [(1, T0, "x"), (2, T0 + 500_000, "y")]
    assert spark.read.parquet(f"{output}/messages").count() == 2
    assert sorted_rows(read_retained_journal_rows(job, 500_000).select("line")) == [
        ("y",)
    ]


def test_row_arriving_hours_late_corrects_affected_ticks(spark, output, records):
    job = RecordStatsJob(spark, output, standard_census())
    job.catch_up(
        records.send(record(1, 500, lag=-1e10), record(2, 5_500), record(3, 7_200_000))
    )
    job.catch_up(records.send(record(4, 7_300_000, session_id="b")))
    active_ticks = job.result().where("active_session > 0")
    assert active_ticks.count() == 35 + 30 + 1
    job.catch_up(records.send(record(5, 3_600_000, lag=-1e10)))
    job.catch_up(records.send(record(6, 7_300_000, session_id="b")))
    assert sorted_rows(job.result().groupBy("active_session").count()) == [
        (0, 3635),
        (1, 35 + 3630 + 1),
    ]


def test_rate_limit_detects_bursts_at_any_offset_and_ignores_duplicates(
    spark, output, records
):
    offsets = range(0, 30_000, 2_500)
    bursts = [
        record(offset + n, offset + 2_000 * n, ip_addr=str(offset))
        for offset in offsets
        for n in range(11)
    ]
    duplicates = [record(10**6 + n // 2, 0, ip_addr="copied") for n in range(20)]
    steady = [record(10**7 + n, 3_000.1 * n, ip_addr="steady") for n in range(15)]
    rows = sorted([*bursts, *duplicates, *steady], key=lambda row: row["arrived_at"])
    job = RateLimitJob(spark, output)
    job.catch_up(records.send(*rows[:90]))
    job.catch_up(records.send(*rows[90:]))
    assert sorted_rows(job.result()) == [
        (T0 + offset - offset % 1000 + 21_000, str(offset), 11) for offset in offsets
    ]


def test_late_success_retracts_alert(spark, output, records):
    job = ErrorStreakJob(spark, output)
    job.catch_up(
        records.send(*(record(n, n * 1e6, response_code="500") for n in range(1, 5)))
    )
    job.catch_up(records.send(record(9, 1.5e6)))
    assert sorted_rows(read_current_rows(spark, f"{output}/alerts")) == [
        (4, "a", 2, T0 + 4_000_000)
    ]
    change_feed = spark.read.parquet(f"{output}/alerts").select("alert_seq", "_change")
    assert sorted_rows(change_feed) == [(3, -1), (3, 1), (4, 1)]


def test_request_jobs_can_read_raw_topic(spark, output, lines):
    job_spec = CONTINUOUS_JOBS["visits"]
    lines.send(
        logged(1, 0), make_message(2, 5, "cut off"), logged(3, 10, response_code="500")
    )
    job = job_spec.create(Deployment(spark, output))
    job.catch_up(job_spec.open_source(spark, str(lines.folder), raw=True))
    job.finish()
    assert sorted_rows(job.result()) == [("a", T0, T0 + 30_010, 2, 1)]


def test_text_source_assigns_seq_in_line_order(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("".join(f"{name} {n:04}\n" for n in range(1000)))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "999",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    unsplit_rows = sorted_rows(
        read_messages(spark, f"text:{tmp_path}").select("seq", "line")
    )
    assert unsplit_rows == sorted_rows(
        read_messages(spark, f"text:{tmp_path}").select("seq", "line")
    )
    with configured(spark, small_partition_conf):
        split_rows = sorted_rows(
            read_messages(spark, f"text:{tmp_path}").select("seq", "line")
        )
    assert len(dict(split_rows)) == 2000
    assert [line for _, line in split_rows] == [line for _, line in unsplit_rows]
    assert [line[2:] for _, line in unsplit_rows] == [
        f"{n:04}" for n in range(1000)
    ] * 2


def test_future_timestamp_does_not_mark_other_requests_late(spark, output, records):
    job = EventTimeStatsJob(spark, output)
    job.catch_up(
        records.send(record(1, 0, session_id="old"), record(2, 100_000, lag=-1e10))
    )
    job.catch_up(
        records.send(record(3, 100_000, lag=30_000), record(4, 100_000, lag=30_001))
    )
    request_ticks = (
        job.result().where("request_per_second > 0").selectExpr(f"ts_ms - {T0}")
    )
    assert sorted_rows(request_ticks) == [(1_000,), (71_000,), (10**10 + 101_000,)]
    assert sorted_rows(job.too_late.read().select("seq")) == [(4,)]
    assert read_retained_journal_rows(job, 70_000).where("session_id = 'old'").isEmpty()


def test_late_request_merges_two_open_visits(spark, output, records):
    job = VisitEndJob(spark, output, grace_ms=0)
    job.catch_up(records.send(record(1, 0), record(2, 60_000)))
    assert sorted_rows(job.result()) == []
    job.catch_up(
        records.send(record(3, 60_000, lag=30_000), record(4, 120_001, session_id="b"))
    )
    assert sorted_rows(job.result()) == [("a", T0, T0 + 90_000, 3, 0)]
    assert sorted_rows(
        read_retained_journal_rows(job, 120_001).select("session_id")
    ) == [("b",)]


def test_error_streak_alerts_once_across_long_gaps_and_restarts(spark, output, records):
    for seqs in ((1, 2), (3, 4), (5, 6)):
        job = ErrorStreakJob(spark, output)
        job.catch_up(
            records.send(*(record(n, n * 1e8, response_code="500") for n in seqs))
        )
    assert sorted_rows(job.result()) == [(3, "a", 1, T0 + 3 * 10**8)]


def test_unrecovered_error_is_reported_after_timeout(spark, output, records):
    job = UnrecoveredErrorJob(spark, output, grace_ms=0)
    errors = [
        record(n, 0, response_code="500", session_id=s) for n, s in enumerate("ab")
    ]
    job.catch_up(records.send(*errors, record(2, 30_000, session_id="c")))
    assert sorted_rows(job.result()) == []
    job.catch_up(records.send(record(3, 30_000), record(4, 30_001, session_id="b")))
    assert sorted_rows(job.result()) == [(1, "b", "/main", T0)]
    assert read_retained_journal_rows(job, 30_001).where("failed").isEmpty()


def test_slow_responses_are_scored_against_similar_requests(spark, site):
    baseline = [(0, "/main", 100), (60_000, "/report", 9_000)] * 20
    responses = [
        *baseline,
        *[(120_000, "/main", 1_000)] * 50,
        (120_000, None, 1),
        (120_000, "/main", "-"),
    ]
    # Each session is scored against the other's response times, so session 0's many slow responses
    # must not raise its own baseline, and they make the other half of the first minute look fast.
    requests = [
        record(
            n,
            arrival_ms,
            url=url,
            response_time=str(ms),
            session_id="0" if n >= len(baseline) else "a",
        )
        for n, (arrival_ms, url, ms) in enumerate([*baseline, *responses])
    ]
    minute_stats = sorted_rows(
        stream_slow_answers(spark, site(weblog_records=requests))
    )
    assert [row[1:3] for row in minute_stats] == [(40, 0), (40, 0), (50, 50)]
    assert [row[3] for row in minute_stats] == pytest.approx(
        [0.1**0.5, 1, 10], rel=0.02
    )


def test_slow_responses_are_counted_for_every_session(spark, site):
    session_ids = [*"0123456789abcdef", "not-hex", None]
    requests = [
        record(
            10 * minute + n, 60_000 * minute, response_time=ms, session_id=session_id
        )
        for minute, session_id in enumerate(session_ids)
        for n, ms in enumerate(["100", "100", "100", "5000"])
    ]
    minute_stats = sorted_rows(
        stream_slow_answers(spark, site(weblog_records=requests))
    )
    assert sum(row[1] for row in minute_stats) == len(requests)
    assert [row[1:3] for row in minute_stats] == [(4, 1)] * len(session_ids)


def test_finished_job_rejects_new_input(spark, output, lines, odd_site):
    job = DeduplicateMessagesJob(spark, output)
    job.catch_up(lines.send(make_message(1, 0, "x")))
    job.finish()
    with pytest.raises(Exception, match="takes no more input"):
        job.catch_up(lines.send(make_message(2, 1, "x")))
    with pytest.raises(FileExistsError):
        stats_stream(spark, odd_site, output)


def test_wall_clock_job_emits_ticks_while_topic_is_idle(spark, output, lines):
    sent_ms = (int(time.time()) - 1) * 1000 - T0 + 500
    lines.send(logged(1, sent_ms, url="/sub"), logged(2, 0, session_id="backlog"))
    job = WallClockStatsJob(
        spark, output, standard_census(MetricSettings(timeout_ms=2_000))
    )
    with job.running(lines.stream, every="1 second") as (query,):
        await_batch(query, 2)
    ticks, *metric_columns = zip(*sorted_rows(job.result()))
    assert len(ticks) >= 3
    assert ticks == tuple(T0 + sent_ms + 500 + 1000 * n for n in range(len(ticks)))
    idle_rows = [(0, 0, 0, 0)] * (len(ticks) - 2)
    assert list(zip(*metric_columns)) == [(1, 1, 1, 0), (1, 0, 1, 0), *idle_rows]


def test_job_streams_request_table_opened_before_first_partition_exists(
    spark, output, lines
):
    ingest_job = IngestJob(spark, f"{output}/data")
    job_spec = CONTINUOUS_JOBS["top-pages"]
    requests = job_spec.open_source(spark, f"{output}/data/weblog_records.parquet")
    ingest_job.catch_up(lines.send(logged(1, 0), logged(2, 1, lag=4e6)))
    job = job_spec.create(Deployment(spark, f"{output}/top"))
    job.catch_up(requests)
    assert sorted_rows(job.result()) == [
        (T0 + 60_000 * n, 1, "/main", 2) for n in range(1, 6)
    ]


def test_log_file_load_is_idempotent_and_readable_by_batch_jobs(
    spark, output, tmp_path
):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    line = format_log_line(record(0, 0, url="/café"))
    (log_dir / "1.log").write_text(f"{line}\n{line}\n\ncut off\n", encoding="utf-8")
    expected = [("2025-03-14T23", 2, 1), ("quarantine", 2, 0)]
    assert sorted_rows(load_log_files(spark, str(log_dir), output)) == expected
    assert sorted_rows(load_log_files(spark, str(log_dir), output)) == expected

    (log_dir / "2.log").write_text(
        format_log_line(record(0, 600_000)), encoding="utf-8"
    )
    assert ("2025-03-15T00", 1, 1) in sorted_rows(
        load_log_files(spark, str(log_dir), output)
    )
    assert Path(output, "weblog_records.parquet/date=2025-03-15/hour=0").is_dir()
    assert read_records(spark, output).select("seq").distinct().count() == 3


def test_replay_task_count_exceeds_cores_only_for_large_inputs(spark, output):
    retained_df = spark.range(300_000).selectExpr("timestamp_millis(id) AS arrived_at")
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert (
            ReplayFeed(retained_df, output).tasks
            == spark.sparkContext.defaultParallelism
        )
        task_counts = [
            fixed_task_count(spark, num_rows, 10, 1_000)
            for num_rows in (0, 3_000, 30_000, 10**9)
        ]
    assert task_counts == [2, 4, 30, 200]


@pytest.mark.parametrize(("id_length", "expected"), [(36, True), (2**21, False)])
def test_affected_keys_are_broadcast_only_within_size_limit(
    spark, records, output, monkeypatch, id_length, expected
):
    broadcast_spy = Mock(wraps=broadcast)
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    job = ErrorStreakJob(spark, output)
    session_id = "s" * id_length
    errors = [
        record(n, n, session_id=session_id, response_code="500") for n in range(3)
    ]
    job.catch_up(records.send(*errors[:2]))
    job.catch_up(records.send(errors[2]))
    assert sorted_rows(job.result().drop("session_id")) == [(2, 0, T0 + 2)]
    broadcast_dfs = [call.args[0] for call in broadcast_spy.call_args_list]
    assert any("is_touched" in df.columns for df in broadcast_dfs) == expected


def test_error_streak_reads_only_open_streaks_from_journal(
    spark, records, output, monkeypatch
):
    def make_batch(start: int, **statuses: list[str]) -> list[dict]:
        large_key_rows = [record(start + 99, 60_000 * start, session_id="c" * 2**21)]
        return large_key_rows + [
            record(
                start + 10 * n + k,
                60_000 * (start + k),
                session_id=session_id,
                response_code=code,
            )
            for n, (session_id, codes) in enumerate(statuses.items())
            for k, code in enumerate(codes)
        ]

    job = ErrorStreakJob(spark, output)
    first_batch = make_batch(
        0, open=["500", "200", "500", "500"], long=["500"] * 5, ended=["500"]
    )
    job.catch_up(records.send(*first_batch))
    findings_calls = spy_on_findings(job)
    hot_keys_spy = Mock(wraps=joins.HotKeys)
    monkeypatch.setattr(joins, "HotKeys", hot_keys_spy)
    job.catch_up(
        records.send(*make_batch(100, open=["500"], long=["500"], ended=["200", "500"]))
    )
    assert sorted_rows(job.result().drop("alert_ms")) == [
        (12, "long", 10),
        (100, "open", 2),
    ]
    journal_seqs = [2, 3, 12, 13, 14]
    new_seqs = [100, 110, 120, 121, 199]
    assert sorted(findings_calls) == [journal_seqs, journal_seqs + new_seqs]
    hot_keys_spy.assert_not_called()


@pytest.mark.parametrize("key_bytes", [0, recount.MAX_BROADCAST_KEY_BYTES])
def test_error_streak_handles_nulls_duplicates_and_late_rows(
    spark, records, output, site, monkeypatch, key_bytes
):
    monkeypatch.setattr(recount, "MAX_BROADCAST_KEY_BYTES", key_bytes)
    batches = make_error_batches(record, Random(key_bytes))
    batches[-1] += [row for batch in batches for row in batch[::25]]
    job = ErrorStreakJob(spark, output)
    for batch in batches:
        job.catch_up(records.send(*batch))
    data_dir = site(weblog_records=[row for batch in batches for row in batch])
    assert_matches_sql_definition(job.result(), "stream_error_streaks", data_dir)
    net_changes = (
        spark.read.parquet(f"{output}/alerts")
        .groupBy(*job.table.columns)
        .sum("_change")
    )
    assert {row[-1] for row in sorted_rows(net_changes)} == {0, 1}


def test_monitor_subjobs_share_intermediate_results(spark, lines, output, monkeypatch):
    job = SiteMonitorJob(spark, output)
    original_cached = recount.cached
    plans = []

    def cached_spy(df):
        plan = df.select("*")._jdf.queryExecution().optimizedPlan().toString()
        plans.append((df.columns, plan.partition("InMemoryRelation")[0]))
        return original_cached(df)

    job.catch_up(lines.send(logged(1, 0, response_code="500")))
    findings_calls = spy_on_findings(job.errors)
    monkeypatch.setattr(recount, "cached", cached_spy)
    job.catch_up(lines.send(logged(2, 1_000)))
    assert sum("reason" in columns for columns, _ in plans) == 1
    session_plans = [
        plan for columns, plan in plans if {"is_new", "from_ms"} & set(columns)
    ]
    assert ["Aggregate" in plan for plan in session_plans] == [False, False]
    assert findings_calls == [[1, 2]]


def test_monitor_handles_malformed_lines_and_late_rows(spark, lines, output, site):
    # The malformed lines are synthetic test data.
    malformed = [
        make_message(1000, 0, None),
        make_message(1001, 9e6, ""),
        make_message(1002, 5, "cut off"),
    ]
    batches = [malformed, *make_error_batches(logged, Random(1))]
    job = SiteMonitorJob(spark, output)
    for batch in batches:
        job.catch_up(lines.send(*batch))
    job.finish()
    data_dir = site(weblog_lines=[row for batch in batches for row in batch])
    assert_matches_sql_definition(job.result(), "stream_site_monitor", data_dir)
    assert sorted_rows(job.quarantine.read().select("seq")) == [
        (1000,),
        (1001,),
        (1002,),
    ]


def test_monitor_counts_duplicate_messages_but_alerts_once(spark, lines, output):
    job = SiteMonitorJob(spark, output)
    errors = [logged(n, n, response_code="500") for n in (1, 2)]
    job.catch_up(lines.send(*errors, errors[0]))
    job.catch_up(lines.send(errors[1], logged(3, 3, response_code="500")))
    job.finish()
    assert sorted_rows(job.result()) == [(T0, 5, 5, 1, 1, 3)]


def test_success_just_after_grace_period_retracts_error(spark, records, output):
    job = UnrecoveredErrorJob(spark, output)
    job.catch_up(
        records.send(
            record(1, 0, response_code="500"), record(2, 90_001, session_id="b")
        )
    )
    assert sorted_rows(job.result()) == [(1, "a", "/main", T0)]
    job.catch_up(records.send(record(3, 30_001)))
    assert spark.read.parquet(f"{output}/errors").count() == 1
    job.catch_up(records.send(record(4, 30_000)))
    assert sorted_rows(job.result()) == []
