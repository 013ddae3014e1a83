"""Tests for per-tick metrics against worked examples and a brute-force reference implementation."""

from __future__ import annotations

import re

import pytest

from tests.builders import T0, make_df, logged, make_message, record, make_requests_df
from tests.comparing import sorted_rows
from tests.odd_site import edge_case_records
from tidelog import MetricSettings
from tidelog.operators.intervals import TickSpan
from tidelog.plans.sessions.state import compute_live_state, resume_counts
from tidelog.plans.stats.metrics import to_stats_rows, counting_census, standard_census
from tidelog.plans.stats.rebuild import stats
from tidelog.sinks.quarantine import quarantine_table
from tidelog.sources.requests import filter_session_requests
from tidelog.sources.tables import SCHEMAS


def active_seconds(spark, records, until: int) -> list[int]:
    """Return the seconds after ``T0``, up to ``until``, with at least one active session."""
    span = TickSpan(T0 + 1000, T0 + 1000 * until, 1000)
    counts_df = standard_census().take(make_requests_df(spark, records), span)
    return sorted(
        (row.ts_ms - T0) // 1000 for row in counts_df.collect() if row.active_session
    )


def count_tick_by_tick(
    requests, settings: MetricSettings, use_request_counts: bool
) -> list[tuple]:
    step = settings.tick_ms
    timeout = settings.timeout_ms
    requests = sorted(requests, key=lambda r: (r.arrived_ms, r.seq))
    error_requests = [
        r
        for r in requests
        if re.fullmatch("[+-]?[0-9]+", r.response_code or "")
        and settings.error_status <= int(r.response_code) < 2**31
    ]
    sub_requests = [
        r for r in requests if (r.url or "").startswith(settings.url_prefix)
    ]

    def count_sessions(rows, tick):
        on_time = (
            r for r in rows if r.arrived_ms < tick and r.arrived_ms - r.ts_ms <= timeout
        )
        return sum(
            ms >= tick - timeout
            for ms in {r.session_id: r.ts_ms for r in on_time}.values()
        )

    def count_requests(rows, tick):
        return sum(
            tick - step <= r.arrived_ms < tick and 0 <= tick - r.ts_ms <= step
            for r in rows
        )

    count_fn = count_requests if use_request_counts else count_sessions
    first_tick, last_tick = (
        r.arrived_ms // step * step + step for r in (requests[0], requests[-1])
    )
    return [
        (
            t,
            count_sessions(requests, t),
            count_requests(sub_requests, t),
            count_fn(requests, t),
            count_fn(error_requests, t),
        )
        for t in range(first_tick, last_tick + 1, step)
    ]


@pytest.mark.parametrize(
    ("settings", "by_name"),
    [
        (MetricSettings(tick_ms=7_000, timeout_ms=29_999, url_prefix="/doc"), False),
        (MetricSettings(tick_ms=60_000, timeout_ms=1_000, error_status=500), False),
        (MetricSettings(tick_ms=5_000, timeout_ms=0), True),
    ],
)
def test_metrics_match_reference_counts_across_settings(spark, settings, by_name):
    requests_df = filter_session_requests(
        make_requests_df(spark, edge_case_records(seed=settings.tick_ms))
    )
    aggregator = (counting_census if by_name else standard_census)(settings)
    expected = count_tick_by_tick(requests_df.collect(), settings, by_name)
    assert sorted_rows(to_stats_rows(aggregator.take(requests_df))) == expected


def test_session_times_out_and_reactivates(spark):
    records = [record(1, 500), record(2, 40_500)]
    assert active_seconds(spark, records, until=80) == [*range(1, 31), *range(41, 71)]


def test_latest_arrival_sets_expiry_even_with_older_event_time(spark):
    records = [record(1, 500), record(2, 5_500, lag=28_000)]
    assert active_seconds(spark, records, until=40) == [*range(1, 8)]


def test_request_delayed_beyond_timeout_is_ignored(spark):
    records = [record(1, 500), record(2, 5_500, lag=30_001)]
    assert active_seconds(spark, records, until=40) == [*range(1, 31)]


def test_future_event_time_keeps_session_active_until_next_request(spark):
    records = [record(1, 500, lag=-1e10), record(2, 3_000_500)]
    assert active_seconds(spark, records, until=4_000) == [*range(1, 3_031)]


def test_stats_range_is_extended_by_horizon_but_not_malformed_lines(
    spark, site, output
):
    data_dir = site(
        weblog_lines=[logged(1, 500, url="/sub"), make_message(2, -9_000, "cut off")]
    )
    stats_df = stats(
        spark, data_dir, output, MetricSettings(timeout_ms=2_000), horizon_ms=T0 + 3_999
    )
    assert sorted_rows(stats_df) == [
        (T0 + 1000, 1, 1, 1, 0),
        (T0 + 2000, 1, 0, 1, 0),
        (T0 + 3000, 0, 0, 0, 0),
    ]
    assert sorted_rows(quarantine_table(spark, output).read()) == [
        (2, 0, "cut off", "too_few_tokens")
    ]


def test_resuming_from_pruned_state_matches_uninterrupted_run(spark):
    requests_df = filter_session_requests(make_requests_df(spark, edge_case_records()))
    empty_state_df = make_df(spark, SCHEMAS["saved_sessions"], [])
    before_cutoff = f"arrived_ms < {T0 + 500_000}"
    pruned_state_df = compute_live_state(
        empty_state_df, requests_df.where(before_cutoff)
    )
    assert (
        pruned_state_df.count()
        < requests_df.where(before_cutoff).select("session_id").distinct().count()
    )
    resumed = sorted_rows(
        resume_counts(pruned_state_df, requests_df.where(f"NOT {before_cutoff}"))
    )
    assert (
        resumed
        == sorted_rows(resume_counts(empty_state_df, requests_df))[-len(resumed) :]
    )


@pytest.mark.parametrize("wrong", [{"tick_ms": 0}, {"timeout_ms": -1}])
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        MetricSettings(**wrong)
