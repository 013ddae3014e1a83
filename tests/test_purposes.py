"""Behavioral tests with handwritten expected rows based on each job's requirements."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from tests.builders import T0, make_df, record, make_requests_df
from tests.comparing import sorted_rows
from tidelog.operators.sections import SectionLookup
from tidelog.plans.ingest.timing import find_stalls, find_clock_skew
from tidelog.plans.navigation.related import find_related_pages
from tidelog.plans.traffic.content import find_rising_pages
from tidelog.plans.traffic.faults import (
    find_double_submits,
    find_latency_shifts,
    find_page_outages,
)


def test_subsecond_clock_skew_is_reported_when_counters_reject_requests(spark):
    lag_by_sender = {"right": 20, "behind": 900, "ahead": -700, "far behind": 40_000}
    rows = [
        record(100 * sender_index + n, 1000 * n + 400, lag, ip_addr=sender)
        for sender_index, (sender, lag) in enumerate(lag_by_sender.items())
        for n in range(50)
    ]
    slow_network = [
        record(900 + n, 400, 5_000 if n < 3 else 20, ip_addr="slow") for n in range(9)
    ]
    assert sorted_rows(
        find_clock_skew(make_requests_df(spark, [*rows, *rows, *slow_network]))
    ) == [
        ("ahead", 50, -700, 50, 0),
        ("behind", 50, 900, 50, 0),
        ("far behind", 50, 40_000, 50, 50),
    ]


def test_stall_counts_only_later_arrivals_as_delayed(spark):
    delayed = record(3, 40_000, lag=25_000)
    rows = [
        record(1, 0, lag=-5_000),
        record(2, 10_000),
        delayed,
        delayed,
        record(4, 49_999),
    ]
    assert sorted_rows(find_stalls(make_requests_df(spark, rows))) == [
        (T0, T0 + 10_000, 0),
        (T0 + 10_000, T0 + 40_000, 1),
    ]


def test_first_hour_has_no_rising_pages(spark):
    next_hour = 8 * 60_000
    views = (
        [(0, "/top")] * 5
        + [(0, "/up")]
        + [(next_hour, "/top")] * 4
        + [(next_hour, "/up")] * 3
    )
    rows = [record(n, arrived_ms, url=url) for n, (arrived_ms, url) in enumerate(views)]
    assert sorted_rows(find_rising_pages(make_requests_df(spark, rows))) == [
        (T0 + next_hour, 1, "/up", 3, 2)
    ]


def test_latency_regression_requires_minimum_sample_size(spark):
    next_hour = 8 * 60_000
    section_rows = [("/busy", "busy"), ("/rare", "rare")]
    responses = [(0, "/busy", "100")] * 100 + [
        (0, "/rare", "100"),
        (next_hour, "/rare", "900"),
    ]
    responses += [
        (next_hour, "/busy", latency) for latency in ("50", "100", "900", "900")
    ] * 25
    rows = [
        record(n, ms, url=url, response_time=latency)
        for n, (ms, url, latency) in enumerate(responses)
    ]
    lookup = SectionLookup(
        make_df(spark, "url_prefix string, section_name string", section_rows)
    )
    assert sorted_rows(
        find_latency_shifts(make_requests_df(spark, rows + rows[:9]), lookup)
    ) == [
        (T0 + next_hour, "busy", 100, 100, 0.5, 0.25, True),
        (T0 + next_hour, "rare", 1, 1, 1.0, 0.0, False),
    ]


def test_outage_ends_when_same_page_recovers(spark):
    codes = [
        "500",
        "503",
        "ERR",
        "500",
        "404",
        "500",
        "500",
        "200",
        "502",
        "502",
        "502",
    ]
    rows = [
        record(n, n, response_code=c, session_id="ab"[n % 2])
        for n, c in enumerate(codes)
    ]
    other_page_row = record(99, 2, url="/other")
    assert sorted_rows(
        find_page_outages(make_requests_df(spark, [*rows, rows[5], other_page_row]))
    ) == [
        ("/main", T0, T0 + 4, 3, 2),
        ("/main", T0 + 8, None, 3, 2),
    ]


def test_retry_after_failure_is_not_a_double_submit(spark):
    posts = [(0, "500"), (100, "200"), (5_100, "200"), (5_200, "409"), (10_101, "200")]
    rows = [
        record(n, ms, method="POST", response_code=code)
        for n, (ms, code) in enumerate(posts)
    ]
    extra_rows = [
        rows[1],
        record(8, 150),
        record(9, 150, method="POST", session_id="b"),
    ]
    assert sorted_rows(
        find_double_submits(make_requests_df(spark, rows + extra_rows))
    ) == [("/main", 6, 2, 1)]


def test_single_crawler_counts_toward_similarity_without_relating_all_pages(spark):
    views = [("crawler", f"/{n}") for n in range(20_000)] + [
        ("a", "/1"),
        ("a", "/2"),
        ("b", "/2"),
    ]
    rows = [
        record(n, 0, session_id=session, url=url)
        for n, (session, url) in enumerate(views)
    ]
    assert sorted_rows(find_related_pages(make_requests_df(spark, rows))) == [
        ("/1", 1, "/2", 2, 2 / 3),
        ("/2", 1, "/1", 2, 2 / 3),
    ]


def test_related_pages_break_ties_by_url_with_multiple_crawlers(spark):
    pages = [f"/{n:05}" for n in range(20_000)]
    views = [(crawler, url) for crawler in "xyz" for url in pages]
    rows = [
        record(n, 0, session_id=session, url=url)
        for n, (session, url) in enumerate(views)
    ]
    assert sorted_rows(find_related_pages(make_requests_df(spark, rows), places=2)) == [
        (url, rank, other_url, 3, 1.0)
        for url in pages
        for rank, other_url in zip((1, 2), (page for page in pages[:3] if page != url))
    ]


def test_related_pages_match_exact_jaccard_ranking_with_partial_crawls(spark):
    rng, sessions_by_url = Random(0), defaultdict(set)
    for session, page_count in enumerate(
        [200, 200, 150, 120, 80, *[6] * 70, *[2] * 60]
    ):
        for page_id in rng.sample(range(200), page_count):
            sessions_by_url[f"/{page_id:03}"].add(f"s{session}")
    expected = []
    for url, sessions in sorted(sessions_by_url.items()):
        overlaps = (
            (other_url, len(sessions & other_sessions), len(sessions | other_sessions))
            for other_url, other_sessions in sessions_by_url.items()
        )
        ranked = sorted(
            (-n / union, other_url, n)
            for other_url, n, union in overlaps
            if other_url != url
        )
        expected += [
            (url, i + 1, other_url, n, -neg_jaccard)
            for i, (neg_jaccard, other_url, n) in enumerate(ranked[:3])
        ]
    rows = [
        record(0, 0, session_id=session_id, url=url)
        for url in sessions_by_url
        for session_id in sessions_by_url[url]
    ]
    assert (
        sorted_rows(find_related_pages(make_requests_df(spark, rows), places=3))
        == expected
    )
