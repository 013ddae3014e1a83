"""Tests that skew-resistant operators match naive implementations and distribute hot keys."""

from __future__ import annotations

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_df
from tests.comparing import sorted_rows
from tests.odd_site import EDGE_CASE_URLS, SECTIONS
from tidelog.operators.intervals import TickSpan, count_in_ranges, sum_per_tick
from tidelog.operators.joins import SALT_COLUMN, HotKeys, fits_broadcast, lookup_join
from tidelog.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    running_max,
    running_sum,
)
from tidelog.operators.percentiles import exact_percentiles
from tidelog.operators.sections import SectionLookup
from tidelog.operators.trailing import with_trailing_sums
from tidelog.operators.visits import merge_into_visits
from tidelog.session import configured

MANY_TASKS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.enabled": "false",
}


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("null_share", [0.2, 0.99])
def test_ordered_scan_matches_window_functions(spark, null_share):
    rng = Random(0)
    unique_rows = [
        (
            rng.choice(("hot", "hot", None, f"k{n % 40}")),
            rng.randrange(-5, 5),
            n,
            None if rng.random() < null_share else rng.randrange(-50, 50),
        )
        for n in range(1_500)
    ]
    schema = "key string, time bigint, seq bigint, value int"
    duplicated_df = make_df(
        spark, schema, unique_rows + unique_rows[:200] + unique_rows[:1] * 500
    )
    scanned = OrderedGroups.of(
        duplicated_df, ["key"], ["time", "seq"], drop_copies=True
    ).scan(
        before=previous_non_null("value"),
        after=next_non_null("value"),
        highest=running_max("value"),
        total=running_sum("value"),
    )
    window_exprs = (
        "lag(value) IGNORE NULLS",
        "lead(value) IGNORE NULLS",
        "max(value)",
        "sum(value)",
    )
    expected_df = make_df(spark, schema, unique_rows).selectExpr(
        "*",
        *(
            f"{expr} OVER (PARTITION BY key ORDER BY time, seq)"
            for expr in window_exprs
        ),
    )
    assert sorted_rows(scanned.rows) == sorted_rows(expected_df)


def test_ordered_scan_distributes_hot_key_with_identical_timestamps(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, -1, id DIV 10) AS key", "0 AS time", "id"
    )
    with configured(spark, MANY_TASKS):
        scanned_df = (
            OrderedGroups.of(skewed_df, ["key"], ["time", "id"])
            .scan(before=previous_non_null("id"))
            .rows
        )
        assert largest_task_share(scanned_df.where("before = id - 2")) < 0.2


@pytest.mark.parametrize("small", [True, False])
def test_lookup_join_matches_left_join(spark, small):
    df = spark.range(2_000).selectExpr(
        "nullif(if(id % 2 = 0, 0, id % 50), 7) AS key", "id"
    )
    lookup_df = spark.range(30).selectExpr("id AS key", "id * id AS square")
    assert sorted_rows(lookup_join(df, lookup_df, ["key"], small)) == sorted_rows(
        df.join(lookup_df, "key", "left")
    )


def test_salting_distributes_identical_rows(spark):
    skewed_df = spark.range(9_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    with configured(spark, MANY_TASKS):
        salted_df = HotKeys(skewed_df, ["key"]).spread(skewed_df)
        assert largest_task_share(salted_df.repartition("key", SALT_COLUMN)) < 0.2


def test_fits_broadcast_uses_measured_table_size(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(
        spark.range(40).selectExpr("repeat('x', 1000000 + id) AS wide")
    )


def test_intervals_are_summed_across_blocks(spark):
    rng = Random(1)
    starts = [rng.randrange(-500, 5_000) for _ in range(60)]
    intervals = [
        (start, start + rng.choice((1, 30, 1_024, 10**9)), 2) for start in starts
    ]
    intervals_df = make_df(spark, "from_ms bigint, to_ms bigint, n int", intervals)
    assert sorted_rows(sum_per_tick(intervals_df, ["n"], TickSpan(-7, 4_096, 1))) == [
        (tick, sum(n for start, end, n in intervals if start <= tick < end))
        for tick in range(-7, 4_097)
    ]


def test_count_in_ranges_uses_half_open_intervals(spark):
    bounds = [(-5, 0), (10, 180_000), (200_000, 200_001)]
    ranges_df = make_df(spark, "from_ms bigint, to_ms bigint", bounds)
    times_df = make_df(
        spark, "ms bigint", [(ms,) for ms in (None, -5, 0, 10, 10, 179_999, 180_000)]
    )
    assert [
        count for *_, count in sorted_rows(count_in_ranges(ranges_df, times_df, "ms"))
    ] == [1, 3, 0]


def test_trailing_sums_include_rows_from_previous_block(spark):
    rng = Random(2)
    series = [(key, ms, rng.randrange(9)) for key in "ab" for ms in range(-200, 400, 5)]
    series_df = make_df(spark, "key string, ms bigint, n int", series)
    assert sorted_rows(
        with_trailing_sums(series_df, "ms", 10, {"total": "n"}, by=["key"])
    ) == [
        (key, ms, n, sum(m for k, t, m in series if k == key and ms - 10 <= t <= ms))
        for key, ms, n in series
    ]


def test_percentiles_are_exact(spark):
    rng = Random(3)
    groups = {
        size: [
            rng.choice((7, rng.randrange(-(10**12), 10**12), n)) for n in range(size)
        ]
        for size in (1, 2, 100, 101, 999)
    }
    df = make_df(
        spark, "size int, value bigint", [(n, v) for n in groups for v in groups[n]]
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    assert sorted_rows(exact_percentiles(df, ["size"], "value", percentiles)) == [
        (
            n,
            n,
            *(sorted(values)[math.ceil(n * p / 100) - 1] for p in percentiles.values()),
        )
        for n, values in groups.items()
    ]


def test_visit_gap_is_measured_from_max_interval_end(spark):
    intervals = [
        ("a", 0, 100, 1),
        ("a", 20, 25, 1),
        ("a", 110, 110, 1),
        ("a", 121, 121, 1),
    ]
    df = make_df(
        spark, "session_id string, start_ms bigint, end_ms bigint, n int", intervals
    )
    assert sorted_rows(merge_into_visits(df, 10, {"n": F.sum})) == [
        ("a", 1, 0, 110, 3),
        ("a", 2, 121, 121, 1),
    ]


@pytest.mark.parametrize("max_inline", [0, 100])
def test_inline_and_join_section_lookups_are_equivalent(spark, max_inline):
    urls = [*EDGE_CASE_URLS, "/doc/api/x", "/doc/api", "/do"]
    matches = defaultdict(list)
    for prefix in sorted(SECTIONS, key=len):
        for url in urls:
            if url and url.startswith(prefix):
                matches[url].append(prefix)
    sections_df = make_df(
        spark, "url_prefix string, section_name string", SECTIONS.items()
    )
    lookup = SectionLookup(sections_df, max_inline)
    requests_df = make_df(spark, "url string", [(url,) for url in urls])

    assert dict(lookup.with_section(requests_df).collect()) == {
        url: SECTIONS[matches[url][-1]] if url in matches else "(none)" for url in urls
    }
    all_prefixes_df = lookup.under_all_prefixes(lookup.with_longest_prefix(requests_df))
    assert sorted_rows(all_prefixes_df.select("url", "url_prefix")) == sorted(
        (url, prefix) for url in matches for prefix in matches[url]
    )
