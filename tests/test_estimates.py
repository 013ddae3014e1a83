"""Test that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import math

import pytest

from tests.comparing import run_sql_definition, sorted_rows
from tidelog.plans.estimates import distinct, frequencies, sampling
from tidelog.sources.tables import read_table


@pytest.fixture(params=["odd_site", "large_sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    num_within_tolerance = sum(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
    )
    assert num_within_tolerance >= 0.99 * len(pairs)
    assert all(
        abs(estimate - exact) <= max(4, 0.15 * exact) for estimate, exact in pairs
    )


def test_active_session_estimates(spark, data_dir):
    exact = dict(sorted_rows(run_sql_definition("exact_active_sessions", data_dir)))
    estimates = sorted_rows(distinct.approx_active_sessions(spark, data_dir))
    assert [tick for tick, _ in estimates] == list(exact)
    assert_close_counts([(estimate, exact[tick]) for tick, estimate in estimates])


def test_distinct_count_estimates_per_period(spark, data_dir):
    exact = sorted_rows(run_sql_definition("exact_unique_counts", data_dir))
    estimates = sorted_rows(distinct.approx_unique_sessions_rollup(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert_close_counts(
        [(a[i], b[i]) for a, b in zip(estimates, exact) for i in (3, 4)]
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    requests_df = spark.range(600_000).selectExpr(
        "id DIV 10 AS ts_ms", "string(id) AS session_id", "'' AS ip_addr"
    )
    (summary,) = distinct.summarise_minutes(requests_df).collect()
    header_bytes = 40
    assert len(summary.sessions) <= header_bytes + 2**distinct.SKETCH_LG_K
    full_windows_df = distinct.estimate_active_sessions(requests_df).where(
        "ts_ms BETWEEN 30000 AND 60000"
    )
    assert_close_counts(
        [(row.active_estimate, 300_000) for row in full_windows_df.collect()]
    )


def test_distinct_estimates_are_independent_of_row_order_and_duplicates(spark):
    requests_df = spark.range(9_000, numPartitions=1).selectExpr(
        "id AS ts_ms", "string(id) AS session_id", "string(id % 4000) AS ip_addr"
    )
    duplicated_df = requests_df.union(requests_df).repartition(5, "session_id")
    assert sorted_rows(distinct.estimate_active_sessions(duplicated_df)) == sorted_rows(
        distinct.estimate_active_sessions(requests_df)
    )
    original_rollup, duplicated_rollup = (
        sorted_rows(distinct.roll_up_summaries(distinct.summarise_minutes(df)))
        for df in (requests_df, duplicated_df)
    )
    assert duplicated_rollup == [
        (grain, start, 2 * n, *estimates)
        for grain, start, n, *estimates in original_rollup
    ]


def test_quantile_estimates(spark, data_dir):
    durations_by_minute = dict(
        sorted_rows(run_sql_definition("sorted_durations", data_dir))
    )
    estimates = sorted_rows(frequencies.approx_response_time_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (ms, len(values)) for ms, values in durations_by_minute.items()
    ]
    for minute_ms, n, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles):
            low = max(1, math.floor((q - 0.005) * n))
            high = min(n, math.ceil((q + 0.005) * n))
            assert (
                durations_by_minute[minute_ms][low - 1]
                <= estimate
                <= durations_by_minute[minute_ms][high - 1]
            )


def test_heavy_hitters(spark, data_dir):
    heavy_hitters = sorted_rows(frequencies.approx_heavy_hitters(spark, data_dir))
    counts = sorted_rows(run_sql_definition("field_value_counts", data_dir))
    for field in ("ip_addr", "session_id", "url"):
        exact = {item: n for name, item, n in counts if name == field}
        total = sum(exact.values())
        estimates = {item: n for name, item, n in heavy_hitters if name == field}
        assert {item for item, n in exact.items() if n >= 0.005 * total} <= set(
            estimates
        )
        for item, estimate in estimates.items():
            assert exact[item] >= 0.0025 * total
            assert abs(estimate - exact[item]) <= math.ceil(0.001 * total)


def test_sampling_keeps_all_rows_for_ten_percent_of_sessions(spark, data_dir):
    counts = sorted_rows(run_sql_definition("field_value_counts", data_dir))
    sessions = [(item, n) for field, item, n in counts if field == "session_id"]
    sampled = sorted_rows(sampling.sample_sessions(spark, data_dir))
    assert set(sampled) <= set(sessions)
    assert abs(len(sampled) - len(sessions) / 10) <= 1.2 * math.sqrt(len(sessions)) + 1


def test_sampling_depends_only_on_session_id_and_seed(spark, medium_sample):
    records_df = read_table(spark, medium_sample, "weblog_records")

    def sample_ids(df, seed):
        return set(
            sorted_rows(sampling.choose_sessions(df, 0.1, seed).select("session_id"))
        )

    session_ids_df = records_df.select("session_id").distinct().repartition(3)
    assert (
        sample_ids(records_df, seed=1)
        == sample_ids(session_ids_df, seed=1)
        != sample_ids(records_df, seed=2)
    )
