"""Test that every job with a SQL definition matches that definition's result exactly."""

from __future__ import annotations

import pytest

from tests.comparing import (
    assert_matches_sql_definition,
    assert_results_equal,
    run_sql_definition,
)
from tidelog import catalog
from tidelog.definitions import definition_files

JOBS_WITH_SQL_DEFINITION = [
    name for name in catalog.jobs() if name in definition_files()
]
# Jobs that eagerly scan their input for a time range or root node before building the query plan.
SELF_SIZING = [
    "stats",
    "union_metrics",
    "per_second_count",
    "sessions_warm_start",
    "stats_outages",
    "page_traffic_incremental",
    "link_depth",
    "visitor_groups",
    "related_pages",
    "stats_stream",
    "stream_ingest_weblog",
    "stream_session_timeouts",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_sql_on_edge_case_traffic(spark, odd_site, name):
    expected = run_sql_definition(name, odd_site)
    assert expected.num_rows, "the odd traffic must give this job something to report"
    assert_results_equal(catalog.jobs()[name](spark, odd_site), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_sql_on_sample_traffic(spark, small_sample, name):
    assert_matches_sql_definition(
        catalog.jobs()[name](spark, small_sample), name, small_sample
    )


@pytest.mark.parametrize("name", SELF_SIZING)
def test_matches_sql_on_empty_input(spark, site, name):
    empty_data_dir = site()
    assert_matches_sql_definition(
        catalog.jobs()[name](spark, empty_data_dir), name, empty_data_dir
    )
