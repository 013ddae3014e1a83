"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re
from functools import partial
from unittest.mock import Mock

import pytest

from tests.builders import make_df, record, make_requests_df
from tidelog import catalog, workspace
from tidelog.operators import joins
from tidelog.operators.sections import SectionLookup
from tidelog.plans.ingest.warehouse import Warehouse
from tidelog.plans.models.propensity import describe_openings
from tidelog.plans.sessions.addresses import link_sessions
from tidelog.plans.stats.metrics import standard_census
from tidelog.plans.stats.rebuild import rebuild_stats
from tidelog.plans.traffic.content import find_rising_pages
from tidelog.session import configured
from tidelog.sources.requests import read_records
from tidelog.sources.tables import SCHEMAS, read_table
from tidelog.streaming.alerts import streak_heads


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, small_sample, explain):
    return lambda job_name: explain(catalog.jobs()[job_name](spark, small_sample))


def test_section_filter_is_pushed_down_to_file_scan(plan_of):
    assert "StringStartsWith(url,/sub)" in plan_of("filter_sub")


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("active_sessions", {"seq", "arrived_at", "ts", "session_id"}),
        ("per_second_count", {"arrived_at", "ts"}),
        ("page_engagement", {"seq", "ts", "url", "session_id"}),
    ],
)
def test_scan_prunes_unused_columns(plan_of, name, columns):
    read_schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan_of(name)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


@pytest.mark.parametrize(
    "name", ["tag_metric", "timeout_sweep", "active_sessions_by_section"]
)
def test_metrics_use_single_scan_without_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 1
    assert not re.search("Join|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize("name", ["top_page_sequences", "session_address_history"])
def test_chained_windows_use_at_most_two_scans(plan_of, name):
    assert plan_of(name).count("ReadSchema") <= 2


def test_rebuild_reads_each_line_once(spark, small_sample, output):
    lines_df = read_table(spark, small_sample, "weblog_lines")
    read_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    rebuild_stats(
        lines_df.mapInArrow(count_rows, lines_df.schema), output, standard_census()
    )
    assert read_count.value == lines_df.count()


def test_each_line_is_split_once(plan_of):
    assert plan_of("parse_weblog").count("split(") == 1


@pytest.mark.parametrize(
    "ranking",
    [
        find_rising_pages,
        link_sessions,
        describe_openings,
        partial(streak_heads, length=3),
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_sample, explain, ranking
):
    requests_df = read_records(spark, small_sample).selectExpr(
        "*",
        "unix_micros(arrived_at) AS arrived_us",
        "response_code <=> '500' AS failed",
    )
    assert re.search(r"row_number\(\), \d+, Partial", explain(ranking(requests_df)))


def test_output_folder_defaults_to_checkpoint_subdirectory(spark):
    output_dir = workspace.output_folder(spark, None, "visits")
    assert output_dir.startswith(f"{spark.conf.get('spark.checkpoint.dir')}/visits-")


def test_configured_restores_spark_conf(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(conf_key)
    with configured(spark, {conf_key: "77", "spark.tidelog.trial": "on"}):
        assert spark.conf.get(conf_key) == "77"
    assert (spark.conf.get(conf_key), spark.conf.get("spark.tidelog.trial", None)) == (
        original,
        None,
    )


def test_warehouse_prunes_columns_before_shuffle(spark, output, explain, monkeypatch):
    def get_shuffled_columns(df) -> set[str]:
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", explain(df))
        return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    warehouse = Warehouse(
        spark, output, SectionLookup(make_df(spark, SCHEMAS["url_sections"], []))
    )
    append_spy = warehouse.facts.append = Mock(wraps=warehouse.facts.append)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warehouse.merge(
            make_requests_df(spark, [record(n % 20, 0) for n in range(30)]), "first"
        )
        joined_df = warehouse.joined()
        assert get_shuffled_columns(append_spy.call_args.args[0]) & {
            "seq",
            "url",
            "ts",
            "arrived_at",
        } == {"seq"}
        assert get_shuffled_columns(joined_df) & {"seq", "ip_addr", "load_id"} == {
            "seq"
        }
        totals = joined_df.select("seq", "session_requests").collect()
    assert sorted(totals) == [(n, 20) for n in range(20)]
