"""Test the CLI commands using the shared test Spark session."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests.builders import T0, FakeTopic, at, format_log_line, logged, record
from tests.comparing import assert_matches_sql_definition, sorted_rows
from tidelog import catalog, cli
from tidelog.sinks.stats import StatsTable

SETTINGS = (
    "--tick-ms=2000",
    "--timeout-ms=4000",
    "--url-prefix=/doc",
    "--error-status=500",
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def topic(spark, tmp_path):
    fake_topic = FakeTopic(spark, tmp_path / "topic", "weblog_lines")
    fake_topic.send(
        logged(1, 100, url="/doc", response_code="404"),
        logged(2, 200, session_id="b", response_code="500"),
        logged(3, 6_100),
    )
    return fake_topic.folder


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalog.jobs())
    assert all(description.endswith(".") for description in descriptions.values())


def test_guide_documents_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^- \*\*(\w+)\*\*", guide, re.MULTILINE)) == sorted(
        catalog.jobs()
    )


def test_run_saves_result(spark, odd_site, output):
    cli.main(["run", "filter_error", f"--data={odd_site}", f"--save={output}"])
    assert_matches_sql_definition(spark.read.parquet(output), "filter_error", odd_site)


def test_run_rejects_output_option_unsupported_by_job(odd_site, output):
    with pytest.raises(SystemExit, match="--save"):
        cli.main(["run", "filter_error", f"--data={odd_site}", f"--output={output}"])


def test_rebuild_applies_settings_and_horizon(spark, topic, output):
    horizon_arg = "--horizon=2025-03-14T23:52:04"
    cli.main(
        [
            "rebuild",
            f"--input={topic}",
            f"--output={output}",
            horizon_arg,
            "--by-name",
            *SETTINGS,
        ]
    )
    assert sorted_rows(StatsTable(spark, f"{output}/stats").read()) == [
        (T0 + 2_000, 2, 1, 2, 1),
        (T0 + 4_000, 2, 0, 0, 0),
    ]


def test_log_files_are_aggregated_by_request_time_and_exported(spark, output, tmp_path):
    log_dir = tmp_path / "logs"
    export_dir = tmp_path / "plain"
    log_dir.mkdir()
    for name in "ab":
        (log_dir / f"{name}.log").write_text(
            format_log_line(record(0, 100, session_id=name))
        )
        path_args = (f"--input=text:{log_dir}", f"--output={output}")
        cli.main(["rebuild", *path_args, "--request-time", *SETTINGS])
    cli.main(["read", f"{output}/stats", f"--save={export_dir}"])
    exported = sorted_rows(spark.read.parquet(str(export_dir)))
    assert exported == [(at(2_000), 2, 0, 2, 0), (at(4_000), 2, 0, 2, 0)]


def test_stream_applies_settings_and_writes_to_target(spark, topic, output, tmp_path):
    target = str(tmp_path / "elsewhere")
    path_args = (
        f"--source={topic}/1.parquet",
        f"--output={output}",
        f"--target={target}",
    )
    cli.main(["stream", *path_args, "--once", *SETTINGS])
    assert sorted_rows(StatsTable(spark, target).read()) == [
        (T0 + 2_000, 2, 1, 2, 1),
        (T0 + 4_000, 2, 0, 2, 1),
        (T0 + 6_000, 0, 0, 0, 0),
        (T0 + 8_000, 1, 0, 1, 0),
    ]
    cli.main(["stream", *path_args, "--once", *SETTINGS])
    with pytest.raises(ValueError, match="other settings"):
        cli.main(["stream", *path_args, "--once"])


def test_publish_and_ingest_round_trip(spark, site, output, tmp_path):
    data_dir = site(weblog_records=[record(1, 5, url="/x")])
    log_uri = f"text:{tmp_path}/logs"
    cli.main(
        [
            "publish",
            f"--data={data_dir}",
            f"--to={log_uri}",
            f"--rejects={tmp_path}/rejects",
        ]
    )
    cli.main(["watch", "ingest", f"--source={log_uri}", f"--output={output}", "--once"])
    ingested_df = spark.read.parquet(f"{output}/weblog_records.parquet")
    assert sorted_rows(ingested_df.selectExpr("unix_millis(ts)", "url")) == [
        (T0 + 5, "/x")
    ]
