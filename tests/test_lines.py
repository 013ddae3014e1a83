"""Tests for the log line format and field semantics. The malformed lines are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import coalesce, col, isnull, struct

from tests.builders import T0, make_df, record, make_requests_df
from tests.comparing import sorted_rows
from tests.odd_site import edge_case_records
from tidelog.functions import fields
from tidelog.functions.lines import (
    FIELDS,
    display_text,
    parse_lines,
    unrenderable_reason,
)
from tidelog.functions.times import (
    floor_to,
    next_tick,
    parse_instant,
    utc_date,
    utc_hour,
)
from tidelog.plans.ingest.publishing import render


def evaluate(spark, schema: str, expression, inputs) -> dict:
    df = make_df(spark, schema, [(value,) for value in inputs])
    return dict(df.select("*", expression).collect())


def test_parse_instant_accepts_only_valid_utc_timestamps_with_seconds(spark):
    expected = {
        "1970-01-01T00:00:01Z": 1000,
        "1970-01-01T00:00:01.5Z": 1500,
        "1970-01-01T00:00:01.999999999Z": 1999,
        "1969-12-31T23:59:59.9995Z": -1,
        "1972-02-29T00:00:00Z": 789 * 86_400_000,
        "1970-01-01T00:00:01.0000000001Z": None,
        "1970-01-01T00:00:01.Z": None,
        "1970-01-01T00:00:01": None,
        "1970-01-01T00:00:01+00:00": None,
        "1970-01-01T00:00:01Z\n": None,
        "1970-01-01t00:00:01z": None,
        "1970-01-01T00:01Z": None,
        "1970-01-01T24:00:00Z": None,
        "1970-01-01T23:59:60Z": None,
        "1971-02-29T00:00:00Z": None,
        "T10:00:00Z": None,
        "1970": None,
    }
    assert (
        evaluate(spark, "text string", parse_instant(col("text")), expected) == expected
    )


def test_parse_lines_splits_on_single_spaces(spark):
    timestamp = "1970-01-01T00:00:01Z"
    expected = {
        f"a {timestamp} GET /x 200 5 s": "s",
        f"a {timestamp} GET /x 200 5 s  ": "s",
        f"a {timestamp} GET /x 200 5 s more tokens": "s",
        f"a {timestamp} GET /x 200 5 s\t": "s\t",
        f" {timestamp} GET /x ERR - s": "s",
        f"a {timestamp} GET  /x 200 5 s": "5",
        f"a {timestamp} GET /x 200 5  s": "",
        f"a {timestamp} GET /x 200 5   ": "too_few_tokens",
        f"a\t{timestamp}\tGET\t/x\t200\t5\ts": "too_few_tokens",
        "": "too_few_tokens",
        None: "too_few_tokens",
        f"a  {timestamp} GET /x 200 5 s": "bad_timestamp",
    }
    parsed_df = parse_lines(
        make_df(spark, "line string", [(line,) for line in expected])
    )
    assert (
        dict(parsed_df.select("line", coalesce("reason", "session_id")).collect())
        == expected
    )


def test_status_accepts_only_plain_32_bit_integers(spark):
    valid = {"400": 400, "+404": 404, "0404": 404, "-1": -1, "2147483647": 2**31 - 1}
    invalid = ("2147483648", "404.0", "4e2", " 404", "404\n", "٤", "+", "", None)
    expected = {**valid, "0" * 30 + "500": 500, **dict.fromkeys(invalid)}
    assert (
        evaluate(spark, "response_code string", fields.status(), expected) == expected
    )


def test_duration_accepts_only_one_to_six_digits(spark):
    invalid = ("1000000", "-1", "+1", "1.5", "12ms", "12\n", "", None)
    expected = {"0": 0, "01500": 1500, "999999": 999_999, **dict.fromkeys(invalid)}
    assert (
        evaluate(spark, "response_time string", fields.duration_ms(), expected)
        == expected
    )


def test_is_sub_matches_literal_url_prefix(spark):
    expected = {
        "/sub": True,
        "/subscribe": True,
        "/Sub": False,
        "/main/sub": False,
        None: None,
    }
    assert evaluate(spark, "url string", fields.is_sub(), expected) == expected


def test_ticks_and_hours_round_down_before_and_after_epoch(spark):
    time_parts = struct(
        floor_to("ms", 1000),
        next_tick("ms", 1000),
        utc_date("ms").cast("string"),
        utc_hour("ms"),
    )
    expected = {
        -1: (-1000, 0, "1969-12-31", 23),
        0: (0, 1000, "1970-01-01", 0),
        999: (0, 1000, "1970-01-01", 0),
    }
    assert evaluate(spark, "ms bigint", time_parts, expected) == expected


def test_timeout_and_arrival_tick_bounds_are_inclusive(spark):
    expected = {
        -501: (True, False),
        -500: (True, True),
        500: (True, True),
        501: (True, False),
        30_000: (True, False),
        30_001: (False, False),
    }
    requests_df = make_requests_df(spark, [record(0, 500, lag) for lag in expected])
    flags_df = requests_df.select(
        fields.lag_ms(), struct(fields.is_within_timeout(), fields.is_in_arrival_tick())
    )
    assert dict(flags_df.collect()) == expected


def test_render_and_parse_round_trip_preserves_fields(spark):
    requests_df = make_requests_df(spark, edge_case_records())
    renderable_df = requests_df.where(isnull(unrenderable_reason()))
    assert 0 < renderable_df.count() < requests_df.count()
    parsed_df = parse_lines(render(requests_df))
    assert sorted_rows(parsed_df.select("seq", *FIELDS)) == sorted_rows(
        renderable_df.select("seq", *FIELDS)
    )


def test_display_text_omits_zero_seconds_and_milliseconds(spark):
    requests_df = make_requests_df(
        spark, [record(0, ms, method=None) for ms in (0, 1000, 1020.9)]
    )
    template = (
        "WebLog {{ ipAddr = 192.0.2.1, timestamp = 2025-03-14T{}Z, method = null, "
        "responseCode = 200, responseTime = 100,sessionId = a"
    )
    assert sorted_rows(requests_df.select("ts_ms", display_text())) == [
        (T0, template.format("23:52")),
        (T0 + 1000, template.format("23:52:01")),
        (T0 + 1020, template.format("23:52:01.020")),
    ]
