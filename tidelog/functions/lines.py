"""Parsing and formatting of log lines: ``address time method url status duration session``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    isnull,
    length,
    lit,
    rtrim,
    split,
    substr,
    substring_index,
    when,
)

from tidelog.functions.columns import any_of, evaluate_once, all_not_null
from tidelog.functions.times import iso_millis, iso_shortest, parse_instant

# Log line fields, in token order.
FIELDS = (
    "ip_addr",
    "ts_ms",
    "method",
    "url",
    "response_code",
    "response_time",
    "session_id",
)
TEXT_FIELDS = tuple(name for name in FIELDS if name != "ts_ms")

# The format that log viewers expect. It has no URL and no closing brace.
DISPLAY_FORMAT = (
    "WebLog { ipAddr = %s, timestamp = %s, method = %s, "
    "responseCode = %s, responseTime = %s,sessionId = %s"
)


def parse_lines(messages: DataFrame) -> DataFrame:
    """Parse ``line``, adding its seven fields and a ``reason`` that is null for valid lines.

    Lines are split on every space. Trailing empty tokens are dropped and tokens after the seventh
    are ignored. ``ts_ms`` is null if and only if the line is malformed. Also supports streaming.
    """
    tokens = col("_tokens")
    has_all_fields = array_size(tokens) >= len(FIELDS)
    time_ms = when(has_all_fields, parse_instant(get(tokens, FIELDS.index("ts_ms"))))
    reason = when(has_all_fields, "bad_timestamp").otherwise("too_few_tokens")
    return (
        messages.withColumn("_tokens", split(rtrim("line"), " ", len(FIELDS) + 1))
        .withColumn("ts_ms", evaluate_once(time_ms))
        .select(
            *messages.columns,
            "ts_ms",
            *(get(tokens, FIELDS.index(name)).alias(name) for name in TEXT_FIELDS),
            when(isnull("ts_ms"), reason).alias("reason"),
        )
    )


def render_line() -> Column:
    """Format a request as a log line. See ``unrenderable_reason`` for round-trip failures."""
    return concat_ws(
        " ", *(iso_millis(name) if name == "ts_ms" else name for name in FIELDS)
    )


def replace_timestamp(line: Column, time_ms: Column) -> Column:
    """Replace the line's second token with the given time; null if ``time_ms`` is null."""
    suffix = substr(line, length(substring_index(line, " ", 2)) + 1)
    return concat(substring_index(line, " ", 1), lit(" "), iso_millis(time_ms), suffix)


def unrenderable_reason() -> Column:
    """Return the reason a request cannot be formatted as one seven-token line; null if it can."""
    text = concat(*TEXT_FIELDS)
    return (
        when(~all_not_null(*FIELDS), "missing_field")
        .when(any_of(col(name) == "" for name in TEXT_FIELDS), "empty_field")
        .when(
            any_of(text.contains(separator) for separator in " \r\n"),
            "separator_in_field",
        )
    )


def display_text() -> Column:
    """Format a request for log viewers. Null fields are rendered as ``null``."""
    return format_string(
        DISPLAY_FORMAT,
        "ip_addr",
        iso_shortest("ts_ms"),
        "method",
        "response_code",
        "response_time",
        "session_id",
    )
