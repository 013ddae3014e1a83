"""Time arithmetic on epoch milliseconds. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    length,
    lit,
    lpad,
    ltrim,
    pmod,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    unix_millis,
    when,
)

from tidelog.functions.columns import ColumnOrName, as_column, explode_rows

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}

# The one time format that log lines may use: ISO 8601 in UTC, with seconds.
INSTANT_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"
ZONED_PATTERN = INSTANT_PATTERN.replace("Z", r"(Z|[+-](0\d|1[0-4]):[0-5]\d)")


def floor_to(time_ms: ColumnOrName, step_ms: int) -> Column:
    """The last multiple of ``step_ms`` at or before the time, also before 1970."""
    time_ms = as_column(time_ms)
    return time_ms - pmod(time_ms, step_ms)


def next_tick(time_ms: ColumnOrName, step_ms: int) -> Column:
    """The first multiple of ``step_ms`` strictly after the time."""
    return floor_to(time_ms, step_ms) + step_ms


def exponential_bucket(length_ms: ColumnOrName, first_ms: int) -> Column:
    """The least of ``first_ms`` and its doublings that is not below a length of time."""
    whole_bands = ((as_column(length_ms) - 1) / first_ms).cast("bigint")
    doublings = length(ltrim(F.bin(whole_bands), lit("0")))
    return (first_ms * 2**doublings).cast("bigint")


def explode_periods(time_ms: ColumnOrName) -> Column:
    """A generator of ``(grain, start_ms)`` for the minute, hour and day that hold the time."""
    return explode_rows(
        {"grain": lit(grain), "start_ms": floor_to(time_ms, length_ms)}
        for grain, length_ms in GRAINS.items()
    )


def parse_instant(text: Column) -> Column:
    """Epoch milliseconds of an ISO instant; null for other formats and impossible dates."""
    return when(text.rlike(INSTANT_PATTERN), unix_millis(text.try_cast("timestamp")))


def parse_zoned(text: Column) -> Column:
    """Like ``parse_instant``, but the time may have an offset and may leave out its seconds."""
    whole = regexp_replace(text, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")
    return when(whole.rlike(ZONED_PATTERN), unix_millis(whole.try_cast("timestamp")))


def iso_seconds(time_ms: ColumnOrName) -> Column:
    """The UTC time as ``YYYY-MM-DDTHH:MM:SS``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    wall_clock = timestamp_add("MILLISECOND", floor_to(time_ms, SECOND_MS), epoch)
    return replace(wall_clock.cast("string"), lit(" "), lit("T"))


def iso_millis(time_ms: ColumnOrName) -> Column:
    """The UTC time as ``YYYY-MM-DDTHH:MM:SS.mmmZ``."""
    fraction = lpad(pmod(time_ms, SECOND_MS).cast("string"), 3, "0")
    return concat(iso_seconds(time_ms), lit("."), fraction, lit("Z"))


def iso_shortest(time_ms: ColumnOrName) -> Column:
    """Like ``iso_millis``, without a zero fraction and without seconds on a whole minute."""
    seconds, zone = iso_seconds(time_ms), lit("Z")
    return (
        when(
            pmod(time_ms, MINUTE_MS) == 0,
            concat(substring_index(seconds, ":", 2), zone),
        )
        .when(pmod(time_ms, SECOND_MS) == 0, concat(seconds, zone))
        .otherwise(iso_millis(time_ms))
    )


def utc_date(time_ms: ColumnOrName) -> Column:
    """The UTC date of the time."""
    return date_from_unix_date((floor_to(time_ms, DAY_MS) / DAY_MS).cast("int"))


def utc_hour(time_ms: ColumnOrName) -> Column:
    """The UTC hour of the day, from 0 to 23."""
    return (pmod(time_ms, DAY_MS) / HOUR_MS).cast("int")
