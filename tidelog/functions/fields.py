"""Column expressions for request fields. Invalid values yield null and never fail a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index, when

from tidelog.functions.times import floor_to
from tidelog.settings import ERROR_STATUS, SUB_PREFIX, TICK_MS, TIMEOUT_MS


def status() -> Column:
    """Parse ``response_code`` (optional sign, ASCII digits) as a 32-bit int; null if invalid."""
    code = col("response_code")
    return when(code.rlike(r"\A[+-]?[0-9]+\z"), code.try_cast("int"))


def is_error(min_status: int = ERROR_STATUS) -> Column:
    """Return whether the request failed, or null if its status is missing or invalid."""
    return status() >= min_status


def duration_ms() -> Column:
    """Parse ``response_time`` (one to six ASCII digits) as milliseconds; null if invalid."""
    response_time = col("response_time")
    return when(response_time.rlike(r"\A[0-9]{1,6}\z"), response_time.try_cast("int"))


def page() -> Column:
    """Return the URL without its query string."""
    return substring_index("url", "?", 1)


def path_prefix(num_segments: int) -> Column:
    """Return the leading path segments: ``/doc`` or ``/doc/api`` for ``/doc/api/index?q=1``."""
    return substring_index(page(), "/", num_segments + 1)


def is_sub(prefix: str = SUB_PREFIX) -> Column:
    """Return whether the URL starts with the subscription section prefix (case-sensitive)."""
    return col("url").startswith(prefix)


def lag_ms() -> Column:
    """Return arrival time minus event time; negative if the sender's clock is ahead."""
    return col("arrived_ms") - col("ts_ms")


def is_within_timeout(timeout_ms: int = TIMEOUT_MS) -> Column:
    """Return whether the request's arrival lag is within the session timeout."""
    return lag_ms() <= timeout_ms


def is_in_arrival_tick(tick_ms: int = TICK_MS) -> Column:
    """Return whether the event time falls within the request's arrival tick, bounds inclusive."""
    return (col("ts_ms") - floor_to("arrived_ms", tick_ms)).between(0, tick_ms)
