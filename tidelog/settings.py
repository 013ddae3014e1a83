"""Configuration for the site metrics."""

from __future__ import annotations

from dataclasses import dataclass

TICK_MS = 1_000
TIMEOUT_MS = 30_000
SUB_PREFIX = "/sub"
ERROR_STATUS = 400


@dataclass(frozen=True)
class MetricSettings:
    """Sampling interval and counting criteria for the site metrics.

    Attributes:
        tick_ms: interval between metric samples.
        timeout_ms: how long a session stays active after its last request.
        url_prefix: URL prefix of the requests counted by ``sub_per_second``.
        error_status: minimum HTTP status code treated as an error.
    """

    tick_ms: int = TICK_MS
    timeout_ms: int = TIMEOUT_MS
    url_prefix: str = SUB_PREFIX
    error_status: int = ERROR_STATUS

    def __post_init__(self) -> None:
        if self.tick_ms <= 0:
            raise ValueError(f"tick_ms must be positive, not {self.tick_ms}")
        if self.timeout_ms < 0:
            raise ValueError(f"timeout_ms must not be negative, not {self.timeout_ms}")


DEFAULT_SETTINGS = MetricSettings()
