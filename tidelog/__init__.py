"""Web access log analytics on Spark: per-second site metrics, sessions and navigation."""

from tidelog.session import build_session
from tidelog.settings import MetricSettings

__all__ = ["MetricSettings", "build_session"]
