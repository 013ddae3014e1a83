"""Registry of continuous jobs by deployment name, excluding the main stats job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis

from tidelog.operators.sections import SectionLookup
from tidelog.plans.models.training import ModelStore
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sinks.database import Database
from tidelog.sources.messages import KAFKA_SCHEME, TEXT_SCHEME, read_messages
from tidelog.sources.requests import from_messages
from tidelog.sources.tables import SCHEMAS, read_table, stream_files
from tidelog.streaming.alerts import ErrorStreakJob, UnrecoveredErrorJob
from tidelog.streaming.ingest import DeduplicateMessagesJob, IngestJob
from tidelog.streaming.job import StreamJob
from tidelog.streaming.ledger import ShardLedgerJob
from tidelog.streaming.monitor import SUBJOB_NAMES, SiteMonitorJob
from tidelog.streaming.recount import GRACE_MS
from tidelog.streaming.samples import SampleMergeJob
from tidelog.streaming.sessions import LastSeenJob, NewSessionsJob, VisitEndJob
from tidelog.streaming.slow_answers import SlowResponsesJob
from tidelog.streaming.stats import EventTimeStatsJob
from tidelog.streaming.traffic import RateLimitJob, SectionTrafficJob, TopPagesJob


@dataclass(frozen=True)
class Deployment:
    """Runtime configuration for a continuous job. Each job uses only the fields it needs."""

    spark: SparkSession
    output: str
    settings: MetricSettings = DEFAULT_SETTINGS
    grace_ms: int = GRACE_MS
    data_dir: str | None = None
    target: str | Database | None = None
    model_dir: str | None = None
    parts: Sequence[str] = SUBJOB_NAMES

    def database(self) -> Database:
        """Return the job's target database."""
        if not isinstance(self.target, Database):
            raise ValueError("this job needs a JDBC url as its target")
        return self.target

    def table(self, name: str) -> DataFrame:
        """Read a static input table from ``data_dir``."""
        if self.data_dir is None:
            raise ValueError(f"this job needs a data folder that holds {name}")
        return read_table(self.spark, self.data_dir, name)

    def model(self) -> PipelineModel:
        """Load the saved model from ``model_dir``."""
        if self.model_dir is None:
            raise ValueError("this job needs the folder of a saved model")
        return ModelStore(self.spark, self.model_dir).load()


@dataclass(frozen=True)
class ContinuousJobSpec:
    """A job factory and the name of the input table that defines its stream's schema."""

    feed: str
    create: Callable[[Deployment], StreamJob]

    def open_source(
        self, spark: SparkSession, location: str, raw: bool = False
    ) -> DataFrame:
        """Open the job's input stream from the log topic or a directory of Parquet files.

        Jobs that consume requests parse the topic's well-formed lines. They read a Parquet
        directory as request records, or as raw messages if ``raw`` is set.
        """
        if self.feed == "weblog_lines":
            return read_messages(spark, location, streaming=True)
        is_topic = raw or location.startswith((KAFKA_SCHEME, TEXT_SCHEME))
        if self.feed == "weblog_records" and is_topic:
            requests = from_messages(read_messages(spark, location, streaming=True))
            return requests.withColumn("ts", timestamp_millis("ts_ms"))
        return stream_files(spark, location, SCHEMAS[self.feed])


CONTINUOUS_JOBS = {
    "ingest": ContinuousJobSpec("weblog_lines", lambda d: IngestJob(d.spark, d.output)),
    "drop-resent": ContinuousJobSpec(
        "weblog_lines", lambda d: DeduplicateMessagesJob(d.spark, d.output)
    ),
    "last-seen": ContinuousJobSpec(
        "weblog_lines", lambda d: LastSeenJob(d.spark, d.output, d.settings)
    ),
    "monitor": ContinuousJobSpec(
        "weblog_lines",
        lambda d: SiteMonitorJob(d.spark, d.output, d.parts, d.settings, d.grace_ms),
    ),
    "shard-ledger": ContinuousJobSpec(
        "weblog_lines",
        lambda d: ShardLedgerJob(d.spark, d.output, d.database(), d.settings),
    ),
    "event-time-stats": ContinuousJobSpec(
        "weblog_records",
        lambda d: EventTimeStatsJob(d.spark, d.output, d.settings),
    ),
    "visits": ContinuousJobSpec(
        "weblog_records",
        lambda d: VisitEndJob(d.spark, d.output, d.settings, d.grace_ms),
    ),
    "new-sessions": ContinuousJobSpec(
        "weblog_records",
        lambda d: NewSessionsJob(d.spark, d.output, d.table("saved_sessions")),
    ),
    "error-streaks": ContinuousJobSpec(
        "weblog_records", lambda d: ErrorStreakJob(d.spark, d.output, d.settings)
    ),
    "unrecovered-errors": ContinuousJobSpec(
        "weblog_records",
        lambda d: UnrecoveredErrorJob(d.spark, d.output, d.settings, d.grace_ms),
    ),
    "section-traffic": ContinuousJobSpec(
        "weblog_records",
        lambda d: SectionTrafficJob(
            d.spark, d.output, SectionLookup(d.table("url_sections")), d.settings
        ),
    ),
    "top-pages": ContinuousJobSpec(
        "weblog_records", lambda d: TopPagesJob(d.spark, d.output)
    ),
    "rate-limit": ContinuousJobSpec(
        "weblog_records", lambda d: RateLimitJob(d.spark, d.output)
    ),
    "slow-answers": ContinuousJobSpec(
        "weblog_records", lambda d: SlowResponsesJob(d.spark, d.output, d.model())
    ),
    "merge-samples": ContinuousJobSpec(
        "metric_samples",
        lambda d: SampleMergeJob(d.spark, d.output, d.target or f"{d.output}/stats"),
    ),
}
