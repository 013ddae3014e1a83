"""Command-line interface. Cluster settings come from spark-submit or ``spark-defaults.conf``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidelog import catalog
from tidelog.operators.census import MetricSet
from tidelog.plans.ingest.compaction import HourlyRequestTable, compact_and_report
from tidelog.plans.ingest.publishing import publish
from tidelog.plans.stats.metrics import counting_census, standard_census
from tidelog.plans.stats.rebuild import rebuild_from_archive, rebuild_stats
from tidelog.session import build_session
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sinks.database import Database
from tidelog.sinks.parquet import read_current_rows
from tidelog.sources.messages import read_messages
from tidelog.sources.requests import read_records
from tidelog.sources.tables import SCHEMAS
from tidelog.streaming.job import StreamJob
from tidelog.streaming.monitor import SUBJOB_NAMES
from tidelog.streaming.recount import GRACE_MS
from tidelog.streaming.standing import CONTINUOUS_JOBS, Deployment
from tidelog.streaming.stats import LineStatsJob, WallClockStatsJob

LOCATION_HELP = "kafka://host:port/topic, text:FOLDER, or a folder of Parquet messages"


def list_jobs(_: Namespace) -> None:
    """List the jobs that the run command takes."""
    width = max(map(len, catalog.jobs()))
    for name, job in catalog.jobs().items():
        print(f"{name:{width}}  {catalog.get_job_description(job)}")


def run_job(args: Namespace) -> None:
    """Run one job over the tables of a data folder."""
    job = catalog.jobs()[args.job]
    if args.output and not catalog.writes_tables(job):
        raise SystemExit(
            f"{args.job} keeps no tables of its own; use --save for its result"
        )
    result = job(
        build_session(), args.data, **({"output": args.output} if args.output else {})
    )
    _save_or_show(result, args)


def read(args: Namespace) -> None:
    """Preview a table that a job keeps, or export it as plain Parquet."""
    _save_or_show(read_current_rows(build_session(), args.table), args)


def rebuild(args: Namespace) -> None:
    """Rebuild the stats table from retained log lines."""
    spark = build_session()
    messages = read_messages(spark, args.input)
    if args.request_time:
        rebuild_from_archive(
            messages, args.output, _build_census(args), _resolve_target(spark, args)
        )
    else:
        rebuild_stats(
            messages,
            args.output,
            _build_census(args),
            args.horizon,
            _resolve_target(spark, args),
        )


def stream(args: Namespace) -> None:
    """Keep the stats table current from the log topic."""
    spark = build_session()
    job_class = WallClockStatsJob if args.wall_clock else LineStatsJob
    job = job_class(
        spark, args.output, _build_census(args), _resolve_target(spark, args)
    )
    _run_stream(job, read_messages(spark, args.source, streaming=True), args)


def watch(args: Namespace) -> None:
    """Run one of the other standing jobs on a live source."""
    spark = build_session()
    job_spec = CONTINUOUS_JOBS[args.job]
    deployment = Deployment(
        spark,
        args.output,
        settings=_build_settings(args),
        grace_ms=args.grace_ms,
        data_dir=args.data,
        target=_resolve_target(spark, args),
        model_dir=args.model,
        parts=args.parts,
    )
    source = job_spec.open_source(spark, args.source, args.raw)
    _run_stream(job_spec.create(deployment), source, args)


def publish_records(args: Namespace) -> None:
    """Publish request records as log lines."""
    publish(read_records(build_session(), args.data), args.to, args.rejects)


def compact(args: Namespace) -> None:
    """Add loads to an hourly request table, and merge the small files of its changed hours."""
    spark = build_session()
    table = HourlyRequestTable(spark, args.table)
    for load_path in args.add:
        table.append(spark.read.schema(SCHEMAS["weblog_records"]).parquet(load_path))
    compact_and_report(table).orderBy("hour_ms").show()


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=False)


def _run_stream(job: StreamJob, source: DataFrame, args: Namespace) -> None:
    job.pin_settings(_build_settings(args), getattr(args, "by_name", False))
    job.run(source, every=None if args.once else args.every)


def _build_settings(args: Namespace) -> MetricSettings:
    return MetricSettings(
        args.tick_ms, args.timeout_ms, args.url_prefix, args.error_status
    )


def _build_census(args: Namespace) -> MetricSet:
    return (counting_census if args.by_name else standard_census)(_build_settings(args))


def _resolve_target(spark: SparkSession, args: Namespace) -> str | Database | None:
    if args.target and args.target.startswith("jdbc:"):
        return Database.from_settings(spark, args.target)
    return args.target


def epoch_millis(text: str) -> int:
    """Parse an ISO 8601 timestamp to epoch milliseconds, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    since_epoch = timestamp.replace(
        tzinfo=timestamp.tzinfo or UTC
    ) - datetime.fromtimestamp(0, UTC)
    return since_epoch // timedelta(milliseconds=1)


def _add_metric_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for tables and the checkpoint"
    )
    parser.add_argument(
        "--target", help="a JDBC url or another folder for the stats table"
    )
    help_texts = {
        "tick_ms": "time between two readings",
        "timeout_ms": "how long a session stays live after a request",
        "url_prefix": "the section that sub_per_second counts",
        "error_status": "the lowest status that is an error",
    }
    for name, help_text in help_texts.items():
        default = getattr(DEFAULT_SETTINGS, name)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help=f"{help_text} (default: {default})",
        )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", default="1 second", help="time between two micro-batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when the source is read"
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="tidelog", description="Web access log analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("list", list_jobs)

    run_parser = add_command("run", run_job)
    run_parser.add_argument(
        "job", choices=catalog.jobs(), metavar="job", help="see the list command"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the tables and models that the job keeps"
    )

    read_parser = add_command("read", read)
    read_parser.add_argument("table", help="the table's folder, such as OUTPUT/stats")
    for subparser in (run_parser, read_parser):
        subparser.add_argument(
            "--save", help="new Parquet folder for the rows; else a preview"
        )

    rebuild_parser = add_command("rebuild", rebuild)
    rebuild_parser.add_argument("--input", required=True, help=LOCATION_HELP)
    time_options = rebuild_parser.add_mutually_exclusive_group()
    time_options.add_argument(
        "--horizon", type=epoch_millis, help="ISO time of the last tick to write"
    )
    time_options.add_argument(
        "--request-time",
        action="store_true",
        help="ignore arrival times, which log files lack",
    )

    stream_parser = add_command("stream", stream)
    stream_parser.add_argument("--source", required=True, help=LOCATION_HELP)
    stream_parser.add_argument(
        "--wall-clock", action="store_true", help="tick while the topic is silent"
    )

    watch_parser = add_command("watch", watch)
    watch_parser.add_argument("job", choices=CONTINUOUS_JOBS)
    watch_parser.add_argument(
        "--source", required=True, help="the log topic, or a Parquet folder"
    )
    watch_parser.add_argument(
        "--raw", action="store_true", help="the folder holds messages, not requests"
    )
    watch_parser.add_argument(
        "--grace-ms",
        type=int,
        default=GRACE_MS,
        help=f"how long visits and unrecovered errors wait for slow shards (default: {GRACE_MS})",
    )
    watch_parser.add_argument(
        "--data", help="folder with url_sections and saved_sessions, if needed"
    )
    watch_parser.add_argument(
        "--parts",
        nargs="+",
        choices=SUBJOB_NAMES,
        default=SUBJOB_NAMES,
        help="what monitor runs",
    )
    watch_parser.add_argument(
        "--model", help="for slow-answers, the folder of the response time model"
    )

    for subparser in (rebuild_parser, stream_parser, watch_parser):
        _add_metric_options(subparser)
    for subparser in (rebuild_parser, stream_parser):
        subparser.add_argument(
            "--by-name",
            action="store_true",
            help="count requests and errors, not their sessions",
        )
    for subparser in (stream_parser, watch_parser):
        _add_stream_options(subparser)

    compact_parser = add_command("compact", compact)
    compact_parser.add_argument("table", help="the table's folder")
    compact_parser.add_argument(
        "--add", nargs="*", default=[], help="Parquet loads of request records"
    )

    publish_parser = add_command("publish", publish_records)
    publish_parser.add_argument(
        "--data", required=True, help="folder that holds weblog_records"
    )
    publish_parser.add_argument(
        "--to", required=True, help="kafka://host:port/topic or text:FOLDER"
    )
    publish_parser.add_argument(
        "--rejects", required=True, help="table for records that make no line"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidelog").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    args.action(args)
