"""Test data builders. Times are given as millisecond offsets from ``T0``."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidelog.sources.requests import from_records
from tidelog.sources.tables import SCHEMAS

START = datetime(2025, 3, 14, 23, 52, tzinfo=UTC)
T0 = int(START.timestamp()) * 1000


def at(offset_ms: float) -> datetime:
    return START + timedelta(milliseconds=offset_ms)


def record(seq: int, arrived: float, lag: float | None = 0, **fields) -> dict:
    """Build a ``weblog_records`` row whose event time is ``lag`` ms before its arrival time."""
    return {
        "seq": seq,
        "arrived_at": at(arrived),
        "ip_addr": "192.0.2.1",
        "ts": None if lag is None else at(arrived - lag),
        "method": "GET",
        "url": "/main",
        "response_code": "200",
        "response_time": "100",
        "session_id": "a",
        **fields,
    }


def format_log_line(request: dict) -> str:
    """Format a record as a log line, using ``-`` for missing fields."""
    timestamp = request["ts"] and f"{request['ts']:%Y-%m-%dT%H:%M:%S.%f}Z"
    fields = (
        request[k]
        for k in ("method", "url", "response_code", "response_time", "session_id")
    )
    return " ".join(
        "-" if token is None else token
        for token in (request["ip_addr"], timestamp, *fields)
    )


def make_message(seq: int, arrived: float, line: str | None) -> dict:
    return {"seq": seq, "shard": seq % 2, "arrived_at": at(arrived), "line": line}


def logged(seq: int, arrived: float, lag: float = 0, **fields) -> dict:
    """Build a ``weblog_lines`` row with a well-formed log line."""
    return make_message(
        seq, arrived, format_log_line(record(seq, arrived, lag, **fields))
    )


def sample(
    seq: int, arrived: float, offset_s: int, metric: str | None, value: int | None
) -> dict:
    return {
        "seq": seq,
        "run_id": seq % 3,
        "arrived_at": at(arrived),
        "ts_ms": T0 + 1000 * offset_s,
        "metric": metric,
        "metric_value": value,
    }


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows given as dicts or tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_requests_df(spark: SparkSession, records) -> DataFrame:
    return from_records(make_df(spark, SCHEMAS["weblog_records"], records))


def write_tables(folder: Path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, "unknown table"
    return str(folder)


class FakeTopic:
    """A file-backed streaming source that tests can append rows to."""

    def __init__(self, spark: SparkSession, folder: Path, table: str) -> None:
        folder.mkdir()
        self.folder = folder
        self.schema = SCHEMAS[table]
        self.stream = spark.readStream.schema(self.schema).parquet(str(folder))
        self._files = 0

    def send(self, *rows: dict) -> DataFrame:
        self._files += 1
        staging_path = self.folder / f"_{self._files}"
        pq.write_table(make_arrow_table(self.schema, rows), staging_path)
        staging_path.rename(self.folder / f"{self._files}.parquet")
        return self.stream
