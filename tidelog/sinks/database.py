"""Upserts into a relational table over JDBC.

Executors load the rows into a staging table in small batches; a single statement then merges them
into the target, so each write is atomic for readers. Once both tables exist, the database user
needs only read and write (DML) privileges on them.

Timestamps are stored as UTC wall-clock values. They are transferred as strings, because a JDBC
driver would otherwise convert them to its host's time zone.
"""

from __future__ import annotations

import logging
import secrets
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, translate, unix_millis
from pyspark.sql.types import StructType, TimestampType

from tidelog.functions.times import iso_millis
from tidelog.session import is_local

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tidelog.jdbc."
SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP",
}
MYSQL_TYPES = {**SQL_TYPES, "timestamp": "DATETIME(3)"}
MYSQL_FAMILY = ("mysql", "mariadb")
JDBC_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and write options.

    Attributes:
        url: JDBC URL. The driver JAR must be on the classpath of all Spark processes.
        properties: connection properties such as ``user``, ``password`` and ``driver``.
        batch_rows: maximum number of rows per write batch.
        max_retries: maximum number of retries for a failed write.
        retry_wait_s: initial backoff delay; it doubles with each retry.
        max_connections: maximum number of concurrent write tasks.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_rows: int = 200
    max_retries: int = 5
    retry_wait_s: float = 0.2
    max_connections: int = 4

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """The database at ``url`` or ``spark.tidelog.jdbc.url``; without either, an embedded one.

        Further ``spark.tidelog.jdbc.*`` settings, such as ``user``, become connection properties.
        """
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        configured_url = properties.pop("url", None)
        url = url or configured_url
        return cls(url, properties) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database. It is process-local, so it requires local mode."""
        if not is_local(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
            )
        # Derby would otherwise write its log to the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:tidelog_{uuid.uuid4().hex};create=true")

    @property
    def vendor(self) -> str:
        """The vendor name from the JDBC URL, such as ``mysql``."""
        return self.url.split(":")[1]


def upsert_statement(
    vendor: str,
    target: str,
    staging: str,
    columns: Sequence[str],
    key: Sequence[str],
    where: str = "1 = 1",
    casts: Mapping[str, str] | None = None,
) -> str:
    """Build the SQL statement that upserts rows from ``staging`` (aliased ``s``) into ``target``.

    ``where`` filters the staged rows, and ``casts`` maps columns staged as strings to SQL types.
    """
    exprs = {name: f"s.{name}" for name in columns}
    exprs |= {
        name: f"CAST(s.{name} AS {sql_type})"
        for name, sql_type in (casts or {}).items()
    }
    col_list = ", ".join(columns)
    expr_list = ", ".join(exprs.values())
    value_cols = [name for name in columns if name not in key]
    if vendor in MYSQL_FAMILY:
        return f"REPLACE INTO {target} ({col_list}) SELECT {expr_list} FROM {staging} s WHERE {where}"
    if vendor == "postgresql":
        return (
            f"INSERT INTO {target} ({col_list}) SELECT {expr_list} FROM {staging} s WHERE {where} "
            f"ON CONFLICT ({', '.join(key)}) "
            f"DO UPDATE SET {', '.join(f'{name} = EXCLUDED.{name}' for name in value_cols)}"
        )
    return (
        f"MERGE INTO {target} t USING {staging} s "
        f"ON ({where} AND {' AND '.join(f't.{name} = {exprs[name]}' for name in key)}) "
        f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{name} = {exprs[name]}' for name in value_cols)} "
        f"WHEN NOT MATCHED AND {where} THEN INSERT ({col_list}) VALUES ({expr_list})"
    )


class DatabaseTable:
    """A table with a primary key and its staging table ``<name>_stage``, created if missing."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: str,
        key: Sequence[str],
    ) -> None:
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._stage = f"{name}_stage"
        self._types = MYSQL_TYPES if database.vendor in MYSQL_FAMILY else SQL_TYPES
        self._times = [f.name for f in self.schema if f.dataType == TimestampType()]
        self._ensure(name, self._columns(self._types), self.key)
        staging_cols = self._columns({**self._types, "timestamp": "VARCHAR(32)"})
        self._ensure(
            self._stage,
            ["attempt BIGINT NOT NULL", *staging_cols],
            ["attempt", *self.key],
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, retrying with exponential backoff. Its keys must be unique."""
        for retry in range(self.database.max_retries):
            try:
                return self._write(df)
            except (Py4JJavaError, PySparkException):
                log.warning(
                    "write to %s failed; trying again", self.name, exc_info=True
                )
                time.sleep(self.database.retry_wait_s * 2**retry)
        return self._write(df)

    def read(self) -> DataFrame:
        """Read the table in parallel, range-partitioned on its first key column."""
        database, key_col = self.database, self.key[0]
        text_type = "CHAR(32)" if database.vendor in MYSQL_FAMILY else "VARCHAR(32)"
        columns = [
            f"CAST({name} AS {text_type}) AS {name}" if name in self._times else name
            for name in self.schema.names
        ]
        query = f"(SELECT {key_col} AS split_by, {', '.join(columns)} FROM {self.name}) kept_rows"
        with self._statement() as statement:
            bounds = statement.executeQuery(
                f"SELECT MIN({key_col}), MAX({key_col}) FROM {self.name}"
            )
            bounds.next()
            lower_bound = bounds.getString(1)
            upper_bound = bounds.getString(2)
        reader = self.spark.read
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn="split_by",
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=database.max_connections,
            )
        df = reader.jdbc(database.url, query, properties=dict(database.properties))
        timestamps = {
            name: expr(f"CAST({name} || 'Z' AS timestamp)") for name in self._times
        }
        return df.withColumns(timestamps).to(self.schema)

    def _write(self, df: DataFrame) -> None:
        # The staging table also has a primary key, so a task that runs twice fails this attempt
        # instead of staging duplicates. The next attempt uses a new attempt ID.
        database = self.database
        columns = self.schema.names
        attempt_id = secrets.randbits(63)
        ts_strings = {
            name: translate(iso_millis(unix_millis(name)), "TZ", " ")
            for name in self._times
        }
        staging_df = df.withColumns(ts_strings).select(
            lit(attempt_id).alias("attempt"), *columns
        )
        casts = dict.fromkeys(self._times, self._types["timestamp"])
        predicate = f"attempt = {attempt_id}"
        upsert_sql = upsert_statement(
            database.vendor,
            self.name,
            self._stage,
            columns,
            self.key,
            f"s.{predicate}",
            casts,
        )
        with self._statement() as statement:
            try:
                staging_df.write.options(
                    batchsize=database.batch_rows,
                    numPartitions=database.max_connections,
                ).jdbc(database.url, self._stage, "append", dict(database.properties))
                statement.execute(upsert_sql)
            finally:
                statement.execute(f"DELETE FROM {self._stage} WHERE {predicate}")

    def _columns(self, types: Mapping[str, str]) -> list[str]:
        return [
            f"{f.name} {types[f.dataType.simpleString()]} NOT NULL" for f in self.schema
        ]

    def _ensure(self, name: str, columns: Sequence[str], key: Sequence[str]) -> None:
        with self._statement() as statement:
            try:
                statement.execute(f"SELECT 1 FROM {name} WHERE 1 = 0")
            except Py4JJavaError:
                definition = f"{', '.join(columns)}, PRIMARY KEY ({', '.join(key)})"
                statement.execute(f"CREATE TABLE {name} ({definition})")

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.properties.items():
            if name == "driver":
                # Spark's DriverRegistry also finds classes in JARs passed with --jars.
                getattr(self.spark._jvm, JDBC_REGISTRY).register(value)
            else:
                properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()
