"""Read the log topic or a directory as ``(seq, shard, arrived_at, line)`` messages.

A location is one of:

* ``kafka://host:port[,host:port]/topic[?option=value&...]``: a Kafka topic. Options are passed to
  Spark's Kafka connector, for example ``kafka.group.id`` or ``maxOffsetsPerTrigger``.
* ``text:<directory>``: UTF-8 text files. A line's arrival time is its file's modification time.
* ``<directory>``: Parquet files containing messages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, shiftleft

from tidelog.sources.tables import FILE_OPTIONS, SCHEMAS, stream_files

KAFKA_SCHEME = "kafka://"
TEXT_SCHEME = "text:"
# Offsets are only unique within a partition, so the low bits of ``seq`` hold the partition.
PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic's bootstrap servers, name and additional connector options."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, location: str) -> KafkaTopic:
        """Parse a ``kafka://`` location."""
        parts = urlsplit(location)
        if not parts.netloc or not parts.path.strip("/"):
            raise ValueError("a topic is given as kafka://host:port/topic")
        return cls(parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query)))

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options, starting from the earliest offsets by default."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages."""
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("seq"),
        col("partition").alias("shard"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("line"),
    )


def from_text(lines: DataFrame) -> DataFrame:
    """Convert rows from Spark's text source to messages with a null ``shard``.

    ``seq`` is a hash of the file path plus the line's position in the file, so line order is
    consistent across loads of the same file.
    """

    def assign_seq(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark's built-in row numbering is unsupported on streams. Only integers are passed to
        # this UDF, not the line text.
        prev_base, row_count = None, 0
        for batch in batches:
            bases = batch.to_numpy()
            indices = np.arange(len(batch))
            is_new_split = np.concatenate(
                [[bases[0] != prev_base], bases[1:] != bases[:-1]]
            )
            offsets = indices - np.maximum.accumulate(
                np.where(is_new_split, indices, -row_count)
            )
            prev_base, row_count = bases[-1], offsets[-1] + 1
            yield pa.array(bases + offsets)

    split_base_seq = expr(
        "shiftright(xxhash64(_metadata.file_path), 1) + _metadata.file_block_start"
    )
    return lines.select(
        arrow_udf(assign_seq, "bigint")
        .asNondeterministic()(split_base_seq)
        .alias("seq"),
        lit(None).cast("int").alias("shard"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("value").alias("line"),
    )


def read_messages(
    spark: SparkSession, location: str, streaming: bool = False
) -> DataFrame:
    """Read all messages at ``location`` as a batch or streaming DataFrame."""

    def read_files(path: str, schema: str, file_format: str) -> DataFrame:
        if streaming:
            return stream_files(spark, path, schema, file_format)
        return spark.read.load(path, file_format, schema, **FILE_OPTIONS)

    if location.startswith(KAFKA_SCHEME):
        reader = spark.readStream if streaming else spark.read
        return from_kafka(
            reader.load(format="kafka", **KafkaTopic.parse(location).read_options())
        )
    if location.startswith(TEXT_SCHEME):
        return from_text(
            read_files(location.removeprefix(TEXT_SCHEME), "value string", "text")
        )
    return read_files(location, SCHEMAS["weblog_lines"], "parquet")
