"""Kafka and text file sinks for log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelog.sources.messages import KAFKA_SCHEME, TEXT_SCHEME, KafkaTopic


def publish_lines(lines: DataFrame, location: str) -> None:
    """Write the ``line`` column as unkeyed UTF-8 messages to a Kafka topic or text directory."""
    writer = lines.selectExpr("line AS value").write.mode("append")
    if location.startswith(KAFKA_SCHEME):
        writer.format("kafka").options(
            **KafkaTopic.parse(location).write_options()
        ).save()
    elif location.startswith(TEXT_SCHEME):
        writer.text(location.removeprefix(TEXT_SCHEME))
    else:
        raise ValueError(
            f"lines go to {KAFKA_SCHEME}... or {TEXT_SCHEME}..., not {location!r}"
        )
