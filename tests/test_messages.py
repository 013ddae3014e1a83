"""Tests for topic URI parsing and Kafka connector row conversion. No broker is needed."""

from __future__ import annotations

import pytest

from tests.builders import at, make_df
from tests.comparing import sorted_rows
from tidelog.sinks.topic import publish_lines
from tidelog.sources.messages import KafkaTopic, from_kafka, read_messages


def test_topic_options_default_to_earliest_offset():
    topic = KafkaTopic.parse(
        "kafka://a.invalid:9092,b.invalid:9092/logs?kafka.group.id=stats"
    )
    common = {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "kafka.group.id": "stats",
    }
    assert topic.read_options() == {
        **common,
        "subscribe": "logs",
        "startingOffsets": "earliest",
    }
    assert topic.write_options() == {**common, "topic": "logs"}


@pytest.mark.parametrize("location", ["kafka://a.invalid:9092", "kafka:///logs"])
def test_topic_uri_requires_broker_and_topic_name(location):
    with pytest.raises(ValueError, match="host:port/topic"):
        KafkaTopic.parse(location)


def test_sequence_numbers_are_unique_and_ordered_by_offset(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_rows = [
        (0, 5, at(0), "café".encode()),
        (1, 5, at(0), None),
        (0, 6, at(1), b"x"),
    ]
    messages = sorted_rows(from_kafka(make_df(spark, schema, kafka_rows)))
    assert len({seq for seq, *_ in messages}) == 3
    assert [row[1:] for row in messages] == [
        (0, at(0), "café"),
        (1, at(0), None),
        (0, at(1), "x"),
    ]


def test_text_directory_can_replace_kafka_topic(spark, output):
    lines_df = make_df(spark, "line string", [("a b",), ("a b",), ("日本\t",)])
    publish_lines(lines_df, f"text:{output}")
    assert sorted_rows(
        read_messages(spark, f"text:{output}").select("line")
    ) == sorted_rows(lines_df)
    with pytest.raises(ValueError, match="kafka://"):
        publish_lines(lines_df, output)
