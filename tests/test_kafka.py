"""Tests for Kafka reads and writes using a fake Spark Kafka connector. No broker is required."""

import json
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.sql import datasource

from tests.builders import START, make_event, make_events_df
from tests.compare import collect_rows
from tillstream.jobs.publishing import publish_events
from tillstream.schema import MESSAGE_SCHEMA
from tillstream.sources.topics import FolderTopic, KafkaTopic, open_topic

TOPIC = KafkaTopic("a:1,b:2", "events")


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    """Return the Spark session with a fake connector that echoes read options and saves writes to files."""
    folder = str(tmp_path)
    arrival_time = START.replace(tzinfo=UTC)

    class FakeReaderWriter(datasource.DataSourceReader, datasource.DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield b"view", json.dumps(self.options).encode(), 3, 9, arrival_time

        def write(self, iterator):
            for row in iterator:
                record = {"options": self.options, "value": json.loads(row["value"])}
                Path(folder, row["key"].decode()).write_text(json.dumps(record))
            return datasource.WriterCommitMessage()

    class Connector(datasource.DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return FakeReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return FakeReaderWriter(self.options)

    monkeypatch.setattr("tillstream.sources.topics.CONNECTOR", Connector.name())
    spark.dataSource.register(Connector)
    return spark


def test_open_topic_parses_addresses():
    assert open_topic("kafka://a:1,b:2/events") == TOPIC
    assert open_topic("kafka://a:1/e?messages_per_delivery=50") == KafkaTopic(
        "a:1", "e", 50
    )
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(ValueError, match="Expected kafka"):
        open_topic("kafka://a:1")


def test_stream_starts_at_latest_offset_and_tolerates_data_loss():
    assert TOPIC.subscription() == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def test_read_maps_kafka_records_to_message_schema(session):
    messages = TOPIC.read(session)
    assert messages.schema == MESSAGE_SCHEMA
    [(*metadata, value)] = collect_rows(messages)
    assert metadata == [3, 9, START, b"view"]
    options = json.loads(value)
    assert (options["subscribe"], options["startingoffsets"]) == ("events", "earliest")
    assert int(options["minpartitions"]) == session.sparkContext.defaultParallelism


def test_producer_is_configured_for_durable_ordered_delivery(session, tmp_path, output):
    assert publish_events(
        make_events_df(session, [make_event("cart")]), TOPIC, output
    ) == (1, 0)
    record = json.loads((tmp_path / "cart").read_text())
    assert record["value"].items() >= make_event("cart").items()
    assert record["options"] == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "topic": "events",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.max.in.flight.requests.per.connection": "1",
    }
