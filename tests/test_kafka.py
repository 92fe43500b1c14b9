"""Test how KafkaTopic calls its connector, using a fake Kafka data source."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tapemill.schemas import RECORD_SCHEMA, column_types
from tapemill.settings import KafkaSettings
from tapemill.sources.table import BatchId
from tapemill.sources.topic import KafkaTopic
from tests.support.compare import records

APPENDED_AT = datetime(2025, 1, 6, tzinfo=UTC)


@pytest.fixture
def topic(spark, tmp_path):
    """Return a KafkaTopic backed by a fake connector.

    Reads return one record containing the options. Writes save the options and rows to a file.
    """

    class FakeKafka(DataSource, DataSourceReader, DataSourceWriter):
        def schema(self):
            return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            yield None, json.dumps(dict(self.options)).encode(), 3, 2**40, APPENDED_AT

        def write(self, rows):
            sent = [
                {name: value.hex() for name, value in row.asDict().items()}
                for row in rows
            ]
            Path(tmp_path, "sent.json").write_text(
                json.dumps([dict(self.options), sent])
            )
            return WriterCommitMessage()

    spark.dataSource.register(FakeKafka)
    return KafkaTopic(
        spark, KafkaSettings("broker.example.com:9092", "trades"), FakeKafka.name()
    )


def test_reads_from_earliest_offset_and_tolerates_data_loss(topic):
    assert (
        dict(topic.read().dtypes)
        == dict(topic.stream().dtypes)
        == column_types(RECORD_SCHEMA)
    )
    [record] = records(topic.read())
    assert json.loads(record.pop("payload")) == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "trades",
        "startingoffsets": "earliest",
        "failondataloss": "false",
    }
    assert record == {
        "partition_id": 3,
        "record_offset": 2**40,
        "appended_at": APPENDED_AT,
    }


def test_messages_are_published_without_a_key(spark, topic, tmp_path):
    messages = spark.range(1, numPartitions=1).selectExpr(
        "id AS frame_id", "X'0000' AS payload"
    )
    topic.publish(messages, BatchId("test", 0))
    options, sent = json.loads((tmp_path / "sent.json").read_text())
    assert options == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "topic": "trades",
    }
    assert sent == [{"value": "0000"}]
