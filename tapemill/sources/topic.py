"""The trade topic, backed by either Kafka or a directory of Parquet files.

Both backends return records as (partition_id, record_offset, appended_at, payload) and accept
messages as (frame_id, received_at, payload).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tapemill.schemas import RECORD_SCHEMA
from tapemill.settings import KafkaSettings
from tapemill.sources.log import FolderLog
from tapemill.sources.table import BatchId

_KAFKA_RECORD_EXPRS = (
    "bigint(partition) AS partition_id",
    "offset AS record_offset",
    "timestamp AS appended_at",
    "value AS payload",
)


class FolderTopic(FolderLog):
    """A topic backed by Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, RECORD_SCHEMA)

    def publish(self, messages_df: DataFrame, batch: BatchId) -> None:
        """Append unkeyed messages, using `frame_id` as the offset so that replays are idempotent."""
        metadata_exprs = [
            "0L AS partition_id",
            "frame_id AS record_offset",
            "received_at AS appended_at",
        ]
        self.append(messages_df.selectExpr(*metadata_exprs, "payload"), batch)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires the spark-sql-kafka package. A retried batch may be sent twice."""

    spark: SparkSession
    kafka: KafkaSettings
    connector: str = "kafka"

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream
        if self.kafka.max_offsets_per_batch:
            reader = reader.option(
                "maxOffsetsPerTrigger", self.kafka.max_offsets_per_batch
            )
        return self._load(reader)

    def publish(self, messages_df: DataFrame, batch: BatchId) -> None:
        writer = (
            messages_df.selectExpr("payload AS value")
            .write.format(self.connector)
            .mode("append")
        )
        writer.option("kafka.bootstrap.servers", self.kafka.servers).save(
            topic=self.kafka.topic
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        source = reader.format(self.connector).option(
            "kafka.bootstrap.servers", self.kafka.servers
        )
        records_df = source.load(
            subscribe=self.kafka.topic,
            startingOffsets="earliest",
            failOnDataLoss=self.kafka.fail_on_data_loss,
        )
        return records_df.selectExpr(*_KAFKA_RECORD_EXPRS)
