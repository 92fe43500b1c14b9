"""Access to a deployment's inputs, topic, tables and database, as configured in its settings."""

from collections import Counter
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tapemill.functions.avro import SparkAvroCodec, AvroCodec, has_spark_avro
from tapemill.schemas import (
    BAR_KEY,
    FRAME_SCHEMA,
    RECORD_SCHEMA,
    STORED_TICK_SCHEMA,
    TICK_SCHEMA,
    TICK_COLUMNS,
)
from tapemill.session import cached, new_scratch_path
from tapemill.settings import Settings
from tapemill.sources.database import Database
from tapemill.sources.dated import DatePartitionedTable, get_bar_table
from tapemill.sources.inputs import Inputs
from tapemill.sources.log import FolderLog
from tapemill.sources.table import (
    UNPARTITIONED,
    BatchId,
    MergeOnReadSpec,
    PartitionLayout,
    Table,
)
from tapemill.sources.topic import FolderTopic, KafkaTopic

# Tick table metadata key that stores the next unassigned arrival sequence number.
NEXT_SEQ_KEY = "next_seq"


class Warehouse:
    """Resources shared by a deployment's jobs. Creating an instance performs no I/O."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings

    @classmethod
    def scratch(
        cls, spark: SparkSession, inputs: str | None = None, **settings
    ) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory for a one-off run."""
        return cls(spark, Settings(new_scratch_path(spark), inputs, **settings))

    def path(self, name: str) -> str:
        return f"{self.settings.warehouse}/{name}"

    def table(
        self, name: str, schema: str, layout: PartitionLayout = UNPARTITIONED
    ) -> Table:
        return Table(self.spark, self.path(name), schema, layout)

    def dated_table(
        self,
        name: str,
        schema: str,
        time_col: str,
        merge_spec: MergeOnReadSpec | None = None,
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path(name), schema, time_col, fold=merge_spec
        )

    def unused_paths(self, name: str, grace_period: timedelta) -> list[str]:
        """List a table's directories and files that are safe to delete. No schema is needed."""
        table = self.table(name, schema="")
        return table.unused_folders(grace_period) + table.unused_manifests(grace_period)

    def sql(
        self,
        query: str,
        start: datetime | None = None,
        end: datetime | None = None,
        **params: object,
    ) -> DataFrame:
        """Run Spark SQL over `tick_data` and `ohlcv_data`, binding `params` to `:name` markers.

        Both views are filtered from `start` to `end`, and partitions for other dates are pruned.
        """
        self.ticks.between(start, end).select(*TICK_COLUMNS).createOrReplaceTempView(
            "tick_data"
        )
        self.bars.between(start, end).createOrReplaceTempView("ohlcv_data")
        return self.spark.sql(query, args=params)

    def next_seq(self) -> int:
        """Return the next arrival sequence number after all stored ticks."""
        if (
            stored_next_seq := self.ticks.note(NEXT_SEQ_KEY)
        ) is not None or not self.ticks.partitions():
            return stored_next_seq or 0
        max_seq = self.ticks.greatest("seq")
        return None if max_seq is None else max_seq + 1

    def upsert_bars(self, bars: DataFrame) -> Counter:
        """Upsert bars into the database, if any, and the table; return row counts per partition."""
        with cached(bars):
            if self.database:
                self.database.upsert_bars(bars)
            return self.bars.upsert(bars, BAR_KEY)

    def revise_bars(self, bars: DataFrame, batch_id: BatchId) -> int:
        """Upsert a micro-batch of bars at a cost proportional to its size; return its row count."""
        with cached(bars):
            # Count replayed batches too, since a stateful query must fully consume every batch.
            if row_count := bars.count():
                if self.database:
                    self.database.upsert_bars(bars, batch_id)
                self.bars.revise(bars, batch_id)
        return row_count

    def frame_quarantine(self, job_name: str) -> DatePartitionedTable:
        """Return the quarantine table for frames that a job rejected."""
        return self.dated_table(
            f"quarantine/{job_name}", f"{FRAME_SCHEMA}, outcome STRING", "received_at"
        )

    def record_quarantine(self, job_name: str) -> DatePartitionedTable:
        """Return the quarantine table for topic records that a job could not decode."""
        return self.dated_table(
            f"quarantine/{job_name}", f"{RECORD_SCHEMA}, error STRING", "appended_at"
        )

    @cached_property
    def ticks(self) -> DatePartitionedTable:
        return self.dated_table("tick_data", STORED_TICK_SCHEMA, "event_time")

    @cached_property
    def bars(self) -> DatePartitionedTable:
        partition_interval = timedelta(minutes=self.settings.bar_partition_minutes)
        return get_bar_table(self.spark, self.path("ohlcv_data"), partition_interval)

    @cached_property
    def inputs(self) -> Inputs:
        if self.settings.inputs is None:
            raise ValueError(
                "this job reads input datasets, so the settings must name `inputs`"
            )
        return Inputs(self.spark, self.settings.inputs)

    @cached_property
    def wire(self) -> AvroCodec:
        spark_avro_setting = self.settings.spark_avro
        use_spark_avro = (
            has_spark_avro(self.spark)
            if spark_avro_setting is None
            else spark_avro_setting
        )
        return (SparkAvroCodec if use_spark_avro else AvroCodec)(
            self.settings.wire_schema
        )

    @cached_property
    def topic(self) -> FolderTopic | KafkaTopic:
        if self.settings.kafka:
            return KafkaTopic(self.spark, self.settings.kafka)
        return FolderTopic(self.spark, self.path("topic"))

    @cached_property
    def tick_log(self) -> FolderLog | None:
        """The log that streams live ticks to the monitors, or None if disabled."""
        if not self.settings.tick_log:
            return None
        return FolderLog(self.spark, self.path("tick_log"), TICK_SCHEMA)

    @cached_property
    def database(self) -> Database | None:
        """The relational database with its tables created, or None if not configured."""
        if self.settings.database is None:
            return None
        database = Database(self.spark, self.settings.database)
        database.create_tables()
        return database
