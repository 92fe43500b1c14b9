"""An append-only log of Parquet files that can be read as a stream."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tapemill.sources.folder import HadoopFolder
from tapemill.sources.parquet import write_parquet
from tapemill.sources.table import BatchId


class BatchFolders:
    """One directory per batch under `path`, each committed atomically and idempotently."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopFolder(spark, path)
        self._folder.make("records")
        self.path = self._folder / "records"

    def add(self, batch: BatchId, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on a staging directory and commit it, unless the batch already exists."""
        target_dir = f"records/{batch.writer}-{batch.number:012d}"
        if not self._folder.exists(target_dir):
            staging_dir = f"drafts/{uuid.uuid4().hex}"
            write_fn(self._folder / staging_dir)
            self._folder.move(staging_dir, target_dir)


class FolderLog:
    """An append-only Parquet log that commits each batch atomically."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._batches = BatchFolders(spark, path)

    def read(self) -> DataFrame:
        return self._load(self._spark.read)

    def stream(self) -> DataFrame:
        """Stream the log from the beginning. Expired files are skipped, like lost Kafka offsets."""
        return self._load(self._spark.readStream.option("ignoreMissingFiles", True))

    def append(self, rows: DataFrame, batch: BatchId) -> None:
        self._batches.add(batch, lambda path: write_parquet(rows, path))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.schema(self._schema).parquet(
            self._batches.path, recursiveFileLookup=True
        )
