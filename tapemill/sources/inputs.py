"""Batch and streaming readers for the input datasets."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapemill.functions.times import in_time_range
from tapemill.schemas import DATASET_SCHEMAS, TABLE_TIME_COLUMNS, TICK_SCHEMA
from tapemill.session import repartition_if_small
from tapemill.sources.dated import DatePartitionedTable, get_bar_table
from tapemill.sources.folder import HadoopFolder

# frame_id = file number * MAX_FRAMES_PER_FILE + line index
MAX_FRAMES_PER_FILE = 10**6


@dataclass(frozen=True)
class Inputs:
    """An input directory that stores each dataset as a `NAME.parquet` file or directory.

    The path can also be a warehouse, in which case its live tick and bar tables are read.
    """

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        if table := self._live_table(name):
            return table.read()
        return self.spark.read.schema(DATASET_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def between(
        self, name: str, start: datetime | None, end: datetime | None = None
    ) -> DataFrame:
        """Read ticks or bars from `start` to `end`, with partition pruning for warehouse tables."""
        if table := self._live_table(name):
            return table.between(start, end)
        return self.read(name).where(
            in_time_range(TABLE_TIME_COLUMNS[name], start, end)
        )

    def messages(self, name: str) -> DataFrame:
        """Read frames or records, repartitioning small inputs so that decoding uses all cores."""
        return repartition_if_small(self.read(name))

    def stream(self, name: str) -> DataFrame:
        """Stream existing files as one batch, then any new files if the dataset is a directory."""
        folder = HadoopFolder(self.spark, self.path)
        filename = f"{name}.parquet"
        # The file stream source accepts a directory or a glob, but not a single file path.
        pattern = f"{{{filename}}}" if folder.is_file(filename) else filename
        return self.spark.readStream.schema(DATASET_SCHEMAS[name]).parquet(
            folder / pattern
        )

    def _live_table(self, name: str) -> DatePartitionedTable | None:
        folder = HadoopFolder(self.spark, self.path)
        if name not in TABLE_TIME_COLUMNS or not folder.exists(f"{name}/manifests"):
            return None
        if name == "ohlcv_data":
            return get_bar_table(self.spark, folder / name)
        return DatePartitionedTable(
            self.spark, folder / name, TICK_SCHEMA, TABLE_TIME_COLUMNS[name]
        )


def stream_frame_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream frames from the small text files written by a feed client, one frame per line.

    The digits in the file names must form an increasing sequence, such as a counter or Unix
    milliseconds. `frame_id` is derived from that number and the line index, so it follows arrival
    order and is deterministic across replays. `received_at` is the file's modification time.
    """
    files_df = spark.readStream.text(path, wholetext=True)
    lines_df = files_df.selectExpr(
        "_metadata AS file", r"posexplode(split(value, '\r?\n'))"
    )
    file_number = "try_cast(regexp_replace(file.file_name, '[^0-9]', '') AS BIGINT)"
    base_id = f"try_multiply({file_number}, {MAX_FRAMES_PER_FILE})"
    frame_id = f"{base_id} + if(pos < {MAX_FRAMES_PER_FILE}, pos, NULL)"
    error_expr = (
        "raise_error(file.file_name || ' has no usable number, or too many lines')"
    )
    return lines_df.where("col != ''").selectExpr(
        f"coalesce({frame_id}, {error_expr}) AS frame_id",
        "file.file_modification_time AS received_at",
        "col AS frame_text",
    )
