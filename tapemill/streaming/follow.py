"""A streaming consumer that dumps the topic to human-readable JSON."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapemill.functions import derive, to_named_columns
from tapemill.functions.times import HOUR, time_bucket_start
from tapemill.session import repartition_if_small
from tapemill.sources.dump import read_dump, write_dump
from tapemill.sources.log import BatchFolders
from tapemill.sources.table import BatchId
from tapemill.streaming.runtime import start
from tapemill.warehouse import Warehouse


def start_topic_dump(
    warehouse: Warehouse, records_df: DataFrame
) -> list[StreamingQuery]:
    """Consume the topic and append each batch to a JSON dump, with a report of corrupt records."""
    dump_folders = _get_dump_folders(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        dump_folders.add(
            batch_id,
            lambda path: write_dump(
                repartition_if_small(batch_df), path, warehouse.wire
            ),
        )

    return [start(warehouse, "topic_dump", records_df, process_batch)]


def read_consumed_records(warehouse: Warehouse) -> DataFrame:
    """Read all records consumed so far, each with its envelope JSON or its decoding error."""
    return read_dump(warehouse.spark, _get_dump_folders(warehouse).path)


def summarize_consumed_offsets(consumed_df: DataFrame) -> DataFrame:
    """Summarize consumed offset ranges and record contents by partition and hour."""
    trades_expr = "from_json(envelope_json, 'data ARRAY<STRUCT<t: BIGINT, c: ARRAY<STRING>>>').data"
    return (
        derive(consumed_df, trades=trades_expr)
        .groupBy(
            "partition_id",
            *to_named_columns(hour_start=time_bucket_start("appended_at", HOUR))
        )
        .agg(
            *to_named_columns(
                first_offset="min(record_offset)",
                last_offset="max(record_offset)",
                dumped_count="count_if(decoded)",
                error_count="count_if(NOT decoded)",
                trade_count="coalesce(sum(trade_count), 0)",
                code_count="coalesce(sum(array_size(flatten(array_compact(trades.c)))), 0)",
                greatest_t="max(array_max(trades.t))",
            )
        )
    )


def _get_dump_folders(warehouse: Warehouse) -> BatchFolders:
    return BatchFolders(warehouse.spark, warehouse.path("topic_dump"))
