"""Start, monitor and stop micro-batch streaming queries."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapemill.session import configured
from tapemill.sources.table import BatchId
from tapemill.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each job has at most one stateful operator. Declaring this makes Spark filter late rows by the
# current batch's watermark instead of the previous one, so no empty batch is needed to advance it.
_STATEFUL_QUERY_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class OutOfOrderError(ValueError):
    """Raised when a job that requires ordered input gets rows belonging to an earlier batch."""


def start(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    batch_writer: Callable[[DataFrame, BatchId], object],
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls `batch_writer` per micro-batch, resuming from the job's checkpoint.

    On restart, the in-flight batch is replayed with the same `BatchId`, and sinks skip batches they
    have already committed. An error in `batch_writer` stops the job before its checkpoint advances.
    """
    spark = warehouse.spark
    settings = warehouse.settings
    checkpoint_path = warehouse.path(f"checkpoints/{job_name}")

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_writer(
            batch_df,
            BatchId(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_number,
            ),
        )

    conf = dict(_STATEFUL_QUERY_CONF) if stateful else {}
    if stateful and settings.state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    with configured(stream.sparkSession, conf):
        return (
            stream.writeStream.queryName(f"{job_name} in {settings.warehouse}")
            .foreachBatch(write_batch)
            .outputMode("update" if stateful else "append")
            .option("checkpointLocation", checkpoint_path)
            .trigger(processingTime=f"{settings.trigger_seconds} seconds")
            .start()
        )


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop the queries when the context exits, including on error."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def drain_queries(queries: Sequence[StreamingQuery]) -> None:
    """Process all available input for each query in order, then stop the queries."""
    with running(queries):
        for query in queries:
            query.processAllAvailable()


def supervise_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until any query terminates, then stop the others and raise its error, if any."""
    last_batch_ids = [-1] * len(queries)
    with running(queries):
        while not any(query.awaitTermination(timeout=5) for query in queries):
            last_batch_ids = [
                log_progress(query, batch_id)
                for query, batch_id in zip(queries, last_batch_ids)
            ]


def log_progress(query: StreamingQuery, last_batch_id: int = -1) -> int:
    """Log batch durations and watermark drops after `last_batch_id`; return the last ID logged."""
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and progress.numInputRows:
            last_batch_id = progress.batchId
            log.info(
                "%s: batch %d took %d ms",
                query.name,
                progress.batchId,
                progress.batchDuration,
            )
            if dropped_count := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                log.warning(
                    "%s: dropped late trades for %d closed bars",
                    query.name,
                    dropped_count,
                )
    return last_batch_id
