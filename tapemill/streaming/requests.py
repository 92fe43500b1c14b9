"""Measure the latency between each dashboard request and the next price tick.

Either stream can lag arbitrarily, so a stream-stream join could never evict its state. Both sides
are stored in date-partitioned tables instead, and each batch reads only the overlapping time range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapemill.functions import derive, to_named_columns
from tapemill.functions.times import (
    DAY,
    MINUTE,
    micros_between,
    shift_timestamp,
    utc_date,
)
from tapemill.operators.joins import next_tick_after
from tapemill.session import run_concurrently
from tapemill.sources.dated import DatePartitionedTable
from tapemill.sources.table import BatchId, MergeOnReadSpec
from tapemill.streaming.runtime import start
from tapemill.warehouse import Warehouse

_REQUEST_COLUMNS = ["request_id", "symbol", "requested_at"]
_MATCH_TICK_COLUMNS = ["seq", "symbol", "event_time", "price"]


def get_matches_table(warehouse: Warehouse) -> DatePartitionedTable:
    schema = (
        "request_id BIGINT, symbol STRING, requested_at TIMESTAMP, tick_seq BIGINT, "
        "tick_time TIMESTAMP, price DOUBLE, wait_ms BIGINT"
    )
    return warehouse.dated_table(
        "request_matches", schema, "requested_at", MergeOnReadSpec(_REQUEST_COLUMNS)
    )


def match_requests(
    requests_df: DataFrame, ticks_df: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Left-join each request to its symbol's next tick, if that tick is within `max_wait`."""
    joined_df = next_tick_after(requests_df, ticks_df, "requested_at", "request_id")
    matched_tick_expr = f"if(tick.event_time <= {shift_timestamp('requested_at', max_wait)}, tick, NULL)"
    return derive(joined_df, tick=matched_tick_expr).select(
        *_REQUEST_COLUMNS,
        *to_named_columns(
            tick_seq="tick.seq",
            tick_time="tick.event_time",
            price="tick.price",
            wait_ms=f"{micros_between('requested_at', 'tick.event_time')} div 1000",
        ),
    )


def start_request_matching(
    warehouse: Warehouse,
    requests_df: DataFrame,
    ticks_df: DataFrame,
    max_wait: timedelta = MINUTE,
) -> list[StreamingQuery]:
    """Maintain one row per request, matched or not. A late tick can still give a closer match."""
    if max_wait > DAY:
        raise ValueError("the patience must not be longer than a day")
    matches_table = get_matches_table(warehouse)
    schema = "seq BIGINT, symbol STRING, event_time TIMESTAMP, price DOUBLE"
    ticks_table = warehouse.dated_table("state/request_ticks", schema, "event_time")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_requests_df = batch_df.where("request_id IS NOT NULL").select(
            _REQUEST_COLUMNS
        )
        new_ticks_df = batch_df.where("request_id IS NULL").select(_MATCH_TICK_COLUMNS)
        stored_requests_df = _read_candidate_rows(
            matches_table,
            new_ticks_df,
            shift_timestamp("event_time", -max_wait),
            "event_time",
        )
        matched_ticks_df = stored_requests_df.where("tick_seq IS NOT NULL").select(
            "tick_seq", "symbol", "tick_time", "price"
        )
        stored_ticks_df = _read_candidate_rows(
            ticks_table,
            new_requests_df,
            "requested_at",
            shift_timestamp("requested_at", max_wait),
        )
        matches_df = match_requests(
            new_requests_df.unionByName(stored_requests_df.select(_REQUEST_COLUMNS)),
            new_ticks_df.unionByName(stored_ticks_df).unionByName(
                matched_ticks_df.toDF(*_MATCH_TICK_COLUMNS)
            ),
            max_wait,
        )
        run_concurrently(
            warehouse.spark,
            lambda: matches_table.revise(matches_df, batch_id),
            lambda: ticks_table.append(new_ticks_df, batch_id),
        )

    priced_ticks_df = ticks_df.where("symbol IS NOT NULL AND price IS NOT NULL").select(
        _MATCH_TICK_COLUMNS
    )
    combined_df = requests_df.select(_REQUEST_COLUMNS).unionByName(
        priced_ticks_df, allowMissingColumns=True
    )
    return [start(warehouse, "request_matching", combined_df, process_batch)]


def _read_candidate_rows(
    table: DatePartitionedTable, intervals_df: DataFrame, start_expr: str, end_expr: str
) -> DataFrame:
    """Read stored rows that may fall within any of the intervals, each at most one day long."""
    partitions = set(table.partitions())
    if not partitions:
        return table.read([])
    exploded_df = derive(
        intervals_df,
        date=f"explode(array({utc_date(start_expr)}, {utc_date(end_expr)}))",
    )
    bounds_df = exploded_df.groupBy(*to_named_columns(date="string(date)")).agg(
        *to_named_columns(
            start=f"min(unix_micros({start_expr}))", end=f"max(unix_micros({end_expr}))"
        )
    )
    bounds = [row for row in bounds_df.collect() if row.date in partitions]
    start_micros = min((row.start for row in bounds), default=0)
    end_micros = max((row.end for row in bounds), default=0)
    time_filter = f"{table.time} BETWEEN timestamp_micros({start_micros}) AND timestamp_micros({end_micros})"
    return table.read(row.date for row in bounds).where(time_filter)
