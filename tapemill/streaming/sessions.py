"""Sessionize ticks by symbol. Gaps between sessions represent trading halts and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill.functions import to_named_columns
from tapemill.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket_index,
    utc_date,
)
from tapemill.session import cached
from tapemill.sources.table import BatchId, PartitionLayout, Table
from tapemill.streaming.runtime import start
from tapemill.warehouse import Warehouse

_SESSION_AGGREGATES = {
    "first_time": "min(first_time)",
    "last_time": "max(last_time)",
    "tick_count": "sum(tick_count)",
    "volume": "sum(volume)",
}


def get_sessions_table(warehouse: Warehouse) -> Table:
    """Return the sessions table, partitioned by date range so batches find all affected sessions."""
    schema = "symbol STRING, first_time TIMESTAMP, last_time TIMESTAMP, tick_count BIGINT, volume DOUBLE"
    partition_expr = f"concat({utc_date('first_time')}, '_', {utc_date('last_time')})"
    return warehouse.table(
        "trading_sessions",
        schema,
        PartitionLayout("dates", partition_expr, ("symbol",)),
    )


def start_trading_sessions(
    warehouse: Warehouse, ticks: DataFrame, gap: timedelta = 5 * MINUTE
) -> list[StreamingQuery]:
    """Maintain a table of open and closed sessions. Inactivity longer than `gap` ends a session.

    Late ticks are always included and may merge two stored sessions into one.
    """
    if gap > DAY:
        raise ValueError("the gap must not be longer than a day")
    table = get_sessions_table(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(_build_partial_sessions(batch_df, gap)) as partial_sessions:
            affected_dates = _get_affected_dates(partial_sessions, gap)
            affected_partitions = [
                name
                for name in table.partitions()
                if _partition_covers_any_date(name, affected_dates)
            ]
            if affected_dates:
                table.rewrite(
                    affected_partitions,
                    lambda existing: _merge_sessions(
                        existing.unionByName(partial_sessions), gap
                    ),
                    batch_id,
                )

    return [
        start(
            warehouse,
            "trading_sessions",
            ticks.where("symbol IS NOT NULL"),
            write_batch,
        )
    ]


def _build_partial_sessions(ticks: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate by symbol and `gap`-sized time bucket, whose ticks always share a session."""
    single_tick_sessions = ticks.select(
        "symbol",
        "volume",
        *to_named_columns(
            first_time="event_time", last_time="event_time", tick_count="1L"
        ),
        *to_named_columns(slot=time_bucket_index("event_time", gap)),
    )
    return (
        single_tick_sessions.groupBy("symbol", "slot")
        .agg(*to_named_columns(**_SESSION_AGGREGATES))
        .drop("slot")
    )


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge sessions that overlap or are at most `gap` apart."""
    window_seconds = (
        f"({micros_between('first_time', 'last_time')} + {to_micros(gap)}) * 0.000001"
    )
    session_window = F.session_window(
        "first_time", F.make_interval(secs=F.expr(window_seconds))
    )
    return (
        sessions.groupBy("symbol", session_window)
        .agg(*to_named_columns(**_SESSION_AGGREGATES))
        .drop("session_window")
    )


def _get_affected_dates(sessions: DataFrame, gap: timedelta) -> list[str]:
    time_exprs = [
        shift_timestamp("first_time", -gap),
        "first_time",
        "last_time",
        shift_timestamp("last_time", gap),
    ]
    dates_sql = ", ".join(f"string({utc_date(time_expr)})" for time_expr in time_exprs)
    return [
        row[0]
        for row in sessions.selectExpr(f"explode(array({dates_sql}))")
        .distinct()
        .collect()
    ]


def _partition_covers_any_date(partition: str, dates: list[str]) -> bool:
    first_date, last_date = partition.split("_")
    return any(first_date <= date <= last_date for date in dates)
