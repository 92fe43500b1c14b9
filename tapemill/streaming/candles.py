"""Hourly candles, updated incrementally as the underlying minute bars are revised."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapemill.functions import to_named_columns
from tapemill.functions.times import HOUR, to_micros, time_bucket_start
from tapemill.operators.bars import get_latest_versions, resample_bars
from tapemill.schemas import BAR_KEY, MEASURE_COLUMNS_DDL, MEASURES
from tapemill.session import cached
from tapemill.sources.dated import DatePartitionedTable
from tapemill.sources.table import BatchId, MergeOnReadSpec
from tapemill.streaming.runtime import start
from tapemill.warehouse import Warehouse

_HOUR_KEY = ["symbol", "hour_start"]
_HOUR_START = time_bucket_start("timestamp", HOUR)


def get_hourly_table(warehouse: Warehouse) -> DatePartitionedTable:
    schema = (
        f"symbol STRING, hour_start TIMESTAMP, {MEASURE_COLUMNS_DDL}, bar_count BIGINT"
    )
    merge_spec = MergeOnReadSpec(_HOUR_KEY, visible="bar_count IS NOT NULL")
    return warehouse.dated_table("hourly_candles", schema, "hour_start", merge_spec)


def start_hourly_rollup(
    warehouse: Warehouse, updates_df: DataFrame
) -> list[StreamingQuery]:
    """Apply updates to the bar table and recompute the affected hourly candles.

    The applied update_id is tracked per key, so the highest wins regardless of arrival order. A
    revision can lower a high or void a bar, so hours are recomputed rather than adjusted.
    """
    minute_table = warehouse.bars
    hourly_table = get_hourly_table(warehouse)
    schema = "timestamp TIMESTAMP, symbol STRING, applied_id BIGINT"
    state_table = warehouse.dated_table(
        "state/applied_updates", schema, "timestamp", MergeOnReadSpec(BAR_KEY)
    )
    hourly_table.overwrite(_candles(minute_table.read()), BatchId("start", 0))

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(get_latest_versions(batch_df, "update_id")) as latest_df:
            if state_table.holds(batch_id) or not (
                dates := state_table.partition_counts(latest_df)
            ):
                return
            hour_filter = _build_hour_range_filter(latest_df)
            joined_df = latest_df.join(
                state_table.read(dates).where(hour_filter), list(BAR_KEY), "left"
            )
            changes_df = joined_df.where("applied_id IS NULL OR update_id > applied_id")
            warehouse.revise_bars(changes_df.select(*BAR_KEY, *MEASURES), batch_id)

            affected_hours_df = changes_df.select(
                "symbol", *to_named_columns(hour_start=_HOUR_START)
            ).distinct()
            candles_df = _candles(minute_table.on_dates(dates).where(hour_filter))
            hourly_table.revise(
                affected_hours_df.join(candles_df, _HOUR_KEY, "left"), batch_id
            )
            state_table.revise(
                changes_df.select(*BAR_KEY, *to_named_columns(applied_id="update_id")),
                batch_id,
            )

    return [start(warehouse, "hourly_rollup", updates_df, process_batch)]


def _build_hour_range_filter(bars_df: DataFrame) -> str:
    """Build a SQL predicate covering the first through last hour of `bars_df`, for data skipping."""
    hour_expr = f"unix_micros({_HOUR_START})"
    start_micros, end_micros = bars_df.selectExpr(
        f"min({hour_expr})", f"max({hour_expr}) + {to_micros(HOUR) - 1}"
    ).first()
    return f"timestamp BETWEEN timestamp_micros({start_micros}L) AND timestamp_micros({end_micros}L)"


def _candles(bars_df: DataFrame) -> DataFrame:
    hourly_df = resample_bars(bars_df, [60])
    return hourly_df.selectExpr(
        "symbol", "timestamp AS hour_start", *MEASURES, "bar_count"
    )
