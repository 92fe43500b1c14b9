"""Trade count and price range over a trailing time window for each trade.

Spark's RANGE frames rescan the whole window for each row, which is quadratic for a busy symbol.
This module splits time into blocks, and each task computes all windows of a few blocks at once.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapemill.functions import derive, to_named_columns
from tapemill.functions.times import to_micros, shift_timestamp, time_bucket_index
from tapemill.operators.cuts import (
    MIN_TASK_ROWS,
    SLICES_PER_TASK,
    compute_rows_per_task,
)
from tapemill.operators.joins import join_lookup
from tapemill.operators.recurrence import TASK_ROWS
from tapemill.session import materialize

# Each block overlaps the previous one by one window, so longer blocks replicate fewer rows.
_WINDOWS_PER_BLOCK = 10

_BLOCK_KEY = ["symbol", "block"]


def compute_trailing_ranges(ticks: DataFrame, lookback: timedelta) -> DataFrame:
    """Return distinct trades with `window_ticks` and `volatility` over (time - lookback, time].

    Blocks too large for one task are pre-aggregated by timestamp, which bounds their row count,
    and their window results are joined back to the trades. Other blocks need no join.
    """
    block_width = _WINDOWS_PER_BLOCK * lookback
    ticks = ticks.select("seq", "symbol", "event_time", "price")
    ticks = derive(ticks, block=time_bucket_index("event_time", block_width))
    block_sizes = materialize(ticks.groupBy(_BLOCK_KEY).count())
    total_rows, max_block_rows = block_sizes.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    rows_per_task = compute_rows_per_task(ticks.sparkSession, total_rows, TASK_ROWS)
    num_tiles = (
        total_rows // min(rows_per_task // SLICES_PER_TASK + 1, MIN_TASK_ROWS) + 1
    )
    tick_stats = derive(ticks, tick_count="1L", low="price", high="price").drop("price")
    if max_block_rows <= rows_per_task:
        return _compute_windows(
            _assign_overlapping_blocks(tick_stats, lookback), lookback, num_tiles
        )

    skewed_blocks = materialize(block_sizes.where(f"count > {rows_per_task}"))
    skewed_ticks = materialize(
        join_lookup(ticks, skewed_blocks, _BLOCK_KEY, "left_semi").distinct()
    )
    timestamp_stats = skewed_ticks.groupBy(*_BLOCK_KEY, "event_time").agg(
        *to_named_columns(
            seq="min(seq)", tick_count="count(*)", low="min(price)", high="max(price)"
        )
    )
    block_rows = _assign_overlapping_blocks(
        join_lookup(tick_stats, skewed_blocks, _BLOCK_KEY, "left_anti").unionByName(
            timestamp_stats
        ),
        lookback,
    )
    tick_windows, timestamp_windows = (
        _compute_windows(
            join_lookup(block_rows, skewed_blocks, _BLOCK_KEY, how), lookback, num_tiles
        )
        for how in ("left_anti", "left_semi")
    )
    skewed_tick_windows = join_lookup(
        skewed_ticks,
        materialize(timestamp_windows.drop("seq")),
        ["event_time", "symbol"],
    )
    return tick_windows.unionByName(skewed_tick_windows.select(tick_windows.columns))


def _assign_overlapping_blocks(df: DataFrame, lookback: timedelta) -> DataFrame:
    """Replicate rows within `lookback` of the next block into it, flagging replicas as `borrowed`."""
    last_block = time_bucket_index(
        shift_timestamp("event_time", lookback), _WINDOWS_PER_BLOCK * lookback
    )
    blocks_expr = f"posexplode(sequence(block, {last_block})) AS (borrowed, block)"
    return df.selectExpr(*df.drop("block").columns, blocks_expr)


def _compute_windows(
    block_rows: DataFrame, lookback: timedelta, num_tiles: int
) -> DataFrame:
    schema = "seq BIGINT, symbol STRING, event_time TIMESTAMP, window_ticks BIGINT, volatility DOUBLE"
    lookback_micros = to_micros(lookback)
    tiles = derive(
        block_rows, tile=f"pmod(xxhash64(symbol, block), {num_tiles})"
    ).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _compute_tile_windows(tile, lookback_micros), schema
    )


def _compute_tile_windows(tile: pa.Table, lookback_micros: int) -> pa.Table:
    symbol_codes = tile["symbol"].combine_chunks().dictionary_encode().indices
    sort_keys = np.stack(
        [tile["seq"], tile["event_time"].cast(pa.int64()), tile["block"], symbol_codes]
    )
    sort_indices = np.lexsort(sort_keys)
    key_deltas = np.diff(sort_keys[:, sort_indices], prepend=-1)
    is_first_occurrence = key_deltas.any(axis=0)
    rows = tile.take(sort_indices[is_first_occurrence])
    _, time_delta, block_delta, symbol_delta = key_deltas[:, is_first_occurrence]

    # Map all blocks onto one monotonic timeline, spaced so no window extends into the previous block.
    timeline = np.cumsum(
        np.where(block_delta | symbol_delta, lookback_micros, time_delta)
    )
    start, stop = (
        np.searchsorted(timeline, bound, side="right")
        for bound in (timeline - lookback_micros, timeline)
    )
    cumulative_counts = np.concatenate([[0], np.cumsum(rows["tick_count"])])
    window_high = _compute_range_maxima(rows["high"].to_numpy(), start, stop)
    window_low = -_compute_range_maxima(-rows["low"].to_numpy(), start, stop)
    columns = {
        "seq": rows["seq"],
        "symbol": rows["symbol"],
        "event_time": rows["event_time"].cast(pa.timestamp("us", "UTC")),
        "window_ticks": cumulative_counts[stop] - cumulative_counts[start],
        "volatility": window_high - window_low,
    }
    return pa.table(columns).filter(rows["borrowed"].to_numpy() == 0)


def _compute_range_maxima(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return the maximum of each values[start:stop], using two overlapping power-of-two ranges."""
    maxima, width = values[start], 1
    while len(pending := np.flatnonzero(stop - start >= 2 * width)):
        values = np.maximum(values[:-width], values[width:])
        width = 2 * width
        maxima[pending] = np.maximum(
            values[start[pending]], values[stop[pending] - width]
        )
    return maxima
