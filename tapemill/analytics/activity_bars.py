"""Bars sampled by trading activity instead of at fixed time intervals."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapemill.functions import derive, double, to_named_columns
from tapemill.functions.market import positive_or_default, is_positive
from tapemill.operators.bars import bar_ohlc_aggregates, tick_ohlc_aggregates
from tapemill.operators.recurrence import (
    BLOCK_ROWS,
    TASK_ROWS,
    Recurrence,
    scan_recurrence,
)
from tapemill.operators.series import running_sum, build_tick_series
from tapemill.schemas import MEASURE_COLUMNS_DDL


def build_turnover_bars(ticks: DataFrame, turnover_per_bar: int = 50_000) -> DataFrame:
    """Start a bar whenever a symbol's cumulative turnover crosses a multiple of `turnover_per_bar`.

    Trade values are floored to integers, so bar boundaries do not depend on summation order.
    """
    series = build_tick_series(ticks, is_positive("price", "volume")).derive(
        value="floor(price * volume)"
    )
    running_totals = series.running(
        traded=running_sum("value"), place=running_sum("1L")
    ).rows
    return running_totals.groupBy(
        "symbol",
        *to_named_columns(bar_number=f"(traded - value) div {int(turnover_per_bar)}"),
    ).agg(
        *to_named_columns(
            start_time="min(event_time)",
            end_time="max(event_time)",
            **tick_ohlc_aggregates("place"),
        ),
        *to_named_columns(
            volume="sum(volume)", turnover="sum(value)", tick_count="count(*)"
        ),
    )


def build_range_bars(
    ticks: DataFrame, ratio: float = 1.005, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build bars that close on the tick where the high reaches `ratio` times the low."""
    series = build_tick_series(
        ticks, is_positive("price"), max_task_rows=TASK_ROWS
    ).sliced()
    partial_bars = scan_recurrence(
        series.derive(volume=positive_or_default("volume", "0")),
        _RangeBarRecurrence(ratio),
        block_rows,
    )
    bars = partial_bars.groupBy("symbol", "bar_number").agg(
        *to_named_columns(
            start_time="min(start_time)",
            end_time="max(end_time)",
            **bar_ohlc_aggregates("slice"),
        ),
        *to_named_columns(volume="sum(volume)", tick_count="sum(tick_count)"),
    )
    return derive(bars, finished=f"high >= low * {double(ratio)}")


@dataclass(frozen=True)
class _RangeBarRecurrence(Recurrence):
    """Range bar recurrence whose state is the closed bar count and the open bar's low and high.

    Bar boundaries depend on all earlier ticks. However, a bar carried into a block can only close
    at a tick that sets a new low or high within the block, and no later than a new bar would. The
    block summary precomputes the outcome for each of those few candidate closing ticks.
    """

    ratio: float

    reads = ("price", "volume")
    returns = (
        f"bar_number BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, {MEASURE_COLUMNS_DDL}, "
        "tick_count BIGINT"
    )

    def summarize(self, block: pa.Table) -> np.ndarray:
        prices = block["price"].to_numpy()
        size = len(prices)
        ends = self._closing_ticks(prices)
        low = np.minimum.accumulate(prices)
        high = np.maximum.accumulate(prices)
        is_new_extreme = np.concatenate(
            [[True], (np.diff(low) < 0) | (np.diff(high) > 0)]
        )
        candidates = np.flatnonzero(is_new_extreme[: ends[0] + 1])

        # Use pointer jumping to find, per start index, the closed bar count and last bar's start.
        closed_counts = np.append(ends < size, False).astype(np.int64)
        last_starts = np.where(
            closed_counts, np.append(ends, 0) + 1, np.arange(size + 1)
        )
        while closed_counts[last_starts[candidates + 1]].any():
            closed_counts = closed_counts + closed_counts[last_starts]
            last_starts = last_starts[last_starts]

        suffix_low = np.append(np.minimum.accumulate(prices[::-1])[::-1], np.inf)
        suffix_high = np.append(np.maximum.accumulate(prices[::-1])[::-1], -np.inf)
        closed_after = closed_counts[candidates + 1]
        final_starts = last_starts[candidates + 1]
        outcomes = [
            low[candidates],
            high[candidates],
            closed_after,
            suffix_low[final_starts],
            suffix_high[final_starts],
        ]
        return np.concatenate(outcomes)

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        closed_count, low, high = (0, np.inf, -np.inf) if state is None else state
        lows, highs, closed_after, final_low, final_high = summary.reshape(5, -1)
        lows = np.minimum(lows, low)
        highs = np.maximum(highs, high)
        close_index = self._first_reach(lows, highs)
        if close_index == len(lows):
            return np.array([closed_count, lows[-1], highs[-1]])
        return np.array(
            [
                closed_count + 1 + closed_after[close_index],
                final_low[close_index],
                final_high[close_index],
            ]
        )

    def compute(self, block: pa.Table, state: np.ndarray | None) -> dict:
        closed_count, low, high = (0, np.inf, -np.inf) if state is None else state
        prices = block["price"].to_numpy()
        ends = self._closing_ticks(prices)
        starts = [0]
        end = self._first_reach(
            np.minimum(np.minimum.accumulate(prices), low),
            np.maximum(np.maximum.accumulate(prices), high),
        )
        while end + 1 < len(prices):
            starts.append(end + 1)
            end = ends[end + 1]
        start_indices = np.array(starts)
        end_indices = np.append(start_indices[1:], len(prices)) - 1
        return {
            "bar_number": int(closed_count) + 1 + np.arange(len(start_indices)),
            "start_time": block["event_time"].take(start_indices),
            "end_time": block["event_time"].take(end_indices),
            "open": prices[start_indices],
            "high": np.maximum.reduceat(prices, start_indices),
            "low": np.minimum.reduceat(prices, start_indices),
            "close": prices[end_indices],
            "volume": np.add.reduceat(block["volume"].to_numpy(), start_indices),
            "tick_count": end_indices - start_indices + 1,
        }

    def _first_reach(self, lows: np.ndarray, highs: np.ndarray) -> int:
        """Return the index where the expanding range first reaches the ratio, else `len(lows)`."""
        return int(np.count_nonzero(highs < lows * self.ratio))

    def _closing_ticks(self, prices: np.ndarray) -> np.ndarray:
        """Return the closing index of a bar starting at each tick, or `len(prices)` if still open.

        Uses binary lifting over a sparse table of lows and highs: each bar is extended by
        decreasing powers of two while its range stays below the ratio.
        """
        size = len(prices)
        sparse_table = [(np.append(prices, 0.0), np.append(prices, np.inf))]
        while (sparse_table[-1][1] < sparse_table[-1][0] * self.ratio).any():
            low, high = sparse_table[-1]
            next_indices = np.minimum(
                np.arange(size + 1) + 2 ** (len(sparse_table) - 1), size
            )
            sparse_table.append(
                (
                    np.minimum(low, low[next_indices]),
                    np.maximum(high, high[next_indices]),
                )
            )
        ends, low, high = np.arange(size), prices, prices
        for level in reversed(range(len(sparse_table) - 1)):
            new_low = np.minimum(low, sparse_table[level][0][ends])
            new_high = np.maximum(high, sparse_table[level][1][ends])
            stays_open = new_high < new_low * self.ratio
            low = np.where(stays_open, new_low, low)
            high = np.where(stays_open, new_high, high)
            ends = ends + stays_open * 2**level
        return ends
