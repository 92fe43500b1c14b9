"""Analytics over each symbol's full close price history. Gaps between bars are ignored."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions import derive, double, to_named_columns
from tapemill.functions.algebra import dot
from tapemill.functions.market import is_positive
from tapemill.operators.series import build_bar_series, running_max, running_sum

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery times.

    A drawdown period covers the bars after a peak through recovery. The deepest one is returned.
    """
    with_peaks = build_bar_series(bars, is_positive("close")).running(
        inclusive=False,
        first_peak=running_max("struct(close, -unix_micros(timestamp) AS earliness)"),
        last_peak=running_max("struct(close, timestamp)"),
    )
    drawdowns = derive(
        with_peaks.rows,
        spell="last_peak.timestamp",
        peak_time="timestamp_micros(-first_peak.earliness)",
        change="least(close / last_peak.close - 1, 0)",
    )
    drawdown_periods = drawdowns.groupBy("symbol", "spell", "peak_time").agg(
        *to_named_columns(
            trough="min(struct(change, timestamp))",
            recovery_time="min(timestamp) FILTER (WHERE close >= last_peak.close)",
        )
    )
    max_drawdowns = (
        drawdown_periods.groupBy("symbol")
        .agg(*to_named_columns(spell="min(struct(trough, peak_time, recovery_time))"))
        .selectExpr("symbol", "if(spell.trough.change < 0, spell, NULL) AS fall")
    )
    return max_drawdowns.selectExpr(
        "symbol",
        "coalesce(-fall.trough.change, 0) AS max_drawdown",
        "fall.peak_time",
        "fall.trough.timestamp AS trough_time",
        "fall.recovery_time",
    )


def backtest_breakout_strategy(
    bars: DataFrame, entry_bars: int = 20, exit_bars: int = 10
) -> DataFrame:
    """Return the positions of a strategy that buys above the recent closes and sells below them.

    An exit signal closes any open position, and the first entry signal after it opens a new one.
    A running count of exits therefore pairs entries with exits without a sequential scan.
    """
    series = build_bar_series(bars, is_positive("close"))
    warmup_bars = max(entry_bars, exit_bars)
    signals = series.rolling(
        before=warmup_bars,
        place=f"row_number() {series.over()}",
        enters=f"close > max(close) {series.over(-entry_bars, -1)}",
        exits=f"close < min(close) {series.over(-exit_bars, -1)}",
    ).where(f"place > {warmup_bars} AND (enters OR exits)")
    with_exit_count = signals.running(exits_so_far=running_sum("int(exits)")).rows
    positions = with_exit_count.groupBy(
        "symbol", *to_named_columns(leg="exits_so_far - int(exits)")
    ).agg(
        *to_named_columns(
            entry_time="min(timestamp) FILTER (WHERE enters)",
            entry_price="min_by(close, timestamp) FILTER (WHERE enters)",
            exit_time="max(timestamp) FILTER (WHERE exits)",
            exit_price="max(close) FILTER (WHERE exits)",
        )
    )
    entered_positions = positions.where("entry_time IS NOT NULL").drop("leg")
    return derive(entered_positions, trade_return="exit_price / entry_price - 1")


def find_similar_price_patterns(
    bars: DataFrame, symbol: str, length: int = 30, tolerance: float = 1e-9
) -> DataFrame:
    """Find each other symbol's window of closes most correlated with `symbol`'s latest window.

    Windows within `tolerance` of a symbol's best score are tied, and the earliest is returned.
    """
    closes = bars.where(is_positive("close")).select("symbol", "timestamp", "close")
    pattern = _build_query_pattern(closes.where(F.col("symbol") == symbol), length)
    other_closes = closes.where(F.col("symbol") != symbol)
    series = build_bar_series(
        other_closes if pattern.any() else other_closes.limit(0), "true"
    )

    # Express closes relative to the window's last close to keep the sums small and precise.
    relative_closes = {
        f"step_{lag}": f"(lag(close, {lag}) {series.over()} - close) / close"
        for lag in range(1, length)
    }
    windows = series.rolling(
        before=length - 1,
        start_time=f"lag(timestamp, {length - 1}) {series.over()}",
        **relative_closes,
    )
    norm_expr = f"sqrt({dot(relative_closes, relative_closes)} - pow({' + '.join(relative_closes)}, 2) / {length})"
    weights = [double(weight) for weight in pattern[1:]]
    scored = windows.rows.where("start_time IS NOT NULL").select(
        *windows.keys,
        "start_time",
        "timestamp",
        *to_named_columns(
            similarity=f"try_divide({dot(weights, relative_closes)}, {norm_expr})"
        ),
    )
    # Prune each slice to a few candidates: the match must outscore all earlier windows and be
    # within tolerance of the best score.
    with_slice_max = derive(
        scored,
        best=f"max(similarity) OVER (PARTITION BY symbol, slice ORDER BY timestamp {_UNBOUNDED_FRAME})",
        record=f"max(similarity) OVER (PARTITION BY symbol, slice ORDER BY timestamp {_PRECEDING_FRAME})",
    )
    within_tolerance = f"similarity >= best - {double(tolerance)}"
    candidates = with_slice_max.where(
        f"{within_tolerance} AND (record IS NULL OR similarity > record)"
    )
    return (
        derive(candidates, best="max(similarity) OVER (PARTITION BY symbol)")
        .where(within_tolerance)
        .groupBy("symbol")
        .agg(
            *to_named_columns(start_time="min(start_time)", end_time="min(timestamp)"),
            *to_named_columns(
                similarity="least(greatest(min_by(similarity, timestamp), -1), 1)"
            ),
        )
    )


def _build_query_pattern(closes: DataFrame, length: int) -> np.ndarray:
    """Return the last `length` closes, newest first, as a centred unit vector.

    Returns zeros if the closes are constant or there are fewer than `length` of them.
    """
    latest = np.array(
        [row.close for row in closes.orderBy(F.desc("timestamp")).take(length)]
    )
    if len(latest) < length or latest.min() == latest.max():
        return np.zeros(length)
    relative = (latest - latest[0]) / latest[0]
    centred = relative - relative.mean()
    return centred / np.linalg.norm(centred)
