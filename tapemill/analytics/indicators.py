"""Technical indicators computed over each symbol's bars. Gaps between bars are ignored."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapemill.functions import derive, double, to_named_columns
from tapemill.functions.market import IS_VALID_BAR, is_finite, is_positive
from tapemill.functions.times import (
    DAY,
    HOUR,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from tapemill.operators.recurrence import (
    TASK_ROWS,
    Recurrence,
    scan_recurrence,
    compute_ema,
)
from tapemill.operators.series import build_bar_series


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute each symbol's daily close-to-close and Parkinson (high-low) volatility."""
    keys = ["symbol", "trade_date"]
    series = build_bar_series(
        derive(bars, trade_date=utc_date("timestamp")), IS_VALID_BAR, keys
    )
    lagged = series.previous(previous_close="close").rows
    return lagged.groupBy(keys).agg(
        *to_named_columns(
            bar_count="count(*)",
            close_volatility="sqrt(sum(pow(ln(close / previous_close), 2)))",
            range_volatility="sqrt(sum(pow(ln(high / low), 2)) / (4 * ln(2)))",
        )
    )


def compute_bollinger_bands(
    bars: DataFrame, length: int = 20, num_std: float = 2
) -> DataFrame:
    """Compute a moving average of closes with bands at `num_std` population standard deviations."""
    series = build_bar_series(bars, is_positive("close"))
    window = series.over(1 - length)
    rolling_stats = series.rolling(
        before=length - 1,
        place=f"row_number() {series.over()}",
        middle_band=f"avg(close) {window}",
        width=f"{double(num_std)} * stddev_pop(close) {window}",
    )
    return rolling_stats.rows.where(f"place >= {length}").selectExpr(
        "symbol",
        "timestamp",
        "close",
        "middle_band",
        "middle_band + width AS upper_band",
        "middle_band - width AS lower_band",
    )


def compute_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line."""
    alphas = (2 / (span + 1) for span in (fast, slow, signal))
    series = build_bar_series(bars, is_positive("close"), max_task_rows=TASK_ROWS)
    return scan_recurrence(series.sliced(), _MacdRecurrence(*alphas)).drop("slice")


def compute_rsi_and_atr(bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range from bar `length + 1` on."""
    series = build_bar_series(bars, IS_VALID_BAR, max_task_rows=TASK_ROWS)
    # Each slice looks back far enough to distinguish the first `length` changes from later ones.
    lagged = series.rolling(
        before=length + 1,
        move=f"row_number() {series.over()} - 1",
        previous=f"lag(close) {series.over()}",
    )
    price_changes = lagged.where("move > 0").derive(
        gain="greatest(close - previous, 0)",
        loss="greatest(previous - close, 0)",
        true_range="greatest(high, previous) - least(low, previous)",
    )
    return scan_recurrence(price_changes, _WilderRecurrence(length)).selectExpr(
        "symbol",
        "timestamp",
        "if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi",
        "true_range AS atr",
    )


def compute_relative_volume(bars: DataFrame, lookback_days: int = 5) -> DataFrame:
    """Compare hourly volume with the same hour's mean over the previous `lookback_days` days."""
    hourly_volume = (
        bars.where(f"{is_finite('volume')} AND volume >= 0")
        .groupBy(
            "symbol", *to_named_columns(hour_start=time_bucket_start("timestamp", HOUR))
        )
        .agg(*to_named_columns(volume="sum(volume)"))
    )
    # A window partition holds one row per calendar date.
    baseline_window = f"""
        OVER (PARTITION BY symbol, pmod({time_bucket_index("hour_start", HOUR)}, 24)
              ORDER BY {time_bucket_index("hour_start", DAY)}
              RANGE BETWEEN {int(lookback_days)} PRECEDING AND 1 PRECEDING)"""
    with_baseline = derive(
        hourly_volume,
        baseline_days=f"count(*) {baseline_window}",
        baseline_volume=f"avg(volume) {baseline_window}",
    )
    return derive(with_baseline, volume_ratio="try_divide(volume, baseline_volume)")


@dataclass(frozen=True)
class _MacdRecurrence(Recurrence):
    """MACD recurrence whose state is the fast, slow and signal EMAs.

    Each bar updates the state linearly, so a whole block can be applied as one linear update.
    """

    fast: float
    slow: float
    signal: float

    reads = ("close",)
    returns = (
        "timestamp TIMESTAMP, ema_fast DOUBLE, ema_slow DOUBLE, "
        "macd_line DOUBLE, signal_line DOUBLE"
    )

    def summarize(self, block: pa.Table) -> np.ndarray:
        zero_state_output = self.compute(block, np.zeros(3))
        final_values = [
            zero_state_output[name][-1]
            for name in ("ema_fast", "ema_slow", "signal_line")
        ]
        return np.array([block.num_rows, block["close"][0].as_py(), *final_values])

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        fast_decay = 1 - self.fast
        slow_decay = 1 - self.slow
        transition_matrix = [
            [fast_decay, 0, 0],
            [0, slow_decay, 0],
            [self.signal * fast_decay, -self.signal * slow_decay, 1 - self.signal],
        ]
        initial_state = (summary[1], summary[1], 0.0) if state is None else state
        return (
            np.linalg.matrix_power(transition_matrix, int(summary[0])) @ initial_state
            + summary[2:]
        )

    def compute(self, block: pa.Table, state: np.ndarray | None) -> dict:
        close = block["close"].to_numpy()
        initial_state = (close[0], close[0], 0.0) if state is None else state
        ema_fast = compute_ema(close, self.fast, initial_state[0])
        ema_slow = compute_ema(close, self.slow, initial_state[1])
        return {
            "timestamp": block["timestamp"],
            "ema_fast": ema_fast,
            "ema_slow": ema_slow,
            "macd_line": ema_fast - ema_slow,
            "signal_line": compute_ema(
                ema_fast - ema_slow, self.signal, initial_state[2]
            ),
        }


@dataclass(frozen=True)
class _WilderRecurrence(Recurrence):
    """Wilder smoothing: exponential averages seeded with the mean of the first `length` values."""

    length: int

    averaged = ("gain", "loss", "true_range")
    reads = ("move", *averaged)
    returns = "timestamp TIMESTAMP, gain DOUBLE, loss DOUBLE, true_range DOUBLE"

    def summarize(self, block: pa.Table) -> np.ndarray:
        decay_steps = np.count_nonzero(block["move"].to_numpy() > self.length)
        final_values = [average[-1] for average in self._averages(block, None)]
        return np.array([(1 - 1 / self.length) ** decay_steps, *final_values])

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        return summary[1:] if state is None else summary[0] * state + summary[1:]

    def compute(self, block: pa.Table, state: np.ndarray | None) -> dict:
        is_seeded = block["move"].to_numpy() >= self.length
        averages = zip(self.averaged, self._averages(block, state))
        return {"timestamp": block["timestamp"].filter(is_seeded)} | {
            name: values[is_seeded] for name, values in averages
        }

    def _averages(self, block: pa.Table, state: np.ndarray | None) -> list[np.ndarray]:
        seed_count = np.count_nonzero(block["move"].to_numpy() <= self.length)
        averages = []
        for name, initial_value in zip(
            self.averaged, np.zeros(3) if state is None else state
        ):
            values = block[name].to_numpy()
            seed = initial_value + np.cumsum(values[:seed_count]) / self.length
            smoothed = compute_ema(
                values[seed_count:],
                1 / self.length,
                seed[-1] if seed_count else initial_value,
            )
            averages.append(np.concatenate([seed, smoothed]))
        return averages
