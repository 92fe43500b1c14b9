"""Test recurrence-based calculations against row-by-row reference implementations."""

from math import inf

import numpy as np
import pytest

from tapemill.analytics import activity_bars
from tapemill.plans import bars, indicators
from tests.support.compare import assert_rows_equal

VALID_BAR_FILTER = """
    low > 0 AND isfinite(high) AND open BETWEEN low AND high AND close BETWEEN low AND high"""


def reference_ema(values, span):
    averages = [values[0]]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (span + 1) * (value - averages[-1]))
    return np.array(averages)


def reference_wilder_average(values):
    averages = [values[:14].mean()]
    for value in values[14:]:
        averages.append((13 * averages[-1] + value) / 14)
    return averages


def reference_range_bars(data, ratio):
    ticks = data.series("""
        SELECT symbol, event_time, price, if(isfinite(volume) AND volume > 0, volume, 0)
        FROM (SELECT DISTINCT * FROM tick_data)
        WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
        ORDER BY event_time, seq""")
    for symbol, (times, prices, volumes) in ticks.items():
        bar_number, first, low, high = 1, 0, inf, -inf
        for last, price in enumerate(prices):
            low, high = min(low, price), max(high, price)
            is_complete = bool(high >= low * ratio)
            if is_complete or last == len(prices) - 1:
                ohlcv = (
                    prices[first],
                    high,
                    low,
                    price,
                    volumes[first : last + 1].sum(),
                )
                tick_count = last + 1 - first
                yield symbol, bar_number, times[first], times[
                    last
                ], *ohlcv, tick_count, is_complete
                bar_number = bar_number + 1
                first = last + 1
                low = inf
                high = -inf


def test_macd(data):
    series = data.series("""
        SELECT symbol, timestamp, close FROM ohlcv_data
        WHERE isfinite(close) AND close > 0 ORDER BY timestamp""")
    expected = []
    for symbol, (times, closes) in series.items():
        fast = reference_ema(closes, 12)
        slow = reference_ema(closes, 26)
        macd_rows = zip(times, fast, slow, fast - slow, reference_ema(fast - slow, 9))
        expected += [(symbol, *row) for row in macd_rows]
    assert_rows_equal(data.run(indicators.macd), expected, atol=1e-10)


def test_rsi_and_atr(data):
    series = data.series(f"""
        SELECT symbol, timestamp, high, low, close FROM ohlcv_data WHERE {VALID_BAR_FILTER}
        QUALIFY count(*) OVER (PARTITION BY symbol) >= 15 ORDER BY timestamp""")
    expected = []
    for symbol, (times, high, low, close) in series.items():
        gains, losses = (
            reference_wilder_average(np.maximum(sign * np.diff(close), 0))
            for sign in (1, -1)
        )
        atrs = reference_wilder_average(
            np.maximum(high[1:], close[:-1]) - np.minimum(low[1:], close[:-1])
        )
        expected += [
            (symbol, time, 100 * gain / (gain + loss) if gain + loss else 50, atr)
            for time, gain, loss, atr in zip(
                times[14:], gains, losses, atrs, strict=True
            )
        ]
    assert_rows_equal(data.run(indicators.rsi_and_true_range), expected)


def test_range_bars(data):
    assert_rows_equal(data.run(bars.range_bars), reference_range_bars(data, 1.005))


@pytest.mark.parametrize(("ratio", "block_rows"), [(1.001, 7), (1.02, 5), (20, 64)])
def test_range_bars_do_not_depend_on_block_size(awkward, ratio, block_rows):
    actual = activity_bars.build_range_bars(
        awkward.read("tick_data"), ratio, block_rows
    )
    assert_rows_equal(actual, reference_range_bars(awkward, ratio))
