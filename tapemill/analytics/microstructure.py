"""Tick-level microstructure metrics. All of them deduplicate replayed trades."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tapemill.functions import derive, double, to_named_columns
from tapemill.functions.market import is_finite, positive_or_default, is_positive
from tapemill.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket_start,
    utc_date,
)
from tapemill.operators.bars import IS_PRICED_TICK
from tapemill.operators.joins import last_tick_at
from tapemill.operators.series import running_last, running_sum, build_tick_series
from tapemill.operators.trailing import compute_trailing_ranges
from tapemill.session import materialize


def compute_rolling_volatility(
    ticks: DataFrame, lookback: timedelta = MINUTE
) -> DataFrame:
    """Compute the symbol's tick count and price range over the trailing `lookback` at each tick."""
    return compute_trailing_ranges(ticks.where(IS_PRICED_TICK), lookback)


def compute_running_vwap(ticks: DataFrame) -> DataFrame:
    """Compute running volume and volume-weighted average price at each trade, by symbol and day."""
    with_date = derive(ticks, trade_date=utc_date("event_time"))
    series = build_tick_series(
        with_date, is_positive("price", "volume"), ["symbol", "trade_date"]
    )
    totals = series.running(
        running_volume=running_sum("volume"), value=running_sum("price * volume")
    )
    return totals.rows.selectExpr(
        "seq",
        "symbol",
        "event_time",
        "running_volume",
        "value / running_volume AS vwap",
    )


def compute_hourly_twap(ticks: DataFrame) -> DataFrame:
    """Compute the time-weighted average price for each hour with ticks, forward-filling prices."""
    series = build_tick_series(ticks, is_positive("price"))
    with_adjacent_ticks = series.rolling(
        before=1,
        after=1,
        previous_time=f"lag(event_time) {series.over()}",
        previous_price=f"lag(price) {series.over()}",
        next_time=f"lead(event_time) {series.over()}",
    )
    durations = derive(
        derive(
            with_adjacent_ticks.rows, hour_start=time_bucket_start("event_time", HOUR)
        ),
        held=micros_between(
            "event_time", f"least(next_time, {shift_timestamp('hour_start', HOUR)})"
        ),
        carried=f"if(previous_time < hour_start, {micros_between('hour_start', 'event_time')}, 0)",
    )
    return durations.groupBy("symbol", "hour_start").agg(
        *to_named_columns(
            tick_count="count(*)",
            covered_seconds=f"sum(held + carried) / {to_micros(SECOND)}",
            twap="sum(held * price + carried * coalesce(previous_price, 0)) / sum(held + carried)",
        )
    )


def compute_order_flow(
    ticks: DataFrame, bucket_size: timedelta = 5 * MINUTE
) -> DataFrame:
    """Aggregate buys and sells per time bucket by the tick rule (sign of the last price change)."""
    lagged = build_tick_series(ticks, is_positive("price")).previous(
        previous_price="price"
    )
    classified_trades = lagged.running(
        side=running_last("nullif(sign(price - previous_price), 0)")
    ).rows
    order_flow = (
        derive(classified_trades, volume=positive_or_default("volume", "0"))
        .groupBy(
            "symbol",
            *to_named_columns(slot_start=time_bucket_start("event_time", bucket_size)),
        )
        .agg(
            *to_named_columns(
                buy_ticks="count_if(side > 0)",
                sell_ticks="count_if(side < 0)",
                unsided_ticks="count_if(side IS NULL)",
                buy_volume="sum(if(side > 0, volume, 0))",
                sell_volume="sum(if(side < 0, volume, 0))",
            )
        )
    )
    return derive(
        order_flow, buy_share="try_divide(buy_volume, buy_volume + sell_volume)"
    )


def compute_markouts(
    ticks: DataFrame,
    min_notional: float = 10_000,
    horizons_seconds: Sequence[int] = (10, 60, 300),
) -> DataFrame:
    """Compute the price change in basis points at each horizon after each large trade."""
    priced_ticks = ticks.where(f"symbol IS NOT NULL AND {is_positive('price')}")
    large_trades = priced_ticks.where(
        f"{is_finite('volume')} AND price * volume >= {double(min_notional)}"
    )
    large_trades = materialize(
        large_trades.select("seq", "symbol", "price", "event_time").distinct()
    )
    horizons = ", ".join(str(int(horizon)) for horizon in horizons_seconds)
    trade_horizons = derive(
        large_trades, horizon_seconds=f"explode(array({horizons}))"
    ).selectExpr(
        "seq",
        "horizon_seconds",
        "symbol",
        "price",
        f"timestamp_micros(unix_micros(event_time) + horizon_seconds * {to_micros(SECOND)}L) AS due",
    )
    return last_tick_at(trade_horizons, priced_ticks, "due", "seq").selectExpr(
        "seq",
        "horizon_seconds",
        "symbol",
        "price",
        "tick.price AS later_price",
        "10000 * (tick.price - price) / price AS markout_bps",
    )
