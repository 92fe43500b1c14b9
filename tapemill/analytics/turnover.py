"""Trading activity broken down by venue and by price level."""

from pyspark.sql import DataFrame

from tapemill.functions import derive, to_named_columns
from tapemill.functions.market import HAS_VENUE, INSTRUMENT, VENUE, is_positive
from tapemill.functions.times import MINUTE, utc_date
from tapemill.operators.joins import join_lookup
from tapemill.operators.slots import TimeBuckets
from tapemill.session import materialize


def compute_cross_venue_spreads(ticks: DataFrame) -> DataFrame:
    """Compute the spread between the lowest and highest venue close per instrument and minute."""
    minute_buckets = TimeBuckets(MINUTE)
    closes = (
        minute_buckets.assign(ticks.where(f"{HAS_VENUE} AND {is_positive('price')}"))
        .groupBy("symbol", "timestamp")
        .agg(*to_named_columns(price=minute_buckets.prices()["close"]))
    )
    spreads = (
        derive(closes, venue=VENUE, instrument=INSTRUMENT)
        .groupBy("instrument", "timestamp")
        .agg(
            *to_named_columns(
                venue_count="count(*)",
                low_venue="min(struct(price, venue)).venue",
                low_price="min(price)",
                high_venue="min(struct(-price, venue)).venue",
                high_price="max(price)",
                spread_bps="10000 * (max(price) - min(price)) / min(price)",
            )
        )
    )
    return spreads.where("venue_count > 1")


def build_turnover_report(ticks: DataFrame) -> DataFrame:
    """Report trade count and turnover per symbol and date, with venue, date and grand totals."""
    daily_turnover = (
        _select_trades_with_date(ticks)
        .distinct()
        .groupBy("trade_date", "symbol")
        .agg(*to_named_columns(ticks="count(*)", value="sum(price * volume)"))
    )
    # Rollup levels range from 0 (symbol) to 3 (grand total).
    totals = materialize(
        derive(daily_turnover, venue=f"if({HAS_VENUE}, {VENUE}, '')", member="symbol")
        .rollup("trade_date", "venue", "symbol")
        .agg(
            *to_named_columns(
                level="bit_count(grouping_id())", tick_count="sum(ticks)"
            ),
            *to_named_columns(
                symbol_count="count(DISTINCT member)", turnover="sum(value)"
            ),
        )
    )

    def build_join_key(level: str) -> str:
        parts = (
            f"{level}, if({level} < 3, trade_date, NULL), if({level} < 2, venue, NULL)"
        )
        return f"concat_ws('/', {parts})"

    parent_totals = totals.where("level > 0").select(
        *to_named_columns(parent=build_join_key("level"), whole="turnover")
    )
    return join_lookup(
        derive(totals, parent=build_join_key("level + 1")),
        parent_totals,
        ["parent"],
        "left",
    ).selectExpr(
        "elt(level + 1, 'symbol', 'venue', 'date', 'total') AS grain",
        "trade_date",
        "venue",
        "symbol",
        "tick_count",
        "symbol_count",
        "turnover",
        "try_divide(turnover, whole) AS parent_share",
    )


def compute_volume_profile(ticks: DataFrame, num_bins: int = 20) -> DataFrame:
    """Aggregate each symbol's daily volume into equal-width bins between the day's low and high."""
    keys = ["symbol", "trade_date"]
    trades = _select_trades_with_date(ticks)
    price_ranges = materialize(
        trades.groupBy(keys).agg(*to_named_columns(low="min(price)", high="max(price)"))
    )
    bin_expr = f"floor((price - low) / (high - low) * {int(num_bins)})"
    profile = (
        join_lookup(trades.distinct(), price_ranges, keys)
        .groupBy(
            *keys,
            *to_named_columns(
                price_bin=f"int(if(high = low, 0, least({bin_expr}, {num_bins - 1})))"
            ),
        )
        .agg(
            *to_named_columns(min_price="min(price)", max_price="max(price)"),
            *to_named_columns(tick_count="count(*)", volume="sum(volume)"),
        )
    )
    day_volume = "sum(volume) OVER (PARTITION BY symbol, trade_date)"  # At most `num_bins` rows per partition.
    return derive(profile, volume_share=f"volume / {day_volume}")


def _select_trades_with_date(ticks: DataFrame) -> DataFrame:
    trades = ticks.where(f"symbol IS NOT NULL AND {is_positive('price', 'volume')}")
    with_date = derive(trades, trade_date=utc_date("event_time"))
    return with_date.select("seq", "symbol", "price", "volume", "trade_date")
