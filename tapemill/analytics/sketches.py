"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame

from tapemill.functions import derive, double, to_named_columns
from tapemill.functions.market import is_positive
from tapemill.functions.times import utc_date

PRICE_SKETCH_SCHEMA = "symbol STRING, trade_date DATE, tick_count BIGINT, sketch BINARY"


def estimate_trade_size_quantiles(
    ticks: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile trade size for each symbol."""
    quantiles_expr = (
        f"percentile_approx(volume, array(0.5, 0.9, 0.99), {round(1 / rank_error)})"
    )
    return (
        ticks.where(f"symbol IS NOT NULL AND {is_positive('volume')}")
        .groupBy("symbol")
        .agg(*to_named_columns(tick_count="count(*)", sizes=quantiles_expr))
        .selectExpr(
            "symbol",
            "tick_count",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )


def build_daily_price_sketches(ticks: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of prices per symbol and date, with a standard error under 1%."""
    return (
        ticks.where(f"symbol IS NOT NULL AND {is_positive('price')}")
        .groupBy("symbol", *to_named_columns(trade_date=utc_date("event_time")))
        .agg(
            *to_named_columns(
                tick_count="count(*)", sketch="hll_sketch_agg(xxhash64(price), 14)"
            )
        )
    )


def price_levels(sketches: DataFrame) -> DataFrame:
    """Estimate distinct price counts per symbol and date, plus a symbol total with a null date."""
    symbol_totals = sketches.groupBy("symbol").agg(
        *to_named_columns(tick_count="sum(tick_count)", sketch="hll_union_agg(sketch)")
    )
    all_sketches = sketches.unionByName(symbol_totals, allowMissingColumns=True)
    return derive(all_sketches, price_levels="hll_sketch_estimate(sketch)").drop(
        "sketch"
    )


def find_heavy_hitters(
    decoded: DataFrame, min_share: float = 0.02, tolerance: float = 0.005
) -> DataFrame:
    """Find symbols that account for at least `min_share` of a day's trades on the topic.

    Any false positive is less than `tolerance` below `min_share`.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count.
    # Size it to keep that error below tolerance / 2.
    top_k = int(1 / (min_share - tolerance)) + 1
    num_counters = max(round(8 / tolerance), top_k)
    return (
        derive(
            decoded,
            topic_date=utc_date("appended_at"),
            symbol="explode(envelope.data.s)",
        )
        .groupBy("topic_date")
        .agg(
            *to_named_columns(
                day_trades="count(*)",
                leaders=f"approx_top_k(symbol, {top_k}, {num_counters})",
            )
        )
        .selectExpr(
            "topic_date", "inline(leaders) AS (symbol, estimated_trades)", "day_trades"
        )
        .where(f"estimated_trades >= {double(min_share - tolerance / 2)} * day_trades")
    )
