"""Analytics over individual trades."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.analytics import microstructure, sketches, turnover
from tapemill.operators.trades import decode_records
from tapemill.sources.inputs import Inputs
from tapemill.sources.table import PartitionLayout
from tapemill.warehouse import Warehouse


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's one-minute rolling volatility at every historical tick."""
    return microstructure.compute_rolling_volatility(_ticks(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative daily volume and volume-weighted average price at every trade."""
    return microstructure.compute_running_vwap(_ticks(spark, data_dir))


def hourly_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted average prices. Volume data is not required."""
    return microstructure.compute_hourly_twap(_ticks(spark, data_dir))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order flow imbalance per five-minute window, classifying trades by the tick rule."""
    return microstructure.compute_order_flow(_ticks(spark, data_dir))


def large_trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price changes in the seconds and minutes after each large trade."""
    return microstructure.compute_markouts(_ticks(spark, data_dir))


def cross_venue_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price spread across venues, per instrument and minute."""
    return turnover.compute_cross_venue_spreads(_ticks(spark, data_dir))


def venue_turnover_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily turnover report, with subtotals per venue and date and a grand total."""
    return turnover.build_turnover_report(_ticks(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily traded volume by price level."""
    return turnover.compute_volume_profile(_ticks(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles for each symbol."""
    return sketches.estimate_trade_size_quantiles(_ticks(spark, data_dir))


def approx_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily price sketches per symbol, and use them to estimate distinct price counts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sketch_table = warehouse.table(
        "price_sketches",
        sketches.PRICE_SKETCH_SCHEMA,
        PartitionLayout("date", "trade_date"),
    )
    sketch_table.overwrite(sketches.build_daily_price_sketches(_ticks(spark, data_dir)))
    return sketches.price_levels(sketch_table.read())


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter symbols in each day's topic traffic, using bounded memory."""
    return sketches.find_heavy_hitters(
        decode_records(Inputs(spark, data_dir).messages("topic_records"))
    )


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("tick_data")
