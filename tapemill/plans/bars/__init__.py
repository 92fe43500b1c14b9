"""Plans that build time-based and activity-based bars or transform stored bars."""

from pyspark.sql import DataFrame, SparkSession
from tapemill.analytics import activity_bars
from tapemill.functions.times import HOUR
from tapemill.operators.bars import build_bars, fill_gaps, build_revision_history
from tapemill.sources.inputs import Inputs
from tapemill.warehouse import Warehouse


def ohlcv_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLCV bars per symbol from all stored ticks."""
    return build_bars(Inputs(spark, data_dir).read("tick_data"))


def ohlcv_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly OHLCV bars directly from stored ticks."""
    return build_bars(Inputs(spark, data_dir).read("tick_data"), HOUR)


def ohlcv_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars with open and close set by arrival order, as in the live bar job."""
    return build_bars(Inputs(spark, data_dir).read("tick_data"), order="arrival")


def bar_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol to a regular one-minute grid, forward-filling the close across gaps."""
    return fill_gaps(Inputs(spark, data_dir).read("ohlcv_data"))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the bar changelog to numbered versions, each valid for a range of updates."""
    return build_revision_history(Inputs(spark, data_dir).read("bar_updates"))


def turnover_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close after every 50,000 of traded value."""
    return activity_bars.build_turnover_bars(Inputs(spark, data_dir).read("tick_data"))


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close when their price range reaches 0.5%."""
    return activity_bars.build_range_bars(Inputs(spark, data_dir).read("tick_data"))
