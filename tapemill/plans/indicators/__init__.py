"""Technical indicators and pattern searches over each symbol's stored bars."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.analytics import history, indicators
from tapemill.plans.dashboard import SELECTED_SYMBOL
from tapemill.sources.inputs import Inputs


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volatility from close-to-close returns and high-low ranges."""
    return indicators.compute_realized_volatility(_read_bars(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bar moving average with bands at two standard deviations."""
    return indicators.compute_bollinger_bands(_read_bars(spark, data_dir))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD lines over each symbol's full history."""
    return indicators.compute_macd(_read_bars(spark, data_dir))


def rsi_and_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index and average true range."""
    return indicators.compute_rsi_and_atr(_read_bars(spark, data_dir))


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's volume with the same hour on the five preceding dates."""
    return indicators.compute_relative_volume(_read_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and when it recovered."""
    return history.compute_max_drawdowns(_read_bars(spark, data_dir))


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a channel-breakout strategy and return its simulated trades."""
    return history.backtest_breakout_strategy(_read_bars(spark, data_dir))


def similar_price_patterns(
    spark: SparkSession, data_dir: str, symbol: str = SELECTED_SYMBOL
) -> DataFrame:
    """For every other symbol, find the window most similar to the latest 30 closes of `symbol`."""
    return history.find_similar_price_patterns(_read_bars(spark, data_dir), symbol)


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("ohlcv_data")
