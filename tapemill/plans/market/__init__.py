"""Cross-sectional analytics: top movers, breadth, correlation and common factors."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.analytics import cross_section
from tapemill.plans.dashboard import SELECTED_SYMBOL
from tapemill.sources.inputs import Inputs


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's top ten gainers and top ten losers."""
    return cross_section.find_top_movers(_read_bars(spark, data_dir))


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute advance/decline counts and an equal-weighted index."""
    return cross_section.compute_market_breadth(_read_bars(spark, data_dir))


def market_beta(
    spark: SparkSession, data_dir: str, benchmark: str = SELECTED_SYMBOL
) -> DataFrame:
    """Compute each symbol's beta against the benchmark symbol."""
    return cross_section.compute_betas(_read_bars(spark, data_dir), benchmark)


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of one-minute returns between symbols on the same venue."""
    return cross_section.compute_return_correlations(_read_bars(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of symbols linked by correlation, directly or transitively."""
    return cross_section.find_correlation_clusters(_read_bars(spark, data_dir))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on its venue's dominant common factor."""
    return cross_section.compute_factor_loadings(_read_bars(spark, data_dir))


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("ohlcv_data")
