"""Model training, persistence and scoring."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tapemill.functions.times import MINUTE, instant
from tapemill.models import (
    anomalies,
    behavior,
    direction,
    garch,
    range_forecast,
    regimes,
)
from tapemill.session import materialize
from tapemill.sources.inputs import Inputs
from tapemill.warehouse import Warehouse

log = logging.getLogger(__name__)

# Train/test cutoff for the forecasting models: earlier bars form the training set.
TEST_FROM = datetime(2025, 6, 7, tzinfo=UTC)


def next_bar_direction_model(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train and save a next-bar direction classifier, then score the test set."""
    warehouse = Warehouse.scratch(spark, data_dir)
    examples = materialize(
        direction.build_examples(warehouse.inputs.read("ohlcv_data"))
    )
    train_df = examples.where(f"timestamp < {instant(test_from - MINUTE)}")
    model = direction.DirectionModel.fit(train_df)
    if model is None:
        return spark.createDataFrame([], direction.SCORE_SCHEMA)
    model.regression.save(warehouse.path("models/direction"))
    scored_df = model.score(examples.where(f"timestamp >= {instant(test_from)}"))
    report_table = warehouse.table("models/direction_report", direction.REPORT_SCHEMA)
    report_table.overwrite(model.evaluate(scored_df))
    log.info("direction model: %s", report_table.read().first().asDict())
    return scored_df


def range_forecast_model(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit and save a next-bar range model per symbol, and evaluate it on the test set."""
    warehouse = Warehouse.scratch(spark, data_dir)
    model_table = warehouse.table("models/range_forecast", range_forecast.MODEL_SCHEMA)
    bars = warehouse.inputs.read("ohlcv_data")
    model_table.overwrite(range_forecast.fit_range_models(bars, test_from))
    return model_table.read().select(
        "symbol", "train_count", "test_count", "test_rmse", "naive_rmse", "next_range"
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast the next bar's volatility."""
    return garch.fit_garch(Inputs(spark, data_dir).read("ohlcv_data"))


def symbol_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols' trading days into four clusters; save the centroids and feature scaling."""
    warehouse = Warehouse.scratch(spark, data_dir)
    clustered_days, centroids = behavior.cluster_trading_days(
        warehouse.inputs.read("ohlcv_data")
    )
    warehouse.table("models/day_clusters", behavior.CENTROID_SCHEMA).overwrite(
        centroids
    )
    return clustered_days


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a hidden Markov model per symbol, and label each bar calm or turbulent."""
    warehouse = Warehouse.scratch(spark, data_dir)
    labeled_bars, models = regimes.fit_regimes(warehouse.inputs.read("ohlcv_data"))
    warehouse.table("models/regimes", regimes.MODEL).overwrite(models)
    return labeled_bars


def trading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute against its symbol's baseline trading profile, and save the profiles."""
    warehouse = Warehouse.scratch(spark, data_dir)
    scored_minutes, profiles = anomalies.score_anomalies(
        warehouse.inputs.read("tick_data")
    )
    warehouse.table("models/trading_profiles", anomalies.PROFILE_SCHEMA).overwrite(
        profiles
    )
    return scored_minutes
