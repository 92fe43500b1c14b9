"""Predict whether the next bar closes up, using a single logistic regression across all symbols."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions import double, to_named_columns
from tapemill.functions.market import IS_VALID_BAR
from tapemill.functions.times import MINUTE, shift_timestamp

SCORE_SCHEMA = (
    "symbol STRING, timestamp TIMESTAMP, next_up BOOLEAN, up_probability DOUBLE"
)
REPORT_SCHEMA = "scored_rows BIGINT, log_loss DOUBLE, base_rate_log_loss DOUBLE"


def build_examples(bars: DataFrame) -> DataFrame:
    """Build candlestick features, labelled by whether the symbol's bar one minute later is up."""
    valid_df = bars.where(IS_VALID_BAR)
    features_df = valid_df.selectExpr(
        "symbol",
        "timestamp",
        "if(high = low, 0, (close - open) / (high - low)) AS body",
        "if(high = low, 0, (2 * close - high - low) / (high - low)) AS close_place",
    )
    labels_df = valid_df.select(
        "symbol",
        *to_named_columns(
            timestamp=shift_timestamp("timestamp", -MINUTE), next_up="close >= open"
        ),
    )
    return features_df.join(labels_df, ["symbol", "timestamp"])


@dataclass(frozen=True)
class DirectionModel:
    regression: LogisticRegressionModel
    base_rate: float

    @classmethod
    def fit(
        cls, training_df: DataFrame, l2_penalty: float = 0.005
    ) -> "DirectionModel | None":
        """Minimise mean log loss plus `l2_penalty` times the sum of squared weights.

        Return None unless both classes are present.
        """
        base_rate = training_df.selectExpr("avg(int(next_up))").first()[0]
        if base_rate in (None, 0, 1):
            return None
        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-12
        )
        labelled_df = _with_features(training_df).withColumn(
            "label", F.expr("double(next_up)")
        )
        return cls(estimator.fit(labelled_df), base_rate)

    def score(self, df: DataFrame) -> DataFrame:
        up_probability = vector_to_array(F.col("probability"))[1].alias(
            "up_probability"
        )
        scored_df = self.regression.transform(_with_features(df))
        return scored_df.select("symbol", "timestamp", "next_up", up_probability)

    def evaluate(self, scored_df: DataFrame) -> DataFrame:
        """Compute the log loss of the model and of a baseline that always predicts the base rate."""
        return scored_df.agg(
            *to_named_columns(
                scored_rows="count(*)", log_loss=_log_loss("up_probability")
            ),
            *to_named_columns(base_rate_log_loss=_log_loss(double(self.base_rate))),
        )


def _log_loss(up_probability: str) -> str:
    return f"avg(-ln(if(next_up, {up_probability}, 1 - {up_probability})))"


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array("body", "close_place")))
