"""Anomaly scores for market surveillance, per symbol and minute.

Each minute has three log-scaled features: trade count, mean trade size and price movement. A
symbol's baseline profile is the mean and covariance of those features, and a minute's score is its
Mahalanobis distance from that profile. This detects unusual combinations, such as a large move on
few trades, as well as outliers in a single feature.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tapemill.functions import derive, double, to_named_columns
from tapemill.functions.algebra import (
    cofactors,
    covariance_column_name,
    covariance_matrix,
    determinant,
    build_moment_aggregates,
    quadratic_form,
)
from tapemill.functions.market import positive_or_default, is_positive
from tapemill.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    time_bucket_start,
)
from tapemill.operators.joins import join_lookup
from tapemill.operators.series import build_tick_series
from tapemill.session import materialize

_FEATURES = ["rate", "size", "move"]

PROFILE_SCHEMA = ", ".join(
    [
        "symbol STRING",
        *(f"{name} DOUBLE" for name in build_moment_aggregates(_FEATURES)),
    ]
)

# The 99.9th percentile of the Mahalanobis distance for a three-dimensional normal distribution.
ALERT_THRESHOLD = 4.033

# Added to each variance so that a constant feature tolerates changes of about 10%.
_VARIANCE_FLOOR = 0.01


class AnomalyResult(NamedTuple):
    minutes: DataFrame
    profiles: DataFrame


def score_anomalies(
    ticks: DataFrame, alert_threshold: float = ALERT_THRESHOLD
) -> AnomalyResult:
    """Score every minute with trades and report the feature with the largest absolute z-score.

    Profiles are fitted twice. The second fit excludes minutes flagged by the first, so that
    anomalies do not inflate the baseline variance.
    """
    features_df = materialize(_extract_minute_features(ticks))
    first_pass_df = _add_anomaly_scores(features_df, _fit_profiles(features_df))
    profiles = _fit_profiles(first_pass_df.where(f"score <= {double(ALERT_THRESHOLD)}"))
    z_score_exprs = ", ".join(
        f"struct(abs({f}_gap) / sqrt({covariance_column_name(f, f)}) AS z, '{f}' AS name)"
        for f in _FEATURES
    )
    scored_df = _add_anomaly_scores(features_df, profiles).selectExpr(
        "symbol",
        "timestamp",
        "tick_count",
        "average_size",
        "move_bps",
        "score",
        f"score > {double(alert_threshold)} AS anomalous",
        f"greatest({z_score_exprs}).name AS main_feature",
    )
    return AnomalyResult(scored_df, profiles)


def _extract_minute_features(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into features per symbol and minute.

    The price move is the greater of the minute's range and its largest absolute tick-to-tick
    return. Returns over longer gaps are scaled to one minute by the square root of elapsed time.
    """
    series = build_tick_series(ticks, is_positive("price"))
    lagged_df = series.previous(previous_price="price", previous_time="event_time").rows
    gap_minutes = f"greatest({micros_between('previous_time', 'event_time')} / {to_micros(MINUTE)}, 1)"
    scaled_return = f"abs(ln(price) - ln(previous_price)) / sqrt({gap_minutes})"
    minutes_df = lagged_df.groupBy(
        "symbol", *to_named_columns(timestamp=time_bucket_start("event_time", MINUTE))
    ).agg(
        *to_named_columns(
            tick_count="count(*)",
            average_size=f"avg({positive_or_default('volume')})",
            move_bps=f"10000 * greatest(ln(max(price)) - ln(min(price)), max({scaled_return}))",
        )
    )
    return derive(
        minutes_df,
        rate="ln(tick_count)",
        size="ln(average_size)",
        move="log1p(move_bps)",
    )


def _fit_profiles(features_df: DataFrame) -> DataFrame:
    """Compute per-symbol means and covariances, imputing missing trade sizes with the mean."""
    agg_exprs = {
        name: f"coalesce({expr}, 0)"
        for name, expr in build_moment_aggregates(_FEATURES).items()
    }
    for feature in _FEATURES:
        agg_exprs[
            covariance_column_name(feature, "size")
        ] += " * count(size) / count(*)"
    for feature in _FEATURES:
        agg_exprs[
            covariance_column_name(feature, feature)
        ] += f" + {double(_VARIANCE_FLOOR)}"
    return materialize(
        features_df.groupBy("symbol").agg(*to_named_columns(**agg_exprs))
    )


def _add_anomaly_scores(features_df: DataFrame, profiles: DataFrame) -> DataFrame:
    deviations = {
        f"{feature}_gap": f"coalesce({feature} - mean_{feature}, 0)"
        for feature in _FEATURES
    }
    covariance = covariance_matrix(_FEATURES)
    squared_distance = f"{quadratic_form(cofactors(covariance), list(deviations))} / {determinant(covariance)}"
    deviations_df = derive(join_lookup(features_df, profiles, ["symbol"]), **deviations)
    return derive(deviations_df, score=f"sqrt(greatest({squared_distance}, 0))")
