"""K-means clustering of trading days by activity, volatility and share of flat bars."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions import derive, double, to_named_columns
from tapemill.functions.market import IS_VALID_BAR
from tapemill.functions.times import utc_date
from tapemill.session import materialize

CENTROID_SCHEMA = (
    "cluster_id INT, feature STRING, centre DOUBLE, mean DOUBLE, deviation DOUBLE"
)

_FEATURES = {
    "log_bars": "ln(count(*))",
    "mean_range": "avg(ln(high / low))",
    "flat_share": "avg(int(high = low))",
}
_KMEANS_INIT_STEPS = (2, 8, 32)


class DayClusters(NamedTuple):
    """Cluster assignments per day, and unscaled centroids with their scaling parameters."""

    days: DataFrame
    centres: DataFrame


def cluster_trading_days(
    bars: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DayClusters:
    daily_df = materialize(
        bars.where(IS_VALID_BAR)
        .groupBy("symbol", *to_named_columns(trade_date=utc_date("timestamp")))
        .agg(*to_named_columns(**_FEATURES))
    )
    build_stats_expr = "struct(coalesce(avg({0}), 0), if(min({0}) < max({0}), stddev_pop({0}), 0))".format
    row_count, *stats = daily_df.selectExpr(
        "count(*)", *map(build_stats_expr, _FEATURES)
    ).first()
    feature_stats = dict(zip(_FEATURES, stats))
    standardised = [
        F.expr(f"({name} - {double(mean)}) / {double(stddev)}" if stddev else "0D")
        for name, (mean, stddev) in feature_stats.items()
    ]
    features_df = daily_df.withColumn(
        "features", array_to_vector(F.array(standardised))
    )
    if row_count:
        clustered_df = (
            _fit_kmeans(features_df, num_clusters, seed)
            .transform(features_df)
            .drop("features")
        )
    else:
        clustered_df = derive(daily_df, cluster_id="0")
    stack_args = ", ".join(
        f"'{name}', {name}, {double(mean)}, {double(stddev)}"
        for name, (mean, stddev) in feature_stats.items()
    )
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        *to_named_columns(**{f: f"avg({f})" for f in _FEATURES})
    )
    unpivot_expr = (
        f"stack({len(_FEATURES)}, {stack_args}) AS (feature, centre, mean, deviation)"
    )
    return DayClusters(
        clustered_df, centroids_df.selectExpr("cluster_id", unpivot_expr)
    )


def _fit_kmeans(features_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with more init steps if a cluster is empty and the cost is nonzero."""
    for init_steps in _KMEANS_INIT_STEPS:
        estimator = KMeans(k=num_clusters, initSteps=init_steps, maxIter=200, seed=seed)
        model = estimator.setPredictionCol("cluster_id").fit(features_df)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_non_empty == num_clusters or model.summary.trainingCost == 0:
            return model
    raise ArithmeticError(
        f"k-means left a cluster empty under all {len(_KMEANS_INIT_STEPS)} seedings"
    )
