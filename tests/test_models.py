"""Test the models against NumPy reference fits and synthetic data with known patterns."""

from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from tapemill.analytics.cross_section import compute_return_correlations
from tapemill.functions.times import MINUTE, SECOND
from tapemill.models import anomalies, behavior, direction, regimes
from tapemill.plans import market, modelling
from tapemill.plans.modelling import TEST_FROM
from tapemill.schemas import BAR_SCHEMA, TICK_SCHEMA
from tests.support.compare import assert_rows_equal, records

VALID_BARS_SQL = """(
    FROM ohlcv_data
    WHERE low > 0 AND isfinite(high)
        AND open BETWEEN low AND high AND close BETWEEN low AND high)"""
RETURNS_SQL = """(
    SELECT symbol, timestamp, ln(close / open) AS r FROM ohlcv_data
    WHERE isfinite(open) AND open > 0 AND isfinite(close) AND close > 0)"""
START = datetime(2025, 1, 6, 9, tzinfo=UTC)


def test_direction_model_matches_regularized_logistic_regression(data):
    examples = data.rows(f"""
        SELECT a.symbol, a.timestamp, b.close >= b.open,
               if(a.high = a.low, 0, (a.close - a.open) / (a.high - a.low)),
               if(a.high = a.low, 0, (2 * a.close - a.high - a.low) / (a.high - a.low))
        FROM {VALID_BARS_SQL} AS a JOIN {VALID_BARS_SQL} AS b
            ON a.symbol = b.symbol AND b.timestamp = a.timestamp + INTERVAL 1 MINUTE""")
    training = np.array(
        [(1, *row[2:]) for row in examples if row[1] + MINUTE < TEST_FROM]
    )
    x, y = training[:, [0, 2, 3]], training[:, 1]
    weights, penalty = np.zeros(3), np.diag([0, 0.01, 0.01])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (probs * (1 - probs)) @ x / len(y) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probs - y) / len(y) + penalty @ weights
        )
    expected = [
        (symbol, time, next_up, 1 / (1 + np.exp(-weights @ [1, *features])))
        for symbol, time, next_up, *features in examples
        if time >= TEST_FROM
    ]
    assert_rows_equal(data.run(modelling.next_bar_direction_model), expected, rtol=1e-6)


def test_direction_model_requires_both_classes(awkward):
    positive_examples = direction.build_examples(awkward.read("ohlcv_data")).where(
        "next_up"
    )
    assert direction.DirectionModel.fit(positive_examples) is None


def test_range_forecasts_match_least_squares(data):
    series = data.series(
        f"""
        SELECT symbol, timestamp, ln(high / low) FROM {VALID_BARS_SQL} ORDER BY timestamp"""
    )
    expected = []
    for symbol, (times, ranges) in series.items():
        ends = range(20, len(ranges) + 1)
        predictors = np.array(
            [[1, *(ranges[e - n : e].mean() for n in (1, 5, 20))] for e in ends]
        )
        x, y, is_train = predictors[:-1], ranges[20:], times[20:] < TEST_FROM
        if (
            is_train.sum() < 30
            or is_train.all()
            or np.linalg.matrix_rank(x[is_train]) < 4
        ):
            continue
        weights = np.linalg.lstsq(x[is_train], y[is_train])[0]
        rmses = [
            np.sqrt(np.mean((y_pred - y)[~is_train] ** 2))
            for y_pred in (x @ weights, x[:, 1])
        ]
        expected.append(
            (
                symbol,
                is_train.sum(),
                (~is_train).sum(),
                *rmses,
                predictors[-1] @ weights,
            )
        )
    assert_rows_equal(data.run(modelling.range_forecast_model), expected, rtol=1e-7)


def garch_loss(returns, alpha, beta):
    """Return the GARCH(1,1) loss and next-step variance for scalar or array parameters."""
    long_run_variance = variance = np.mean(returns**2)
    total_loss = 0
    for squared_return in returns**2:
        total_loss = (
            total_loss
            + np.log(variance / long_run_variance)
            + squared_return / variance
        )
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    return total_loss / len(returns), variance


def test_garch_fits_are_no_worse_than_coarse_grid_search(data):
    series = data.series(
        f"""
        SELECT symbol, r FROM {RETURNS_SQL}
        QUALIFY count(*) FILTER (r != 0) OVER (PARTITION BY symbol) >= 50 ORDER BY timestamp"""
    )
    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    fits = data.run(modelling.garch_volatility).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(series)
    for fit in fits:
        [returns] = series[fit.symbol]
        loss, variance = garch_loss(returns, fit.alpha, fit.beta)
        assert fit.bar_count == len(returns)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.loss, fit.next_volatility) == pytest.approx(
            (loss, np.sqrt(variance)), rel=1e-8
        )
        assert fit.loss <= garch_loss(returns, *grid)[0].min() + 1e-9


def test_factor_loadings_match_leading_eigenvector(data):
    series = data.series(f"""
        SELECT symbol, dense_rank() OVER (ORDER BY timestamp), r FROM {RETURNS_SQL}
        WHERE contains(symbol, ':')
        QUALIFY count(*) FILTER (r != 0) OVER (PARTITION BY symbol) >= 20""")
    length = max(minutes.max() for minutes, _ in series.values()) + 1
    venues = defaultdict(list)
    for row in data.run(market.market_factor_loadings).collect():
        minutes, returns = series.pop(row.symbol)
        assert row.venue == row.symbol.partition(":")[0]
        unit_vector = np.bincount(minutes, returns, length) / np.hypot.reduce(returns)
        venues[row.venue].append((row, unit_vector))
    assert not series
    for members in venues.values():
        rows, vectors = zip(*members)
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.array(vectors) @ np.array(vectors).T
        )
        loadings = np.array([row.loading for row in rows])
        assert loadings.sum() >= 0
        assert abs(loadings @ eigenvectors[:, -1]) == pytest.approx(1, abs=1e-9)
        assert np.linalg.norm(loadings) == pytest.approx(1)
        for row in rows:
            assert row.explained_share == pytest.approx(eigenvalues[-1] / len(rows))


def test_behavior_clusters_have_low_inertia(data):
    days = data.run(modelling.symbol_behavior_clusters)
    data.assert_gives(
        days.drop("cluster_id"),
        f"""SELECT symbol, timestamp::DATE AS trade_date, ln(count(*)) AS log_bars,
                   avg(ln(high / low)) AS mean_range, avg((high = low)::INT) AS flat_share
            FROM {VALID_BARS_SQL} GROUP BY ALL""",
    )
    table = np.array(days.drop("symbol", "trade_date").collect())
    features = table[:, :3]
    labels = table[:, 3].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert distances[np.arange(len(labels)), labels].sum() <= 0.7 * (points**2).sum()


def test_identical_days_share_one_cluster(spark):
    bars = [(START, symbol, 1.0, 2.0, 1.0, 2.0, 1.0) for symbol in "ABC"]
    days, centroids = behavior.cluster_trading_days(
        spark.createDataFrame(bars, BAR_SCHEMA)
    )
    assert {day.cluster_id for day in days.collect()} == {0}
    actual = {row.feature: (row.centre, row.deviation) for row in centroids.collect()}
    expected_range = pytest.approx(np.log(2))
    assert actual == {
        "log_bars": (0, 0),
        "mean_range": (expected_range, 0),
        "flat_share": (0, 0),
    }


def test_every_priced_bar_gets_a_regime(data):
    labelled = data.run(modelling.market_regimes)
    is_valid = (
        "turbulent_probability BETWEEN 0 AND 1 AND regime IN ('calm', 'turbulent')"
    )
    data.assert_gives(
        labelled.where(is_valid).select("symbol", "timestamp"),
        "SELECT symbol, timestamp FROM ohlcv_data WHERE isfinite(close) AND close > 0",
    )


def test_regimes_recover_hidden_states(spark):
    rng = np.random.default_rng(3)
    bars = []
    true_regimes = {}
    for symbol, calm_volatility in (("QUIET", 0.0002), ("WILD", 0.003)):
        states = np.cumsum(rng.random(2500) < 0.01) % 2
        closes = 50 * np.exp(
            np.cumsum(rng.normal(0, calm_volatility * (1 + 3 * states)))
        )
        closes[700] *= 10  # A bad print must not be fitted as a separate regime.
        for n, (state, close) in enumerate(zip(states, closes.tolist())):
            bars.append((START + n * MINUTE, symbol, close, close, close, close, 1.0))
            true_regimes[symbol, START + n * MINUTE] = "turbulent" if state else "calm"
    labelled, models = regimes.fit_regimes(spark.createDataFrame(bars, BAR_SCHEMA))
    matches = [
        row["regime"] == true_regimes[row["symbol"], row["timestamp"]]
        for row in records(labelled)
    ]
    assert len(matches) == len(true_regimes) and np.mean(matches) > 0.95
    for model in models.collect():
        assert 3 < model.turbulent_volatility / model.calm_volatility < 5
        assert min(model.calm_persistence, model.turbulent_persistence) > 0.97


def test_fit_regimes_raises_on_non_convergence(awkward):
    with pytest.raises(Exception, match="did not converge in 2 steps"):
        regimes.fit_regimes(awkward.read("ohlcv_data"), max_steps=2)


def test_correlation_is_numerically_stable_for_low_variance_returns(spark):
    noise = np.random.default_rng(1).normal(size=(2, 60))
    closes = np.exp(0.01 + 1e-9 * np.stack([noise[0], noise[0] + noise[1]]))
    rows = [
        (START + n * MINUTE, symbol, 1.0, 2.0, 1.0, close, 1.0)
        for symbol, symbol_closes in zip(("V:A", "V:B"), closes.tolist())
        for n, close in enumerate(symbol_closes)
    ]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    returns = np.array(bars.selectExpr("ln(close / open)").collect()).reshape(2, -1)
    [pair] = compute_return_correlations(bars).collect()
    assert pair.correlation == pytest.approx(np.corrcoef(returns)[0, 1], abs=1e-9)


def test_every_traded_minute_gets_an_anomaly_score(data):
    minutes = data.run(modelling.trading_anomaly_scores)
    scored = minutes.where("score >= 0 AND score < double('inf')")
    data.assert_gives(
        scored.select("symbol", "timestamp", "tick_count"),
        """SELECT symbol, date_trunc('minute', event_time) AS timestamp,
                  count(DISTINCT seq) AS tick_count
           FROM tick_data WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
           GROUP BY ALL""",
    )


def test_injected_anomalies_score_highest(spark):
    rng = np.random.default_rng(5)
    ticks = []
    price = 100.0
    injected = {50: "rate", 120: "size", 200: "move"}
    for minute in range(300):
        anomaly_type = injected.get(minute)
        count = int(rng.integers(8, 14)) * (25 if anomaly_type == "rate" else 1)
        for n in range(count):
            price *= float(
                np.exp(rng.normal(0, 0.02 if anomaly_type == "move" else 0.0002))
            )
            size = float(rng.lognormal(0, 0.5)) * (80 if anomaly_type == "size" else 1)
            time = START + minute * MINUTE + 60 * n // count * SECOND
            ticks.append((len(ticks), "A", price, time, size))
    minutes, _ = anomalies.score_anomalies(spark.createDataFrame(ticks, TICK_SCHEMA))
    ranked = sorted(records(minutes), key=lambda row: -row["score"])
    top_anomalies = {
        (row["timestamp"] - START) // MINUTE: row["main_feature"] for row in ranked[:3]
    }
    assert top_anomalies == injected
    assert 3 <= sum(row["anomalous"] for row in ranked) <= 6
