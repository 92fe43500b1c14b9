"""Cross-sectional analytics: how symbols move relative to each other and to the market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions import derive, double, to_named_columns
from tapemill.functions.market import HAS_VENUE, VENUE, is_positive
from tapemill.functions.times import utc_date
from tapemill.operators.bars import compute_bar_returns
from tapemill.operators.comoments import venue_comoments
from tapemill.operators.components import connected_components
from tapemill.operators.eigen import compute_leading_factors
from tapemill.operators.joins import join_lookup
from tapemill.operators.series import Series, build_bar_series, running_sum
from tapemill.session import materialize

# A variance below this fraction of the mean square is treated as floating-point error.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def find_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers and losers per date, ranked by open-to-close return."""
    daily_prices = (
        bars.where(is_positive("open", "close"))
        .groupBy("symbol", *to_named_columns(trade_date=utc_date("timestamp")))
        .agg(
            *to_named_columns(
                day_open="min_by(open, timestamp)", day_close="max_by(close, timestamp)"
            )
        )
    )
    movers = derive(daily_prices, day_return="day_close / day_open - 1").where(
        "day_return != 0"
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a full date's rows.
    rank_expr = "row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(day_return) DESC, symbol)"
    ranked = derive(
        derive(movers, side="if(day_return > 0, 'gainer', 'loser')"),
        mover_rank=rank_expr,
    )
    return ranked.where(f"mover_rank <= {int(top_n)}").select(
        "trade_date",
        "side",
        "mover_rank",
        "symbol",
        "day_open",
        "day_close",
        "day_return",
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Compute per-minute advance/decline counts and an equal-weighted index with base 100."""
    lagged = (
        build_bar_series(bars, is_positive("close")).previous(previous="close").rows
    )
    minute_breadth = (
        lagged.where("previous IS NOT NULL")
        .groupBy("timestamp")
        .agg(
            *to_named_columns(
                advancers="count_if(close > previous)",
                decliners="count_if(close < previous)",
                unchanged="count_if(close = previous)",
                growth="ln(avg(close / previous))",
            )
        )
    )
    totals = Series.of(materialize(minute_breadth), [], ["timestamp"]).running(
        advance_decline_line=running_sum("advancers - decliners"),
        grown=running_sum("growth"),
    )
    return derive(totals.rows, index_level="100 * exp(grown)").drop(
        "growth", "grown", "slice"
    )


def compute_betas(bars: DataFrame, benchmark: str, min_minutes: int = 20) -> DataFrame:
    """Compute the beta and R-squared of each symbol's returns against the benchmark symbol."""
    returns = compute_bar_returns(bars)
    benchmark_returns = returns.where(F.col("symbol") == benchmark).selectExpr(
        "timestamp", "bar_return AS x"
    )
    paired_returns = derive(
        join_lookup(returns, materialize(benchmark_returns), ["timestamp"]),
        y="bar_return",
    )
    # Detect constant returns with min/max, since rounding error can leave a nonzero variance.
    moments = paired_returns.groupBy("symbol").agg(
        *to_named_columns(
            shared_minutes="count(*)",
            covariance="covar_pop(x, y)",
            x_variance="if(min(x) < max(x), var_pop(x), NULL)",
            y_variance="if(min(y) < max(y), var_pop(y), NULL)",
        )
    )
    return moments.where(f"shared_minutes >= {int(min_minutes)}").selectExpr(
        "symbol",
        "shared_minutes",
        "try_divide(covariance, x_variance) AS beta",
        "try_divide(pow(covariance, 2), x_variance * y_variance) AS r_squared",
    )


def compute_return_correlations(bars: DataFrame, min_minutes: int = 20) -> DataFrame:
    """Compute pairwise return correlations per venue over minutes where both symbols have a bar."""

    def centred_norm(side: str) -> str:
        sum_of_squares = f"sum_{side * 2} - sum_{side} * sum_{side} / shared_minutes"
        return f"if({sum_of_squares} > {double(_ZERO_VARIANCE_TOLERANCE)} * sum_{side * 2}, sqrt({sum_of_squares}), NULL)"

    # Centre the returns to avoid catastrophic cancellation when they vary little around the mean.
    returns = _compute_returns_with_venue(bars)
    means = materialize(
        returns.groupBy("symbol").agg(*to_named_columns(mean="avg(bar_return)"))
    )
    centred = derive(
        join_lookup(returns, means, ["symbol"]), bar_return="bar_return - mean"
    )
    comoments = venue_comoments(centred.drop("mean"))
    pairs = comoments.where(
        f"symbol_a != symbol_b AND shared_minutes >= {int(min_minutes)}"
    )
    correlation_expr = f"(sum_ab - sum_a * sum_b / shared_minutes) / {centred_norm('a')} / {centred_norm('b')}"
    return derive(pairs, ratio=correlation_expr).selectExpr(
        "venue",
        "symbol_a",
        "symbol_b",
        "bigint(shared_minutes) AS shared_minutes",
        "sign(ratio) * least(abs(ratio), 1) AS correlation",
    )


def find_correlation_clusters(
    bars: DataFrame, threshold: float = 0.5, min_minutes: int = 20
) -> DataFrame:
    """Cluster symbols into connected components, with edges where correlation >= `threshold`."""
    correlated_pairs = compute_return_correlations(bars, min_minutes).where(
        f"correlation >= {double(threshold)}"
    )
    edges = materialize(
        correlated_pairs.selectExpr(
            "stack(2, symbol_a, symbol_b, symbol_b, symbol_a) AS (node, neighbor)"
        )
    )
    degrees = edges.groupBy("node").agg(*to_named_columns(link_count="count(*)"))
    members = materialize(connected_components(edges).join(degrees, "node"))
    clusters = members.groupBy("component").agg(
        *to_named_columns(first="min(node)", size="count(*)")
    )
    clustered_nodes = join_lookup(members, materialize(clusters), ["component"])
    symbols = _compute_returns_with_venue(bars).select("symbol").distinct()
    return symbols.join(
        clustered_nodes.withColumnRenamed("node", "symbol"), "symbol", "left"
    ).selectExpr(
        "symbol",
        "coalesce(first, symbol) AS cluster_symbol",
        "coalesce(size, 1) AS cluster_size",
        "coalesce(link_count, 0) AS link_count",
    )


def compute_factor_loadings(bars: DataFrame, min_price_changes: int = 20) -> DataFrame:
    """Compute each symbol's loading on the leading factor of its venue's unit return vectors."""
    return compute_leading_factors(
        _compute_returns_with_venue(bars), min_price_changes
    ).selectExpr(
        "venue", "symbol", "loading", "eigenvalue / symbols AS explained_share"
    )


def _compute_returns_with_venue(bars: DataFrame) -> DataFrame:
    return derive(compute_bar_returns(bars).where(HAS_VENUE), venue=VENUE)
