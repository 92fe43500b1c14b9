"""Dominant factor of each venue's returns: the leading eigenvector of their cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapemill.functions import derive, to_named_columns
from tapemill.operators.comoments import venue_comoments
from tapemill.operators.joins import join_lookup
from tapemill.session import materialize

# Maximum dimension of a matrix decomposed in one task: 8 MB of doubles.
MAX_DENSE_SYMBOLS = 1024

# A relative residual of 5e-6 bounds the eigenvector error by 5e-4 when the two largest
# eigenvalues are 1% apart, and 2,000 iterations are enough to converge at that spectral gap.
_RESIDUAL_TOLERANCE = 5e-6
_MAX_ITERATIONS = 2000


def compute_leading_factors(
    returns: DataFrame,
    min_nonzero_returns: int = 1,
    dense_symbols: int = MAX_DENSE_SYMBOLS,
) -> DataFrame:
    """Compute each symbol's factor `loading`, with its venue's `eigenvalue` and `symbols` count.

    `returns` has venue, symbol, timestamp and bar_return, with one row per symbol and timestamp.
    Symbols with at least `min_nonzero_returns` nonzero returns are kept and L2-normalized. Loadings
    have unit norm and a non-negative sum. Venues with up to `dense_symbols` symbols use a dense
    eigendecomposition. Larger ones use power iteration on the returns, without pairing symbols.
    """
    aggregates = to_named_columns(
        length="sqrt(sum(pow(bar_return, 2)))", moves="count_if(bar_return != 0)"
    )
    norms = (
        returns.groupBy("venue", "symbol")
        .agg(*aggregates)
        .where(f"moves >= {max(min_nonzero_returns, 1)}")
    )
    norms = materialize(norms.drop("moves"))
    venue_sizes = materialize(
        norms.groupBy("venue").agg(*to_named_columns(symbols="count(*)"))
    )
    normalized = derive(
        join_lookup(
            join_lookup(returns, norms.drop("venue"), ["symbol"]),
            venue_sizes,
            ["venue"],
        ),
        bar_return="bar_return / length",
    )
    is_large_venue = f"symbols > {dense_symbols}"
    similarities = venue_comoments(
        normalized.where(f"NOT {is_large_venue}").select(returns.columns)
    )
    schema = (
        "venue STRING, symbol STRING, loading DOUBLE, eigenvalue DOUBLE, symbols BIGINT"
    )
    entries = similarities.selectExpr(
        "venue", "symbol_a", "symbol_b", "sum_ab AS weight"
    )
    dense_factors = entries.groupBy("venue").applyInArrow(_eigendecompose_dense, schema)
    if venue_sizes.where(is_large_venue).isEmpty():
        return dense_factors
    return dense_factors.unionByName(
        _power_iteration(normalized.where(is_large_venue).select(returns.columns))
    )


def _eigendecompose_dense(entries: pa.Table) -> pa.Table:
    symbols = entries["symbol_a"].unique().sort()
    a, b = (
        pc.index_in(entries[column], symbols).to_numpy()
        for column in ("symbol_a", "symbol_b")
    )
    matrix = np.zeros((len(symbols), len(symbols)))
    matrix[a, b] = matrix[b, a] = entries["weight"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    leading_vector = eigenvectors[:, -1]
    return pa.table(
        {
            "venue": pa.repeat(entries["venue"][0], len(symbols)),
            "symbol": symbols,
            "loading": leading_vector * (-1.0 if leading_vector.sum() < 0 else 1.0),
            "eigenvalue": np.full(len(symbols), eigenvalues[-1]),
            "symbols": np.full(len(symbols), len(symbols)),
        }
    )


def _power_iteration(normalized_returns: DataFrame) -> DataFrame:
    """Find each venue's leading eigenvector by power iteration.

    Each iteration aggregates the returns into one factor per minute, then projects them onto it.
    """
    normalized_returns = materialize(normalized_returns)
    loadings = materialize(
        derive(
            normalized_returns.select("symbol").distinct(), loading="sin(hash(symbol))"
        )
    )
    for _ in range(_MAX_ITERATIONS):
        with_loadings = join_lookup(
            normalized_returns, loadings.select("symbol", "loading"), ["symbol"]
        )
        by_minute = with_loadings.groupBy("venue", "timestamp")
        factors = materialize(
            by_minute.agg(*to_named_columns(factor="sum(bar_return * loading)"))
        )
        product = materialize(
            join_lookup(with_loadings, factors, ["venue", "timestamp"])
            .groupBy("venue", "symbol")
            .agg(
                *to_named_columns(new="sum(bar_return * factor)", old="first(loading)")
            )
        )
        venue_stats = materialize(
            product.groupBy("venue").agg(
                *to_named_columns(
                    length="sqrt(sum(new * new)) * if(sum(new) < 0, -1, 1)",
                    eigenvalue="sum(new * old) / sum(old * old)",
                    alignment="pow(sum(new * old), 2) / sum(old * old) / sum(new * new)",
                    symbols="count(*)",
                )
            )
        )
        loadings = derive(
            join_lookup(product, venue_stats, ["venue"]), loading="new / length"
        )
        if venue_stats.where(f"1 - alignment > {_RESIDUAL_TOLERANCE**2}").isEmpty():
            return loadings.select(
                "venue", "symbol", "loading", "eigenvalue", "symbols"
            )
    raise ArithmeticError(
        f"power iteration did not converge in {_MAX_ITERATIONS} steps"
    )
