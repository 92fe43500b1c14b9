"""Pairwise co-moments of symbol returns within a venue, using block matrix multiplication.

A self-join would produce a row for every pair of symbols in every minute. Instead, each task
multiplies one bounded tile of a venue's minute-by-symbol matrix and emits only partial sums.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapemill.functions import derive, to_named_columns
from tapemill.operators.joins import join_lookup
from tapemill.session import materialize

TILE_SYMBOLS = 128
TILE_MINUTES = 1024

_SUM_COLUMNS = ("shared_minutes", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")


def venue_comoments(
    returns: DataFrame,
    tile_symbols: int = TILE_SYMBOLS,
    tile_minutes: int = TILE_MINUTES,
) -> DataFrame:
    """Compute co-moment sums over the shared minutes of each pair symbol_a <= symbol_b in a venue.

    `returns` has venue, symbol, timestamp and bar_return, with one row per symbol and timestamp.
    """
    tile_counts = returns.groupBy("venue").agg(
        *to_named_columns(
            bands=f"approx_count_distinct(symbol, 0.1) div {tile_symbols} + 1",
            periods=f"approx_count_distinct(timestamp, 0.1) div {tile_minutes} + 1",
        )
    )
    replicated = derive(
        join_lookup(returns, materialize(tile_counts), ["venue"]),
        band="pmod(xxhash64(symbol), bands)",
        period="pmod(xxhash64(timestamp), periods)",
        partner="explode(sequence(0L, bands - 1))",
    )
    tiles = replicated.select(
        *returns.columns,
        "band",
        "period",
        *to_named_columns(
            low_band="least(band, partner)", high_band="greatest(band, partner)"
        ),
    )
    sums_schema = ", ".join(f"{name} DOUBLE" for name in _SUM_COLUMNS)
    partial_sums = tiles.groupBy(
        "venue", "period", "low_band", "high_band"
    ).applyInArrow(
        _compute_tile_sums,
        f"venue STRING, symbol_a STRING, symbol_b STRING, {sums_schema}",
    )
    return partial_sums.groupBy("venue", "symbol_a", "symbol_b").agg(
        *to_named_columns(**{name: f"sum({name})" for name in _SUM_COLUMNS})
    )


def _compute_tile_sums(tile: pa.Table) -> pa.Table:
    symbols = tile["symbol"].unique().sort()
    col_idx = pc.index_in(tile["symbol"], symbols).to_numpy()
    minutes, row_idx = np.unique(tile["timestamp"].to_numpy(), return_inverse=True)
    present, values = np.zeros((2, len(minutes), len(symbols)))
    present[row_idx, col_idx] = 1.0
    values[row_idx, col_idx] = tile["bar_return"].to_numpy()

    shared_minutes = present.T @ present
    pair_mask = np.triu(shared_minutes > 0)
    if (
        tile["low_band"][0] != tile["high_band"][0]
    ):  # Count same-band pairs only in diagonal tiles.
        band = np.zeros(len(symbols), dtype=np.int64)
        band[col_idx] = tile["band"].to_numpy()
        pair_mask &= band[:, None] != band
    a, b = np.nonzero(pair_mask)
    totals = values.T @ present
    sq_sums = (values**2).T @ present
    sums = (shared_minutes, totals, totals.T, sq_sums, sq_sums.T, values.T @ values)
    key_columns = {
        "venue": pa.repeat(tile["venue"][0], len(a)),
        "symbol_a": symbols.take(a),
        "symbol_b": symbols.take(b),
    }
    return pa.table(
        key_columns | {name: matrix[a, b] for name, matrix in zip(_SUM_COLUMNS, sums)}
    )
