"""Calm and turbulent regimes: a two-state hidden Markov model for each symbol.

Each state emits zero-mean returns with its own variance. A symbol's full history is one sequence,
fitted with Baum-Welch until convergence. A symbol has at most one bar per minute regardless of
trading volume, so its history is bounded by the date range and one task can fit several symbols.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapemill.functions import derive, to_named_columns
from tapemill.functions.market import positive_or_default, is_positive
from tapemill.functions.times import MINUTE, to_micros
from tapemill.operators.cuts import MIN_TASK_ROWS
from tapemill.session import materialize

MODEL = (
    "symbol STRING, calm_volatility DOUBLE, turbulent_volatility DOUBLE, "
    "calm_persistence DOUBLE, turbulent_persistence DOUBLE"
)

# A fit has converged when no bar's probability changes by more than this in one iteration.
TOLERANCE = 1e-4
MAX_ITERATIONS = 20_000

# Ten years of minute bars. Longer histories are rejected because they might not fit in one task.
MAX_BARS = 5_300_000

# Returns are scaled by their symbol's typical absolute return. Clipping keeps a state from
# collapsing onto a single outlier, and the variance floor keeps it from collapsing onto flat bars.
_CLIP_THRESHOLD = 8.0
_VARIANCE_FLOOR = 0.02

# The initial switch probability also acts as a prior, with a weight of _PRIOR_BARS bars per state.
_INITIAL_SWITCH_PROBABILITY = 0.02
_PRIOR_BARS = 100

_PARAMETERS = [column.split()[0] for column in MODEL.split(", ")[1:]]


class RegimeResult(NamedTuple):
    bars: DataFrame
    models: DataFrame


def fit_regimes(
    bars: DataFrame, tolerance: float = TOLERANCE, max_steps: int = MAX_ITERATIONS
) -> RegimeResult:
    """Label each bar that has a positive close, and return each symbol's fitted model.

    Fails if a fit has not converged after `max_steps` iterations.
    """
    prices = bars.where(is_positive("close")).select(
        "symbol",
        "close",
        *to_named_columns(
            time="unix_micros(timestamp)", open=positive_or_default("open", "close")
        ),
    )
    total, max_symbol_bars = (
        prices.groupBy("symbol").count().selectExpr("sum(count)", "max(count)").first()
    )
    if total and max_symbol_bars > MAX_BARS:
        raise ValueError(
            f"a symbol has {max_symbol_bars} bars; fit at most {MAX_BARS} at a time"
        )
    tiled = derive(
        prices, tile=f"pmod(xxhash64(symbol), {(total or 0) // MIN_TASK_ROWS + 1})"
    )
    tiles = tiled.groupBy("tile")
    schema = f"{MODEL}, time BIGINT, chance DOUBLE"
    fitted = materialize(
        tiles.applyInArrow(lambda t: _fit_tile(t, tolerance, max_steps), schema)
    )
    labelled = fitted.selectExpr(
        "symbol",
        "timestamp_micros(time) AS timestamp",
        "if(chance > 0.5, 'turbulent', 'calm') AS regime",
        "chance AS turbulent_probability",
    )
    return RegimeResult(labelled, fitted.select("symbol", *_PARAMETERS).distinct())


def _fit_tile(tile: pa.Table, tolerance: float, max_steps: int) -> pa.Table:
    tile = tile.sort_by([("symbol", "ascending"), ("time", "ascending")])
    symbol_ids = tile["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    scales, sq_returns = _compute_scaled_returns(tile, symbol_ids)
    overall_var = np.maximum(
        np.bincount(symbol_ids, sq_returns) / np.bincount(symbol_ids), _VARIANCE_FLOOR
    )
    variances = np.stack([overall_var / 2, 2 * overall_var])
    switch_probs = np.full_like(variances, _INITIAL_SWITCH_PROBABILITY)

    turbulent_prob = np.full(len(tile), np.inf)
    active_rows = np.arange(len(tile))
    for _ in range(max_steps):
        active_ids, local_ids = np.unique(symbol_ids[active_rows], return_inverse=True)
        posteriors, exit_probs = _run_forward_backward(
            sq_returns[active_rows],
            local_ids,
            variances[:, active_ids],
            switch_probs[:, active_ids],
        )
        variances[:, active_ids], switch_probs[:, active_ids] = _reestimate_parameters(
            sq_returns[active_rows], local_ids, posteriors, exit_probs
        )
        unconverged = (
            np.bincount(
                local_ids,
                np.abs(posteriors[1] - turbulent_prob[active_rows]) > tolerance,
            )
            > 0
        )
        turbulent_prob[active_rows] = posteriors[1]
        if not len(active_rows := active_rows[unconverged[local_ids]]):
            parameters = np.concatenate(
                [scales * np.sqrt(variances), 1 - switch_probs]
            )[:, symbol_ids]
            columns = [
                tile["symbol"],
                *parameters,
                tile["time"],
                turbulent_prob.clip(0, 1),
            ]
            return pa.table(columns, ["symbol", *_PARAMETERS, "time", "chance"])
    raise ArithmeticError(f"the regimes did not converge in {max_steps} steps")


def _compute_scaled_returns(
    tile: pa.Table, symbol_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each symbol's one-minute return scale and each bar's squared scaled return."""
    is_first = np.diff(symbol_ids, prepend=-1) != 0
    log_closes, log_opens = (
        np.log(tile[name].to_numpy()) for name in ("close", "open")
    )
    minutes = np.where(
        is_first, 1, np.diff(tile["time"].to_numpy(), prepend=0) / to_micros(MINUTE)
    )
    prev_log_prices = np.where(is_first, log_opens, np.roll(log_closes, 1))
    abs_returns = np.abs(log_closes - prev_log_prices) / np.sqrt(np.maximum(minutes, 1))

    # Scale by the geometric mean of the nonzero absolute returns, which is robust to outliers.
    nonzero_counts = np.bincount(symbol_ids, abs_returns > 0)
    log_sums = np.bincount(
        symbol_ids, np.log(np.where(abs_returns > 0, abs_returns, 1))
    )
    scales = np.exp(log_sums / np.maximum(nonzero_counts, 1))
    return (
        scales * (nonzero_counts > 0),
        np.minimum(abs_returns / scales[symbol_ids], _CLIP_THRESHOLD) ** 2,
    )


def _run_forward_backward(
    sq_returns: np.ndarray,
    symbol_ids: np.ndarray,
    variances: np.ndarray,
    switch_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior probabilities of being in, and having just left, each state at each bar.

    All symbols are concatenated into one chain whose state resets at each symbol's first bar.
    """
    (calm_var, turbulent_var), (to_turbulent, to_calm) = (
        variances[:, symbol_ids],
        switch_probs[:, symbol_ids],
    )
    is_first = np.diff(symbol_ids, prepend=-1) != 0
    to_turbulent, to_calm = (
        np.where(is_first, p / (to_turbulent + to_calm), p)
        for p in (to_turbulent, to_calm)
    )
    log_ratio = (
        sq_returns * (1 / calm_var - 1 / turbulent_var)
        + np.log(calm_var / turbulent_var)
    ) / 2
    likelihood_ratio = np.exp(np.minimum(log_ratio, 30))
    transitions = np.array(
        [
            [1 - to_turbulent, to_turbulent * likelihood_ratio],
            [to_calm, (1 - to_calm) * likelihood_ratio],
        ]
    )

    forward, backward = np.ones((2, 2, len(sq_returns)))
    forward[:, 1:] = _cumulative_matrix_products(transitions[..., :-1]).sum(axis=0)
    backward[:, :-1] = _cumulative_matrix_products(
        transitions.swapaxes(0, 1)[..., :0:-1]
    ).sum(axis=0)[:, ::-1]
    joint = forward[:, None] * transitions * backward
    joint /= joint.sum(axis=(0, 1))
    return joint.sum(axis=0), np.stack([joint[0, 1], joint[1, 0]]) * ~is_first


def _reestimate_parameters(
    sq_returns: np.ndarray,
    symbol_ids: np.ndarray,
    posteriors: np.ndarray,
    exit_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Re-estimate the variances and switch probabilities (the Baum-Welch M-step).

    The turbulent variance is constrained to at least twice the calm variance.
    """
    state_counts, sq_sums, exit_counts = (
        np.stack([np.bincount(symbol_ids, state_weights) for state_weights in weights])
        for weights in (posteriors, posteriors * sq_returns, exit_probs)
    )
    calm_var, turbulent_var = sq_sums / np.maximum(state_counts, np.finfo(float).tiny)
    constrained_var = (sq_sums[0] + sq_sums[1] / 2) / state_counts.sum(axis=0)
    calm_var = np.maximum(
        np.where(turbulent_var < 2 * calm_var, constrained_var, calm_var),
        _VARIANCE_FLOOR,
    )
    switch_probs = (exit_counts + _PRIOR_BARS * _INITIAL_SWITCH_PROBABILITY) / (
        state_counts + _PRIOR_BARS
    )
    return np.stack([calm_var, np.maximum(turbulent_var, 2 * calm_var)]), switch_probs


def _cumulative_matrix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the prefix products of 2x2 matrices along the last axis, up to a scale factor."""
    count = matrices.shape[-1]
    if count < 2:
        return matrices
    pair_products = _cumulative_matrix_products(
        _normalized_matmul(matrices[..., :-1:2], matrices[..., 1::2])
    )
    products = matrices.copy()
    products[..., 1::2] = pair_products
    products[..., 2::2] = _normalized_matmul(
        pair_products[..., : (count - 1) // 2], matrices[..., 2::2]
    )
    return products


def _normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    return product / product.sum(axis=(0, 1))
