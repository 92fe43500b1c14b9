"""A GARCH(1,1) model per symbol, with the long-run variance fixed at the mean squared return.

The loss is minimised by a grid search over all feasible (alpha, beta), followed by finer grids
around each symbol's best pair. Each grid takes one distributed pass, regardless of its size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapemill.functions import derive, to_named_columns
from tapemill.operators.bars import compute_bar_returns
from tapemill.operators.joins import join_lookup
from tapemill.operators.recurrence import TASK_ROWS, Recurrence, scan_recurrence
from tapemill.operators.series import Series, Slices
from tapemill.session import materialize

MAX_PERSISTENCE = 0.999

_INITIAL_GRID_STEP = 0.05
_GRID_REFINEMENT_FACTOR = 5


def fit_garch(
    bars: DataFrame, min_nonzero_returns: int = 50, num_refinements: int = 1
) -> DataFrame:
    """Return alpha, beta, loss and next-bar volatility per symbol with enough nonzero returns."""
    returns = compute_bar_returns(bars)
    series = Series.of(
        returns, ["symbol"], ["timestamp"], max_task_rows=TASK_ROWS
    ).sliced()
    stats_df = series.rows.groupBy("symbol").agg(
        *to_named_columns(
            bar_count="count(*)", variance="avg(bar_return * bar_return)"
        ),
        *to_named_columns(moves="count_if(bar_return != 0)"),
    )
    best_params_df = derive(
        stats_df.where(f"moves >= {int(min_nonzero_returns)}").drop("moves"),
        alpha="0D",
        beta="0D",
    )
    for level in range(num_refinements + 1):
        grid_centres_df = materialize(best_params_df)
        grid = _LossGrid(
            _INITIAL_GRID_STEP / _GRID_REFINEMENT_FACTOR**level,
            reach=_GRID_REFINEMENT_FACTOR if level else round(1 / _INITIAL_GRID_STEP),
        )
        slices = Slices(
            join_lookup(series.rows, grid_centres_df, ["symbol"]), series.cuts
        )
        min_loss_df = (
            scan_recurrence(
                slices.derive(shock="bar_return * bar_return / variance"), grid
            )
            .groupBy("symbol", "alpha", "beta")
            .agg(
                *to_named_columns(
                    total="sum(loss)", next_ratio="max_by(next_ratio, slice)"
                )
            )
            .groupBy("symbol")
            .agg(*to_named_columns(point="min(struct(total, alpha, beta, next_ratio))"))
        )
        best_params_df = min_loss_df.select("symbol", "point.*").join(
            grid_centres_df.select("symbol", "bar_count", "variance"), "symbol"
        )
    return best_params_df.selectExpr(
        "symbol",
        "bar_count",
        "alpha",
        "beta",
        "total / bar_count AS loss",
        "sqrt(next_ratio * variance) AS next_volatility",
    )


@dataclass(frozen=True)
class _LossGrid(Recurrence):
    """Compute the total loss at each grid point within `reach` steps of a symbol's (alpha, beta).

    In units of the long-run variance, a bar's variance is 1 + alpha * m, where m is the sum of
    (shock - 1) over earlier bars, discounted by beta per bar. The state holds m for each grid beta.
    """

    step: float
    reach: int

    reads = ("shock", "alpha", "beta")
    returns = "alpha DOUBLE, beta DOUBLE, loss DOUBLE, next_ratio DOUBLE"

    def summarize(self, block: pa.Table) -> np.ndarray:
        betas = self._axis(block, "beta")
        end_states = [self._memory(block, beta, 0.0)[-1] for beta in betas]
        return np.concatenate([betas**block.num_rows, end_states])

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        decay, end_states = summary.reshape(2, -1)
        return end_states if state is None else decay * state + end_states

    def compute(self, block: pa.Table, state: np.ndarray | None) -> dict:
        alphas = self._axis(block, "alpha")
        betas = self._axis(block, "beta")
        shock, grid_points = block["shock"].to_numpy(), []
        for beta, initial_state in zip(
            betas, np.zeros(len(betas)) if state is None else state
        ):
            valid_alphas = alphas[alphas + beta <= MAX_PERSISTENCE]
            variance_ratios = 1 + valid_alphas[:, None] * self._memory(
                block, beta, initial_state
            )
            losses = (
                np.log(variance_ratios[:, :-1]) + shock / variance_ratios[:, :-1]
            ).sum(axis=1)
            grid_points.append(
                [
                    valid_alphas,
                    np.full(len(valid_alphas), beta),
                    losses,
                    variance_ratios[:, -1],
                ]
            )
        return dict(
            zip(
                ("alpha", "beta", "loss", "next_ratio"),
                np.concatenate(grid_points, axis=1),
            )
        )

    def _axis(self, block: pa.Table, parameter: str) -> np.ndarray:
        offsets = self.step * np.arange(-self.reach, self.reach + 1)
        values = np.round(block[parameter][0].as_py() + offsets, 12)
        return np.abs(values[(values >= 0) & (values <= MAX_PERSISTENCE)])

    @staticmethod
    def _memory(block: pa.Table, beta: float, initial_state: float) -> np.ndarray:
        """Compute m before each bar and after the last, using a recursive-doubling prefix scan."""
        discounted_sums = np.concatenate(
            [[initial_state], block["shock"].to_numpy() - 1]
        )
        for level in range(block.num_rows.bit_length()):
            stride = 2**level
            discounted_sums[stride:] += beta**stride * discounted_sums[:-stride]
        return discounted_sums
