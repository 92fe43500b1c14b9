"""Per-symbol linear regression that forecasts the next bar's range from the preceding ranges.

The least squares solution and its test error depend only on means and covariances. Fitting is
therefore one grouped aggregation plus a closed-form solution, and never collects a symbol's rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tapemill.functions import derive, to_named_columns
from tapemill.functions.algebra import (
    cofactors,
    covariance_column_name,
    covariance_matrix,
    determinant,
    dot,
    build_moment_aggregates,
    quadratic_form,
)
from tapemill.functions.market import IS_VALID_BAR
from tapemill.functions.times import instant
from tapemill.operators.series import build_bar_series

# Each predictor is the mean range of this many preceding bars.
_LOOKBACK_WINDOWS = {"short": 1, "medium": 5, "long": 20}
_PREDICTORS = list(_LOOKBACK_WINDOWS)
_WEIGHT_COLUMNS = [f"weight_{name}" for name in _LOOKBACK_WINDOWS]

MODEL_SCHEMA = (
    f"symbol STRING, intercept DOUBLE, {', '.join(f'{weight} DOUBLE' for weight in _WEIGHT_COLUMNS)}, "
    "train_count BIGINT, test_count BIGINT, test_rmse DOUBLE, naive_rmse DOUBLE, next_range DOUBLE"
)


def fit_range_models(
    bars: DataFrame, test_from: datetime, min_examples: int = 30
) -> DataFrame:
    """Return coefficients, test errors and the next forecast for each symbol with a unique fit."""
    statistics = (
        _build_examples(bars)
        .groupBy(
            "symbol", *to_named_columns(is_test=f"timestamp >= {instant(test_from)}")
        )
        .agg(
            *to_named_columns(
                n="count(*)", naive_rmse="sqrt(avg(pow(target - short, 2)))"
            ),
            *to_named_columns(**build_moment_aggregates([*_PREDICTORS, "target"])),
            *to_named_columns(
                **{f"next_{p}": f"max_by(next_{p}, timestamp)" for p in _PREDICTORS}
            ),
        )
    )
    split_stats = statistics.groupBy("symbol").agg(
        *to_named_columns(
            train="first(struct(*)) FILTER (WHERE NOT is_test)",
            test="first(struct(*)) FILTER (WHERE is_test)",
        )
    )

    cov_matrix, target_cov, means = _get_regression_statistics("train")
    variances = [cov_matrix[i][i] for i in range(3)]
    # Use tolerances: rounding error gives a singular matrix a tiny nonzero determinant, and a
    # constant predictor a tiny nonzero variance.
    rank_checks = [f"{determinant(cov_matrix)} > 1e-10 * {' * '.join(variances)}"]
    rank_checks += [
        f"{variance} > 1e-20 * pow({mean}, 2)"
        for variance, mean in zip(variances, means)
    ]
    eligible = split_stats.where(
        " AND ".join([f"train.n >= {int(min_examples)}", "test.n > 0", *rank_checks])
    )
    weight_exprs = [
        f"{dot(row, target_cov)} / {determinant(cov_matrix)}"
        for row in cofactors(cov_matrix)
    ]
    with_weights = derive(eligible, **dict(zip(_WEIGHT_COLUMNS, weight_exprs)))
    fitted = derive(
        with_weights, intercept=f"train.mean_target - {dot(_WEIGHT_COLUMNS, means)}"
    )

    cov_matrix, target_cov, means = _get_regression_statistics("test")
    bias = f"test.mean_target - intercept - {dot(_WEIGHT_COLUMNS, means)}"
    explained_var = f"2 * {dot(_WEIGHT_COLUMNS, target_cov)} - {quadratic_form(cov_matrix, _WEIGHT_COLUMNS)}"
    residual_var = f"greatest(test.{covariance_column_name('target', 'target')} - ({explained_var}), 0)"
    return fitted.select(
        "symbol",
        "intercept",
        *_WEIGHT_COLUMNS,
        *to_named_columns(
            train_count="train.n",
            test_count="test.n",
            test_rmse=f"sqrt({residual_var} + pow({bias}, 2))",
            naive_rmse="test.naive_rmse",
            next_range=f"intercept + {dot(_WEIGHT_COLUMNS, [f'test.next_{p}' for p in _PREDICTORS])}",
        ),
    )


def _build_examples(bars: DataFrame) -> DataFrame:
    """Return each bar's range, its predictors, and the next bar's predictors as `next_*`."""
    series = build_bar_series(bars, IS_VALID_BAR).derive(target="ln(high / low)")
    max_lookback = max(_LOOKBACK_WINDOWS.values())
    features = series.rolling(
        before=max_lookback,
        place=f"row_number() {series.over()}",
        **{
            name: f"avg(target) {series.over(-span, -1)}"
            for name, span in _LOOKBACK_WINDOWS.items()
        },
        **{
            f"oldest_{name}": f"lag(target, {n}) {series.over()}"
            for name, n in _LOOKBACK_WINDOWS.items()
        },
    )
    next_predictors = {
        f"next_{p}": f"{p} + (target - oldest_{p}) / {span}"
        for p, span in _LOOKBACK_WINDOWS.items()
    }
    return derive(features.rows.where(f"place > {max_lookback}"), **next_predictors)


def _get_regression_statistics(
    split: str,
) -> tuple[list[list[str]], list[str], list[str]]:
    """Return column references for the predictors' covariance matrix, target covariances and means."""
    cov_matrix = [
        [f"{split}.{name}" for name in row] for row in covariance_matrix(_PREDICTORS)
    ]
    target_cov = [
        f"{split}.{covariance_column_name(name, 'target')}" for name in _PREDICTORS
    ]
    return cov_matrix, target_cov, [f"{split}.mean_{name}" for name in _PREDICTORS]
