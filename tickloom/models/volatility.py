"""A GARCH(1,1) model of each symbol's daily log returns, forecasting next-day volatility and value at risk.

Variance targeting fixes the long-run variance at the sample variance, which leaves two parameters. They are
estimated by maximising the Gaussian likelihood with a coarse-to-fine grid search.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.returns import log_return_histories
from tickloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_METRIC_COLUMNS = (
    "alpha",
    "beta",
    "long_run_volatility",
    "next_volatility",
    "value_at_risk",
)
_GRID_POINTS = 13
_REFINEMENTS = 4
# Keep alpha + beta strictly below 1; otherwise the long-run variance is undefined.
_MAX_PERSISTENCE = 1 - 1e-6


def volatility_forecast(
    bars: DataFrame, as_of: date, confidence: float = 0.95, min_returns: int = 60
) -> DataFrame:
    """Return each symbol's GARCH parameters, long-run and next-day volatility, and value at risk.

    `value_at_risk` is the one-day VaR at the given confidence level, as a fraction of the position. It uses
    filtered historical simulation on the symbol's own residuals, so it does not assume normality.

    Every symbol gets a row. Symbols with fewer than `min_returns` returns get the `status` short_history and a
    constant variance; with fewer than two returns, the metrics are null.
    """

    @F.pandas_udf(", ".join(f"{name} double" for name in _METRIC_COLUMNS))
    def fit_garch_udf(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_fit_garch(returns, confidence, min_returns) for returns in histories],
            columns=_METRIC_COLUMNS,
        )

    return (
        log_return_histories(bars, as_of, min_returns)
        .withColumn("fit", fit_garch_udf("log_returns"))
        .select("symbol", "last_date", "return_count", "fit.*", "status")
    )


def _fit_garch(
    returns: np.ndarray, confidence: float, min_returns: int
) -> tuple[float, ...]:
    if len(returns) < 2:
        return (np.nan,) * len(_METRIC_COLUMNS)
    drift, stddev = returns.mean(), returns.std()
    if np.ptp(returns) == 0:
        return 0.0, 0.0, 0.0, 0.0, max(0.0, -np.expm1(drift))
    shocks = (returns - drift) / stddev
    alpha, beta = (
        _maximise_likelihood(shocks**2) if len(returns) >= min_returns else (0.0, 0.0)
    )
    volatilities = np.sqrt(
        _compute_variance_paths(shocks**2, np.array([alpha]), np.array([beta]))[:, 0]
    )
    next_volatility = stddev * volatilities[-1]
    tail_quantile = np.quantile(shocks / volatilities[:-1], 1 - confidence)
    return (
        alpha,
        beta,
        stddev,
        next_volatility,
        max(0.0, -np.expm1(drift + next_volatility * tail_quantile)),
    )


def _maximise_likelihood(squared_shocks: np.ndarray) -> tuple[float, float]:
    """Estimate alpha and beta by grid search over the unit square of sqrt(alpha) and beta / (1 - alpha)."""
    centre, radius = np.array([0.5, 0.5]), 0.5
    for _ in range(_REFINEMENTS):
        axes = np.clip(
            np.linspace(centre - radius, centre + radius, _GRID_POINTS), 0, 1
        )
        grid = np.stack(np.meshgrid(*axes.T)).reshape(2, -1)
        alpha = grid[0] ** 2 * _MAX_PERSISTENCE
        beta = grid[1] * (_MAX_PERSISTENCE - alpha)
        variances = _compute_variance_paths(squared_shocks, alpha, beta)[:-1]
        best_idx = np.argmin(
            (np.log(variances) + squared_shocks[:, None] / variances).sum(axis=0)
        )
        centre = grid[:, best_idx]
        radius = 3 * radius / (_GRID_POINTS - 1)
    return alpha[best_idx], beta[best_idx]


def _compute_variance_paths(
    squared_shocks: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Return the conditional variance for each shock, followed by the one-step-ahead forecast.

    Values are relative to the long-run variance, with one column per (alpha, beta) candidate.
    """
    paths = np.vstack(
        [np.ones_like(alpha), 1 - alpha - beta + np.outer(squared_shocks, alpha)]
    )
    for previous, current in zip(paths[:-1], paths[1:], strict=True):
        current += beta * previous
    return paths
