"""An ARMA model of each symbol's daily log returns, as an alternative to the linear trend forecast.

Models are fitted with the two-stage regression of Hannan and Rissanen (1982), and orders are selected by the Bayesian
information criterion (BIC). A series has one return per date, so each fit is small enough to run inside a task.
"""

from __future__ import annotations

from datetime import date
from itertools import product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import finite
from tickloom.market import DEFAULT_FORECAST_DAYS
from tickloom.operators.returns import log_return_histories
from tickloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ORDER = 2
# Order of the long autoregression whose residuals estimate the unobserved shocks.
_LONG_AR_ORDER = 6
_FIT_SCHEMA = (
    "ar_order int, ma_order int, log_growth array<double>, spread array<double>"
)


class _ArmaModel(NamedTuple):
    criterion: float
    ar: np.ndarray
    ma: np.ndarray
    variance: float


def autoregressive_forecast(
    bars: DataFrame,
    as_of: date,
    steps: int = DEFAULT_FORECAST_DAYS,
    coverage: float = 0.95,
    min_returns: int = 30,
) -> DataFrame:
    """Forecast each symbol's close for the next `steps` weekdays, with prediction intervals and the selected orders.

    Every symbol appears in the output. Symbols with fewer than `min_returns` returns get `status` short_history and
    a flat forecast, with no interval if they have fewer than two. Symbols with status no_data get null forecasts.
    """
    if steps < 1 or min_returns < 2 * (_LONG_AR_ORDER + _MAX_ORDER):
        raise ValueError(
            f"a forecast needs at least one step and {2 * (_LONG_AR_ORDER + _MAX_ORDER)} returns"
        )

    @F.pandas_udf(_FIT_SCHEMA)
    def fit(histories: pd.Series) -> pd.DataFrame:
        forecasts = (
            (_forecast_arma if len(returns) >= min_returns else _forecast_random_walk)(
                returns, steps
            )
            for returns in histories
        )
        return pd.DataFrame(
            forecasts, columns=["ar_order", "ma_order", "log_growth", "spread"]
        )

    horizon = F.col("position") + 1
    # Treat a weekend bar as a Friday bar so that its forecast starts on Monday.
    weekday_offset = F.least(F.weekday("last_date"), F.lit(4)) + horizon
    days_ahead = (weekday_offset + 2 * F.floor(weekday_offset / 5)).cast(
        "int"
    ) - F.weekday("last_date")
    log_growth = F.col("step.log_growth")
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * finite(F.col("step.spread"))
    return (
        log_return_histories(bars, as_of, min_returns)
        .withColumn("fit", fit("log_returns"))
        .select(
            "*",
            F.posexplode(F.arrays_zip("fit.log_growth", "fit.spread")).alias(
                "position", "step"
            ),
        )
        .select(
            "symbol",
            horizon.alias("horizon"),
            F.date_add("last_date", days_ahead).alias("forecast_date"),
            (F.col("last_close") * F.exp(log_growth)).alias("predicted_close"),
            (F.col("last_close") * F.exp(log_growth - margin)).alias("lower_close"),
            (F.col("last_close") * F.exp(log_growth + margin)).alias("upper_close"),
            "fit.ar_order",
            "fit.ma_order",
            "status",
        )
    )


def _forecast_arma(
    returns: np.ndarray, steps: int
) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Return the selected orders and the mean and standard deviation of the cumulative log return at each step."""
    drift = returns.mean()
    demeaned = returns - drift
    _, shocks = _fit_least_squares(
        demeaned, _build_lag_matrix(demeaned, _LONG_AR_ORDER)
    )
    model = _select_model(demeaned, shocks)
    mean_forecast = _forecast_mean(model, demeaned, shocks, steps)
    impulse = np.append(np.zeros(_MAX_ORDER), 1.0)
    response = np.cumsum(
        np.append(1.0, _forecast_mean(model, impulse, impulse, steps - 1))
    )
    return (
        len(model.ar),
        len(model.ma),
        np.cumsum(drift + mean_forecast),
        np.sqrt(model.variance * np.cumsum(response**2)),
    )


def _forecast_random_walk(
    returns: np.ndarray, steps: int
) -> tuple[int, int, np.ndarray, np.ndarray]:
    stddev = returns.std(ddof=1) if len(returns) > 1 else np.nan
    return 0, 0, np.zeros(steps), stddev * np.sqrt(np.arange(1, steps + 1))


def _select_model(values: np.ndarray, shocks: np.ndarray) -> _ArmaModel:
    # Score all candidates on the same sample: the returns with a full set of lags.
    sample = slice(_LONG_AR_ORDER + _MAX_ORDER, None)
    target = values[sample]
    lagged_values = _build_lag_matrix(values, _MAX_ORDER)[sample]
    lagged_shocks = _build_lag_matrix(shocks, _MAX_ORDER)[sample]
    num_obs = len(target)
    candidates = []
    for p, q in product(range(_MAX_ORDER + 1), repeat=2):
        coefficients, residuals = _fit_least_squares(
            target, np.hstack([lagged_values[:, :p], lagged_shocks[:, :q]])
        )
        rss = residuals @ residuals + np.finfo(float).tiny
        if _is_stationary(coefficients[:p]) and _is_stationary(-coefficients[p:]):
            bic = num_obs * np.log(rss) + (p + q) * np.log(num_obs)
            candidates.append(
                _ArmaModel(
                    bic, coefficients[:p], coefficients[p:], rss / (num_obs - p - q - 1)
                )
            )
    return min(candidates, key=lambda model: model.criterion)


def _forecast_mean(
    model: _ArmaModel, values: np.ndarray, shocks: np.ndarray, steps: int
) -> np.ndarray:
    """Forecast the next `steps` values, assuming future shocks are zero."""
    num_obs = len(values)
    for _ in range(steps):
        prediction = (
            model.ar @ values[::-1][: len(model.ar)]
            + model.ma @ shocks[::-1][: len(model.ma)]
        )
        values = np.append(values, prediction)
        shocks = np.append(shocks, 0.0)
    return values[num_obs:]


def _build_lag_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build a matrix with one column per lag from 1 to `lags`, zero-padded before the start of the series."""
    return np.lib.stride_tricks.sliding_window_view(
        np.append(np.zeros(lags), values[:-1]), lags
    )[:, ::-1]


def _fit_least_squares(
    target: np.ndarray, regressors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    coefficients = np.linalg.lstsq(regressors, target, rcond=None)[0]
    return coefficients, target - regressors @ coefficients


def _is_stationary(coefficients: np.ndarray) -> bool:
    """Check whether an AR process with up to two coefficients is stationary."""
    phi1, phi2 = np.append(coefficients, [0.0, 0.0])[:2]
    return abs(phi2) < 1 and abs(phi1) < 1 - phi2
