"""Linear forecast: fit a least-squares trend to the last month of closes and extrapolate it.

The regression uses the bar index, so it skips weekends and gaps, while forecast dates use calendar days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.market import DEFAULT_FORECAST_DAYS
from tickloom.operators.bars import with_bar_index, trailing_period

_SHORTEST_MONTH, _LONGEST_MONTH = 28, 31


def fit_trend(bars: DataFrame, as_of: date) -> DataFrame:
    """Fit a linear trend per symbol over the month ending on `as_of`. A single bar gives a slope of zero."""
    return _fit_trend_per_group(trailing_period(bars, "1mo", as_of), "symbol")


def fit_trends_as_of(bars: DataFrame, origins: DataFrame) -> DataFrame:
    """Fit the same trend as `fit_trend` for each distinct `symbol` and `as_of` date in `origins`.

    A trailing month overlaps two calendar months. Adding the month to the join key limits each key to 31 bars.
    """
    cutoff = F.add_months("as_of", -1)
    months = F.explode(F.array(F.trunc(cutoff, "month"), F.trunc("as_of", "month")))
    origin_months = (
        origins.select("symbol", "as_of").distinct().withColumn("month", months)
    )
    recent_bars = bars.filter(F.col("bar_date") > origins.agg(F.min(cutoff)).scalar())
    joined = origin_months.join(
        recent_bars.withColumn("month", F.trunc("bar_date", "month")),
        ["symbol", "month"],
    )
    in_period = (F.col("bar_date") > cutoff) & (F.col("bar_date") <= F.col("as_of"))
    return _fit_trend_per_group(joined.filter(in_period), "symbol", "as_of")


def trend_aggregates(condition: Column) -> list[Column]:
    """Return aggregates that fit a trend to the bars matching `condition`, whose `bar_index` values must be consecutive."""
    bar_index, close, bar_date = (
        F.when(condition, F.col(name)) for name in ("bar_index", "close", "bar_date")
    )
    slope = F.zeroifnull(F.regr_slope(close, bar_index))
    r_squared = F.try_divide(slope * slope * F.var_pop(bar_index), F.var_pop(close))
    return [
        F.count(close).alias("bar_count"),
        F.max(bar_date).alias("last_date"),
        slope.alias("slope"),
        (F.avg(close) - slope * (F.count(close) - 1) / 2).alias("intercept"),
        F.when(F.max(close) > F.min(close), r_squared).alias("r_squared"),
    ]


def predictions(days: Column | int) -> Column:
    """Return an array of a fitted trend's next `days` predictions, each with a `date` and a `predicted_close`."""
    if isinstance(days, int) and days < 1:
        raise ValueError(f"a forecast needs at least one day, not {days}")
    return F.transform(F.sequence(F.lit(1), F.lit(days)), prediction)


def prediction(horizon: Column) -> Column:
    """Return a fitted trend's prediction `horizon` days after its last bar. The predicted close can be negative."""
    close = F.col("intercept") + F.col("slope") * (F.col("bar_count") - 1 + horizon)
    return F.struct(
        F.date_add("last_date", horizon).alias("date"), close.alias("predicted_close")
    )


def forecast_close(
    bars: DataFrame, as_of: date, days: int = DEFAULT_FORECAST_DAYS
) -> DataFrame:
    """Return one row per symbol and `horizon` from 1 to `days`, with `forecast_date` and `predicted_close`."""
    return explode_predictions(
        fit_trend(bars, as_of).withColumn("predictions", predictions(days))
    )


def explode_predictions(forecasts: DataFrame) -> DataFrame:
    """Flatten each symbol's `predictions` array."""
    return forecasts.select(
        "symbol", F.posexplode("predictions").alias("position", "prediction")
    ).select(
        "symbol",
        (F.col("position") + 1).alias("horizon"),
        F.col("prediction.date").alias("forecast_date"),
        "prediction.predicted_close",
    )


def forecast_backtest(bars: DataFrame, days: int = DEFAULT_FORECAST_DAYS) -> DataFrame:
    """Backtest the forecast from every bar and compare its errors per horizon with a naive no-change baseline.

    The fits and the actual closes come from frames over the same window, which avoids a self-join.
    """
    day_window = Window.partitionBy("symbol").orderBy("day")
    month_length = F.datediff("bar_date", F.add_months("bar_date", -1))

    def sum_trailing_month(value: Column) -> Column:
        # Window frames have fixed bounds, so days beyond the shortest month's length are added individually.
        total = F.sum(value).over(day_window.rangeBetween(1 - _SHORTEST_MONTH, 0))
        for lag in range(_SHORTEST_MONTH, _LONGEST_MONTH):
            total += F.zeroifnull(
                F.when(
                    month_length > lag,
                    F.sum(value).over(day_window.rangeBetween(-lag, -lag)),
                )
            )
        return total

    close = F.col("close")
    step = F.col("step")
    count = F.col("count")
    origins = (
        bars.withColumn("day", F.unix_date("bar_date"))
        .withColumn("step", F.row_number().over(day_window))
        .withColumn("moment", step * close)
        .select(
            "symbol",
            "close",
            "step",
            sum_trailing_month(F.lit(1)).alias("count"),
            sum_trailing_month(close).alias("closes"),
            sum_trailing_month(F.col("moment")).alias("moments"),
            F.array(
                *(
                    F.max(close).over(day_window.rangeBetween(h, h))
                    for h in range(1, days + 1)
                )
            ).alias("actuals"),
        )
    )
    # The month's steps are `count` consecutive integers ending at `step`, so their mean and variance have closed forms.
    centered_step = (count - 1) / 2
    mean_close = F.col("closes") / count
    covariance = F.col("moments") / count - (step - centered_step) * mean_close
    slope = F.zeroifnull(F.try_divide(covariance, (count * count - 1) / 12))
    horizon = F.col("position") + 1
    actual = F.col("actual")
    error = mean_close + slope * (centered_step + horizon) - actual
    return (
        origins.select("*", F.posexplode("actuals").alias("position", "actual"))
        .filter(actual.isNotNull())
        .groupBy("symbol", horizon.alias("horizon"))
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(close - actual)).alias("naive_mae"),
        )
    )


def _fit_trend_per_group(bars: DataFrame, *keys: str) -> DataFrame:
    return (
        with_bar_index(bars, *keys).groupBy(*keys).agg(*trend_aggregates(F.lit(True)))
    )
