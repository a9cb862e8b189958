"""Analytics queries: returns, indicators, cross-symbol comparisons and fitted models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import (
    autoregression,
    direction,
    robust_trend,
    sectors,
    segments,
    volatility,
)
from tickloom.models import market_factor as factors
from tickloom.operators import comovement, forecast, indicators, performance, returns
from tickloom.plans.context import AS_OF, read_bars, read_profiles, read_ticks
from tickloom.sources.inputs import read_table


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split-adjusted close and volume of each bar."""
    adjusted_bars = returns.adjusted_closes(read_bars(spark, data_dir))
    return adjusted_bars.select(
        "symbol", "bar_date", "split_factor", "adjusted_close", "adjusted_volume"
    )


def period_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each symbol's trailing-period returns, with and without dividends."""
    return returns.period_returns(read_bars(spark, data_dir), as_of)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery."""
    return returns.max_drawdown(read_bars(spark, data_dir))


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, dispersion and the 52-week range for each bar."""
    return indicators.rolling_indicators(read_bars(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and RSI for each bar."""
    return indicators.smoothed_indicators(read_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return performance.top_movers(read_bars(spark, data_dir))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily price changes, breadth and volume by industry, by sector and overall."""
    return performance.sector_performance(
        read_bars(spark, data_dir), read_profiles(spark, data_dir)
    )


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's performance as an equal-weighted portfolio."""
    return performance.watchlist_performance(
        read_bars(spark, data_dir), read_table(spark, data_dir, "watchlists")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta by regressing it on each market index."""
    return performance.market_beta(
        read_bars(spark, data_dir), read_table(spark, data_dir, "watchlists")
    )


def correlated_pairs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find symbol pairs with highly correlated returns over twelve months."""
    return comovement.correlated_pairs(read_bars(spark, data_dir), as_of)


def comovement_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster symbols into the connected components of the graph of correlated pairs."""
    return comovement.comovement_clusters(read_bars(spark, data_dir), as_of)


def market_factor(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of daily returns."""
    return factors.market_factor(read_bars(spark, data_dir), as_of)


def fit_trend(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Fit a linear trend to each symbol's last month of bars and report the goodness of fit."""
    return forecast.fit_trend(read_bars(spark, data_dir), as_of)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast and return its errors per symbol and horizon."""
    return forecast.forecast_backtest(read_bars(spark, data_dir))


def autoregressive_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast five closes per symbol with an ARMA model, including 95% prediction intervals."""
    return autoregression.autoregressive_forecast(read_bars(spark, data_dir), as_of)


def volatility_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each symbol's next-day volatility and 95% value at risk with a GARCH model."""
    return volatility.volatility_forecast(read_bars(spark, data_dir), as_of)


def robust_intraday_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear trend to the ticks of each symbol and day."""
    return robust_trend.robust_intraday_trend(read_ticks(spark, data_dir))


def direction_classifier(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Train on bars before the month of `as_of` and predict the probability of a price rise for the rest."""
    return direction.direction_classifier(
        read_bars(spark, data_dir), as_of.replace(day=1)
    )


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four segments by volatility and volume."""
    return segments.symbol_segments(read_bars(spark, data_dir))


def sector_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sector from its description."""
    return sectors.sector_from_description(read_profiles(spark, data_dir))
