"""Split-adjusted prices and returns per symbol, computed from current daily bars."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import finite, is_positive, positive_or_default
from tickloom.functions.times import period_cutoff
from tickloom.market import PERIOD_MONTHS, validate_choices
from tickloom.operators.bars import date_ordered_window, trailing_period
from tickloom.operators.relational import explode_constants

# Relative tolerance for price equality, since split adjustment introduces floating-point error.
_PRICE_TOLERANCE = 1e-12


def filter_traded_bars(bars: DataFrame) -> DataFrame:
    """Filter to bars with a positive close, as required for price ratios."""
    return bars.filter(is_positive(F.col("close")))


def adjusted_closes(bars: DataFrame) -> DataFrame:
    """Add `split_factor` (the product of all later splits) and the split-adjusted close and volume."""
    later_bars_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("bar_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_splits = F.product(positive_or_default(F.col("stock_splits"), 1.0)).over(
        later_bars_window
    )
    split_factor = F.col("split_factor")
    return bars.withColumn(
        "split_factor", F.coalesce(later_splits, F.lit(1.0))
    ).withColumns(
        {
            "adjusted_close": F.try_divide("close", split_factor),
            "adjusted_volume": F.col("volume") * split_factor,
        }
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Return traded bars with `previous_close` and split-adjusted `daily_return`, both null on a symbol's first bar."""
    growth_factor = (
        F.col("close")
        * positive_or_default(F.col("stock_splits"), 1.0)
        / F.col("previous_close")
    )
    with_previous_close = filter_traded_bars(bars).withColumn(
        "previous_close", F.lag("close").over(date_ordered_window())
    )
    return with_previous_close.withColumn("daily_return", growth_factor - 1)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return traded bars with a non-null `daily_return`."""
    return with_returns(bars).filter(F.isnotnull("daily_return"))


def return_series(bars: DataFrame, as_of: date, period: str = "12mo") -> DataFrame:
    """Collect each symbol's `returns` for the period as structs of `age` (days before `as_of`) and `value`."""
    observation = F.struct(
        F.datediff(F.lit(as_of), "bar_date").alias("age"),
        F.col("daily_return").alias("value"),
    )
    trailing_returns = trailing_period(daily_returns(bars), period, as_of)
    return trailing_returns.groupBy("symbol").agg(
        F.collect_list(observation).alias("returns")
    )


def log_return_histories(bars: DataFrame, as_of: date, min_returns: int) -> DataFrame:
    """Return one row per symbol with its date-ordered `log_returns` up to `as_of`, last traded bar and `status`.

    Status is `ok` with at least `min_returns` returns, `short_history` with fewer, and `no_data` with no traded bars.
    """
    is_traded = is_positive(F.col("close")) & (F.col("bar_date") <= as_of)
    close = F.when(is_traded, F.col("close"))
    bar_date = F.when(is_traded, F.col("bar_date"))
    previous_close = F.last(close, ignorenulls=True).over(
        date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    log_return = finite(
        F.log(close * positive_or_default(F.col("stock_splits"), 1.0))
        - F.log(previous_close)
    )
    sorted_returns = F.sort_array(
        F.collect_list(
            F.when(F.isnotnull("log_return"), F.struct("bar_date", "log_return"))
        )
    )
    status = F.when(F.isnull("last_close"), "no_data").when(
        F.col("return_count") < min_returns, "short_history"
    )
    return (
        bars.withColumn("log_return", log_return)
        .groupBy("symbol")
        .agg(
            F.count("log_return").alias("return_count"),
            F.max(bar_date).alias("last_date"),
            F.max_by(close, bar_date).alias("last_close"),
            sorted_returns["log_return"].alias("log_returns"),
        )
        .withColumn("status", status.otherwise("ok"))
    )


def period_returns(
    bars: DataFrame,
    as_of: date,
    periods: Sequence[str] = ("1mo", "3mo", "6mo", "1y", "5y"),
) -> DataFrame:
    """Compute each symbol's growth factor over trailing calendar periods, with and without reinvested dividends."""
    validate_choices("period", periods, PERIOD_MONTHS)
    shares_per_unit_invested = positive_or_default(F.col("stock_splits"), 1.0) / F.col(
        "previous_close"
    )
    close = F.col("close")
    return (
        explode_constants(
            daily_returns(bars.filter(F.col("bar_date") <= as_of)), "period", periods
        )
        .filter(F.col("bar_date") > period_cutoff(F.col("period"), F.lit(as_of)))
        .groupBy("symbol", "period")
        .agg(
            F.count("*").alias("bar_count"),
            F.product(close * shares_per_unit_invested).alias("price_growth"),
            F.product(
                (close + positive_or_default(F.col("dividends"), 0.0))
                * shares_per_unit_invested
            ).alias("total_growth"),
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    cumulative_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, 0)
    unbounded_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    close = F.col("adjusted_close")
    bar_date = F.col("bar_date")
    ratio_to_peak = F.col("share_of_high")
    is_trough = (ratio_to_peak < 1 - _PRICE_TOLERANCE) & (
        ratio_to_peak <= F.col("least_share") * (1 + _PRICE_TOLERANCE)
    )
    reaches_peak = close >= F.col("trough.high") * (1 - _PRICE_TOLERANCE)
    return (
        adjusted_closes(filter_traded_bars(bars))
        .withColumn("high", F.max(close).over(cumulative_window))
        .withColumn("share_of_high", F.try_divide(close, "high"))
        .withColumn("least_share", F.min(ratio_to_peak).over(unbounded_window))
        .withColumn(
            "trough",
            F.min(F.when(is_trough, F.struct("bar_date", "high"))).over(
                unbounded_window
            ),
        )
        .groupBy("symbol")
        .agg(
            F.zeroifnull(F.max(F.when(is_trough, 1 - ratio_to_peak))).alias(
                "max_drawdown"
            ),
            F.min(F.when(reaches_peak, bar_date)).alias("peak_date"),
            F.min("trough.bar_date").alias("trough_date"),
            F.min(
                F.when(reaches_peak & (bar_date > F.col("trough.bar_date")), bar_date)
            ).alias("recovery_date"),
        )
    )
