"""Daily bar queries: trailing periods, resampling, chart series and price changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import exports
from tickloom.market import PERIODS
from tickloom.operators import bars, charting
from tickloom.plans.context import AS_OF, LOAD_ID, read_bars
from tickloom.session import new_temp_path


def trailing_period(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Return each symbol's bars for each trailing period."""
    period_bars = bars.trailing_periods(read_bars(spark, data_dir), as_of, periods)
    return period_bars.select("period", "symbol", "bar_date", "bar_id", "close")


def resample_bars(
    spark: SparkSession,
    data_dir: str,
    intervals: Sequence[str] = ("5d", "1wk", "1mo", "3mo"),
) -> DataFrame:
    """Resample daily bars to `intervals` (five-day, weekly, monthly and quarterly by default)."""
    return bars.resample_bars(read_bars(spark, data_dir), intervals)


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export closing prices as labelled, indexed chart series and read them back."""
    return exports.export_close_series(
        read_bars(spark, data_dir), new_temp_path(spark), LOAD_ID
    )


def downsample_close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's closing prices for charting, with a 2% error tolerance."""
    return charting.downsample_close_series(read_bars(spark, data_dir))


def bar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's open-to-close price change."""
    changes = bars.bar_changes(read_bars(spark, data_dir))
    return changes.select(
        "symbol", "bar_date", "change", "change_percent", "abs_change", "direction"
    )


def last_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar for each symbol."""
    latest_bars = bars.last_bar(read_bars(spark, data_dir))
    return latest_bars.select(
        "symbol", "bar_date", "bar_id", *bars.PRICE_COLUMNS, "volume"
    )
