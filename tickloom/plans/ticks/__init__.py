"""Queries over the tick store: lookups, statistics, bars and the polling schedule."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.market import YAHOO_FINANCE
from tickloom.operators import schedule, sketches, tick_search, tick_stats, watchlists
from tickloom.plans.context import FIRST_STORE_DAY, LAST_STORE_DAY, SYMBOL, read_ticks
from tickloom.sources.inputs import read_table


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and minimum price and total volume per symbol and hour."""
    return tick_stats.hourly_stats(read_ticks(spark, data_dir)).drop("volume_overflow")


def ticks_by_symbol(
    spark: SparkSession, data_dir: str, symbol: str = SYMBOL
) -> DataFrame:
    """Return the ticks for a symbol."""
    return _with_double_price(
        tick_search.ticks_by_symbol(read_ticks(spark, data_dir), symbol)
    )


def ticks_between(
    spark: SparkSession,
    data_dir: str,
    symbol: str = SYMBOL,
    start: datetime = datetime(2024, 3, 4, 9),
    end: datetime = datetime(2024, 3, 8, 17),
) -> DataFrame:
    """Return the ticks for a symbol between two UTC timestamps, inclusive."""
    return _with_double_price(
        tick_search.ticks_between(read_ticks(spark, data_dir), symbol, start, end)
    )


def ticks_by_source(
    spark: SparkSession,
    data_dir: str,
    symbol: str = SYMBOL,
    source: str = YAHOO_FINANCE,
) -> DataFrame:
    """Return the ticks for a symbol from a single vendor."""
    return _with_double_price(
        tick_search.ticks_by_source(read_ticks(spark, data_dir), symbol, source)
    )


def bulk_tick_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the matching ticks for each row of the lookup table."""
    return tick_search.bulk_tick_lookups(
        read_table(spark, data_dir, "tick_lookups"), read_ticks(spark, data_dir)
    )


def select_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks for the symbols in each watchlist."""
    watchlists_df = read_table(spark, data_dir, "watchlists")
    return _with_double_price(
        watchlists.select_watchlist(read_ticks(spark, data_dir), watchlists_df)
    )


def filter_collection_hours(
    spark: SparkSession,
    data_dir: str,
    zones: Sequence[str] = ("UTC", "America/New_York"),
) -> DataFrame:
    """Filter ticks to the weekday collection hours of each time zone."""
    filtered_ticks = schedule.collection_hours(read_ticks(spark, data_dir), zones)
    return filtered_ticks.select(
        "zone_name", "tick_id", "symbol", "ts", "local_date", "local_hour"
    )


def sample_on_schedule(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_STORE_DAY,
    last_day: date = LAST_STORE_DAY,
) -> DataFrame:
    """Return the latest tick per symbol and vendor as of each polling slot."""
    return schedule.sample_on_schedule(read_ticks(spark, data_dir), first_day, last_day)


def resample_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks into bars at each supported interval, from one minute to one day."""
    return tick_stats.resample_ticks(read_ticks(spark, data_dir))


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traded volume and volume-weighted average price (VWAP) per symbol, vendor and day."""
    return tick_stats.daily_vwap(read_ticks(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily price band and median using approximate quantiles."""
    return sketches.approx_price_quantiles(read_ticks(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct symbol counts per vendor by hour, day and week."""
    return sketches.approx_active_symbols(read_ticks(spark, data_dir))


def _with_double_price(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("price", F.col("price").cast("double"))
