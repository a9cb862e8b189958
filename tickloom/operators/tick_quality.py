"""Tick data quality checks: vendor divergence, stale prices, outliers and reconciliation with bars and topics."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import finite, percent_change
from tickloom.functions.times import floor_time
from tickloom.market import ALPHA_VANTAGE, YAHOO_FINANCE
from tickloom.operators.ordered import (
    find_consecutive_runs,
    max_before,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from tickloom.operators.relational import join_dimension
from tickloom.operators.tick_stats import filter_priced_ticks, filter_not_null

_DAY_KEYS = ("symbol", "trade_date")


def vendor_divergence(
    ticks: DataFrame,
    vendor: str = ALPHA_VANTAGE,
    reference_vendor: str = YAHOO_FINANCE,
    max_age: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Compare each `vendor` tick with the reference vendor's latest price as of that time, if within `max_age`."""
    vendor_ticks = (
        filter_priced_ticks(ticks)
        .filter((F.col("price") > 0) & F.col("source").isin(vendor, reference_vendor))
        .select(
            "tick_id",
            "symbol",
            "ts",
            F.col("price").cast("double"),
            (F.col("source") == vendor).alias("is_own"),
        )
    )
    reference_tick = F.when(~F.col("is_own"), F.struct("ts", "tick_id", "price"))
    matched_tick = F.when(F.col("other.ts") >= F.col("ts") - max_age, F.col("other"))
    return (
        with_running_aggregates(
            vendor_ticks,
            ["symbol"],
            ["ts", "is_own", "tick_id"],
            other=max_before(reference_tick),
        )
        .filter("is_own")
        .select(
            "tick_id",
            "symbol",
            "ts",
            "price",
            matched_tick["ts"].alias("other_ts"),
            matched_tick["price"].alias("other_price"),
            percent_change(F.col("price"), matched_tick["price"]).alias("gap_percent"),
        )
    )


def stale_price_runs(
    ticks: DataFrame,
    min_duration: timedelta = timedelta(minutes=30),
    min_ticks: int = 3,
) -> DataFrame:
    """Find intraday runs of consecutive ticks in which a vendor reported the same price for a symbol."""
    valid_ticks = filter_not_null(filter_priced_ticks(ticks), "source")
    return (
        find_consecutive_runs(
            valid_ticks, ["symbol", "source", "trade_date"], ["ts", "tick_id"], "price"
        )
        .filter(
            (F.col("length") >= min_ticks)
            & (F.col("last.ts") >= F.col("first.ts") + min_duration)
        )
        .select(
            "symbol",
            "source",
            F.col("first.ts").alias("run_start"),
            F.col("last.ts").alias("run_end"),
            F.col("price").cast("double"),
            F.col("length").alias("tick_count"),
        )
    )


def price_outliers(
    ticks: DataFrame, tolerance: Decimal = Decimal("0.2"), min_ticks: int = 5
) -> DataFrame:
    """Return ticks whose relative deviation from the symbol's exact daily median price exceeds `tolerance`."""
    priced_ticks = filter_priced_ticks(ticks)
    # Using twice the median avoids a division, so decimal prices compare exactly.
    twice_median = F.col("twice_median")
    medians = _compute_daily_medians(priced_ticks).filter(
        (F.col("tick_count") >= min_ticks) & (twice_median > 0)
    )
    price = F.col("price").cast("double")
    median = twice_median.cast("double") / 2
    return (
        join_dimension(priced_ticks, medians, _DAY_KEYS, "inner")
        .filter(
            F.abs(F.col("price") * 2 - twice_median) > twice_median * F.lit(tolerance)
        )
        .select(
            "tick_id",
            "symbol",
            "ts",
            "source",
            price,
            median.alias("median_price"),
            percent_change(price, median).alias("deviation_percent"),
        )
    )


def reconcile_ticks_with_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each symbol's last tick price of the day with the bar's close, and count ticks outside its range."""
    priced_ticks = filter_priced_ticks(ticks)
    # Bars span years but ticks only days. The distinct tick dates are few enough to broadcast.
    tick_dates = F.broadcast(
        priced_ticks.select(F.col("trade_date").alias("bar_date")).distinct()
    )
    bar_ranges = bars.join(tick_dates, "bar_date", "left_semi").select(
        "symbol",
        F.col("bar_date").alias("trade_date"),
        "close",
        *(finite(F.col(name)).alias(name) for name in ("low", "high")),
    )
    price = F.col("price").cast("double")
    low = F.col("low")
    high = F.col("high")
    last_price = F.max_by(price, F.struct("ts", "tick_id"))
    bar_close = F.max("close")
    return (
        join_dimension(priced_ticks, bar_ranges, _DAY_KEYS)
        .groupBy(*_DAY_KEYS)
        .agg(
            F.count("*").alias("tick_count"),
            last_price.alias("last_price"),
            bar_close.alias("bar_close"),
            (last_price - bar_close).alias("close_gap"),
            F.sum(F.when(low <= high, (~price.between(low, high)).cast("int"))).alias(
                "outside_count"
            ),
        )
    )


def reconcile_store_with_topics(
    stored: DataFrame, published: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find mismatches between stored and published tick counts per symbol, vendor and second in the date range."""

    def normalize_and_tag(ticks: DataFrame, is_stored: bool) -> DataFrame:
        ticks_in_range = filter_not_null(ticks, "symbol", "source").filter(
            F.col("ts").cast("date").between(start_date, end_date)
        )
        truncated_ts = floor_time(F.col("ts"), 1).alias("ts")
        return ticks_in_range.select(
            "symbol", "source", truncated_ts, F.lit(is_stored).alias("is_stored")
        )

    stored_count = F.col("stored_count")
    published_count = F.col("published_count")
    status = F.when(published_count == 0, "not_published").when(
        stored_count == 0, "not_stored"
    )
    return (
        normalize_and_tag(stored, True)
        .unionByName(normalize_and_tag(published, False))
        .groupBy("symbol", "source", "ts")
        .agg(
            F.count_if("is_stored").alias("stored_count"),
            F.count_if(~F.col("is_stored")).alias("published_count"),
        )
        .filter(stored_count != published_count)
        .withColumn("status", status.otherwise("count_differs"))
    )


def _compute_daily_medians(priced_ticks: DataFrame) -> DataFrame:
    """Compute exact daily medians from a price histogram, so no task has to hold a full day of ticks."""
    histogram = (
        filter_not_null(priced_ticks, *_DAY_KEYS)
        .groupBy(*_DAY_KEYS, "price")
        .agg(F.count("*").alias("ticks"))
    )
    frequency = F.col("ticks")
    cumulative_counts = with_running_aggregates(
        histogram,
        _DAY_KEYS,
        ["price"],
        like=priced_ticks,
        below=sum_before(frequency),
        above=sum_after(frequency),
    )
    # A middle price has at most half of the day's ticks on either side. Each day has one or two such prices.
    middle_price = F.when(
        F.abs(F.zeroifnull("below") - F.zeroifnull("above")) <= frequency,
        F.col("price"),
    )
    return cumulative_counts.groupBy(*_DAY_KEYS).agg(
        (F.min(middle_price) + F.max(middle_price)).alias("twice_median"),
        F.sum(frequency).alias("tick_count"),
    )
