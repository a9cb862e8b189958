"""Tick statistics and OHLCV bars. The simple aggregations support both streaming and batch DataFrames."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import decimal_sum, total_volume
from tickloom.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, floor_time
from tickloom.functions.tokens import constant_map
from tickloom.market import TICK_INTERVAL_MINUTES, validate_choices
from tickloom.operators.ordered import max_before, with_running_aggregates

HOUR_KEY = ("symbol", "window_start")
HOURLY_METRICS = ("avg_price", "max_price", "min_price", "total_volume", "tick_count")

_ALL_INTERVALS = tuple(TICK_INTERVAL_MINUTES)
# UTC offsets are multiples of this many minutes.
_ZONE_STEP_MINUTES = 15


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol, timestamp and price, and add their UTC `trade_date`."""
    return filter_not_null(ticks, "symbol", "ts", "price").withColumn(
        "trade_date", F.to_date("ts")
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, the predicate is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def with_hour(ticks: DataFrame) -> DataFrame:
    """Add `window_start`, the start of each tick's UTC hour."""
    return ticks.withColumn("window_start", floor_time(F.col("ts"), SECONDS_PER_HOUR))


def hourly_stats(
    ticks: DataFrame, *measures: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute average, max and min price, volume, tick count and any extra `measures` per symbol and hour.

    Ticks are aggregated across vendors without deduplication. Volumes are summed as is, so the total is the
    traded volume only if ticks carry per-interval volumes; use `daily_vwap` for cumulative volumes. If the
    total overflows a bigint, `total_volume` is null and `volume_overflow` holds the value.
    """
    price = F.col("price").cast("double")
    return _aggregate_hourly(
        with_hour(filter_not_null(ticks, "symbol", "ts")),
        also_by,
        [
            F.avg(price),
            F.max(price),
            F.min(price),
            decimal_sum(F.col("volume")),
            F.count("*"),
        ],
        measures,
    )


def merge_hourly(
    partial_stats: DataFrame, *measures: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial `hourly_stats` aggregates computed over disjoint sets of ticks with non-null prices."""
    avg_price = F.sum(F.col("avg_price") * F.col("tick_count")) / F.sum("tick_count")
    volume = F.sum(F.coalesce("volume_overflow", "total_volume"))
    merged_aggs = [
        avg_price,
        F.max("max_price"),
        F.min("min_price"),
        volume,
        F.sum("tick_count"),
    ]
    return _aggregate_hourly(partial_stats, also_by, merged_aggs, measures)


def tick_bars(
    ticks: DataFrame, minutes: int, tiebreaker_col: str = "tick_id"
) -> DataFrame:
    """Build one bar per symbol and epoch-aligned window. `tiebreaker_col` orders ticks with equal timestamps."""
    price = F.col("price").cast("double")
    sort_key = F.struct("ts", tiebreaker_col)
    bars = ticks.groupBy(
        "symbol", F.window("ts", f"{minutes} minutes").alias("bucket_start")
    ).agg(
        F.min_by(price, sort_key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, sort_key).alias("close"),
        total_volume(F.col("volume")).alias("volume"),
        F.count("*").alias("tick_count"),
    )
    return bars.withColumn("bucket_start", F.col("bucket_start.start"))


def resample_ticks(
    ticks: DataFrame,
    intervals: Sequence[str] = _ALL_INTERVALS,
    time_zone: str = "UTC",
    offset_minutes: int = 0,
) -> DataFrame:
    """Resample ticks into bars at each interval, aligned to `offset_minutes` after each midnight in `time_zone`.

    Ticks are scanned once and pre-aggregated into base bars, which are then rolled up to every interval.
    """
    validate_choices("interval", intervals, TICK_INTERVAL_MINUTES)
    interval_minutes = {
        interval: TICK_INTERVAL_MINUTES[interval] for interval in intervals
    }
    offset = timedelta(minutes=offset_minutes)
    local_day_start = (
        floor_time(F.from_utc_timestamp("ts", time_zone) - offset, SECONDS_PER_DAY)
        + offset
    )
    # A day can be longer than 24 hours when daylight saving time ends.
    bucket_start = F.when(F.col("bar_interval") == "1d", F.col("day")).otherwise(
        floor_time(F.col("ts"), F.col("minutes") * 60, origin=F.col("day"))
    )
    return (
        tick_bars(
            filter_priced_ticks(ticks),
            math.gcd(*interval_minutes.values(), _ZONE_STEP_MINUTES, offset_minutes),
        )
        .withColumnRenamed("bucket_start", "ts")
        # No bucket spans two days, so the base bars are shuffled once by day instead of once per interval.
        .withColumn("day", F.to_utc_timestamp(local_day_start, time_zone))
        .repartition("symbol", "day")
        .select(
            "*",
            F.explode(constant_map(interval_minutes)).alias("bar_interval", "minutes"),
        )
        .groupBy("bar_interval", "symbol", "day", bucket_start.alias("bucket_start"))
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.when(F.every(F.isnotnull("volume")), F.try_sum("volume")).alias("volume"),
            F.sum("tick_count").alias("tick_count"),
        )
        .drop("day")
    )


def daily_vwap(ticks: DataFrame) -> DataFrame:
    """Compute traded volume and VWAP per symbol, vendor and day from cumulative daily volumes.

    A tick's traded volume is its increase over the running maximum, so duplicate or decreasing
    cumulative volumes contribute nothing.
    """
    group_keys = ["symbol", "source", "trade_date"]
    valid_ticks = filter_not_null(
        filter_priced_ticks(ticks), "source", "volume"
    ).filter(F.col("price") > 0)
    previous_max = F.greatest("earlier_total", F.lit(0))
    volume_delta = F.greatest("volume", previous_max) - previous_max
    return (
        with_running_aggregates(
            valid_ticks,
            group_keys,
            ["ts", "tick_id"],
            earlier_total=max_before(F.col("volume")),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(volume_delta).alias("traded_volume"),
            F.try_divide(
                F.sum(F.col("price").cast("double") * volume_delta), F.sum(volume_delta)
            ).alias("vwap"),
            F.count("*").alias("tick_count"),
        )
    )


def _aggregate_hourly(
    df: DataFrame,
    also_by: Sequence[str],
    base_aggs: list[Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    window_end = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end")
    aliased_aggs = [
        agg.alias(name) for name, agg in zip(HOURLY_METRICS, base_aggs, strict=True)
    ]
    hourly_df = df.groupBy(*also_by, *HOUR_KEY).agg(
        window_end, *aliased_aggs, *extra_aggs
    )
    bigint_volume = F.col("total_volume").try_cast("bigint")
    overflow = F.when(bigint_volume.isNull(), F.col("total_volume"))
    return hourly_df.withColumns(
        {"total_volume": bigint_volume, "volume_overflow": overflow}
    )
