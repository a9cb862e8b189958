"""Approximate aggregations using fixed-size sketches, which merge before the shuffle regardless of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.relational import explode_constants
from tickloom.operators.tick_stats import (
    filter_priced_ticks,
    with_hour,
    filter_not_null,
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
GRAINS = ("hour", "day", "week")


def approx_price_quantiles(ticks: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate daily price quantiles per symbol. Each is an observed price within `rank_error` of the target rank."""
    quantiles = F.percentile_approx(
        F.col("price").cast("double"), list(QUANTILES.values()), round(1 / rank_error)
    )
    daily_stats = (
        filter_priced_ticks(ticks)
        .groupBy("symbol", "trade_date")
        .agg(F.count("*").alias("tick_count"), quantiles.alias("band"))
    )
    return daily_stats.withColumns(
        {name: F.col("band")[i] for i, name in enumerate(QUANTILES)}
    ).drop("band")


def approx_active_symbols(ticks: DataFrame, log_sketch_size: int = 14) -> DataFrame:
    """Count ticks and estimate distinct symbols per vendor by hour, day and week.

    Daily and weekly estimates are unions of the hourly Theta sketches. Distinct counts are exact up to the
    sketch size. Beyond that, the standard error is 0.8% at the default size.
    """
    # Hash symbols first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("symbol"), log_sketch_size)
    hourly_sketches = (
        with_hour(filter_not_null(ticks, "symbol", "source", "ts"))
        .groupBy("source", "window_start")
        .agg(F.count("*").alias("ticks"), sketch.alias("symbols"))
    )
    bucket_start = F.call_function("date_trunc", F.col("grain"), F.col("window_start"))
    return (
        explode_constants(hourly_sketches, "grain", GRAINS)
        .groupBy("grain", bucket_start.alias("bucket_start"), "source")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.theta_sketch_estimate(
                F.theta_union_agg("symbols", log_sketch_size)
            ).alias("symbol_estimate"),
        )
    )
