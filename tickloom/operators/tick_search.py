"""Single and bulk lookups of stored ticks by symbol, time range and vendor."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickloom.operators.ordered import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from tickloom.session import checkpoint_dataframe

# Sentinel values, in epoch microseconds, outside the range of valid timestamps.
_NULL_TIMESTAMP = -(2**63)
_MIN_TIMESTAMP = _NULL_TIMESTAMP + 1
_MAX_TIMESTAMP = 2**63 - 1
_ANY_VENDOR = "*"
_TOTAL_COLUMNS = ("ticks", "priced_ticks", "volumes", "prices")
# At eight bytes each, this many hashes are safe to broadcast.
_MAX_BROADCAST_SYMBOLS = 2_000_000


def ticks_by_symbol(ticks: DataFrame, symbol: str) -> DataFrame:
    """Return all ticks that match `symbol` exactly, including duplicates."""
    return ticks.filter(F.col("symbol") == symbol)


def ticks_between(
    ticks: DataFrame, symbol: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a symbol's ticks from `start` to `end`, inclusive. Naive datetimes are treated as UTC.

    For store tables, partition pruning limits the scan to the matching days or months.
    """
    start, end = (
        bound if bound.tzinfo else bound.replace(tzinfo=timezone.utc)
        for bound in (start, end)
    )
    for unit in ("day", "month"):
        if f"in_{unit}" in ticks.columns:
            start_date, end_date = (
                F.date_trunc(unit, F.lit(bound)).cast("date") for bound in (start, end)
            )
            ticks = ticks.filter(F.col(f"in_{unit}").between(start_date, end_date))
    return ticks_by_symbol(ticks, symbol).filter(F.col("ts").between(start, end))


def ticks_by_source(ticks: DataFrame, symbol: str, source: str) -> DataFrame:
    """Return a symbol's ticks from one vendor."""
    return ticks_by_symbol(ticks, symbol).filter(F.col("source") == source)


def bulk_tick_lookups(lookups: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count and aggregate the ticks that match each lookup. A null vendor or bound applies no filter.

    To avoid a range join, the lookup bounds split each symbol's timeline into segments and ticks are
    aggregated per segment. Each lookup's result is the difference between the cumulative sums at its two
    bounds, so overlapping ranges add no extra cost.
    """
    bounds = _build_search_bounds(lookups)
    events = checkpoint_dataframe(
        _aggregate_between_bounds(ticks, bounds).unionByName(
            bounds, allowMissingColumns=True
        )
    )
    running_totals = with_running_aggregates(
        events,
        ["symbol", "vendor"],
        ["at", "is_ticks", "lookup_id"],
        previous_ts=max_before(F.col("last_ts")),
        next_ts=min_after(F.col("first_ts")),
        **{f"earlier_{name}": sum_before(F.col(name)) for name in _TOTAL_COLUMNS},
    )

    def sum_within_bounds(name: str) -> Column:
        prefix_sum = F.col(f"earlier_{name}")
        return F.sum(F.when(F.col("is_end"), prefix_sum).otherwise(-prefix_sum)).alias(
            name
        )

    lookup_totals = (
        running_totals.filter(~F.col("is_ticks"))
        .groupBy("lookup_id")
        .agg(
            *map(sum_within_bounds, _TOTAL_COLUMNS),
            F.min_by("next_ts", "is_end").alias("first_ts"),
            F.max_by("previous_ts", "is_end").alias("last_ts"),
        )
    )
    has_timestamped_ticks = F.col("first_ts") <= F.col("last_ts")
    return lookups.join(lookup_totals, "lookup_id", "left").select(
        "lookup_id",
        F.zeroifnull("ticks").alias("tick_count"),
        F.zeroifnull(F.col("volumes").cast("bigint")).alias("total_volume"),
        F.try_divide(F.col("prices").cast("double"), "priced_ticks").alias("avg_price"),
        F.when(has_timestamped_ticks, F.col("first_ts")).alias("first_ts"),
        F.when(has_timestamped_ticks, F.col("last_ts")).alias("last_ts"),
    )


def _vendor_key() -> Column:
    """Return `source` with a prefix so that vendor names cannot collide with `_ANY_VENDOR`."""
    return F.concat(F.lit("="), "source")


def _build_search_bounds(lookups: DataFrame) -> DataFrame:
    """Return an inclusive start row and an exclusive end row for each lookup that can match."""
    # Only a fully unbounded lookup matches ticks with a null timestamp.
    default_start = F.when(F.isnull("end_ts"), _NULL_TIMESTAMP).otherwise(
        _MIN_TIMESTAMP
    )
    start = F.coalesce(F.unix_micros("start_ts"), default_start)
    end = F.coalesce(F.unix_micros("end_ts") + 1, F.lit(_MAX_TIMESTAMP))
    return lookups.filter(F.isnotnull("symbol") & (start < end)).select(
        "lookup_id",
        "symbol",
        F.coalesce(_vendor_key(), F.lit(_ANY_VENDOR)).alias("vendor"),
        F.lit(False).alias("is_ticks"),
        F.stack(F.lit(2), start, F.lit(False), end, F.lit(True)).alias("at", "is_end"),
    )


def _aggregate_between_bounds(ticks: DataFrame, bounds: DataFrame) -> DataFrame:
    """Aggregate ticks between consecutive bounds, emitting each total under its vendor key and `_ANY_VENDOR`."""
    # Sum as decimals so that subtracting cumulative sums stays exact, however large they grow.
    is_decimal = isinstance(ticks.schema["price"].dataType, DecimalType)
    price = F.col("price") if is_decimal else F.col("price").cast("decimal(28,10)")
    tick_events = _filter_searched_symbols(ticks, bounds).withColumns(
        {
            "at": F.coalesce(F.unix_micros("ts"), F.lit(_NULL_TIMESTAMP)),
            "is_ticks": F.lit(True),
        }
    )
    events = tick_events.unionByName(bounds, allowMissingColumns=True)
    previous_bound = max_before(F.when(~F.col("is_ticks"), F.col("at")))
    return (
        with_running_aggregates(
            events,
            ["symbol"],
            ["at", "is_ticks", "tick_id", "lookup_id"],
            stretch=previous_bound,
        )
        .filter(F.col("is_ticks") & F.isnotnull("stretch"))
        .groupBy("symbol", "source", F.col("stretch").alias("at"), "is_ticks")
        .agg(
            F.count("*").alias("ticks"),
            F.count("price").alias("priced_ticks"),
            F.sum(F.col("volume").cast("decimal(19,0)")).alias("volumes"),
            F.sum(price).alias("prices"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn(
            "vendor",
            F.explode(F.array_compact(F.array(_vendor_key(), F.lit(_ANY_VENDOR)))),
        )
    )


def _filter_searched_symbols(ticks: DataFrame, bounds: DataFrame) -> DataFrame:
    """Filter ticks to the requested symbols before the shuffle, if that set is small enough to broadcast."""
    ticks_with_symbol = ticks.filter(F.isnotnull("symbol"))
    symbol_hashes = checkpoint_dataframe(
        bounds.select(F.xxhash64("symbol").alias("searched")).distinct()
    )
    if symbol_hashes.count() > _MAX_BROADCAST_SYMBOLS:
        return ticks_with_symbol
    return ticks_with_symbol.join(
        F.broadcast(symbol_hashes),
        F.xxhash64("symbol") == F.col("searched"),
        "left_semi",
    )
