"""Time buckets, trailing periods and the collection calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom import market
from tickloom.functions.tokens import map_lookup

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def floor_time(
    ts: Column, bucket_seconds: Column | int, origin: Column | None = None
) -> Column:
    """Round `ts` down to the start of its time bucket. Buckets are aligned to `origin`, or to the epoch by default."""
    micros = F.unix_micros(ts)
    elapsed = micros if origin is None else micros - F.unix_micros(origin)
    return F.timestamp_micros(
        micros
        - F.pmod(elapsed, F.lit(bucket_seconds).cast("bigint") * MICROS_PER_SECOND)
    )


def seconds_since_midnight(ts: Column) -> Column:
    """Return the seconds elapsed since UTC midnight, including fractional seconds."""
    return (
        F.pmod(F.unix_micros(ts), F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))
        / MICROS_PER_SECOND
    )


def in_collection_hours(local_time: Column) -> Column:
    """Check that the time falls on a weekday between the opening and closing hours. Holidays are not observed."""
    return (F.weekday(local_time) < 5) & F.hour(local_time).between(
        market.OPENING_HOUR, market.CLOSING_HOUR - 1
    )


def poll_interval_seconds(is_index: Column) -> Column:
    """Return the scheduled polling interval for an index or a stock, in seconds."""
    return F.when(is_index, market.INDEX_POLL_SECONDS).otherwise(
        market.STOCK_POLL_SECONDS
    )


def period_cutoff(period: Column, as_of: Column) -> Column:
    """Return the exclusive start date of a calendar period ending on `as_of`; null for other period types."""
    return F.add_months(as_of, -map_lookup(period, market.PERIOD_MONTHS))


def period_bar_limit(period: Column) -> Column:
    """Return the number of most recent bars to keep per symbol for a short period; null for other period types."""
    return map_lookup(period, market.PERIOD_BARS)
