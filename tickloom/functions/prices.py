"""Arithmetic on prices that may be null, NaN, infinite or zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW_21_BITS_MASK = (1 << 21) - 1


def is_finite(value: Column) -> Column:
    """Check that the value is not NaN or infinite. Spark sorts NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(is_finite(value), value)


def is_positive(value: Column) -> Column:
    """Check that the value is finite and greater than zero."""
    return (value > 0) & (value < math.inf)


def positive_or_default(value: Column, default: float | None) -> Column:
    """Return the value if it is finite and positive, else the default."""
    return F.when(is_positive(value), value).otherwise(default)


def percent_change(new: Column, old: Column) -> Column:
    """Compute the percentage change from `old` to `new`; null when `old` is zero."""
    return F.try_divide(new - old, old) * 100


def change_since_open(open_price: Column, price: Column) -> dict[str, Column]:
    """Return the `change` and `change_percent` columns for a price relative to the day's open."""
    finite_open = finite(open_price)
    return {
        "change": finite(price - finite_open),
        "change_percent": finite(percent_change(price, finite_open)),
    }


def direction(change: Column) -> Column:
    """Label a change as `positive` (including zero) or `negative`; null if the change is null."""
    return F.when(change >= 0, "positive").when(change < 0, "negative")


def decimal_sum(volume: Column) -> Column:
    """Sum an integer column into a decimal to avoid overflow on very large volumes."""
    high, middle, low = (
        total.cast("decimal(19,0)") for total in _sum_bit_chunks(volume)
    )
    return (high * (1 << 42) + middle * (1 << 21) + low).cast("decimal(31,0)")


def total_volume(volume: Column) -> Column:
    """Sum volumes, returning 0 if there are no non-null values and null if the total overflows a bigint."""
    high, middle, low = _sum_bit_chunks(volume)
    middle += F.shiftright(low, 21)
    high += F.shiftright(middle, 21)
    total = (
        F.shiftleft(high, 42)
        + F.shiftleft(middle.bitwiseAND(_LOW_21_BITS_MASK), 21)
        + low.bitwiseAND(_LOW_21_BITS_MASK)
    )
    return F.when(high.isNull(), 0).when(
        high.between(~_LOW_21_BITS_MASK, _LOW_21_BITS_MASK), total
    )


def _sum_bit_chunks(volume: Column) -> list[Column]:
    """Sum the high, middle and low bit chunks separately, which is much faster than summing decimals."""
    volume = volume.cast("bigint")
    chunks = (
        F.shiftright(volume, 42),
        F.shiftright(volume, 21).bitwiseAND(_LOW_21_BITS_MASK),
        volume.bitwiseAND(_LOW_21_BITS_MASK),
    )
    return [F.sum(chunk) for chunk in chunks]
