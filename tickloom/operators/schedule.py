"""Tick filtering, resampling and coverage based on the weekday polling schedule.

Slot indices are computed with date arithmetic, which avoids joining ticks to a table of slots. Ticks
are first reduced to one row per slot, so each feed's row count is bounded by the number of scheduled slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    in_collection_hours,
    poll_interval_seconds,
    seconds_since_midnight,
)
from tickloom.market import CLOSING_HOUR, INDEX_PREFIX, OPENING_HOUR, STOCK_POLL_SECONDS
from tickloom.operators.relational import latest_per_key, explode_constants
from tickloom.operators.tick_stats import filter_not_null

_FEED_KEYS = ("symbol", "source")
_OPENING_SECOND = OPENING_HOUR * SECONDS_PER_HOUR
_OPEN_SECONDS = (CLOSING_HOUR - OPENING_HOUR) * SECONDS_PER_HOUR
# A day's slots fit in two integer bitmasks, one for each half of the most frequent polling schedule.
_SLOTS_PER_MASK = _OPEN_SECONDS // STOCK_POLL_SECONDS // 2


def collection_hours(ticks: DataFrame, zones: Sequence[str] = ("UTC",)) -> DataFrame:
    """Return the ticks within each time zone's collection hours, with `zone_name`, `local_date` and `local_hour`."""
    local_time = F.col("local_time")
    return (
        explode_constants(filter_not_null(ticks, "ts"), "zone_name", zones)
        .withColumn(
            "local_time",
            F.coalesce(
                *(
                    F.when(F.col("zone_name") == z, F.from_utc_timestamp("ts", z))
                    for z in zones
                )
            ),
        )
        .filter(in_collection_hours(local_time))
        .select(
            "zone_name",
            *ticks.columns,
            F.to_date(local_time).alias("local_date"),
            F.hour(local_time).alias("local_hour"),
        )
    )


def sample_on_schedule(
    ticks: DataFrame, start_date: date, end_date: date, zone: str = "UTC"
) -> DataFrame:
    """Forward-fill ticks per symbol and vendor to every slot in the local date range, starting at the first tick."""
    _validate_date_range(start_date, end_date)
    week_start = F.date_sub(F.lit(start_date), start_date.weekday())
    start_slot = _count_weekdays(week_start, F.lit(start_date)) * _slots_per_day()
    end_slot = (
        _count_weekdays(week_start, F.date_add(F.lit(end_date), 1)) * _slots_per_day()
    )

    local_time = F.from_utc_timestamp("ts", zone)
    elapsed_slots = F.ceil(
        (seconds_since_midnight(local_time) - _OPENING_SECOND) / _slot_seconds()
    )
    slot_of_day = F.when(
        F.weekday("day") < 5,
        F.least(F.greatest(elapsed_slots, F.lit(0)), _slots_per_day()),
    ).otherwise(0)
    next_slot = (
        _count_weekdays(week_start, F.col("day")) * _slots_per_day() + slot_of_day
    )
    ticks_with_slot = (
        filter_not_null(ticks, *_FEED_KEYS, "ts", "price")
        .withColumn("day", F.to_date(local_time))
        .filter(F.col("day") <= end_date)
        .withColumn(
            "slot", F.when(F.col("day") < start_date, start_slot).otherwise(next_slot)
        )
        .select(*_FEED_KEYS, "slot", "ts", "tick_id", "price", "volume")
    )
    replaced_at = F.coalesce(
        F.lead("slot").over(Window.partitionBy(*_FEED_KEYS).orderBy("slot")), end_slot
    )
    slot_ts = F.to_utc_timestamp(_slot_time(week_start), zone)
    return (
        latest_per_key(ticks_with_slot, [*_FEED_KEYS, "slot"], ["ts", "tick_id"])
        .withColumns(
            {"replaced_at": replaced_at, "price": F.col("price").cast("double")}
        )
        .filter(F.col("slot") < F.col("replaced_at"))
        .withColumn("slot", F.explode(F.sequence("slot", F.col("replaced_at") - 1)))
        .select(
            *_FEED_KEYS,
            slot_ts.alias("slot_ts"),
            F.col("ts").alias("tick_ts"),
            "price",
            "volume",
        )
    )


def polling_coverage(
    ticks: DataFrame, start_date: date, end_date: date, zone: str = "UTC"
) -> DataFrame:
    """Compute the expected slots, covered slots and longest gap per symbol, vendor and weekday."""
    _validate_date_range(start_date, end_date)
    local_time = F.from_utc_timestamp("ts", zone)
    local_date = F.to_date(local_time)
    # A tick outside the schedule covers no slot, but its feed still appears in the output.
    scheduled_date = F.when(
        local_date.between(start_date, end_date) & in_collection_hours(local_time),
        local_date,
    )
    slot = F.floor(
        (seconds_since_midnight(local_time) - _OPENING_SECOND) / _slot_seconds()
    ).cast("int")
    slot_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("slot") % _SLOTS_PER_MASK
    )
    in_first_half = F.col("slot") < _SLOTS_PER_MASK
    masks = (
        F.bit_or(F.when(in_half, slot_bit).otherwise(0))
        for in_half in (in_first_half, ~in_first_half)
    )
    # One character per slot, in time order: '1' if the slot contains a tick.
    coverage_bitmap = F.concat(
        *(F.rpad(F.reverse(F.bin(mask)), _SLOTS_PER_MASK, "0") for mask in masks)
    )
    feeds = (
        filter_not_null(ticks, *_FEED_KEYS, "ts")
        .select(*_FEED_KEYS, scheduled_date.alias("day"), slot.alias("slot"))
        .groupBy(*_FEED_KEYS, "day")
        .agg(coverage_bitmap.alias("marks"))
        .groupBy(*_FEED_KEYS)
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(F.isnotnull("day"), F.struct("day", "marks")))
            ).alias("days")
        )
    )
    daily_bitmap = F.coalesce(
        F.try_element_at("days", "trade_date"),
        F.repeat(F.lit("0"), 2 * _SLOTS_PER_MASK),
    )
    return (
        feeds.withColumn(
            "trade_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .filter(F.weekday("trade_date") < 5)
        .withColumn("gaps", F.split(F.left(daily_bitmap, _slots_per_day()), "1"))
        .select(
            *_FEED_KEYS,
            "trade_date",
            _slots_per_day().alias("expected_slots"),
            (F.array_size("gaps") - 1).alias("covered_slots"),
            F.length(F.array_max("gaps")).alias("longest_gap_slots"),
        )
    )


def _validate_date_range(start_date: date, end_date: date) -> None:
    if end_date < start_date:
        raise ValueError(
            f"the schedule ends on {end_date}, before it starts on {start_date}"
        )


def _slot_seconds() -> Column:
    return poll_interval_seconds(F.col("symbol").startswith(INDEX_PREFIX))


def _slots_per_day() -> Column:
    return (_OPEN_SECONDS / _slot_seconds()).cast("int")


def _count_weekdays(week_start: Column, end_date: Column) -> Column:
    """Count the weekdays from `week_start` (a Monday) up to, but not including, a later `end_date`."""
    days = F.datediff(end_date, week_start)
    return F.floor(days / 7) * 5 + F.least(days % 7, F.lit(5))


def _slot_time(week_start: Column) -> Column:
    """Convert `slot` to a local timestamp, where slot 0 is the first slot of `week_start` (a Monday)."""
    weekdays = F.floor(F.col("slot") / _slots_per_day())
    epoch_day = F.unix_date(week_start) + F.floor(weekdays / 5) * 7 + weekdays % 5
    second_of_day = _OPENING_SECOND + F.col("slot") % _slots_per_day() * _slot_seconds()
    return F.timestamp_seconds(epoch_day * SECONDS_PER_DAY + second_of_day)
