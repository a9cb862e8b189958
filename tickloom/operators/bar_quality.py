"""Data quality checks on fetched bars: revisions between fetches and missing trading dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import finite
from tickloom.operators.bars import PRICE_COLUMNS, date_ordered_window
from tickloom.operators.ordered import max_before, with_running_aggregates

_COMPARED_COLUMNS = (*PRICE_COLUMNS, "volume")


def bar_revisions(fetched_bars: DataFrame) -> DataFrame:
    """Return fetches whose prices or volume differ from the previous fetch of the same symbol and date."""
    fetches = fetched_bars.withColumns(
        {name: finite(F.col(name)) for name in PRICE_COLUMNS}
    )
    previous = F.col("previous")
    changed_fields = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(previous[name]), name)
            for name in _COMPARED_COLUMNS
        ),
    )
    return (
        with_running_aggregates(
            fetches,
            ["symbol", "bar_date"],
            ["bar_id"],
            previous=max_before(F.struct("bar_id", *_COMPARED_COLUMNS)),
        )
        .filter(previous.isNotNull() & (changed_fields != ""))
        .select(
            "bar_id",
            "symbol",
            "bar_date",
            "fetched_at",
            previous["bar_id"].alias("previous_bar_id"),
            changed_fields.alias("changed_fields"),
            previous["close"].alias("old_close"),
            F.col("close").alias("new_close"),
        )
    )


def missing_bar_ranges(bars: DataFrame) -> DataFrame:
    """Return the ranges of consecutive trading dates missing after each symbol's first bar.

    Gaps are detected by comparing adjacent bars, which avoids enumerating the missing dates.
    """
    next_bar = F.lead(F.struct("day_number", "day_before")).over(date_ordered_window())
    missing_days = (
        F.coalesce("next_bar.day_number", F.col("day_count") + 1)
        - F.col("day_number")
        - 1
    )
    return (
        bars.select("symbol", "bar_date")
        .join(F.broadcast(_build_trading_calendar(bars)), "bar_date")
        .withColumn("next_bar", next_bar)
        .filter(missing_days > 0)
        .select(
            "symbol",
            F.col("day_after").alias("gap_start"),
            F.coalesce("next_bar.day_before", "last_day").alias("gap_end"),
            missing_days.alias("missing_days"),
            F.isnull("next_bar").alias("is_open"),
        )
    )


def missing_bar_dates(bars: DataFrame) -> DataFrame:
    """Explode `missing_bar_ranges` into one row per `symbol` and missing trading date (`bar_date`)."""
    gap_dates = missing_bar_ranges(bars).select(
        "symbol", F.explode(F.sequence("gap_start", "gap_end")).alias("bar_date")
    )
    return gap_dates.join(
        F.broadcast(_build_trading_calendar(bars)), "bar_date", "left_semi"
    ).select("symbol", "bar_date")


def _build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Build a calendar of the dates on which any symbol has a bar.

    With at most 366 rows a year, it is small enough for an unpartitioned window and a broadcast join.
    """
    date_window = Window.orderBy("bar_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dates = bars.select("bar_date").distinct()
    return dates.withColumns(
        {
            "day_number": F.row_number().over(date_window),
            "day_before": F.lag("bar_date").over(date_window),
            "day_after": F.lead("bar_date").over(date_window),
            "day_count": F.count("*").over(unbounded_window),
            "last_day": F.max("bar_date").over(unbounded_window),
        }
    )
