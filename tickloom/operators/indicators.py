"""Technical indicators over each symbol's split-adjusted closes."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.bars import date_ordered_window
from tickloom.operators.relational import explode_constants
from tickloom.operators.returns import adjusted_closes, filter_traded_bars
from tickloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DAYS_IN_52_WEEKS = 364
_SMOOTHED_SCHEMA = "symbol string, bar_date date, ema_12 double, ema_26 double, macd double, macd_signal double, rsi double"


def rolling_indicators(bars: DataFrame) -> DataFrame:
    """Compute the 20- and 50-bar SMAs, the 20-bar standard deviation, and the 52-week high and low for each bar."""
    window_20 = date_ordered_window().rowsBetween(-19, 0)
    window_50 = date_ordered_window().rowsBetween(-49, 0)
    close = F.col("adjusted_close")
    row_number = F.row_number().over(date_ordered_window())
    rolling_stats = adjusted_closes(filter_traded_bars(bars)).select(
        "symbol",
        "bar_date",
        close,
        F.when(row_number >= 20, F.avg(close).over(window_20)).alias("sma_20"),
        F.when(row_number >= 50, F.avg(close).over(window_50)).alias("sma_50"),
        F.when(row_number >= 20, F.stddev_samp(close).over(window_20)).alias(
            "stddev_20"
        ),
    )
    return _with_52_week_range(rolling_stats).drop("adjusted_close")


def smoothed_indicators(bars: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, the MACD and its signal line, and the 14-bar RSI for each bar.

    These indicators are recursive, which window functions cannot express, so each symbol's daily
    series is smoothed in Python.
    """
    closes = adjusted_closes(filter_traded_bars(bars)).select(
        "symbol", "bar_date", "adjusted_close"
    )
    return closes.groupBy("symbol").applyInArrow(
        _compute_smoothed_indicators, _SMOOTHED_SCHEMA
    )


def _with_52_week_range(bars: DataFrame) -> DataFrame:
    """Add `high_52w` and `low_52w` in constant time per bar; a sliding frame would rescan a year of bars.

    Dates are bucketed into 52-week blocks. A bar's lookback covers its own block up to its offset and the previous
    block after that offset, so each bar is copied into the next block and two expanding frames cover both parts.
    """
    day = F.unix_date("bar_date")
    close = F.col("adjusted_close")
    is_copy = F.col("blocks_on") == 1
    block_columns = {
        "block": F.floor(day / _DAYS_IN_52_WEEKS) + F.col("blocks_on"),
        "offset": F.pmod(day, _DAYS_IN_52_WEEKS),
    }
    block_window = Window.partitionBy("symbol", "block")
    up_to_offset = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    after_offset = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    block_close = F.when(~is_copy, close)
    prev_block_close = F.when(is_copy, close)
    range_columns = {
        "high_52w": F.greatest(
            F.max(block_close).over(up_to_offset),
            F.max(prev_block_close).over(after_offset),
        ),
        "low_52w": F.least(
            F.min(block_close).over(up_to_offset),
            F.min(prev_block_close).over(after_offset),
        ),
    }
    replicated = explode_constants(bars, "blocks_on", [0, 1]).withColumns(block_columns)
    return (
        replicated.withColumns(range_columns)
        .filter(~is_copy)
        .select(*bars.columns, *range_columns)
    )


def _compute_smoothed_indicators(bars: pa.Table) -> pa.Table:
    bars = bars.sort_by("bar_date")
    closes = bars["adjusted_close"].to_numpy()
    fast = _compute_ema(closes, 2 / 13)
    slow = _compute_ema(closes, 2 / 27)
    deltas = np.diff(closes)
    avg_gain, avg_loss = (
        np.append(0.0, _compute_ema(changes.clip(min=0), 1 / 14))
        for changes in (deltas, -deltas)
    )
    is_flat = avg_gain + avg_loss == 0
    rsi = pa.array(
        100 * avg_gain / np.where(is_flat, 1, avg_gain + avg_loss), mask=is_flat
    )
    indicators = {
        "ema_12": fast,
        "ema_26": slow,
        "macd": fast - slow,
        "macd_signal": _compute_ema(fast - slow, 0.2),
    }
    return pa.table(
        {
            "symbol": bars["symbol"],
            "bar_date": bars["bar_date"],
            **indicators,
            "rsi": rsi,
        }
    )


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    return np.fromiter(
        accumulate(values.tolist(), lambda ema, value: ema + alpha * (value - ema)),
        float,
    )
