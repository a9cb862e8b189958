"""Downsampling of closing price series for charts."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.returns import filter_traded_bars
from tickloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def downsample_close_series(bars: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Downsample each symbol's daily closes so linear interpolation stays within relative `tolerance` of every close.

    The first and last bars are always kept. Removing any other selected bar would exceed the tolerance.
    """

    def downsample(series: pa.Table) -> pa.Table:
        series = series.sort_by("bar_date")
        days = series["bar_date"].cast(pa.int32()).to_numpy()
        closes = series["close"].to_numpy()
        return series.take(
            _simplify_polyline(days.tolist(), closes.tolist(), tolerance)
        )

    closes = filter_traded_bars(bars).select("symbol", "bar_date", "close")
    return closes.groupBy("symbol").applyInArrow(
        downsample, "symbol string, bar_date date, close double"
    )


def _simplify_polyline(
    days: list[int], closes: list[float], tolerance: float
) -> list[int]:
    """Return the indices to keep, greedily extending each segment as far as `tolerance` allows so none is redundant."""
    indices = [0]
    while indices[-1] < len(days) - 1:
        start = indices[-1]
        # Range of slopes that keep all points so far within tolerance.
        min_slope, max_slope = -math.inf, math.inf
        end = start + 1
        for i in range(start + 1, len(days)):
            dx = days[i] - days[start]
            dy = closes[i] - closes[start]
            max_error = closes[i] * tolerance
            if min_slope <= dy / dx <= max_slope:
                end = i
            min_slope = max(min_slope, (dy - max_error) / dx)
            max_slope = min(max_slope, (dy + max_error) / dx)
            if min_slope > max_slope:
                break
        indices.append(end)
    return indices
