"""Test smoothing and downsampling against reference calculations."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import AS_OF, make_bars, collect_sorted_rows
from tickloom.operators.charting import downsample_close_series
from tickloom.operators.indicators import smoothed_indicators


def random_walk(seed, length, volatility=0.015):
    rng = np.random.default_rng(seed)
    closes = 50 * np.exp(np.cumsum(rng.normal(0, volatility, length)))
    return [None if rng.random() < 0.25 else close for close in closes]


SERIES = {
    "WALK": random_walk(1, 600),
    "CALM": random_walk(2, 300, 0.002),
    "ONE": [5],
    "FLAT": [3] * 9,
    "ODD": [4, 0, 4, -1, 900, 4, 4],
}


def exponential_moving_average(values, alpha):
    results = []
    for value in values:
        results.append(alpha * value + (1 - alpha) * results[-1] if results else value)
    return np.array(results)


def test_smoothed_indicators_match_recursive_definitions(spark):
    result = collect_sorted_rows(smoothed_indicators(make_bars(spark, SERIES)))
    for symbol, series in SERIES.items():
        closes = [close for close in series if close is not None and close > 0]
        fast = exponential_moving_average(closes, 2 / 13)
        slow = exponential_moving_average(closes, 2 / 27)
        deltas = np.diff(closes)
        gains, losses = exponential_moving_average(
            deltas.clip(0), 1 / 14
        ), exponential_moving_average((-deltas).clip(0), 1 / 14)
        rsi = [None] + [
            100 * gain / (gain + loss) if gain + loss else None
            for gain, loss in zip(gains, losses, strict=True)
        ]
        expected = zip(
            fast,
            slow,
            fast - slow,
            exponential_moving_average(fast - slow, 0.2),
            rsi,
            strict=True,
        )
        assert [row[2:] for row in result if row[0] == symbol] == [
            pytest.approx(row, abs=1e-9) for row in expected
        ]


def test_smoothed_indicators_adjust_for_stock_splits(spark):
    split_ratio = F.when(F.col("bar_date") == AS_OF, 2.0).otherwise(0.0)
    bars = make_bars(spark, {"AAA": [10, 10, 5]}).withColumn(
        "stock_splits", split_ratio
    )
    assert (
        collect_sorted_rows(smoothed_indicators(bars), "ema_12", "macd", "rsi")
        == [(5.0, 0.0, None)] * 3
    )


def test_downsampling_stays_within_tolerance_without_redundant_points(spark):
    result = collect_sorted_rows(downsample_close_series(make_bars(spark, SERIES)))
    for symbol, series in SERIES.items():
        first_day = (AS_OF - timedelta(len(series) - 1)).toordinal()
        points = {
            first_day + n: close
            for n, close in enumerate(series)
            if close is not None and close > 0
        }
        downsampled = {
            day.toordinal(): close
            for row_symbol, day, close in result
            if row_symbol == symbol
        }
        assert downsampled.items() <= points.items()
        assert {min(points), max(points)} <= downsampled.keys()
        assert max_relative_error(points, downsampled) <= 0.02
        for interior_day in list(downsampled)[1:-1]:
            assert (
                max_relative_error(
                    points,
                    {
                        day: close
                        for day, close in downsampled.items()
                        if day != interior_day
                    },
                )
                > 0.02
            )


def max_relative_error(points, downsampled):
    interpolated = np.interp(
        list(points), list(downsampled), list(downsampled.values())
    )
    return np.abs(interpolated / list(points.values()) - 1).max()
