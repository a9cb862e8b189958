"""Least absolute deviations (LAD) regression on each symbol's ticks for each day.

All days share one convergence criterion: no line has a lower error, within floating-point tolerance. Tick count
only determines the execution strategy. A regular day is fitted in a single task. A day too large for that is never
collected into one task. Instead, Spark iteratively aggregates it to the centroids of a bounded number of cells,
following Park and Klabjan, "An aggregate and iterative disaggregate algorithm with proven optimality in machine
learning" (2016). The minimum error on the centroids is a lower bound for the error on the ticks, so each
iteration either proves the current line optimal or finds a better one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import SECONDS_PER_HOUR, seconds_since_midnight
from tickloom.operators.relational import join_dimension
from tickloom.operators.tick_stats import filter_priced_ticks
from tickloom.session import checkpoint_dataframe, register_pickle_by_value, materialize

register_pickle_by_value(__name__)

_DAY_KEYS = ("symbol", "trade_date")
_DAY_SPAN_COLUMNS = (*_DAY_KEYS, "start", "end", "noise")
_RESULT_COLUMNS = (*_DAY_KEYS, "tick_count", "slope", "intercept", "mean_abs_error")
_LINE_SCHEMA = "struct<slope double, intercept double, error double>"
_TIME_SLICES = 64
_MAX_BROADCAST_DAYS = 100_000
# Relative tolerance: a residual below this fraction of its operands is treated as rounding error.
_ROUNDING_TOLERANCE = 2e-15
_MEAN_ROUNDING_TOLERANCE = 500 * _ROUNDING_TOLERANCE


def robust_intraday_trend(ticks: DataFrame, max_task_ticks: int = 100_000) -> DataFrame:
    """Regress price on hours since midnight for each symbol and day with at least two distinct tick times.

    Days with more than `max_task_ticks` ticks use the distributed solver.
    """
    hours = seconds_since_midnight(F.col("ts")) / SECONDS_PER_HOUR
    points = filter_priced_ticks(ticks).select(
        *_DAY_KEYS, hours.alias("x"), F.col("price").cast("double").alias("y")
    )
    large_days = checkpoint_dataframe(
        points.groupBy(*_DAY_KEYS)
        .agg(
            F.count("*"),
            F.min("x"),
            F.max("x"),
            F.avg("y"),
            F.avg(F.abs("y")) * _MEAN_ROUNDING_TOLERANCE,
        )
        .toDF(*_DAY_KEYS, "tick_count", "start", "end", "mean", "noise")
        .where(F.col("tick_count") > max_task_ticks)
    )
    if large_days.isEmpty():
        return _fit_per_group(points)
    small_day_points = _join_days(points, large_days.select(*_DAY_KEYS), "left_anti")
    return _fit_per_group(small_day_points).unionByName(
        _fit_distributed(points, large_days)
    )


def _join_days(points: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Join `points` to `days`, broadcasting `days` if it is small enough.

    The explicit count is needed because Spark has no size estimate for checkpointed data and would shuffle `points` first.
    """
    return join_dimension(
        points,
        F.broadcast(days) if days.count() <= _MAX_BROADCAST_DAYS else days,
        _DAY_KEYS,
        how,
    )


def _fit_per_group(points: DataFrame) -> DataFrame:
    cell = F.struct("x", "y", F.lit(1.0).alias("weight"))
    return (
        points.repartition(*_DAY_KEYS)
        .groupBy(*_DAY_KEYS)
        .agg(F.count("*").alias("tick_count"), F.collect_list(cell).alias("cells"))
        .where(F.array_min("cells.x") < F.array_max("cells.x"))
        .withColumn("line", _fit_line_to_cells(F.col("cells")))
        .select(*_DAY_KEYS, "tick_count", "line.*")
        .toDF(*_RESULT_COLUMNS)
    )


def _fit_distributed(points: DataFrame, large_days: DataFrame) -> DataFrame:
    initial_line = F.struct(F.lit(0.0), "mean", F.lit(0.0)).cast(_LINE_SCHEMA)
    days = large_days.where(F.col("start") < F.col("end")).select(
        *_DAY_SPAN_COLUMNS, F.array(initial_line).alias("lines")
    )
    large_day_points = _join_days(points, days.select(*_DAY_KEYS), "left_semi")
    weighted_points = checkpoint_dataframe(
        large_day_points.groupBy(*_DAY_KEYS, "x", "y").agg(F.count("*").alias("weight"))
    )
    # The loop terminates: a line that splits no cell attains its lower bound, and the number of splits is finite.
    lower_bound = F.greatest("next_line.error", F.array_max("lines.error"))
    is_optimal = (
        F.col("mean_abs_error")
        <= lower_bound
        + F.col("noise")
        + F.abs(F.col("lines")[0]["intercept"]) * _ROUNDING_TOLERANCE
    )
    results = []
    while True:
        evaluated = materialize(_evaluate_latest_fits(weighted_points, days))
        results.append(
            evaluated.where(is_optimal)
            .select("*", F.inline(F.slice("lines", 1, 1)))
            .select(*_RESULT_COLUMNS)
        )
        lines = F.array_prepend("lines", F.col("next_line")).alias("lines")
        days = evaluated.where(~is_optimal).select(*_DAY_SPAN_COLUMNS, lines)
        if days.isEmpty():
            return reduce(DataFrame.unionByName, results)


def _evaluate_latest_fits(points: DataFrame, days: DataFrame) -> DataFrame:
    """Add the exact `mean_abs_error` of each day's latest fit, `lines[0]`, and the `next_line` fitted to its cells.

    A cell groups ticks by time slice, residual sign for every line tried so far, and residual magnitude for
    the latest line. Residuals within a cell share a sign, so the centroids give that line's error exactly.
    """

    def residual(line: Column) -> Column:
        return F.col("y") - line["intercept"] - line["slope"] * F.col("x")

    weight = F.col("weight")
    abs_residual = F.abs(residual(F.col("lines")[0]))
    cells = (
        _join_days(points, days, "inner")
        .groupBy(
            *_DAY_KEYS,
            F.floor(
                (F.col("x") - F.col("start"))
                / (F.col("end") - F.col("start"))
                * _TIME_SLICES
            ).alias("slice"),
            F.floor(F.log2(abs_residual + F.col("noise"))).alias("band"),
            F.transform("lines", lambda line: residual(line) > 0).alias("sides"),
        )
        .agg(
            *(
                (F.sum(weight * F.col(axis)) / F.sum(weight)).alias(axis)
                for axis in ("x", "y")
            ),
            F.sum(weight).alias("weight"),
            F.sum(weight * abs_residual).alias("distance"),
        )
    )
    day_stats = cells.groupBy(*_DAY_KEYS).agg(
        F.sum(weight).alias("tick_count"),
        (F.sum("distance") / F.sum(weight)).alias("mean_abs_error"),
        F.collect_list(F.struct("x", "y", weight.cast("double").alias("weight"))).alias(
            "cells"
        ),
    )
    return (
        day_stats.withColumn("next_line", _fit_line_to_cells(F.col("cells")))
        .drop("cells")
        .join(days, list(_DAY_KEYS))
    )


def _fit_line_to_cells(cells: Column) -> Column:
    @F.pandas_udf(_LINE_SCHEMA)
    def fit_lad_udf(xs: pd.Series, ys: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_fit_lad_line, xs, ys, weights), columns=["slope", "intercept", "error"]
        )

    return fit_lad_udf(cells["x"], cells["y"], cells["weight"])


def _fit_lad_line(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> tuple[float, float, float]:
    """Fit a weighted LAD line and return its slope, intercept and mean absolute error.

    The line is rotated about one pivot point at a time until no pivot improves the fit. Comparing total errors
    instead would stop too early, because extreme outliers mask small improvements.
    """
    order = np.lexsort((y, x))
    x, y, weight = x[order], y[order], weight[order]
    pivot = _weighted_median_index(y, weight)
    is_unvisited = np.ones(len(x), bool)
    while True:
        is_unvisited[pivot] = False
        dx, dy = x - x[pivot], y - y[pivot]
        slopes = np.divide(dy, dx, out=np.zeros_like(dy), where=dx != 0)
        slope = slopes[_weighted_median_index(slopes, weight * np.abs(dx))]
        residuals = dy - slope * dx
        on_line = np.abs(residuals) <= _ROUNDING_TOLERANCE * (
            np.abs(y) + np.abs(dy) + np.abs(slope * x)
        )
        gains = (
            _compute_pivot_gains(dx, residuals, weight, on_line) * is_unvisited[on_line]
        )
        if not gains.max() > 0:
            return (
                slope,
                y[pivot] - slope * x[pivot],
                np.average(np.abs(residuals), weights=weight),
            )
        pivot = np.flatnonzero(on_line)[gains.argmax()]


def _compute_pivot_gains(
    x: np.ndarray, residuals: np.ndarray, weight: np.ndarray, on_line: np.ndarray
) -> np.ndarray:
    """For each point on the line, return the rate at which rotating about it reduces the loss.

    This is the reduction from points off the line minus the increase from points on it.
    """
    signed_weight = np.where(on_line, 0, np.sign(residuals) * weight)
    pivot_x = x[on_line]
    pivot_weight = weight[on_line]
    cum_weight = np.cumsum(pivot_weight)
    cum_moment = np.cumsum(pivot_weight * pivot_x)
    rotation_cost = pivot_x * (2 * cum_weight - cum_weight[-1]) - (
        2 * cum_moment - cum_moment[-1]
    )
    return np.abs(signed_weight @ x - signed_weight.sum() * pivot_x) - rotation_cost


def _weighted_median_index(values: np.ndarray, weight: np.ndarray) -> int:
    order = np.argsort(values)
    cum_weight = np.cumsum(weight[order])
    return order[np.searchsorted(cum_weight, cum_weight[-1] / 2)]
