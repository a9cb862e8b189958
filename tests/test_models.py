"""Test models against brute-force results where an exact solution exists, and against held-out data otherwise."""

import random
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    AS_OF,
    parse_timestamp,
    make_bars,
    make_df,
    collect_sorted_rows,
)
from tickloom.models.autoregression import autoregressive_forecast
from tickloom.models.direction import direction_classifier
from tickloom.models.market_factor import market_factor
from tickloom.models.robust_trend import robust_intraday_trend
from tickloom.models.sectors import sector_from_description
from tickloom.models.segments import symbol_segments
from tickloom.models.volatility import volatility_forecast
from tickloom.plans import analytics


def closes_from_log_returns(log_returns):
    """Convert each row of log returns to a close price series, keyed by a symbol built from the row index."""
    return {
        f"S{n:03d}": 100 * np.exp(np.cumsum(np.append(0, row)))
        for n, row in enumerate(log_returns)
    }


def autoregressive_returns(num_symbols, num_days, ar_coefficient):
    returns = np.random.default_rng(7).normal(0, 0.01, (num_symbols, num_days))
    for day in range(1, num_days):
        returns[:, day] += ar_coefficient * returns[:, day - 1]
    return returns


def to_sorted_pandas(df, *sort_cols):
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def test_loadings_match_leading_singular_vector(spark):
    rng = np.random.default_rng(1)
    factor_returns = np.outer(rng.uniform(-0.5, 1.5, 30), rng.normal(0, 0.01, 400))
    closes = closes_from_log_returns(
        factor_returns + rng.normal(0, 0.01, factor_returns.shape)
    )
    closes = {
        symbol: series[-41 - 12 * n :]
        for n, (symbol, series) in enumerate(closes.items())
    }
    matrix = np.zeros((30, 366))
    for row, series in zip(matrix, closes.values(), strict=True):
        returns = (series[1:] / series[:-1] - 1)[-366:]
        row[-len(returns) :] = (returns - returns.mean()) / returns.std()
    leading_vector = np.linalg.svd(matrix)[0][:, 0]
    excluded_closes = {"FLAT": [5] * 90, "SHORT": closes["S000"][1:]}
    result = to_sorted_pandas(
        market_factor(make_bars(spark, closes | excluded_closes), AS_OF), "symbol"
    )
    assert list(result["return_count"]) == list(np.count_nonzero(matrix, axis=1))
    np.testing.assert_allclose(
        result["loading"], leading_vector * np.sign(leading_vector.sum()), atol=1e-9
    )


def intraday_points():
    """Generate (seconds since midnight, price) pairs per symbol.

    Includes noisy trends with outliers, and grids with many ties and collinear points.
    """
    rng = random.Random(6)
    points_by_symbol = {
        "TWO": [(0, 1.0), (3600, 3.0)],
        "FROZEN": [(n * 300, 5.0) for n in range(30)],
    }
    for n in range(12):
        seconds = [rng.uniform(32_400, 61_200) // 1 for _ in range(90)]
        outlier_offsets = [0] * 15 + [-50, 1e4 * (n % 2)]
        trend = [
            (s, 50 + s / 9000 + rng.gauss(0, 0.05) + rng.choice(outlier_offsets))
            for s in seconds
        ]
        points_by_symbol[f"TREND{n}"] = trend + trend[:1] * 40 * (n % 3)
    for n in range(150):
        grid = [(rng.randrange(5) * 900, rng.randrange(4) * 1.0) for _ in range(n % 25)]
        points_by_symbol[f"GRID{n}"] = [(0, 1.0), (900, 2.0), *grid]
    for n in range(60):
        seconds = [32_400, 32_700] + [
            32_400 + rng.randrange(8) * 300 + rng.choice([0, 0.001]) for _ in range(11)
        ]
        points_by_symbol[f"HUGE{n}"] = [
            (s, 1e13 if rng.random() < 0.4 else round(20 + s / 30_000, 4))
            for s in seconds
        ]
    return points_by_symbol


@pytest.mark.parametrize("max_task_ticks", [1000, 20], ids=["in tasks", "in passes"])
def test_robust_trend_error_matches_brute_force_minimum(spark, max_task_ticks):
    points_by_symbol = intraday_points()
    rows = [
        (symbol, parse_timestamp("00:00") + timedelta(seconds=s), price)
        for symbol, points in points_by_symbol.items()
        for s, price in points
    ]
    rows += [("ONE TIME", parse_timestamp("10:00"), float(n)) for n in range(30)] + [
        ("TWO", None, 9.0),
        ("TWO", parse_timestamp("12:00"), None),
    ]
    ticks = make_df(spark, "symbol string, ts timestamp, price double", rows)
    fits = robust_intraday_trend(ticks, max_task_ticks).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(points_by_symbol)
    for fit in fits:
        x, y = np.array(points_by_symbol[fit.symbol]).T / [[3600], [1]]
        first, second = np.array(
            [
                pair
                for pair in combinations(range(len(x)), 2)
                if x[pair[0]] != x[pair[1]]
            ]
        ).T
        slopes = (y[second] - y[first]) / (x[second] - x[first])
        min_mae = (
            np.abs(y - y[first, None] - slopes[:, None] * (x - x[first, None]))
            .mean(axis=1)
            .min()
        )
        assert fit.tick_count == len(x)
        recomputed_mae = np.abs(y - fit.intercept - fit.slope * x).mean()
        assert fit.mean_abs_error == pytest.approx(recomputed_mae, rel=1e-13, abs=1e-9)
        assert fit.mean_abs_error <= min_mae * (1 + 1e-8) + 1e-8


def area_under_curve(scores, labels):
    num_positive = labels.sum()
    return (
        pd.Series(scores).rank()[labels].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * (len(labels) - num_positive))


def test_direction_classifier_learns_without_lookahead_bias(spark):
    returns = autoregressive_returns(80, 160, 0.4)
    bars = make_bars(spark, closes_from_log_returns(returns))
    score_from = AS_OF - timedelta(29)
    scored = to_sorted_pandas(
        direction_classifier(bars, score_from), "symbol", "bar_date"
    )
    assert list(scored["went_up"]) == list(returns[:, -30:].ravel() > 0)
    baseline_auc = area_under_curve(returns[:, -31:-1].ravel(), scored["went_up"])
    assert area_under_curve(scored["p_up"], scored["went_up"]) > max(
        0.6, baseline_auc - 0.01
    )

    modified_from = AS_OF - timedelta(10)
    modified_bars = bars.withColumn(
        "close",
        F.when(F.col("bar_date") >= modified_from, 1.0).otherwise(F.col("close")),
    )
    rescored = to_sorted_pandas(
        direction_classifier(modified_bars, score_from), "symbol", "bar_date"
    )
    unaffected_mask = scored["bar_date"] <= modified_from
    np.testing.assert_allclose(
        rescored["p_up"][unaffected_mask], scored["p_up"][unaffected_mask], atol=1e-9
    )


def test_direction_probability_is_half_without_training_examples(spark):
    result = direction_classifier(
        make_bars(spark, {"AAA": range(1, 9)}), AS_OF - timedelta(20)
    )
    assert collect_sorted_rows(result, "went_up", "p_up") == [(True, 0.5)] * 2


def test_each_symbol_is_assigned_to_nearest_centroid(spark, data_root):
    result = to_sorted_pandas(
        analytics.symbol_segments(spark, str(data_root / "sf0.1")), "symbol"
    )
    features = result[["volatility", "log_volume"]]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(result["segment"]).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result["segment"]).all()


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_segment_count_matches_number_of_distinct_feature_vectors(spark, kinds):
    closes = {f"S{n:03d}": [10, 11 + min(n, kinds - 1)] * 11 for n in range(200)}
    result = to_sorted_pandas(
        symbol_segments(make_bars(spark, closes | {"SHORT": [1, 2] * 10})), "symbol"
    )
    assert (len(result), sorted(set(result["segment"]))) == (200, list(range(kinds)))
    first_series = np.array(closes["S000"])
    assert result["volatility"][0] == pytest.approx(
        np.std(first_series[1:] / first_series[:-1], ddof=1)
    )
    assert result["log_volume"][0] == pytest.approx(np.log(1001))


def sector_predictions(spark, companies):
    profiles = make_df(
        spark, "symbol string, sector string, description string", companies
    )
    return dict(
        collect_sorted_rows(
            sector_from_description(profiles), "symbol", "predicted_sector"
        )
    )


def test_sector_accuracy_exceeds_majority_class_baseline(spark, data_root):
    result = to_sorted_pandas(
        analytics.sector_from_description(spark, str(data_root / "sf0.1")), "symbol"
    )
    labelled = result.dropna(subset="stated_sector")
    accuracy = (labelled["stated_sector"] == labelled["predicted_sector"]).mean()
    assert accuracy > labelled["stated_sector"].value_counts(normalize=True).max() + 0.3
    assert result["predicted_sector"].isin(labelled["stated_sector"]).all()


def test_sector_prediction_has_no_label_leakage(spark):
    rng = random.Random(8)
    words = ["oil", "wells", "loans", "chips", "bank", "énergie"]
    companies = [
        (f"S{n}", rng.choice("ABC"), " ".join(rng.choices(words, k=n % 7 + 1)))
        for n in range(15)
    ]
    predictions = sector_predictions(spark, companies)
    for held_out in ("S3", "S5", "S13"):
        unlabelled = [
            (symbol, "" if symbol == held_out else sector, text.upper())
            for symbol, sector, text in companies
        ]
        assert sector_predictions(spark, unlabelled)[held_out] == predictions[held_out]


def test_predicted_sector_is_null_only_without_training_examples(spark):
    companies = [
        ("ONLY", "Energy", "oil"),
        ("WORDLESS", "", "..."),
        ("BLANK", "Banking", ""),
    ]
    assert sector_predictions(spark, companies) == {"ONLY": None, "WORDLESS": "Energy"}


def test_arma_beats_naive_forecast_and_intervals_are_calibrated(spark):
    closes = closes_from_log_returns(autoregressive_returns(300, 255, 0.6))
    actual = np.array([c[-5:] for c in closes.values()])
    last_close = np.array([c[-6] for c in closes.values()])
    bars = make_bars(spark, {symbol: series[:-5] for symbol, series in closes.items()})
    result = to_sorted_pandas(autoregressive_forecast(bars, AS_OF), "symbol", "horizon")
    predicted, lower, upper = (
        result[f"{n}_close"].to_numpy().reshape(-1, 5)
        for n in ("predicted", "lower", "upper")
    )
    assert (
        np.abs(predicted[:, 0] - actual[:, 0]).mean()
        < 0.9 * np.abs(last_close - actual[:, 0]).mean()
    )
    assert ((lower <= actual) & (actual <= upper)).mean(axis=0) == pytest.approx(
        [0.95] * 5, abs=0.04
    )
    assert result.value_counts(["ar_order", "ma_order"]).idxmax() == (1, 0)
    assert list(result["forecast_date"][:5]) == [
        AS_OF + timedelta(days) for days in range(3, 8)
    ]


def test_garch_recovers_parameters_and_value_at_risk_is_calibrated(spark):
    shocks = np.random.default_rng(9).normal(size=(120, 1000))
    variances = np.full((120, 1001), 1e-4)
    for day in range(1000):
        variances[:, day + 1] = (
            5e-6 + (0.15 * shocks[:, day] ** 2 + 0.8) * variances[:, day]
        )
    bars = make_bars(
        spark, closes_from_log_returns(shocks * np.sqrt(variances[:, :-1]))
    )
    result = to_sorted_pandas(volatility_forecast(bars, AS_OF), "symbol")
    true_next_volatility = np.sqrt(variances[:, -1])
    assert (result["alpha"].median(), result["beta"].median()) == pytest.approx(
        (0.15, 0.8), abs=0.03
    )
    assert np.abs(result["next_volatility"] / true_next_volatility - 1).mean() < 0.06
    losses = -np.expm1(
        true_next_volatility * np.random.default_rng(10).normal(size=(500, 120))
    )
    assert (losses > result["value_at_risk"].to_numpy()).mean() == pytest.approx(
        0.05, abs=0.01
    )


def test_garch_recovers_a_large_alpha(spark):
    returns = np.random.default_rng(11).normal(size=(20, 1500))
    variance = np.full(20, 1e-4)
    for daily_returns in returns.T:
        daily_returns *= np.sqrt(variance)
        variance = 2e-5 + 0.6 * daily_returns**2 + 0.2 * variance
    result = to_sorted_pandas(
        volatility_forecast(make_bars(spark, closes_from_log_returns(returns)), AS_OF),
        "symbol",
    )
    assert (result["alpha"].median(), result["beta"].median()) == pytest.approx(
        (0.6, 0.2), abs=0.05
    )


def test_time_series_models_handle_constant_and_highly_volatile_series(spark):
    bars = make_bars(
        spark,
        {
            "FLAT": [5] * 80,
            "SHORT": [1, 2, 3],
            "WILD": [1, 1000] * 40,
            "JUMP": [5] * 79 + [500],
        },
    )
    forecasts = to_sorted_pandas(
        autoregressive_forecast(bars, AS_OF), "symbol", "horizon"
    )
    risk_metrics = to_sorted_pandas(volatility_forecast(bars, AS_OF), "symbol")
    for result in (forecasts, risk_metrics):
        assert list(result["symbol"].unique()) == ["FLAT", "JUMP", "SHORT", "WILD"]
        assert np.isfinite(result.select_dtypes("number")).all(axis=None)
    assert list(
        forecasts.loc[0, ["lower_close", "predicted_close", "upper_close"]]
    ) == [5, 5, 5]
    assert list(risk_metrics.loc[0, ["next_volatility", "value_at_risk"]]) == [0, 0]


def test_time_series_models_return_status_and_partial_results_for_short_history(spark):
    bars = make_bars(spark, {"NONE": [0], "ONE": [7], "THREE": [1, 4, 0, 1]})
    forecasts = autoregressive_forecast(bars, AS_OF, steps=1)
    assert collect_sorted_rows(
        forecasts, "symbol", "status", "predicted_close", F.isnotnull("upper_close")
    ) == [
        ("NONE", "no_data", None, False),
        ("ONE", "short_history", 7, False),
        ("THREE", "short_history", 1, True),
    ]
    assert collect_sorted_rows(
        volatility_forecast(bars, AS_OF), "symbol", "status", "next_volatility"
    ) == [
        ("NONE", "no_data", None),
        ("ONE", "short_history", None),
        ("THREE", "short_history", pytest.approx(np.log(4))),
    ]
