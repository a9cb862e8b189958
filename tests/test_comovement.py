"""Tests comparing correlated pairs, clusters and connected components with brute-force implementations."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.builders import AS_OF, make_bars, make_df, collect_sorted_rows
from tickloom.operators.comovement import comovement_clusters, correlated_pairs
from tickloom.operators.components import connected_components


@pytest.fixture(scope="module")
def closes():
    """Return closes for a chain of symbols where only neighbours correlate strongly, plus noise and edge cases."""
    rng = np.random.default_rng(4)
    returns = {"CHAIN0": rng.normal(0, 0.01, 150)}
    for n in range(1, 14):
        returns[f"CHAIN{n}"] = 0.87 * returns[f"CHAIN{n - 1}"] + 0.49 * rng.normal(
            0, 0.01, 150
        )
    returns |= {f"NOISE{n}": rng.normal(0, 0.01, 150) for n in range(12)}
    series = {
        symbol: list(100 * np.cumprod(1 + values)) for symbol, values in returns.items()
    }
    base_series = series["NOISE0"]
    return series | {
        "𝔸": base_series,
        "Ｂ": base_series,
        "JUST ENOUGH": base_series[-41:],
        "TOO SHORT": base_series[-40:],
        "GAPPY": [
            None if n % 17 == 0 else close for n, close in enumerate(base_series)
        ],
        "BAD PRINT": [1e-9, *base_series[1:]],
        "FLAT": [7] * 150,
        "DOUBLING": [2.0**n for n in range(150)],
        "FLAT LATELY": base_series[:60] + [3] * 90,
    }


def brute_force_pairs(closes):
    returns = {}
    for symbol, series in closes.items():
        daily_closes = [
            (n - len(series), close)
            for n, close in enumerate(series)
            if close is not None
        ]
        returns[symbol] = {
            day: close / prev_close - 1
            for (_, prev_close), (day, close) in pairwise(daily_closes)
        }
    for a, b in combinations(sorted(returns), 2):
        x, y = (
            [returns[symbol][day] for day in returns[a] if day in returns[b]]
            for symbol in (a, b)
        )
        if (
            len(x) >= 40
            and np.ptp(x) > 0
            and np.ptp(y) > 0
            and np.corrcoef(x, y)[0, 1] >= 0.8
        ):
            yield a, b, len(x), pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-12)


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize("block_size", [4, 1000])
def test_correlated_pairs_match_brute_force_for_any_block_size(
    spark, closes, block_size
):
    expected = list(brute_force_pairs(closes))
    assert ("BAD PRINT", "JUST ENOUGH") in [pair[:2] for pair in expected]
    assert (
        collect_sorted_rows(
            correlated_pairs(make_bars(spark, closes), AS_OF, block_size=block_size)
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [4, 1000])
def test_clusters_merge_transitively_across_blocks(spark, closes, block_size):
    components = brute_force_components(closes, brute_force_pairs(closes))
    assert len(components["CHAIN5"]) > 5
    result = comovement_clusters(make_bars(spark, closes), AS_OF, block_size=block_size)
    assert collect_sorted_rows(result) == sorted(
        (symbol, min(component), len(component))
        for symbol, component in components.items()
    )


def test_connected_components_on_path_star_and_sparse_graphs(spark):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(200), 200))) + [
        (400, n) for n in range(300, 400)
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)] + [
        (700, 700),
        (400, 300),
    ]
    components = brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(make_df(spark, "node int, neighbour int", edges))
    assert collect_sorted_rows(result) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
