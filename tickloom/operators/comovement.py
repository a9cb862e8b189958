"""Exact pairwise correlations of daily returns, and clusters of correlated symbols.

Each pair is correlated over its own common dates, so pruning candidates by index or hash would risk false
negatives. Instead, symbols are hashed into blocks of bounded size, and each pair of blocks forms a tile that one
task processes. Blocks are large because each series is replicated once per block. The task builds its tile's
matrix once and multiplies it in small chunks. Only pairs that meet the thresholds are emitted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom.operators.components import connected_components
from tickloom.operators.relational import join_dimension
from tickloom.operators.returns import return_series
from tickloom.session import checkpoint_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

# The sum-of-products formula loses precision when a series is nearly constant on the common dates. If its variance
# is below this fraction of its mean square, the pair is recomputed from mean-centred values.
_MIN_RELIABLE_SPREAD = 1e-3
_SERIES_PER_MATMUL = 1024


class _CorrelatedPairs(NamedTuple):
    """Parallel arrays of each correlated pair's lower and higher index in the tile, common day count and correlation."""

    first: np.ndarray
    second: np.ndarray
    days: np.ndarray
    correlations: np.ndarray


def correlated_pairs(
    bars: DataFrame,
    as_of: date,
    threshold: float = 0.8,
    min_days: int = 40,
    block_size: int = 16_384,
) -> DataFrame:
    """Return symbol pairs whose daily returns over the last twelve months have a correlation of at least `threshold`.

    Pairs with fewer than `min_days` common dates are excluded.
    """

    def find_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("symbol")
        symbols = tile["symbol"].combine_chunks()
        for first, second, days, correlations in _find_correlated_pairs(
            tile, threshold, min_days
        ):
            columns = [symbols.take(first), symbols.take(second), days, correlations]
            yield pa.record_batch(
                columns, names=["symbol_a", "symbol_b", "common_days", "correlation"]
            )

    series = checkpoint_dataframe(return_series(bars, as_of))
    schema = "symbol_a string, symbol_b string, common_days bigint, correlation double"
    return _group_into_tiles(series, min_days, block_size).applyInArrow(
        find_tile_pairs, schema
    )


def comovement_clusters(
    bars: DataFrame,
    as_of: date,
    threshold: float = 0.8,
    min_days: int = 40,
    block_size: int = 16_384,
) -> DataFrame:
    """Cluster symbols into the connected components of `correlated_pairs`, each identified by its smallest symbol."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        # One edge per symbol preserves the tile's connectivity, however dense its correlation graph is.
        tile = tile.sort_by("symbol")
        symbols = tile["symbol"]
        labels = np.arange(len(tile))
        for pairs in _find_correlated_pairs(tile, threshold, min_days):
            labels = _label_components(
                len(tile), labels[pairs.first], labels[pairs.second]
            )[labels]
        non_roots = np.flatnonzero(labels != np.arange(len(symbols)))
        return pa.table(
            [symbols.take(non_roots), symbols.take(labels[non_roots])],
            names=["node", "neighbour"],
        )

    series = checkpoint_dataframe(return_series(bars, as_of))
    edges = _group_into_tiles(series, min_days, block_size).applyInArrow(
        find_tile_edges, "node string, neighbour string"
    )
    roots = connected_components(edges).toDF("symbol", "cluster_id")
    sizes = roots.groupBy("cluster_id").agg(F.count("*").alias("other_members"))
    labelled = series.join(roots, "symbol", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "symbol")
    )
    return join_dimension(labelled, sizes, ["cluster_id"]).select(
        "symbol",
        "cluster_id",
        (F.zeroifnull("other_members") + 1).alias("cluster_size"),
    )


def _group_into_tiles(series: DataFrame, min_days: int, block_size: int) -> GroupedData:
    """Replicate each series with at least `min_days` returns to every tile containing its block, and group by tile."""
    eligible = series.filter(F.array_size("returns") >= min_days)
    num_series = eligible.count()
    num_cores = series.sparkSession.sparkContext.defaultParallelism
    # Use blocks smaller than `block_size` only when needed to give every core a tile.
    num_blocks = max(
        1,
        math.ceil(num_series / block_size),
        min(math.isqrt(2 * num_cores), num_series // _SERIES_PER_MATMUL),
    )
    num_tiles = num_blocks * (num_blocks + 1) // 2
    num_partitions = min(
        num_tiles, 4 * int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        eligible.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(num_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .select(
            "symbol",
            (F.col("block") <= F.col("partner")).alias("is_left"),
            (F.col("block") >= F.col("partner")).alias("is_right"),
            F.col("returns.age").alias("ages"),
            F.col("returns.value").alias("values"),
            (
                F.least("block", "partner") * num_blocks
                + F.greatest("block", "partner")
            ).alias("tile"),
        )
        # Tiles are small in bytes but CPU-intensive, so AQE must not coalesce their partitions by size.
        .repartition(num_partitions, "tile")
        .groupBy("tile")
    )


def _find_correlated_pairs(
    tile: pa.Table, threshold: float, min_days: int
) -> Iterator[_CorrelatedPairs]:
    ages = tile["ages"].combine_chunks()
    values = tile["values"].combine_chunks()
    dates, column_indices = np.unique(ages.flatten().to_numpy(), return_inverse=True)
    returns = np.full((len(tile), len(dates)), np.nan)
    returns[ages.value_parent_indices().to_numpy(), column_indices] = (
        values.flatten().to_numpy()
    )

    is_left = tile["is_left"].to_numpy()
    sides = np.flatnonzero(is_left), np.flatnonzero(tile["is_right"].to_numpy())
    chunks = (
        np.split(side, range(_SERIES_PER_MATMUL, len(side), _SERIES_PER_MATMUL))
        for side in sides
    )
    for left, right in product(*chunks):
        # Diagonal tiles compare a block with itself, so exclude self-pairs and mirrored duplicates.
        is_unique_pair = (left[:, None] < right) | ~is_left[right]
        if is_unique_pair.any():
            days, correlations = _correlate_pairwise(
                returns[left], returns[right], min_days
            )
            matches = np.nonzero(
                is_unique_pair & (days >= min_days) & (correlations >= threshold)
            )
            first, second = np.sort([left[matches[0]], right[matches[1]]], axis=0)
            yield _CorrelatedPairs(
                first,
                second,
                days[matches].astype(np.int64),
                np.clip(correlations[matches], -1, 1),
            )


def _correlate_pairwise(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and correlation for every pair of left and right series. Input NaNs mark missing dates."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    x = np.where(has_x, left - np.nanmedian(left, axis=1, keepdims=True), 0)
    y = np.where(has_y, right.T - np.nanmedian(right, axis=1), 0)
    days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    squares_x = days * ((x * x) @ has_y)
    squares_y = days * (has_x @ (y * y))
    scaled_var_x = squares_x - sum_x * sum_x
    scaled_var_y = squares_y - sum_y * sum_y
    is_unstable = (scaled_var_x < _MIN_RELIABLE_SPREAD * squares_x) | (
        scaled_var_y < _MIN_RELIABLE_SPREAD * squares_y
    )
    is_unstable &= days >= min_days
    with np.errstate(invalid="ignore", divide="ignore"):
        correlations = (days * (x @ y) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )
        for row in np.flatnonzero(is_unstable.any(axis=1)):
            correlations[row, is_unstable[row]] = _correlate_stable(
                left[row], right[is_unstable[row]]
            )
    return days, correlations


def _correlate_stable(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate `series` with each row of `others`, returning NaN where either is constant on their common dates."""
    common_mask = np.isfinite(series) & np.isfinite(others)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant series becomes exactly zero.
        shifted = values - values.min(
            axis=1, where=common_mask, initial=np.inf, keepdims=True
        )
        return np.where(
            common_mask,
            shifted - shifted.mean(axis=1, where=common_mask, keepdims=True),
            0,
        )

    dx = demean(np.broadcast_to(series, others.shape))
    dy = demean(others)
    return (dx * dy).sum(axis=1) / np.sqrt(
        (dx * dx).sum(axis=1) * (dy * dy).sum(axis=1)
    )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given undirected edges (`src`, `dst`)."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    return labels
