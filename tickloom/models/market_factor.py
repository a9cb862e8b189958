"""Estimate the market factor as the first principal component of daily returns.

The number of symbols is unbounded, but a year has at most 366 dates. The leading singular vector is
therefore computed from the date-by-date Gram matrix, which is aggregated across symbols on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.bars import trailing_period
from tickloom.operators.returns import daily_returns
from tickloom.session import checkpoint_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

_LOOKBACK_DAYS = 366


def market_factor(bars: DataFrame, as_of: date, min_returns: int = 40) -> DataFrame:
    """Return each symbol's `loading` on the first principal component of twelve months of standardised returns.

    Missing standardised returns are treated as 0. The loadings have unit L2 norm and a non-negative sum.
    """
    standardised = checkpoint_dataframe(_standardise_returns(bars, as_of, min_returns))
    weights = F.lit(_compute_date_weights(standardised))
    terms = F.zip_with(
        "ages", "scores", lambda days_ago, z_score: z_score * F.get(weights, days_ago)
    )
    loading = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return standardised.select(
        "symbol",
        F.array_size("ages").cast("bigint").alias("return_count"),
        loading.alias("loading"),
    )


def _standardise_returns(bars: DataFrame, as_of: date, min_returns: int) -> DataFrame:
    daily_return = F.col("daily_return")
    observation = F.struct(
        F.datediff(F.lit(as_of), "bar_date").alias("age"), daily_return
    )
    return (
        trailing_period(daily_returns(bars), "12mo", as_of)
        .groupBy("symbol")
        .agg(
            F.collect_list(observation).alias("points"),
            F.avg(daily_return).alias("mean"),
            F.stddev_pop(daily_return).alias("spread"),
        )
        .filter((F.array_size("points") >= min_returns) & (F.col("spread") > 0))
        .select(
            "symbol",
            F.col("points.age").alias("ages"),
            F.transform(
                "points.daily_return", lambda r: (r - F.col("mean")) / F.col("spread")
            ).alias("scores"),
        )
    )


def _compute_date_weights(standardised: DataFrame) -> np.ndarray:
    """Compute the per-date weights whose dot product with a symbol's z-scores gives its loading."""
    partial_sums = standardised.select("ages", "scores").mapInArrow(
        _sum_outer_products, "cell bigint, amount double"
    )
    entries = (
        partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    sums = np.zeros((_LOOKBACK_DAYS + 1, _LOOKBACK_DAYS))
    sums.flat[entries["cell"].to_numpy()] = entries["amount"].to_numpy()
    gram, date_totals = sums[:-1], sums[-1]
    if not gram.any():
        return np.zeros(_LOOKBACK_DAYS)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    weights = eigenvectors[:, -1] / np.sqrt(eigenvalues[-1])
    return weights if date_totals @ weights >= 0 else -weights


def _sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of one partition's Gram matrix, with per-date z-score sums as an extra last row."""
    sums = np.zeros((_LOOKBACK_DAYS + 1, _LOOKBACK_DAYS))
    for batch in batches:
        days_ago = batch["ages"]
        z_scores = np.zeros((len(batch), _LOOKBACK_DAYS))
        z_scores[
            days_ago.value_parent_indices().to_numpy(), days_ago.flatten().to_numpy()
        ] = (batch["scores"].flatten().to_numpy())
        sums[:-1] += z_scores.T @ z_scores
        sums[-1] += z_scores.sum(axis=0)
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch(
        [nonzero_indices, sums.flat[nonzero_indices]], names=["cell", "amount"]
    )
