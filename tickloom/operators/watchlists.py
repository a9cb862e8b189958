"""Watchlists: named symbol lists represented as DataFrames of `list_name` and `symbol`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.market import PRESET_WATCHLISTS
from tickloom.operators.relational import join_dimension

# A short sequence of symbols, a DataFrame with a `symbol` column, or None for no filter.
Symbols = Sequence[str] | DataFrame | None


def preset_watchlists(spark: SparkSession) -> DataFrame:
    """Return the built-in watchlists, for deployments without a watchlist table."""
    entries = [
        (name, symbol)
        for name, symbols in PRESET_WATCHLISTS.items()
        for symbol in symbols.split()
    ]
    return spark.createDataFrame(entries, "list_name string, symbol string")


def members(watchlists: DataFrame, *list_names: str) -> DataFrame:
    """Return the distinct entries of the given watchlists, or of all watchlists if none are given."""
    selected_lists = (
        watchlists.filter(F.col("list_name").isin(*list_names))
        if list_names
        else watchlists
    )
    return selected_lists.select("list_name", "symbol").distinct()


def select_watchlist(
    df: DataFrame, watchlists: DataFrame, *list_names: str
) -> DataFrame:
    """Join to the watchlists on `symbol`, returning each row once per matching list with its `list_name`."""
    return join_dimension(
        df, members(watchlists, *list_names), ["symbol"], "inner"
    ).select("list_name", *df.columns)


def filter_by_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter rows to the given symbols, or return all rows if `symbols` is None."""
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return join_dimension(
            df, symbols.select("symbol"), ["symbol"], "left_semi"
        ).select(*df.columns)
    if isinstance(symbols, str):
        raise TypeError("symbols must be a list of symbols, not one string")
    return df.filter(F.col("symbol").isin(*symbols))
