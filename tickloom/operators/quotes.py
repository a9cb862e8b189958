"""Quotes derived from bars: the close price, the change since the open and the company's currency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import is_finite, change_since_open
from tickloom.functions.times import floor_time
from tickloom.market import DEFAULT_CURRENCY
from tickloom.operators.bars import last_bar
from tickloom.operators.relational import join_dimension
from tickloom.operators.requests import no_data_message, join_as_of

QUOTE_COLUMNS = ("price", "change", "change_percent", "currency")


def latest_quotes(bars: DataFrame, profiles: DataFrame, as_of: date) -> DataFrame:
    """Return each symbol's quote from its latest bar on or before `as_of`."""
    latest_bars = last_bar(bars.filter(F.col("bar_date") <= as_of))
    return _build_quotes(latest_bars, profiles).select(
        "symbol", "bar_date", *QUOTE_COLUMNS
    )


def quotes_as_of(
    requests: DataFrame, fetched_bars: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return a quote for each request from the bars fetched by request time, or an `error` if there were none."""
    valid_bars = fetched_bars.filter(is_finite(F.col("close")))
    matched = join_as_of(
        requests, valid_bars, F.struct("bar_date", "bar_id", "open", "close")
    ).select(
        "request_id",
        "symbol",
        floor_time(F.col("requested_at"), 1).alias("ts"),
        "known.*",
    )
    error = F.when(F.isnull("price"), no_data_message()).alias("error")
    return _build_quotes(matched, profiles).select(
        "request_id", "symbol", "ts", *QUOTE_COLUMNS, error
    )


def successful_quotes(quotes: DataFrame) -> DataFrame:
    """Filter the output of `quotes_as_of` to rows without an error."""
    return quotes.filter(F.isnull("error")).drop("error")


def quote_columns(
    open_price: Column, close: Column, currency: Column
) -> dict[str, Column]:
    """Build the quote column expressions for a bar. All are null if the bar is missing."""
    quote_currency = F.when(
        close.isNotNull(), F.coalesce(currency, F.lit(DEFAULT_CURRENCY))
    )
    return {
        "price": close,
        **change_since_open(open_price, close),
        "currency": quote_currency,
    }


def _build_quotes(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    with_currency = join_dimension(
        bars, profiles.select("symbol", "currency"), ["symbol"]
    )
    return with_currency.withColumns(
        quote_columns(F.col("open"), F.col("close"), F.col("currency"))
    )
