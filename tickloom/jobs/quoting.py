"""Resolve logged price requests to point-in-time quotes and save the quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.market import DEFAULT_SYMBOL
from tickloom.operators.quotes import quotes_as_of, successful_quotes
from tickloom.operators.requests import NO_DATA, multi_symbol_requests, symbol_requests
from tickloom.operators.validation import (
    QUOTE_CONSTRAINTS,
    get_valid_rows,
    validate_rows,
)
from tickloom.session import checkpoint_dataframe, run_concurrently
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    MULTI_QUOTE_LOG,
    MULTI_QUOTES,
    QUOTE_LOG,
    QUOTES,
    TableSpec,
    with_origin_columns,
)


def process_price_requests(
    request_log: DataFrame,
    fetched_bars: DataFrame,
    profiles: DataFrame,
    store: Store,
    load_name: str,
    default_symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Resolve single-symbol requests and save the quotes. Each result's `status` is `appended`, `rejected` or `no_data`."""
    results = checkpoint_dataframe(
        quotes_as_of(
            symbol_requests(request_log, "price", default_symbol),
            fetched_bars,
            profiles,
        )
    )
    _save_quotes(results, store, QUOTE_LOG, QUOTES, load_name)
    status = (
        F.when(F.isnotnull("error"), NO_DATA)
        .when(QUOTE_CONSTRAINTS.broken().isNotNull(), "rejected")
        .otherwise("appended")
    )
    return results.withColumn("status", status).drop("error")


def process_multi_symbol_requests(
    request_log: DataFrame,
    fetched_bars: DataFrame,
    profiles: DataFrame,
    watchlists: DataFrame,
    store: Store,
    load_name: str,
) -> DataFrame:
    """Resolve each symbol in every multi-symbol request to a quote or an `error`, and save the quotes."""
    results = checkpoint_dataframe(
        quotes_as_of(
            multi_symbol_requests(request_log, watchlists), fetched_bars, profiles
        )
    )
    _save_quotes(results, store, MULTI_QUOTE_LOG, MULTI_QUOTES, load_name)
    return results


def _save_quotes(
    results: DataFrame,
    store: Store,
    log_table: TableSpec,
    keyed_table: TableSpec,
    load_name: str,
) -> None:
    """Append valid quotes to the log table, quarantine invalid ones, and upsert both into the keyed table."""
    row_id = F.concat_ws(":", F.lit(load_name), "request_id", "symbol")
    quotes = validate_rows(
        with_origin_columns(successful_quotes(results), "request_id"), QUOTE_CONSTRAINTS
    )
    run_concurrently(
        store.spark,
        lambda: store.quarantine(log_table.name, load_name, quotes),
        lambda: store[log_table].write(
            load_name, get_valid_rows(quotes).withColumn("id", row_id)
        ),
        lambda: store[keyed_table].write(load_name, quotes),
    )
