"""Queries that run the append and upsert jobs and return the resulting core tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import bar_loads, profile_loads, quoting, tick_store
from tickloom.plans.context import (
    LOAD_ID,
    SYMBOL,
    create_store,
    read_quote_inputs,
    read_ticks,
    read_stored_rows,
)
from tickloom.sources import tables
from tickloom.sources.inputs import read_table
from tickloom.sources.store import Store


def append_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all stored ticks and return the tick log, with a surrogate key for each row."""
    store = create_store(spark)
    tick_store.append_ticks(read_ticks(spark, data_dir), store, LOAD_ID)
    return read_stored_rows(store, tables.TICK_LOG)


def append_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history documents and return the bar log, which stores all valid records by date."""
    return read_stored_rows(_build_history_store(spark, data_dir), tables.BAR_LOG)


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars from the history documents and return the latest record per symbol and timestamp."""
    return read_stored_rows(_build_history_store(spark, data_dir), tables.BARS)


def append_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the price requests and return the log of all valid quotes."""
    return read_stored_rows(_build_quote_store(spark, data_dir), tables.QUOTE_LOG)


def upsert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quotes for the price requests and return the latest quote per symbol and second."""
    return read_stored_rows(_build_quote_store(spark, data_dir), tables.QUOTES)


def append_multi_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the multi-symbol requests and return the log of all their valid quotes."""
    return read_stored_rows(
        _build_multi_quote_store(spark, data_dir), tables.MULTI_QUOTE_LOG
    )


def upsert_multi_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quotes for the multi-symbol requests and return the latest quote per symbol and second."""
    return read_stored_rows(
        _build_multi_quote_store(spark, data_dir), tables.MULTI_QUOTES
    )


def append_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company lookups and return the log of all profiles that satisfy the column length limits."""
    store = create_store(spark)
    profile_loads.load_profiles(
        read_table(spark, data_dir, "company_responses"), store, LOAD_ID
    )
    return read_stored_rows(store, tables.PROFILE_LOG)


def _build_history_store(spark: SparkSession, data_dir: str) -> Store:
    store = create_store(spark)
    bar_loads.load_history(
        read_table(spark, data_dir, "history_payloads"), store, LOAD_ID
    )
    return store


def _build_quote_store(spark: SparkSession, data_dir: str) -> Store:
    store = create_store(spark)
    quoting.process_price_requests(
        *read_quote_inputs(spark, data_dir), store, LOAD_ID, SYMBOL
    )
    return store


def _build_multi_quote_store(spark: SparkSession, data_dir: str) -> Store:
    store = create_store(spark)
    watchlists = read_table(spark, data_dir, "watchlists")
    quoting.process_multi_symbol_requests(
        *read_quote_inputs(spark, data_dir), watchlists, store, LOAD_ID
    )
    return store
