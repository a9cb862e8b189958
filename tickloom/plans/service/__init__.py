"""Queries that build the analysis service's responses and the dashboard's data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import exports, quoting
from tickloom.market import DEFAULT_FORECAST_DAYS
from tickloom.operators import documents, forecast, profiles, quotes, reports, requests
from tickloom.operators.relational import latest_per_key
from tickloom.plans.context import (
    AS_OF,
    LOAD_ID,
    SYMBOL,
    create_store,
    read_bars,
    read_profiles,
    read_quote_inputs,
)
from tickloom.session import new_temp_path
from tickloom.sources.inputs import read_table


def history_request_job(
    spark: SparkSession, data_dir: str, default_symbol: str = SYMBOL
) -> DataFrame:
    """Write a history or error document for each history request and return a summary of each response."""
    request_log = read_table(spark, data_dir, "api_requests")
    return exports.export_history_responses(
        request_log,
        read_bars(spark, data_dir),
        new_temp_path(spark),
        LOAD_ID,
        default_symbol,
    )


def price_quote_job(
    spark: SparkSession, data_dir: str, default_symbol: str = SYMBOL
) -> DataFrame:
    """Build and store a quote for each price request. Return each response and whether its quote was logged."""
    return quoting.process_price_requests(
        *read_quote_inputs(spark, data_dir),
        create_store(spark),
        LOAD_ID,
        default_symbol,
    )


def multi_quote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a quote for each symbol in each multi-symbol request. Return each quote or error."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return quoting.process_multi_symbol_requests(
        *read_quote_inputs(spark, data_dir), watchlists, create_store(spark), LOAD_ID
    )


def service_answers_job(
    spark: SparkSession, data_dir: str, default_symbol: str = SYMBOL
) -> DataFrame:
    """Write and return the JSON response to each price, multi-symbol and company information request."""
    table_names = "api_requests", "daily_bars", "company_responses", "watchlists"
    inputs = (read_table(spark, data_dir, name) for name in table_names)
    return exports.export_service_responses(
        *inputs, new_temp_path(spark), LOAD_ID, default_symbol
    )


def forecast_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_FORECAST_DAYS,
) -> DataFrame:
    """Write each symbol's forecast document and read back the predictions."""
    return exports.export_forecasts(
        read_bars(spark, data_dir), as_of, new_temp_path(spark), LOAD_ID, days
    )


def dashboard_snapshot_job(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write each symbol's dashboard snapshot and read back its key metrics."""
    bars = read_bars(spark, data_dir)
    companies = read_profiles(spark, data_dir)
    last_prediction = F.element_at("predictions", -1)
    return exports.export_snapshots(
        bars, companies, as_of, new_temp_path(spark), LOAD_ID
    ).select(
        "symbol",
        F.array_size("bars.bar_date").cast("bigint").alias("bar_count"),
        F.col("quote.bar_date").alias("last_date"),
        *(f"quote.{name}" for name in quotes.QUOTE_COLUMNS),
        "profile.name",
        "profile.sector",
        "profile.market_cap",
        last_prediction["date"].alias("forecast_date"),
        last_prediction["predicted_close"].alias("predicted_close"),
    )


def history_documents(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write and return one JSON document per symbol with its last month of daily bars."""
    return exports.export_history(
        read_bars(spark, data_dir), as_of, new_temp_path(spark), LOAD_ID
    )


def intraday_history_documents(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write and return one JSON document per symbol and intraday interval, covering the last month of ticks."""
    return exports.export_intraday_history(
        read_table(spark, data_dir, "stored_ticks"),
        as_of,
        new_temp_path(spark),
        LOAD_ID,
    )


def forecast_documents(
    spark: SparkSession, data_dir: str, default_symbol: str = SYMBOL
) -> DataFrame:
    """Build the response to each forecast request from the bars up to the request date."""
    forecast_requests = requests.forecast_requests(
        read_table(spark, data_dir, "api_requests"), default_symbol
    )
    return documents.answer_forecast_requests(
        forecast_requests, read_bars(spark, data_dir)
    )


def company_info_answers(
    spark: SparkSession, data_dir: str, default_symbol: str = SYMBOL
) -> DataFrame:
    """Return the profile for each company information request, as of the request time."""
    info_requests = requests.symbol_requests(
        read_table(spark, data_dir, "api_requests"), "info", default_symbol
    )
    return profiles.profiles_as_of(
        info_requests, read_table(spark, data_dir, "company_responses")
    )


def approx_popular_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 0.5% of all symbol occurrences in requests."""
    return requests.popular_symbols(read_table(spark, data_dir, "api_requests"))


def latest_quotes(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the latest quote for each symbol, in its company's currency."""
    return quotes.latest_quotes(
        read_bars(spark, data_dir), read_profiles(spark, data_dir), as_of
    )


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's history table, including dates whose latest fetch has no valid close."""
    latest_fetches = latest_per_key(
        read_table(spark, data_dir, "daily_bars"), ["symbol", "bar_date"], ["bar_id"]
    )
    return reports.history_report(latest_fetches, read_profiles(spark, data_dir))


def quote_report(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Build the dashboard's price cards."""
    return reports.quote_report(latest_quotes(spark, data_dir, as_of)).drop("currency")


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's company panels."""
    return reports.profile_report(
        profiles.parse_lookups(read_table(spark, data_dir, "company_responses"))
    )


def forecast_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the dashboard's five-day forecast tables."""
    return reports.forecast_report(
        forecast.forecast_close(read_bars(spark, data_dir), as_of)
    )
