"""Formatted text for the dashboard's tables and cards, computed for all symbols at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import display
from tickloom.functions.prices import direction
from tickloom.market import DEFAULT_CURRENCY
from tickloom.operators.bars import PRICE_COLUMNS, bar_changes
from tickloom.operators.profiles import PROFILE_COLUMNS
from tickloom.operators.relational import join_dimension


def history_report(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Format each bar's date, prices in the company's currency, change and volume. Missing values yield no text."""
    currency = F.col("currency")
    amount_text = display.format_currency(F.col("abs_change"), currency)
    with_currency = join_dimension(
        bar_changes(bars), profiles.select("symbol", "currency"), ["symbol"]
    )
    return with_currency.withColumn(
        "currency", display.text_or_default(currency, DEFAULT_CURRENCY)
    ).select(
        "symbol",
        "bar_date",
        F.date_format("bar_date", "MMM d, yyyy").alias("date_text"),
        *(
            display.format_currency(F.col(name), currency).alias(f"{name}_text")
            for name in PRICE_COLUMNS
        ),
        display.format_price_change(
            F.col("change"), amount_text, F.col("change_percent")
        ).alias("change_text"),
        display.compact_volume(F.col("volume")).alias("volume_text"),
    )


def quote_report(quotes: DataFrame) -> DataFrame:
    """Add the price card columns to each quote: `price_text`, `direction` and `change_text`."""
    change = F.col("change")
    return quotes.withColumns(
        {
            "price_text": F.concat(
                display.two_decimals(F.col("price")), F.lit(" "), "currency"
            ),
            "direction": direction(change),
            "change_text": display.format_price_change(
                change, display.two_decimals(change), F.col("change_percent")
            ),
        }
    )


def profile_report(lookups: DataFrame) -> DataFrame:
    """Format the company panel for each symbol in the parsed lookups, using defaults if no lookup succeeded."""
    successful_id = F.when(F.isnull("reason"), F.col("response_id"))
    profiles = lookups.groupBy("symbol").agg(
        F.max_by(F.struct(*PROFILE_COLUMNS), successful_id).alias("profile")
    )
    market_cap = F.col("market_cap")
    employees = F.col("employees")
    market_cap_text = F.concat(
        F.lit("$"), display.two_decimals(market_cap / 1e9), F.lit(" billion")
    )
    return profiles.select("symbol", "profile.*").select(
        "symbol",
        *(
            display.text_or_default(F.col(name)).alias(name)
            for name in ("name", "sector", "industry", "country", "website")
        ),
        display.text_or_default(
            F.col("description"), "No description available."
        ).alias("description"),
        display.text_or_default(F.when(market_cap != 0, market_cap_text)).alias(
            "market_cap_text"
        ),
        display.text_or_default(
            F.when(employees != 0, F.format_number(employees, 0))
        ).alias("employees_text"),
    )


def forecast_report(forecasts: DataFrame) -> DataFrame:
    """Format the forecast table. Prices use a dollar sign regardless of the company's currency."""
    return forecasts.select(
        "symbol",
        "horizon",
        F.col("forecast_date").cast("string").alias("date_text"),
        F.concat(F.lit("$"), display.settled_cents(F.col("predicted_close"))).alias(
            "price_text"
        ),
    )
