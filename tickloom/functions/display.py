"""Number formatting for the dashboard, using the US English locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.prices import is_finite
from tickloom.functions.tokens import map_lookup

NOT_AVAILABLE = "N/A"

# Currency signs. Any other currency is shown as its code and a space.
CURRENCY_SIGNS = {"USD": "$", "EUR": "€", "GBP": "£", "CAD": "CA$", "JPY": "¥"}
CURRENCIES_WITHOUT_CENTS = ("JPY",)


def two_decimals(value: Column) -> Column:
    """Format a double's exact value to two decimals, ties away from zero: 1.005 gives 1.00 and 0.125 gives 0.13."""
    abs_value = F.abs(value)
    # format_number rounds the exact value but uses half-even rounding. Only odd multiples of 1/8 are exact ties.
    digits = F.when(
        abs_value * 8 % 2 == 1, F.format_string("%.2f", abs_value)
    ).otherwise(F.call_function("format_number", abs_value, F.lit("0.00")))
    return F.when(is_finite(value), F.concat(_sign_prefix(value), digits))


def settled_cents(value: Column) -> Column:
    """Format a computed price to two decimals, first rounding to eight to remove floating-point noise."""
    formatted = F.round(value.try_cast("decimal(38,8)"), 2).cast("string")
    return F.coalesce(formatted, two_decimals(value))


def format_currency(value: Column, currency: Column) -> Column:
    """Format an amount with its currency sign and thousands separators, such as `-$1,204.50`."""
    prefix = F.coalesce(
        map_lookup(currency, CURRENCY_SIGNS), F.concat(currency, F.lit(" "))
    )
    abs_value = F.abs(value)
    # The cast rounds as format_string does, half up from the shortest decimal form, and is much faster.
    digits = (
        F.when(
            currency.isin(*CURRENCIES_WITHOUT_CENTS),
            F.format_string("%,.0f", abs_value),
        )
        .when(abs_value < 999, abs_value.cast("decimal(5,2)").cast("string"))
        .otherwise(F.format_string("%,.2f", abs_value))
    )
    return F.when(is_finite(value), F.concat(_sign_prefix(value), prefix, digits))


def compact_volume(volume: Column) -> Column:
    """Format a share count in compact notation, such as `2.50M`, `1.00K` or `999`."""
    return (
        F.when(volume >= 1_000_000, F.concat(two_decimals(volume / 1e6), F.lit("M")))
        .when(volume >= 1_000, F.concat(two_decimals(volume / 1e3), F.lit("K")))
        .otherwise(volume.cast("string"))
    )


def format_price_change(
    change: Column, amount_text: Column, change_percent: Column
) -> Column:
    """A move such as `▼ $1.50 (-12.00%)`; null if the amount or the percentage is unknown."""
    arrow = F.when(change < 0, "▼ ").otherwise("▲ ")
    return F.concat(
        arrow, amount_text, F.lit(" ("), two_decimals(change_percent), F.lit("%)")
    )


def text_or_default(value: Column, default: str | None = NOT_AVAILABLE) -> Column:
    """Return the string, or the default if it is null or empty."""
    return F.when(value != "", value).otherwise(default)


def _sign_prefix(value: Column) -> Column:
    return F.when(value < 0, "-").otherwise("")
