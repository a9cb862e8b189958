"""Market data constants: vendors, topics, periods, intervals, collection hours and watchlists."""

from __future__ import annotations

from collections.abc import Collection, Iterable

# Vendor names, as stored in a tick's `source`.
ALPHA_VANTAGE = "Alpha Vantage"
YAHOO_FINANCE = "Yahoo Finance"

LIVE_TOPIC = "stock-data"
BACKFILL_TOPIC = "historical-data"

# Trailing periods. Short periods are measured in bars per symbol, the rest in calendar months; `max` is unbounded.
PERIOD_BARS = {"1d": 1, "5d": 5}
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "12mo": 12, "1y": 12, "5y": 60}
PERIODS = (*PERIOD_BARS, *PERIOD_MONTHS, "max")

# Intervals for aggregating ticks into bars (with lengths in minutes) and for resampling daily bars.
TICK_INTERVAL_MINUTES = {
    "1m": 1,
    "2m": 2,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "60m": 60,
    "90m": 90,
    "1h": 60,
    "1d": 1440,
}
INTRADAY_INTERVALS = tuple(
    interval for interval in TICK_INTERVAL_MINUTES if interval != "1d"
)
BAR_INTERVALS = ("1d", "5d", "1wk", "1mo", "3mo")

# Defaults for omitted request arguments.
DEFAULT_SYMBOL = "AAPL"
DEFAULT_PERIOD = "1mo"
DEFAULT_INTERVAL = "1d"
DEFAULT_FORECAST_DAYS = 5
DEFAULT_CURRENCY = "USD"

# Collection runs on weekdays from 09:00 (inclusive) to 17:00 (exclusive). Indices are polled less often.
OPENING_HOUR = 9
CLOSING_HOUR = 17
STOCK_POLL_SECONDS = 5 * 60
INDEX_POLL_SECONDS = 15 * 60
INDEX_PREFIX = "^"

# The built-in watchlists, as space-separated symbols.
PRESET_WATCHLISTS = {
    "multi_quote": "AAPL MSFT GOOGL",
    "manual": "AAPL MSFT GOOGL AMZN TSLA",
    "scheduled": "AAPL MSFT GOOGL AMZN TSLA META NVDA",
    "indices": "^GSPC ^DJI ^IXIC ^RUT",
    "dashboard": (
        "AAPL GOOGL AMZN MSFT TSLA NVDA META NFLX SPY AMD INTC BA DIS PYPL SNAP TSM V MA VZ "
        "WMT PG KO PEP MCD BABA ORCL GE LMT CSCO IBM AMAT CAT CVX XOM GM F T"
    ),
}


def validate_choices(
    kind: str, values: Iterable[str], choices: Collection[str]
) -> None:
    """Raise `ValueError` if any value is not in `choices`."""
    unknown = [value for value in values if value not in choices]
    if unknown:
        raise ValueError(
            f"unknown {kind} {unknown[0]!r}; expected one of {', '.join(choices)}"
        )
