"""Request log parsing for the analysis service: defaults, argument validation and request counts per symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import market
from tickloom.operators.ordered import max_before, with_running_aggregates
from tickloom.operators.relational import join_dimension
from tickloom.operators.watchlists import members
from tickloom.session import checkpoint_dataframe

OK = "ok"
NO_DATA = "no_data"
BAD_REQUEST = "bad_request"

# Default watchlist for multi-symbol requests that specify no symbols.
DEFAULT_LIST = "multi_quote"


def symbol_requests(
    request_log: DataFrame, route: str, default_symbol: str, *arguments: Column
) -> DataFrame:
    """Return a single-symbol route's deduplicated requests: `request_id`, `requested_at`, `symbol` and arguments."""
    symbol = F.coalesce("tickers", F.lit(default_symbol)).alias("symbol")
    return (
        request_log.filter(F.col("route") == route)
        .select("request_id", "requested_at", symbol, *arguments)
        .distinct()
    )


def history_requests(
    request_log: DataFrame, default_symbol: str = market.DEFAULT_SYMBOL
) -> DataFrame:
    """Return history requests with their `as_of` date, `period`, `bar_interval` and an `is_valid` flag."""
    period = F.coalesce("period", F.lit(market.DEFAULT_PERIOD)).alias("period")
    interval = F.coalesce("bar_interval", F.lit(market.DEFAULT_INTERVAL)).alias(
        "bar_interval"
    )
    is_valid = F.col("period").isin(*market.PERIODS) & F.col("bar_interval").isin(
        *market.BAR_INTERVALS
    )
    requests = symbol_requests(
        request_log, "historical", default_symbol, period, interval
    )
    return requests.withColumns(
        {"as_of": F.to_date("requested_at"), "is_valid": is_valid}
    )


def forecast_requests(
    request_log: DataFrame, default_symbol: str = market.DEFAULT_SYMBOL
) -> DataFrame:
    """Return forecast requests with their `as_of` date and `days`, which is valid from 1 to 9999."""
    raw_days = F.coalesce("forecast_days", F.lit(str(market.DEFAULT_FORECAST_DAYS)))
    days = (
        F.when(raw_days.rlike(r"^\d{1,4}\z"), raw_days.try_cast("int"))
        .otherwise(0)
        .alias("days")
    )
    requests = symbol_requests(request_log, "predict", default_symbol, days)
    return requests.withColumns(
        {"as_of": F.to_date("requested_at"), "is_valid": F.col("days") > 0}
    )


def multi_symbol_requests(request_log: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Explode each multi-symbol request into one row per distinct symbol."""
    requests = (
        request_log.filter(F.col("route") == "multiple")
        .select("request_id", "requested_at", "tickers")
        .distinct()
        .withColumn("list_name", F.when(F.isnull("tickers"), DEFAULT_LIST))
    )
    symbols = F.coalesce(_parse_symbol_list(), F.array("symbol"))
    return (
        join_dimension(requests, members(watchlists, DEFAULT_LIST), ["list_name"])
        .select("request_id", "requested_at", F.explode(symbols).alias("symbol"))
        .filter(F.isnotnull("symbol"))
    )


def join_as_of(requests: DataFrame, fetches: DataFrame, value: Column) -> DataFrame:
    """Add `known`: the maximum `value` among the symbol's rows with `fetched_at` at or before `requested_at`.

    This as-of join unions requests with fetches and takes a running maximum in time order, which avoids
    a many-to-many join between a hot symbol's requests and fetches.
    """
    event_time = F.col("fetched_at").alias("requested_at")
    max_per_timestamp = fetches.groupBy("symbol", event_time).agg(
        F.max(value).alias("fetched")
    )
    events = checkpoint_dataframe(
        requests.unionByName(max_per_timestamp, allowMissingColumns=True)
    )
    # Fetches have a null request ID, so they sort before requests with the same timestamp.
    with_running_max = with_running_aggregates(
        events,
        ["symbol"],
        ["requested_at", "request_id"],
        known=max_before(F.col("fetched")),
    )
    return with_running_max.filter(F.isnotnull("request_id")).drop("fetched")


def request_status(has_data: Column) -> Column:
    """Derive a request's `status` from its `is_valid` column and `has_data`."""
    return (
        F.when(~F.col("is_valid"), BAD_REQUEST)
        .when(has_data, OK)
        .otherwise(NO_DATA)
        .alias("status")
    )


def no_data_message() -> Column:
    """Build the error message for a `symbol` with no data."""
    return F.concat(F.lit("No data found for ticker "), "symbol")


def popular_symbols(request_log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the symbols that account for at least `min_share` of all symbol mentions in requests.

    Counts are partially aggregated before the shuffle and need one row per symbol, so they are exact, not sketched.
    """
    requested_symbols = F.when(
        F.col("route") == "multiple", _parse_symbol_list()
    ).otherwise(F.array("tickers"))
    counts = (
        request_log.filter(F.col("tickers") != "")
        .select("request_id", "route", "tickers")
        .distinct()
        .select(F.explode(F.array_remove(requested_symbols, "")).alias("symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("mention_estimate"))
    )
    total = counts.agg(F.sum("mention_estimate")).scalar()
    return counts.withColumn("total_mentions", total).filter(
        F.col("mention_estimate") / F.col("total_mentions") >= min_share
    )


def _parse_symbol_list() -> Column:
    """Split `tickers` on commas and deduplicate, without trimming or normalizing case."""
    return F.array_distinct(F.split("tickers", ","))
