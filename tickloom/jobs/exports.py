"""File exports for clients and the dashboard. Documents are written as JSON Lines, one document per line."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.market import (
    DEFAULT_FORECAST_DAYS,
    DEFAULT_INTERVAL,
    DEFAULT_PERIOD,
    DEFAULT_SYMBOL,
    INTRADAY_INTERVALS,
)
from tickloom.operators import documents
from tickloom.operators.bars import close_series, current_bars
from tickloom.operators.forecast import explode_predictions
from tickloom.operators.profiles import current_profiles, profiles_as_of
from tickloom.operators.quotes import quotes_as_of
from tickloom.operators.requests import (
    OK,
    history_requests,
    multi_symbol_requests,
    symbol_requests,
)
from tickloom.operators.watchlists import Symbols, filter_by_symbols
from tickloom.session import cached, checkpoint_dataframe, run_concurrently
from tickloom.sources.loads import LoadFolder
from tickloom.sources.store import Store
from tickloom.sources.views import read_logged_bars

_FORECAST_FIELDS = (
    "ticker string, predictions array<struct<date date, predicted_close double>>"
)


def export_history(
    bars: DataFrame,
    as_of: date,
    output: str,
    load: str,
    period: str = DEFAULT_PERIOD,
    interval: str = DEFAULT_INTERVAL,
) -> DataFrame:
    """Write each symbol's history document to `output`, and return the documents with their summaries."""
    histories = checkpoint_dataframe(
        documents.history_documents(bars, as_of, period, interval)
    )
    _write_documents(histories, output, load)
    return histories


def export_stored_history(store: Store, output: str, load: str) -> DataFrame:
    """Write each symbol's full daily history from the store's bar log to `output`, and return those bars."""
    bars = checkpoint_dataframe(current_bars(read_logged_bars(store)))
    _write_documents(documents.history_documents(bars, date.max, "max"), output, load)
    return bars


def export_intraday_history(
    ticks: DataFrame,
    as_of: date,
    output: str,
    load: str,
    period: str = DEFAULT_PERIOD,
    intervals: Sequence[str] = INTRADAY_INTERVALS,
) -> DataFrame:
    """Write a history document per symbol and intraday interval to `output`, and return them with their summaries."""
    histories = checkpoint_dataframe(
        documents.intraday_documents(ticks, as_of, period, intervals)
    )
    _write_documents(histories, output, load)
    return histories


def export_history_responses(
    request_log: DataFrame,
    bars: DataFrame,
    output: str,
    load: str,
    default_symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Write one document per history request, tagged with its `request_id`, and return the response index.

    Under `output`, histories go to `documents`, all other responses to `errors` and the summaries to `index`.
    """
    spark = request_log.sparkSession
    requests = history_requests(request_log, default_symbol)
    with cached(documents.build_history_responses(requests, bars)) as responses:
        summaries = documents.build_history_index(requests, responses)
        index, *_ = run_concurrently(
            spark,
            lambda: LoadFolder(spark, f"{output}/index").export(
                load, summaries.drop("document")
            ),
            lambda: _write_responses(
                documents.join_history_documents(requests, responses),
                f"{output}/documents",
                load,
            ),
            lambda: _write_responses(
                summaries.filter(F.col("status") != OK), f"{output}/errors", load
            ),
        )
    return index


def export_service_responses(
    request_log: DataFrame,
    fetched_bars: DataFrame,
    company_responses: DataFrame,
    watchlists: DataFrame,
    output: str,
    load: str,
    default_symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Write a line with the `request_id` and `answer` of each price, multi-symbol and company information request.

    Each response uses the data fetched as of the request time. Returns the documents with their counts.
    """
    quote_requests = symbol_requests(request_log, "price", default_symbol).union(
        multi_symbol_requests(request_log, watchlists)
    )
    quotes = quotes_as_of(
        quote_requests, fetched_bars, current_profiles(company_responses)
    )
    profiles = profiles_as_of(
        symbol_requests(request_log, "info", default_symbol), company_responses
    )
    requests = (
        request_log.filter(F.col("route").isin("price", "multiple", "info"))
        .select("request_id", "route")
        .distinct()
    )
    responses = checkpoint_dataframe(
        documents.build_service_responses(requests, quotes, profiles)
    )
    # Nest the response to avoid key collisions, since a multi-symbol response can have arbitrary keys.
    json_line = F.format_string(
        '{"request_id":%d,"answer":%s}', "request_id", "document"
    )
    _write_documents(responses.withColumn("document", json_line), output, load)
    return responses


def export_forecasts(
    bars: DataFrame,
    as_of: date,
    output: str,
    load: str,
    days: int = DEFAULT_FORECAST_DAYS,
) -> DataFrame:
    """Write each symbol's forecast document to `output`, and return the written predictions as rows."""
    exported_documents = _write_documents(
        documents.forecast_documents(bars, as_of, days), output, load
    )
    forecasts = exported_documents.select(
        F.from_json("document", _FORECAST_FIELDS).alias("forecast")
    )
    return explode_predictions(
        forecasts.select(
            F.col("forecast.ticker").alias("symbol"), "forecast.predictions"
        )
    )


def export_snapshots(
    bars: DataFrame,
    profiles: DataFrame,
    as_of: date,
    output: str,
    load: str,
    watchlist: Symbols = None,
) -> DataFrame:
    """Write one nested Parquet row of dashboard data per symbol, then read back and return the rows."""
    snapshots = documents.symbol_snapshots(
        filter_by_symbols(bars, watchlist), profiles, as_of
    )
    return LoadFolder(bars.sparkSession, output).export(load, snapshots)


def export_close_series(bars: DataFrame, output: str, load: str) -> DataFrame:
    """Write the chart series clustered by symbol and sorted by date, then read back and return the rows."""
    return LoadFolder(bars.sparkSession, output).export(load, close_series(bars))


def _write_responses(responses: DataFrame, output: str, load: str) -> None:
    document_with_id = F.concat(
        F.lit('{"request_id":'),
        "request_id",
        F.lit(","),
        F.substr("document", F.lit(2)),
    )
    _write_documents(responses.withColumn("document", document_with_id), output, load)


def _write_documents(df: DataFrame, output: str, load: str) -> DataFrame:
    return LoadFolder(df.sparkSession, output, "text").export(
        load, df.select("document")
    )
