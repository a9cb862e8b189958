"""Build nested client responses: histories, quotes, profiles, forecasts and dashboard snapshots.

A document holds the current bars of one symbol, at most one per date, so its size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.payloads import to_json_document
from tickloom.functions.prices import finite
from tickloom.functions.times import period_bar_limit, period_cutoff
from tickloom.market import (
    DEFAULT_FORECAST_DAYS,
    DEFAULT_INTERVAL,
    DEFAULT_PERIOD,
    INTRADAY_INTERVALS,
    PERIOD_BARS,
    PERIODS,
    validate_choices,
)
from tickloom.operators import forecast
from tickloom.operators.bars import (
    ACTION_KEYS,
    PRICE_KEYS,
    with_bar_index,
    resample_bars,
    roll_up_bars,
    trailing_period,
)
from tickloom.operators.profiles import PROFILE_COLUMNS
from tickloom.operators.quotes import QUOTE_COLUMNS, quote_columns
from tickloom.operators.relational import (
    with_columns_once,
    fan_out_responses,
    join_dimension,
)
from tickloom.operators.requests import no_data_message, request_status
from tickloom.operators.tick_stats import resample_ticks

_BAR_VALUE_COLUMNS = (*PRICE_KEYS, "volume", *ACTION_KEYS)
# Requests with the same values in these columns share one response.
_QUERY_KEYS = ("symbol", "as_of", "period", "bar_interval")
_SPAN_COLUMNS = ("first_date", "last_date", "last_close")
_SERIES_KEYS = ("symbol", "bar_interval")
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def history_documents(
    bars: DataFrame,
    as_of: date,
    period: str = DEFAULT_PERIOD,
    interval: str = DEFAULT_INTERVAL,
) -> DataFrame:
    """Serialize each symbol's bars for the period as one JSON `document`, readable by `parse_bar_records`."""
    records = trailing_period(bars, period, as_of)
    if interval != "1d":
        records = resample_bars(records, [interval]).withColumnRenamed(
            "bucket_start", "bar_date"
        )
    return records.groupBy("symbol").agg(
        F.count("*").alias("record_count"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        _history_document(F.lit(period), F.lit(interval), "bar_date"),
    )


def intraday_documents(
    ticks: DataFrame,
    as_of: date,
    period: str = DEFAULT_PERIOD,
    intervals: Sequence[str] = INTRADAY_INTERVALS,
) -> DataFrame:
    """Resample the period's ticks into bars and return one JSON `document` per symbol and interval.

    The 1d and 5d periods count only dates on which the symbol has ticks. Document size is bounded by the
    number of time buckets.
    """
    validate_choices("period", [period], PERIODS)
    validate_choices("interval", intervals, INTRADAY_INTERVALS)
    tick_date = F.col("ts").cast("date")
    cutoff = period_cutoff(F.lit(period), F.lit(as_of))
    bars = resample_ticks(
        ticks.filter((tick_date <= as_of) & (cutoff.isNull() | (tick_date > cutoff))),
        intervals,
    )
    if period in PERIOD_BARS:
        date_rank = F.dense_rank().over(
            Window.partitionBy(*_SERIES_KEYS).orderBy(F.to_date("bucket_start").desc())
        )
        bars = bars.withColumn("recency", date_rank).filter(
            F.col("recency") <= PERIOD_BARS[period]
        )
    series = bars.withColumns(dict.fromkeys(ACTION_KEYS, F.lit(0.0))).groupBy(
        *_SERIES_KEYS
    )
    return series.agg(
        F.count("*").alias("record_count"),
        F.min("bucket_start").alias("first_ts"),
        F.max("bucket_start").alias("last_ts"),
        F.max_by("close", "bucket_start").alias("last_close"),
        _history_document(F.lit(period), F.col("bar_interval"), "bucket_start"),
    )


def build_history_responses(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Build the `document` and its summary for each distinct history query that matches any bars.

    Requests are deduplicated, so even a hot symbol has at most one query per period, interval and day.
    """
    queries = requests.filter("is_valid").select(*_QUERY_KEYS).distinct()
    records = roll_up_bars(
        _select_requested_bars(queries, bars), [*_QUERY_KEYS, *_SPAN_COLUMNS]
    )
    document = _history_document(F.col("period"), F.col("bar_interval"), "bucket_start")
    return records.groupBy(*_QUERY_KEYS, *_SPAN_COLUMNS).agg(
        F.count("*").alias("record_count"), document
    )


def build_history_index(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each history request's `status` and response summary, plus an error `document` if it is not ok."""
    has_response = F.isnotnull("record_count")
    error_message = F.when(F.col("is_valid"), no_data_message()).otherwise(
        F.format_string(
            "Unsupported period '%s' or interval '%s'", "period", "bar_interval"
        )
    )
    return join_dimension(requests, responses.drop("document"), _QUERY_KEYS).select(
        "request_id",
        "symbol",
        request_status(has_response),
        F.zeroifnull("record_count").alias("record_count"),
        *_SPAN_COLUMNS,
        F.when(
            ~has_response,
            to_json_document(_ticker_column(), error_message.alias("error")),
        ).alias("document"),
    )


def join_history_documents(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the `request_id` and `document` of each history request that has a response."""
    matched = fan_out_responses(
        requests.filter("is_valid"),
        responses.select(*_QUERY_KEYS, "document"),
        _QUERY_KEYS,
        "inner",
    )
    return matched.select("request_id", "document")


def build_service_responses(
    requests: DataFrame, quotes: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build the JSON `document` and symbol and error counts per `request_id` on the price, multiple or info `route`.

    `quotes` and `profiles` have one row per request and symbol, as returned by `quotes_as_of` and `profiles_as_of`.
    A multi-symbol request gets an object keyed by symbol, so its size is bounded by the number of symbols requested.
    """

    def serialize_entries(df: DataFrame, *fields: Column | str) -> DataFrame:
        entry = F.when(
            F.isnull("error"), to_json_document(_ticker_column(), *fields)
        ).otherwise(to_json_document("error"))
        return df.select("request_id", "symbol", "error", entry.alias("entry"))

    timestamp = F.date_format("ts", _TIME_FORMAT).alias("timestamp")
    entries = serialize_entries(quotes, *QUOTE_COLUMNS, timestamp).union(
        serialize_entries(profiles, *PROFILE_COLUMNS)
    )
    # JSON-encode the symbol by serializing a one-element array and stripping the brackets.
    json_member = F.concat(
        F.btrim(F.to_json(F.array("symbol")), F.lit("[]")), F.lit(":"), "entry"
    )
    is_multiple = F.col("route") == "multiple"
    body = F.array_join(
        F.sort_array(
            F.collect_list(F.when(is_multiple, json_member).otherwise(F.col("entry")))
        ),
        ",",
    )
    per_request = requests.join(entries, "request_id", "left").groupBy(
        "request_id", "route"
    )
    return per_request.agg(
        F.count("entry").alias("symbol_count"),
        F.count("error").alias("error_count"),
        F.when(is_multiple, F.concat(F.lit("{"), body, F.lit("}")))
        .otherwise(body)
        .alias("document"),
    )


def forecast_documents(
    bars: DataFrame, as_of: date, days: int = DEFAULT_FORECAST_DAYS
) -> DataFrame:
    """Return one JSON `document` of predictions per symbol."""
    return forecast.fit_trend(bars, as_of).select(
        "symbol", _forecast_document(days).alias("document")
    )


def answer_forecast_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each forecast request's `status`, plus its final prediction and `document` if it is ok."""
    query_keys = ["symbol", "as_of", "days"]
    queries = requests.filter("is_valid").select(*query_keys).distinct()
    trends = queries.join(forecast.fit_trends_as_of(bars, queries), ["symbol", "as_of"])
    final_prediction = forecast.prediction(F.col("days"))
    responses = trends.repartition(*query_keys).select(
        *query_keys,
        final_prediction["date"].alias("final_date"),
        final_prediction["predicted_close"].alias("final_close"),
        _forecast_document(F.col("days")).alias("document"),
    )
    status = request_status(F.isnotnull("document"))
    joined = fan_out_responses(requests, responses, query_keys)
    return joined.select(
        "request_id", "symbol", status, "final_date", "final_close", "document"
    )


def symbol_snapshots(bars: DataFrame, profiles: DataFrame, as_of: date) -> DataFrame:
    """Build each symbol's dashboard snapshot: `quote`, twelve months of `bars`, `profile` and `predictions`.

    Symbols with no bar in the last month are dropped. Symbols with no profile are kept, with a null `profile`.
    """
    in_last_month = F.col("bar_date") > F.add_months(F.lit(as_of), -1)
    latest_bar = F.try_element_at("bars", F.lit(-1))
    return (
        with_bar_index(trailing_period(bars, "12mo", as_of))
        .groupBy("symbol")
        .agg(
            _collect_sorted_bars().alias("bars"),
            *forecast.trend_aggregates(in_last_month),
        )
        .filter(F.col("bar_count") > 0)
        .join(
            profiles.select(
                "symbol", "currency", F.struct(*PROFILE_COLUMNS).alias("profile")
            ),
            "symbol",
            "left",
        )
        .withColumns(
            quote_columns(latest_bar["open"], latest_bar["close"], F.col("currency"))
        )
        .select(
            "symbol",
            F.struct(F.col("last_date").alias("bar_date"), *QUOTE_COLUMNS).alias(
                "quote"
            ),
            "bars",
            "profile",
            forecast.predictions(DEFAULT_FORECAST_DAYS).alias("predictions"),
        )
    )


def _ticker_column() -> Column:
    return F.col("symbol").alias("ticker")


def _collect_sorted_bars() -> Column:
    return F.sort_array(F.collect_list(F.struct("bar_date", *_BAR_VALUE_COLUMNS)))


def _select_requested_bars(queries: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row per query and bar in its period, with `bar_index` and the period's span columns.

    Each query joins to a single array of its symbol's bars and slices it, so bars outside the period produce no rows.
    """
    symbol_bars = bars.join(queries, "symbol", "left_semi")
    histories = symbol_bars.groupBy("symbol").agg(
        _collect_sorted_bars().alias("history")
    )
    joined = histories.join(
        queries.withColumn("cutoff", period_cutoff(F.col("period"), F.col("as_of"))),
        "symbol",
    )

    def count_bars_through(date_column: str) -> Column:
        return F.array_size(
            F.filter(
                "history.bar_date", lambda bar_date: bar_date <= F.col(date_column)
            )
        )

    end = F.col("end")
    start = F.greatest("before_period", end - period_bar_limit(F.col("period")))
    first = F.get("history", start)
    last = F.get("history", end - 1)
    return (
        with_columns_once(
            joined,
            before_period=count_bars_through("cutoff"),
            end=count_bars_through("as_of"),
        )
        .withColumns(
            dict(
                zip(
                    _SPAN_COLUMNS,
                    [first["bar_date"], last["bar_date"], last["close"]],
                    strict=True,
                )
            )
        )
        .select(
            *_QUERY_KEYS,
            *_SPAN_COLUMNS,
            F.posexplode(F.slice("history", start + 1, end - start)).alias(
                "bar_index", "bar"
            ),
        )
        .select("*", "bar.*")
    )


def _history_document(period: Column, interval: Column, date_column: str) -> Column:
    """Return an aggregate expression that serializes a group's bars as one JSON document."""
    record = F.struct(
        F.date_format(date_column, _TIME_FORMAT).alias("Date"),
        *(finite(F.col(name)).alias(key) for name, key in PRICE_KEYS.items()),
        F.col("volume").alias("Volume"),
        *(
            F.zeroifnull(finite(F.col(name))).alias(key)
            for name, key in ACTION_KEYS.items()
        ),
    )
    records = F.sort_array(F.collect_list(record)).alias("data")
    return to_json_document(
        _ticker_column(), period.alias("period"), interval.alias("interval"), records
    ).alias("document")


def _forecast_document(days: Column | int) -> Column:
    return to_json_document(
        _ticker_column(), forecast.predictions(days).alias("predictions")
    )
