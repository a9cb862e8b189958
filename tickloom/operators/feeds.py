"""Parse raw vendor responses into ticks.

Each body is parsed once, regardless of vendor, and exploded into *entries*: one row per data point,
with `response_id`, `entry_index` and the tick columns. A rejected point has a `reason` and its
`payload`; a body with no points produces a single rejected row with a null `entry_index`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import payloads
from tickloom.functions.payloads import ANY_TYPE, SCALAR_TYPE, TEXT
from tickloom.market import ALPHA_VANTAGE, YAHOO_FINANCE, validate_choices
from tickloom.operators.messages import TICK_COLUMNS
from tickloom.operators.relational import with_columns_once
from tickloom.operators.validation import (
    COMPLETE_TICK_CONSTRAINTS,
    get_valid_rows,
    validate_rows,
)

# Vendor JSON keys, and schemas for the parts of each body that are parsed.
GLOBAL_QUOTE = "Global Quote"
DAILY_SERIES = "Time Series (Daily)"
INTRADAY_SERIES = "Time Series (5min)"
REFUSAL_FIELDS = f"Note {ANY_TYPE}, `Error Message` {ANY_TYPE}"
LIVE_FIELDS = f"""
    `{GLOBAL_QUOTE}` struct<`05. price` {SCALAR_TYPE}, `06. volume` {SCALAR_TYPE}>,
    quoteResponse struct<result array<struct<
        symbol {TEXT}, regularMarketTime {SCALAR_TYPE}, regularMarketPrice {SCALAR_TYPE}, regularMarketVolume {SCALAR_TYPE}>>>"""
SERIES_KEYS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "price": "4. close",
    "volume": "5. volume",
}
CHART_KEYS = {
    "open": "open",
    "high": "high",
    "low": "low",
    "price": "close",
    "volume": "volume",
}

# Backfill timeframes, in lower case. `weekly` responses contain daily points, which are not resampled.
DAILY_TIMEFRAMES = ("daily", "")
CHART_TIMEFRAMES = ("intraday", "weekly")

_TICK_VALUE_COLUMNS = ("price", "volume")
_QUOTES_SCHEMA = f"array<struct<symbol string, time {SCALAR_TYPE}, price {SCALAR_TYPE}, volume {SCALAR_TYPE}>>"


def parse_live_entries(responses: DataFrame) -> DataFrame:
    """Parse live quote responses into deduplicated entries with their `run_id`.

    A single quote uses the requested symbol and the fetch time. Each element of a quote batch has its own
    symbol and timestamp, falling back to the fetch time if the timestamp is missing or invalid.
    """
    quote = F.col("doc")[GLOBAL_QUOTE]
    single_quote = F.array(
        F.struct("requested", F.lit(None), quote["05. price"], quote["06. volume"])
    )
    points = F.when(
        (F.col("source") == ALPHA_VANTAGE) & quote.isNotNull(),
        single_quote.cast(_QUOTES_SCHEMA),
    ).when(
        F.col("source") == YAHOO_FINANCE,
        F.col("doc.quoteResponse.result").cast(_QUOTES_SCHEMA),
    )
    ts = F.coalesce(payloads.epoch_time(F.col("point.time")), "fetched_at")
    exploded = _explode_points(
        _parse_responses(responses, LIVE_FIELDS), points
    ).withColumn("symbol", F.col("point.symbol"))
    # Deduplicate after parsing, so that narrow entries are shuffled instead of whole bodies.
    return _build_entries(exploded, ts, "run_id").distinct()


def parse_backfill_entries(
    responses: DataFrame, *extra_price_columns: str
) -> DataFrame:
    """Parse history responses into entries, as a daily series or a chart depending on `timeframe`.

    `price` is the close. `open`, `high` and `low` are parsed only if listed in `extra_price_columns`.
    """
    columns = (*_TICK_VALUE_COLUMNS, *extra_price_columns)
    routed = responses.withColumn(
        "source",
        F.when(_has_timeframe(DAILY_TIMEFRAMES), ALPHA_VANTAGE).when(
            _has_timeframe(CHART_TIMEFRAMES), YAHOO_FINANCE
        ),
    )
    is_supported = F.isnotnull("source")
    is_series = F.col("source") == ALPHA_VANTAGE
    time = F.col("point.time")
    parsed = _parse_responses(
        routed,
        f"{_series_fields(DAILY_SERIES, columns)}, {_chart_fields(columns)}",
        only_if=is_supported,
    )
    exploded = _explode_points(
        parsed,
        F.when(is_series, _series_points(DAILY_SERIES, columns)).otherwise(
            _chart_points(columns)
        ),
    )
    ts = F.when(is_series, payloads.parse_time(time, payloads.DATE_PATTERN)).otherwise(
        payloads.epoch_time(time)
    )
    prices = {
        name: payloads.number(F.col("point")[name]) for name in extra_price_columns
    }
    reason = F.when(is_supported, F.col("reason")).otherwise("unknown_timeframe")
    return _build_entries(
        exploded.withColumns(prices | {"reason": reason}), ts, *prices
    )


def parse_backfill_bars(responses: DataFrame) -> DataFrame:
    """Return the valid entries of daily series and daily charts as OHLCV bars with their `bar_date`."""
    entries = get_valid_rows(
        parse_backfill_entries(
            responses.filter(~_has_timeframe(("intraday",))), "open", "high", "low"
        )
    )
    return entries.withColumnRenamed("price", "close").withColumn(
        "bar_date", F.to_date("ts")
    )


def filter_by_timeframe(responses: DataFrame, timeframe: str) -> DataFrame:
    """Filter history responses to one supported timeframe, ignoring case. A missing timeframe counts as daily."""
    validate_choices("timeframe", [timeframe.lower()], ("daily", *CHART_TIMEFRAMES))
    return responses.filter(
        _has_timeframe(
            DAILY_TIMEFRAMES if timeframe.lower() == "daily" else (timeframe.lower(),)
        )
    )


def parse_intraday_entries(responses: DataFrame) -> DataFrame:
    """Parse entries from every body that contains a five-minute series, regardless of the requested timeframe."""
    parsed = _parse_responses(responses, _series_fields(INTRADAY_SERIES)).filter(
        F.col("doc")[INTRADAY_SERIES].isNotNull()
    )
    exploded = _explode_points(parsed, _series_points(INTRADAY_SERIES)).withColumn(
        "source", F.lit(ALPHA_VANTAGE)
    )
    return _build_entries(
        exploded, payloads.parse_time(F.col("point.time"), payloads.DATETIME_PATTERN)
    )


def union_sources(responses: DataFrame) -> DataFrame:
    """Return the valid live ticks of both vendors. Neither takes precedence, and one failing does not affect the other."""
    return get_valid_rows(parse_live_entries(responses))


def global_quote_ticks(responses: DataFrame) -> DataFrame:
    """Extract ticks from single-quote responses."""
    return union_sources(responses.filter(F.col("source") == ALPHA_VANTAGE))


def quote_batch_ticks(responses: DataFrame) -> DataFrame:
    """Extract ticks from multi-symbol quote responses."""
    return union_sources(responses.filter(F.col("source") == YAHOO_FINANCE))


def backfill_by_timeframe(responses: DataFrame) -> DataFrame:
    """Extract ticks from all history responses with a supported timeframe."""
    return get_valid_rows(parse_backfill_entries(responses))


def daily_series_ticks(responses: DataFrame) -> DataFrame:
    """Extract ticks from date-keyed daily series, timestamped at midnight."""
    return backfill_by_timeframe(responses.filter(_has_timeframe(DAILY_TIMEFRAMES)))


def chart_ticks(responses: DataFrame) -> DataFrame:
    """Extract ticks from chart responses, which store timestamps, closes and volumes in parallel arrays."""
    return backfill_by_timeframe(responses.filter(_has_timeframe(CHART_TIMEFRAMES)))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Assign each single-quote response a `status`, plus the vendor's `message` if the request was rejected.

    The order of precedence is quote key, then rate-limit note, then error message.
    """
    fields = f"`{GLOBAL_QUOTE}` {ANY_TYPE}"
    doc = F.col("doc")
    price, volume = (
        payloads.number(
            F.try_variant_get(doc[GLOBAL_QUOTE], f'$["{key}"]', SCALAR_TYPE)
        )
        for key in ("05. price", "06. volume")
    )
    status = (
        F.when(doc[GLOBAL_QUOTE].isNull(), _rejection_reason())
        .when(price.isNotNull() & volume.isNotNull(), "ok")
        .otherwise("malformed")
    )
    message = F.when(
        doc[GLOBAL_QUOTE].isNull(),
        payloads.text(F.coalesce(doc["Note"], doc["Error Message"])),
    )
    return (
        _parse_responses(responses.filter(F.col("source") == ALPHA_VANTAGE), fields)
        .select(
            "response_id",
            "requested",
            "fetched_at",
            status.alias("status"),
            message.alias("message"),
        )
        .distinct()
    )


def with_answered_flag(responses: DataFrame) -> DataFrame:
    """Add `answered`: whether a live response contains a quote structure, even an empty one."""
    has_quote = F.col("doc")[GLOBAL_QUOTE].isNotNull() | F.isnotnull(
        "doc.quoteResponse.result"
    )
    return (
        _parse_responses(responses, LIVE_FIELDS)
        .withColumn("answered", has_quote)
        .drop("doc")
    )


def _parse_responses(
    responses: DataFrame, fields: str, only_if: Column | None = None
) -> DataFrame:
    body = F.col("body") if only_if is None else F.when(only_if, F.col("body"))
    return with_columns_once(
        responses, doc=payloads.parse_object(body, f"{fields}, {REFUSAL_FIELDS}")
    )


def _rejection_reason() -> Column:
    """Return the reason a parsed body contains no data."""
    doc = F.col("doc")
    return (
        F.when(doc.isNull(), "malformed")
        .when(doc["Note"].isNotNull(), "rate_limited")
        .when(doc["Error Message"].isNotNull(), "api_error")
        .otherwise("unrecognized")
    )


def _has_timeframe(timeframes: tuple[str, ...]) -> Column:
    return F.lower(F.coalesce("timeframe", F.lit(""))).isin(*timeframes)


def _series_fields(key: str, columns: tuple[str, ...] = _TICK_VALUE_COLUMNS) -> str:
    entry_fields = ", ".join(f"`{SERIES_KEYS[name]}` {SCALAR_TYPE}" for name in columns)
    return f"`{key}` map<string, struct<{entry_fields}>>"


def _chart_fields(columns: tuple[str, ...]) -> str:
    quote_fields = ", ".join(
        f"{CHART_KEYS[name]} array<{SCALAR_TYPE}>" for name in columns
    )
    result_fields = f"timestamp array<{SCALAR_TYPE}>, indicators struct<quote array<struct<{quote_fields}>>>"
    return f"chart struct<result array<struct<{result_fields}>>>"


def _series_points(key: str, columns: tuple[str, ...] = _TICK_VALUE_COLUMNS) -> Column:
    series = F.col("doc")[key]
    entries = F.map_values(series)
    return _cast_to_points(
        F.arrays_zip(
            F.map_keys(series), *(entries[SERIES_KEYS[name]] for name in columns)
        ),
        columns,
    )


def _chart_points(columns: tuple[str, ...]) -> Column:
    """Return one point per timestamp in the first chart result. The value arrays may be shorter."""
    result = F.get("doc.chart.result", 0)
    timestamps = result["timestamp"]
    quote = F.get(result["indicators"]["quote"], 0)
    value_arrays = (F.coalesce(quote[CHART_KEYS[name]], F.array()) for name in columns)
    return _cast_to_points(
        F.slice(F.arrays_zip(timestamps, *value_arrays), 1, F.array_size(timestamps)),
        columns,
    )


def _cast_to_points(zipped: Column, columns: tuple[str, ...]) -> Column:
    return zipped.cast(
        f"array<struct<{', '.join(f'{name} {SCALAR_TYPE}' for name in ('time', *columns))}>>"
    )


def _explode_points(parsed: DataFrame, points: Column) -> DataFrame:
    """Explode to one row per `point`. The body is kept as `payload` only when it is rejected for having no points."""
    reason = F.when(F.isnull("points"), _rejection_reason()).when(
        F.array_size("points") == 0, "empty"
    )
    return (
        with_columns_once(parsed, points=points)
        .withColumns(
            {"reason": reason, "payload": F.when(reason.isNotNull(), F.col("body"))}
        )
        .select("*", F.posexplode_outer("points").alias("entry_index", "point"))
    )


def _build_entries(
    exploded: DataFrame, ts: Column, *passthrough_columns: str
) -> DataFrame:
    typed = with_columns_once(
        exploded,
        price=payloads.number(F.col("point.price")),
        volume=payloads.whole_number(F.col("point.volume")),
        ts=ts,
    )
    payload = F.when(F.isnotnull("reason"), F.coalesce("payload", F.to_json("point")))
    return validate_rows(typed, COMPLETE_TICK_CONSTRAINTS).select(
        "response_id",
        "entry_index",
        *passthrough_columns,
        *TICK_COLUMNS,
        "reason",
        payload.alias("payload"),
    )
