"""Daily bar transformations: deduplication, trailing periods, resampling and chart series.

`current_bars` deduplicates the fetch log to one row per symbol and date. This bounds a symbol's row count by
the number of dates, however often it was fetched, which makes per-symbol windows and arrays safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import payloads
from tickloom.functions.payloads import SCALAR_TYPE, TEXT
from tickloom.functions.prices import (
    direction,
    finite,
    is_finite,
    change_since_open,
    positive_or_default,
    total_volume,
)
from tickloom.functions.times import period_bar_limit, period_cutoff
from tickloom.market import (
    BAR_INTERVALS,
    DEFAULT_INTERVAL,
    INTRADAY_INTERVALS,
    PERIOD_BARS,
    PERIODS,
    validate_choices,
)
from tickloom.operators.relational import (
    with_columns_once,
    latest_per_key,
    explode_constants,
)

PRICE_COLUMNS = ("open", "high", "low", "close")

# Map bar column names to their keys in a history document's records.
PRICE_KEYS = {"open": "Open", "high": "High", "low": "Low", "close": "Close"}
ACTION_KEYS = {"stock_splits": "Stock Splits", "dividends": "Dividends"}
RECORD_KEYS = ("Date", *PRICE_KEYS.values(), "Volume", *ACTION_KEYS.values())
_RECORD_FIELDS = ", ".join(f"`{key}` {SCALAR_TYPE}" for key in RECORD_KEYS)
DOCUMENT_FIELDS = (
    f"error {SCALAR_TYPE}, `interval` {TEXT}, data array<struct<{_RECORD_FIELDS}>>"
)

_CALENDAR_UNITS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` (`symbol` by default) and ordered by `bar_date`."""
    return Window.partitionBy(*(keys or ["symbol"])).orderBy("bar_date")


def current_bars(fetched_bars: DataFrame) -> DataFrame:
    """Keep the latest fetch per symbol and date, dropping the date if that fetch has no finite close."""
    return latest_per_key(fetched_bars, ["symbol", "bar_date"], ["bar_id"]).filter(
        is_finite(F.col("close"))
    )


def parse_bar_records(documents: DataFrame) -> DataFrame:
    """Parse fetched history documents into one typed bar per record, with the document's `bar_interval`.

    A record without a valid date, or a document without records, produces a row with a rejection `reason` and `payload`.
    """
    doc, record = F.col("doc"), F.col("record")
    failure_reason = (
        F.when(F.array_size(doc["data"]) > 0, None)
        .when(doc.isNull(), "malformed")
        .when(doc["error"].isNotNull(), "vendor_error")
        .otherwise("empty")
    )
    records = (
        with_columns_once(
            documents, doc=payloads.parse_object(F.col("body"), DOCUMENT_FIELDS)
        )
        .withColumns(
            {
                "reason": failure_reason,
                "payload": F.when(failure_reason.isNotNull(), F.col("body")),
            }
        )
        .withColumn(
            "bar_interval",
            F.coalesce(payloads.text(doc["interval"]), F.lit(DEFAULT_INTERVAL)),
        )
        .select("*", F.posexplode_outer("doc.data").alias("record_index", "record"))
    )
    is_missing_date = F.isnull("ts")
    return with_columns_once(
        records,
        ts=payloads.parse_time(record["Date"], payloads.DATE_OPTIONAL_TIME_PATTERN),
    ).select(
        "payload_id",
        "record_index",
        "symbol",
        "ts",
        F.to_date("ts").alias("bar_date"),
        "bar_interval",
        *(payloads.number(record[key]).alias(name) for name, key in PRICE_KEYS.items()),
        payloads.whole_number(record["Volume"]).alias("volume"),
        *(
            F.coalesce(payloads.number(record[key]), F.lit(0.0)).alias(name)
            for name, key in ACTION_KEYS.items()
        ),
        F.when(is_missing_date, F.coalesce("reason", F.lit("missing_date"))).alias(
            "reason"
        ),
        F.when(is_missing_date, F.coalesce("payload", F.to_json(record))).alias(
            "payload"
        ),
    )


def aggregate_to_daily(records: DataFrame) -> DataFrame:
    """Convert records of any `bar_interval` to daily fetches with a `record_count`, as input for `current_bars`.

    Daily records pass through. Intraday records are deduplicated to the latest per `ts` and aggregated per symbol,
    date and interval. The resulting `bar_id` ranks daily fetches above intraday aggregates, among which the most
    recently fetched interval takes precedence. Intervals longer than a day are dropped.
    """
    group_keys = ["symbol", "bar_date", "bar_interval"]
    is_daily = F.col("bar_interval") == "1d"
    is_intraday = F.col("bar_interval").isin(*INTRADAY_INTERVALS)
    intraday = latest_per_key(
        records.filter(is_intraday), [*group_keys, "ts"], ["bar_id"]
    )
    latest_fetch_aggs = (F.max(name).alias(name) for name in ("bar_id", "fetched_at"))
    aggregated = intraday.groupBy(*group_keys).agg(
        *_bar_aggregates("ts"), F.count("*").alias("record_count"), *latest_fetch_aggs
    )
    daily = (
        records.filter(is_daily)
        .withColumn("record_count", F.lit(1))
        .select(*aggregated.columns)
    )
    return aggregated.union(daily).withColumn(
        "bar_id", F.struct(is_daily.alias("is_daily"), "bar_id")
    )


def trailing_period(bars: DataFrame, period: str, as_of: date) -> DataFrame:
    """Return each symbol's bars in the period ending on `as_of`. Calendar period filters are pushed down to the scan."""
    validate_choices("period", [period], PERIODS)
    return (
        _with_recency_rank(bars, as_of, [period])
        .filter(_is_in_period(F.lit(period), as_of))
        .drop("recency")
    )


def trailing_periods(
    bars: DataFrame, as_of: date, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Compute `trailing_period` for several periods in one pass, labelling each row with its `period`."""
    validate_choices("period", periods, PERIODS)
    candidates = explode_constants(
        _with_recency_rank(bars, as_of, periods), "period", periods
    )
    return candidates.filter(_is_in_period(F.col("period"), as_of)).select(
        "period", *bars.columns
    )


def with_bar_index(bars: DataFrame, *keys: str) -> DataFrame:
    """Add a zero-based `bar_index` per series in date order. Indices stay consecutive across weekends and gaps."""
    return bars.withColumn(
        "bar_index", F.row_number().over(date_ordered_window(*keys)).cast("bigint") - 1
    )


def sort_bars(bars: DataFrame) -> DataFrame:
    """Repartition by symbol and sort each partition by symbol and date, avoiding a global sort."""
    return bars.repartition("symbol").sortWithinPartitions("symbol", "bar_date")


def last_bar(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each symbol."""
    return latest_per_key(bars, ["symbol"], ["bar_date"])


def close_series(bars: DataFrame) -> DataFrame:
    """Return each symbol's closes as a labelled, indexed chart series, partitioned and sorted by `sort_bars`."""
    label = F.concat("symbol", F.lit(" Price")).alias("series_label")
    return with_bar_index(sort_bars(bars)).select(
        "symbol", "bar_date", "bar_index", "close", label
    )


def bar_changes(bars: DataFrame) -> DataFrame:
    """Add each bar's open-to-close `change`, `change_percent`, `abs_change` and `direction`."""
    with_changes = bars.withColumns(change_since_open(F.col("open"), F.col("close")))
    return with_changes.withColumns(
        {"abs_change": F.abs("change"), "direction": direction(F.col("change"))}
    )


def resample_bars(bars: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Resample each symbol's daily bars to each of the given intervals."""
    validate_choices("interval", intervals, BAR_INTERVALS)
    return roll_up_bars(
        explode_constants(with_bar_index(bars), "bar_interval", intervals),
        ["bar_interval", "symbol"],
    )


def roll_up_bars(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each series' daily bars into buckets of its `bar_interval`, which must be one of `keys`.

    `5d` groups every five bars by `bar_index`. Dividends are summed and split ratios are multiplied.
    """
    interval = F.col("bar_interval")
    interval_start = F.coalesce(
        *(
            F.when(interval == token, F.trunc("bar_date", unit))
            for token, unit in _CALENDAR_UNITS.items()
        ),
        "bar_date",
    )
    bucket = F.when(interval == "5d", F.floor(F.col("bar_index") / 5)).otherwise(
        F.unix_date("start")
    )
    return (
        bars.withColumn("start", interval_start)
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(
            F.min("start").alias("bucket_start"),
            *_bar_aggregates("bar_date"),
            F.count("*").alias("bar_count"),
        )
        .drop("bucket")
    )


def _bar_aggregates(time_col: str) -> list[Column]:
    """Return the OHLCV and corporate action aggregate expressions that combine several bars into one."""
    return [
        F.min_by(finite(F.col("open")), time_col).alias("open"),
        F.max(finite(F.col("high"))).alias("high"),
        F.min(finite(F.col("low"))).alias("low"),
        F.max_by("close", time_col).alias("close"),
        total_volume(F.col("volume")).alias("volume"),
        F.zeroifnull(F.sum(finite(F.col("dividends")))).alias("dividends"),
        F.zeroifnull(F.product(positive_or_default(F.col("stock_splits"), None))).alias(
            "stock_splits"
        ),
    ]


def _with_recency_rank(
    bars: DataFrame, as_of: date, periods: Sequence[str]
) -> DataFrame:
    """Keep bars up to `as_of` and add a latest-first `recency` rank, or null if no period is based on a bar count."""
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("bar_date"))
    recency = (
        F.row_number().over(latest_first)
        if PERIOD_BARS.keys() & periods
        else F.lit(None)
    )
    return bars.filter(F.col("bar_date") <= as_of).withColumn("recency", recency)


def _is_in_period(period: Column, as_of: date) -> Column:
    limit = period_bar_limit(period)
    cutoff = period_cutoff(period, F.lit(as_of))
    return (limit.isNull() | (F.col("recency") <= limit)) & (
        cutoff.isNull() | (F.col("bar_date") > cutoff)
    )
