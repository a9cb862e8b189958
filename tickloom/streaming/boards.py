"""Live tables maintained by plain streaming aggregations. Each micro-batch upserts the rows that it changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.prices import change_since_open
from tickloom.market import ALPHA_VANTAGE, STOCK_POLL_SECONDS, YAHOO_FINANCE
from tickloom.operators.messages import TICK_COLUMNS, decode_live_ticks
from tickloom.operators.tick_stats import tick_bars
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    DISTINCT_TICKS,
    FIVE_MINUTE_BARS,
    LIVE_QUOTES,
    VENDOR_SPREADS,
)
from tickloom.streaming.runner import StreamRun, aggregate_with_new_flag


def keep_distinct_ticks(
    messages: DataFrame, store: Store, run: StreamRun
) -> StreamingQuery:
    """Deduplicate ticks across batches and append them. A corrected price or volume counts as a new tick."""
    new_ticks_df = aggregate_with_new_flag(
        decode_live_ticks(messages), TICK_COLUMNS
    ).filter("is_new")
    return run.into_table(new_ticks_df, store.in_folder(DISTINCT_TICKS))


def keep_live_quotes(
    messages: DataFrame, store: Store, run: StreamRun
) -> StreamingQuery:
    """Maintain each symbol's latest price and its change since the first tick of the same day."""
    latest_tick = F.max(F.struct("ts", "message_id", "price", "source"))
    # Negate the date so that the minimum is the earliest tick of the latest day.
    opening_tick = F.min(
        F.struct(-F.unix_date(F.to_date("ts")), "ts", "message_id", "price")
    )
    quotes_df = (
        decode_live_ticks(messages)
        .groupBy("symbol")
        .agg(latest_tick.alias("latest"), opening_tick["price"].alias("day_open"))
        .select("symbol", "latest.*", "day_open")
        .withColumns(change_since_open(F.col("day_open"), F.col("price")))
    )
    return run.into_table(quotes_df, store.in_folder(LIVE_QUOTES))


def keep_five_minute_bars(
    messages: DataFrame, store: Store, run: StreamRun
) -> StreamingQuery:
    """Maintain five-minute bars. A late tick updates the bar it belongs to."""
    return run.into_table(
        tick_bars(decode_live_ticks(messages), 5, "message_id"),
        store.in_folder(FIVE_MINUTE_BARS),
    )


def keep_vendor_spreads(
    messages: DataFrame, store: Store, run: StreamRun
) -> StreamingQuery:
    """Maintain both vendors' latest price per symbol and polling interval, and the spread between them.

    A single aggregation covers both vendors, whereas a stream-stream join would pair all ticks in an interval.
    """

    def get_latest_price(vendor: str) -> Column:
        return F.max(
            F.when(F.col("source") == vendor, F.struct("ts", "message_id", "price"))
        )["price"]

    alpha_price = get_latest_price(ALPHA_VANTAGE)
    yahoo_price = get_latest_price(YAHOO_FINANCE)
    spreads_df = (
        decode_live_ticks(messages)
        .filter(F.col("source").isin(ALPHA_VANTAGE, YAHOO_FINANCE))
        .groupBy("symbol", F.window("ts", f"{STOCK_POLL_SECONDS} seconds"))
        .agg(
            alpha_price.alias("alpha_price"),
            yahoo_price.alias("yahoo_price"),
            (alpha_price - yahoo_price).alias("spread"),
        )
        .withColumn("slot_start", F.col("window.start"))
    )
    return run.into_table(spreads_df, store.in_folder(VENDOR_SPREADS))
