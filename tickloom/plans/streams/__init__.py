"""Queries that run a streaming job over all landed tick messages and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.context import create_store, read_profiles, read_stored_rows
from tickloom.session import new_temp_path
from tickloom.sources import tables
from tickloom.sources.inputs import stream_table
from tickloom.sources.store import Store
from tickloom.streaming import alerts, boards, hourly, sectors, sessions
from tickloom.streaming.runner import StreamRun


def tick_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick consumer's hourly statistics, merged across micro-batches, with raw tick counts per hour."""
    return hourly.consumed_hours(
        _run_to_completion(spark, data_dir, hourly.consume_ticks)
    )


def stream_raw_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ticks written by the tick consumer: the latest message per symbol, second and vendor."""
    return read_stored_rows(
        _run_to_completion(spark, data_dir, hourly.consume_ticks), tables.RAW_TICKS
    )


def stream_hourly_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mergeable partial hourly aggregates for each 30-second arrival window."""
    return hourly.hourly_partials(
        _run_to_completion(spark, data_dir, hourly.append_hourly_partials)
    )


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics per symbol and hour, including ticks that arrive up to ten minutes after the hour ends."""
    return read_stored_rows(
        _run_to_completion(spark, data_dir, hourly.keep_hourly_stats),
        tables.LIVE_HOURLY_STATS,
    )


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live ticks, deduplicated to remove redelivered messages."""
    return read_stored_rows(
        _run_to_completion(spark, data_dir, boards.keep_distinct_ticks),
        tables.DISTINCT_TICKS,
    )


def stream_live_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price and its price change for that day."""
    return read_stored_rows(
        _run_to_completion(spark, data_dir, boards.keep_live_quotes), tables.LIVE_QUOTES
    )


def stream_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute bars, updated with late-arriving ticks."""
    return read_stored_rows(
        _run_to_completion(spark, data_dir, boards.keep_five_minute_bars),
        tables.FIVE_MINUTE_BARS,
    )


def stream_vendor_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two vendors' prices per symbol and polling slot."""
    return read_stored_rows(
        _run_to_completion(spark, data_dir, boards.keep_vendor_spreads),
        tables.VENDOR_SPREADS,
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's live ticks, starting a new session after a gap of more than 30 minutes."""
    return sessions.feed_sessions(
        _run_to_completion(spark, data_dir, sessions.keep_feed_sessions)
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for live prices that changed by more than five percent within the same feed."""
    return read_stored_rows(
        _run_to_completion(spark, data_dir, alerts.raise_price_alerts),
        tables.PRICE_ALERTS,
    )


def stream_sector_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tick count, symbol count and volume per sector over one-hour windows sliding every 15 minutes."""
    job = partial(sectors.keep_sector_activity, profiles=read_profiles(spark, data_dir))
    return read_stored_rows(
        _run_to_completion(spark, data_dir, job), tables.SECTOR_ACTIVITY
    )


def _run_to_completion(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery]
) -> Store:
    """Run the streaming job against a new store until all messages are processed, and return the store."""
    store = create_store(spark)
    run = StreamRun(new_temp_path(spark), every=None)
    job(
        stream_table(spark, data_dir, "tick_messages"), store=store, run=run
    ).awaitTermination()
    return store
