"""Data quality queries: gaps, outages, price anomalies and reconciliation across datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bar_quality, collection, profiles, schedule, tick_quality
from tickloom.operators.messages import decode_valid_ticks
from tickloom.plans.context import (
    FIRST_STORE_DAY,
    FIRST_TOPIC_DAY,
    LAST_STORE_DAY,
    read_bars,
    read_ticks,
)
from tickloom.sources.inputs import read_table


def vendor_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tick from one vendor with the other vendor's price from the preceding five minutes."""
    return tick_quality.vendor_divergence(read_ticks(spark, data_dir))


def polling_coverage(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_STORE_DAY,
    last_day: date = LAST_STORE_DAY,
) -> DataFrame:
    """Return the number of polling slots with a tick and the longest gap per symbol, vendor and day."""
    return schedule.polling_coverage(read_ticks(spark, data_dir), first_day, last_day)


def vendor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a vendor returned only errors and unparseable responses."""
    return collection.vendor_outages(read_table(spark, data_dir, "live_responses"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds whose price was unchanged for at least 30 minutes."""
    return tick_quality.stale_price_runs(read_ticks(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that deviate by more than 20% from their symbol's daily median price."""
    return tick_quality.price_outliers(read_ticks(spark, data_dir))


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ticks of each symbol and day with the corresponding daily bar."""
    return tick_quality.reconcile_ticks_with_bars(
        read_ticks(spark, data_dir), read_bars(spark, data_dir)
    )


def reconcile_store_with_topics(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_TOPIC_DAY,
    last_day: date = LAST_STORE_DAY,
) -> DataFrame:
    """Find ticks whose occurrence counts differ between the store and the topics."""
    published_ticks = decode_valid_ticks(read_table(spark, data_dir, "tick_messages"))
    return tick_quality.reconcile_store_with_topics(
        read_ticks(spark, data_dir), published_ticks, first_day, last_day
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refetches that changed a daily bar."""
    return bar_quality.bar_revisions(read_table(spark, data_dir, "daily_bars"))


def missing_bar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of trading dates that need a backfill for each symbol."""
    return bar_quality.missing_bar_ranges(read_bars(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each company's name, sector, industry and country."""
    return profiles.profile_history(read_table(spark, data_dir, "company_responses"))
