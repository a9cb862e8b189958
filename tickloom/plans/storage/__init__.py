"""Queries that create, populate and maintain a store, then read back the resulting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import floor_time
from tickloom.jobs import bar_loads, exports, ingestion, tick_store
from tickloom.market import BACKFILL_TOPIC
from tickloom.operators.bars import PRICE_COLUMNS
from tickloom.operators.tick_stats import HOUR_KEY, HOURLY_METRICS
from tickloom.plans.context import LOAD_ID, create_broker, create_store, read_ticks
from tickloom.session import new_temp_path
from tickloom.sources.inputs import read_table
from tickloom.sources.tables import HOURLY_STATS, LOGGED_HOURS, TICKS


def store_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store, append the stored ticks and rerun the setup. Return the tables and their sizes."""
    store = create_store(spark)
    store.ensure_tables()
    tick_store.append_ticks(read_ticks(spark, data_dir), store, LOAD_ID)
    store.ensure_tables()
    return store.inventory()


def compact_tick_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the keyed tick table from the tick store. Return each tick with its write count."""
    store = create_store(spark)
    tick_store.upsert_ticks(read_ticks(spark, data_dir), store, LOAD_ID)
    compacted_ticks = store[TICKS].read().withColumnRenamed("origin_id", "tick_id")
    return compacted_ticks.select(
        *TICKS.key, "tick_id", "price", "volume", "write_count"
    )


def merge_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both topics into a keyed table of the stored ticks. Return the table with each key's merge action."""
    store = create_store(spark)
    # Message timestamps are parsed at second precision, so truncate the existing ticks' keys to match.
    tick_store.upsert_ticks(
        read_ticks(spark, data_dir).withColumn("ts", floor_time(F.col("ts"), 1)),
        store,
        "existing",
    )
    tick_store.merge_messages(
        read_table(spark, data_dir, "tick_messages"), store, "topics"
    )
    return tick_store.get_load_actions(store, TICKS, "topics", ["price", "volume"])


def refresh_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backfill topic into the store's hourly statistics. Return them with each hour's merge action."""
    store = create_store(spark)
    tick_store.build_hourly_stats(read_ticks(spark, data_dir), store, "existing")
    tick_store.refresh_hourly_stats(
        read_table(spark, data_dir, "tick_messages"), store, "backfill"
    )
    return tick_store.get_load_actions(
        store, HOURLY_STATS, "backfill", list(HOURLY_METRICS)
    )


def ingest_to_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored, live and backfill ticks, updating hourly stats after each. Return each hour with its last load."""
    store = create_store(spark)
    broker = create_broker(spark)
    tick_store.append_ticks(read_ticks(spark, data_dir), store, "import")
    tick_store.update_hourly_stats_from_log(store)
    ingestion.ingest_live(
        read_table(spark, data_dir, "live_responses"), store, broker, LOAD_ID
    )
    tick_store.update_hourly_stats_from_log(store)
    ingestion.backfill_history(
        read_table(spark, data_dir, "backfill_responses"), store, broker, LOAD_ID
    )
    tick_store.update_hourly_stats_from_log(store)
    last_load = F.substring_index("load_name", ".", 1).alias("last_load")
    return store[LOGGED_HOURS].read().select(*HOUR_KEY, *HOURLY_METRICS, last_load)


def symbol_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the watchlist symbols into a store seeded with the stored ticks. Return a per-symbol report."""
    store = create_store(spark)
    ticks = read_ticks(spark, data_dir)
    symbols = read_table(spark, data_dir, "watchlists")
    tick_store.append_ticks(ticks, store, "existing")
    tick_store.upsert_ticks(ticks, store, "existing")
    responses = read_table(spark, data_dir, "backfill_responses")
    ingestion.backfill_symbols(responses, store, create_broker(spark), LOAD_ID, symbols)
    return ingestion.backfill_report(store, LOAD_ID, symbols)


def stored_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history payloads and export each symbol's daily history from the store. Return the exported bars."""
    store = create_store(spark)
    bar_loads.load_history(
        read_table(spark, data_dir, "history_payloads"), store, LOAD_ID
    )
    bars = exports.export_stored_history(store, new_temp_path(spark), LOAD_ID)
    metrics = *PRICE_COLUMNS, "volume", "dividends", "stock_splits"
    return bars.select(
        "symbol",
        "bar_date",
        *metrics,
        F.col("bar_interval").alias("source_interval"),
        "record_count",
    )


def bar_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the daily bars from the backfill responses. Return every missing date, whether filled or not."""
    store = create_store(spark)
    bar_loads.import_bars(read_table(spark, data_dir, "daily_bars"), store, "existing")
    return bar_loads.repair_bars(
        read_table(spark, data_dir, "backfill_responses"), store, LOAD_ID
    )


def publish_ticks(
    spark: SparkSession, data_dir: str, topic: str = BACKFILL_TOPIC
) -> DataFrame:
    """Replay the tick store to a topic. Return the messages read back from that topic."""
    broker = create_broker(spark)
    tick_store.publish_ticks(
        read_ticks(spark, data_dir), create_store(spark), broker, topic, LOAD_ID
    )
    return broker.read(topic).select(
        F.col("message_id").alias("tick_id"), "topic", "msg_key", "msg_value"
    )


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected bars separately. Return every bar with the validation rules it violates."""
    bars = bar_loads.validate_and_write_bars(
        read_table(spark, data_dir, "daily_bars"), new_temp_path(spark), LOAD_ID
    )
    reasons = F.coalesce("reason", F.lit("")).alias("reasons")
    return bars.select(
        "bar_id", "symbol", "bar_date", F.isnull("reason").alias("is_valid"), reasons
    )


def incremental_bar_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each day's fetched bars into the bar tables. Return a report for each daily load."""
    store = create_store(spark)
    bar_loads.load_daily_bars(read_table(spark, data_dir, "daily_bars"), store)
    return bar_loads.bar_load_report(store)
