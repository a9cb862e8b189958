"""Queries that parse vendor responses, documents and messages, or run their ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import ingestion, profile_loads
from tickloom.jobs.bar_loads import load_history
from tickloom.operators import bars, collection, feeds, messages, profiles
from tickloom.operators.messages import TICK_COLUMNS
from tickloom.operators.validation import get_valid_rows
from tickloom.plans.context import LOAD_ID, create_broker, create_store
from tickloom.session import new_temp_path
from tickloom.sources.inputs import read_table, stream_table
from tickloom.sources.tables import BAR_LOG, BARS, ORIGIN_COLUMNS, TICK_LOG, TICKS


def live_ingestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all live responses and return the tick log, flagging ticks that exist in the keyed table."""
    store = create_store(spark)
    ingestion.ingest_live(
        read_table(spark, data_dir, "live_responses"),
        store,
        create_broker(spark),
        LOAD_ID,
    )
    origin = ["response_id", "entry_index"]
    tick_log = (
        store[TICK_LOG]
        .read()
        .select(*ORIGIN_COLUMNS, *TICK_COLUMNS)
        .toDF(*origin, *TICK_COLUMNS)
    )
    return _add_exists_flag(tick_log, origin, store[TICKS].read(), "is_current")


def scheduled_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the scheduled runs' responses as a stream and summarise the ticks per slot, symbol and vendor."""
    store = create_store(spark)
    ingestion.collect_on_schedule(
        stream_table(spark, data_dir, "live_responses"),
        read_table(spark, data_dir, "ingest_runs"),
        read_table(spark, data_dir, "watchlists"),
        store,
        create_broker(spark),
        checkpoint=new_temp_path(spark),
    ).awaitTermination()
    return ingestion.ticks_per_slot(store)


def historical_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all backfill responses and return the keyed tick table with each tick's write count."""
    store = create_store(spark)
    ingestion.backfill_history(
        read_table(spark, data_dir, "backfill_responses"),
        store,
        create_broker(spark),
        LOAD_ID,
    )
    current_ticks = store[TICKS].read().withColumnRenamed("origin_id", "response_id")
    return current_ticks.select(
        *TICKS.key, "price", "volume", "response_id", "write_count"
    )


def load_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all history documents and return each dated record, flagging which of the two bar tables contain it."""
    store = create_store(spark)
    records = load_history(
        read_table(spark, data_dir, "history_payloads"), store, LOAD_ID
    ).drop("bar_interval")
    origin = ["payload_id", "record_index"]
    flagged_records = _add_exists_flag(
        records, origin, store[BAR_LOG].read(), "is_appended"
    )
    return _add_exists_flag(flagged_records, origin, store[BARS].read(), "is_current")


def load_company_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all company lookups and report the current profiles with their logged and rejected lookups."""
    store = create_store(spark)
    profile_loads.load_profiles(
        read_table(spark, data_dir, "company_responses"), store, LOAD_ID
    )
    return profile_loads.profile_load_report(store)


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a tick or a rejection reason."""
    decoded = messages.decode_ticks(read_table(spark, data_dir, "tick_messages"))
    return decoded.select(
        "message_id",
        "topic",
        F.isnull("reason").alias("is_valid"),
        *TICK_COLUMNS,
        "reason",
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each single-quote response as data, rate limit, vendor error, malformed or unrecognized."""
    return feeds.classify_responses(read_table(spark, data_dir, "live_responses"))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested and received counts for each ingestion run."""
    runs = read_table(spark, data_dir, "ingest_runs")
    responses = read_table(spark, data_dir, "live_responses")
    return collection.ingest_counts(runs, responses)


def global_quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from single-quote responses."""
    return feeds.global_quote_ticks(read_table(spark, data_dir, "live_responses"))


def quote_batch_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from multi-symbol quote responses."""
    return feeds.quote_batch_ticks(read_table(spark, data_dir, "live_responses"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the live ticks from both vendors."""
    return feeds.union_sources(read_table(spark, data_dir, "live_responses"))


def intraday_series_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from five-minute series responses and quarantine skipped entries."""
    ticks = ingestion.unpack_intraday_series(
        read_table(spark, data_dir, "backfill_responses"), create_store(spark), LOAD_ID
    )
    return ticks.select("response_id", "ts", "symbol", "price", "volume", "source")


def daily_series_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from daily series responses."""
    return feeds.daily_series_ticks(
        read_table(spark, data_dir, "backfill_responses")
    ).drop("entry_index")


def chart_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from chart responses, including each tick's index in the chart."""
    return feeds.chart_ticks(read_table(spark, data_dir, "backfill_responses"))


def backfill_by_timeframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from all backfill responses, choosing the parser by timeframe."""
    return feeds.backfill_by_timeframe(
        read_table(spark, data_dir, "backfill_responses")
    ).drop("entry_index")


def bars_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the history documents into typed bars and return the valid rows."""
    return get_valid_rows(
        bars.parse_bar_records(read_table(spark, data_dir, "history_payloads"))
    ).drop("bar_interval")


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the profile from each successful company lookup."""
    return profiles.company_profiles(read_table(spark, data_dir, "company_responses"))


def _add_exists_flag(
    df: DataFrame, origin: list[str], table: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true if a row's `origin` columns match the lineage columns of a row in `table`."""
    existing_keys = table.select(*ORIGIN_COLUMNS, F.lit(True)).toDF(*origin, flag_col)
    return df.join(existing_keys, origin, "left").fillna(False, flag_col)
