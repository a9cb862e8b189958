"""Default arguments, input readers and temporary storage shared by the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.bars import current_bars
from tickloom.operators.profiles import current_profiles
from tickloom.session import new_temp_path
from tickloom.sources.inputs import read_table
from tickloom.sources.store import Store
from tickloom.sources.tables import TableSpec
from tickloom.sources.topics import FolderBroker

AS_OF = date(2024, 3, 29)
SYMBOL = "ZQORA"
# The date range of writes to the tick store, and the first date that the topics also cover.
FIRST_STORE_DAY = date(2024, 2, 28)
LAST_STORE_DAY = date(2024, 3, 13)
FIRST_TOPIC_DAY = date(2024, 3, 11)
LOAD_ID = "all"


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current daily bars."""
    return current_bars(read_table(spark, data_dir, "daily_bars"))


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current company profiles."""
    return current_profiles(read_table(spark, data_dir, "company_responses"))


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ticks."""
    return read_table(spark, data_dir, "stored_ticks")


def read_quote_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the request log, all fetched bars and the current profiles."""
    request_log = read_table(spark, data_dir, "api_requests")
    fetched_bars = read_table(spark, data_dir, "daily_bars")
    return request_log, fetched_bars, read_profiles(spark, data_dir)


def read_stored_rows(store: Store, spec: TableSpec) -> DataFrame:
    """Read a table without the store's internal metadata and partition columns."""
    return (
        store[spec]
        .read()
        .drop(
            "load_name",
            "created_at",
            "origin_input",
            "volume_overflow",
            *spec.partition,
        )
    )


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared checkpoint directory."""
    return Store(spark, new_temp_path(spark))


def create_broker(spark: SparkSession) -> FolderBroker:
    """Create a broker with empty topics in the shared checkpoint directory."""
    return FolderBroker(spark, new_temp_path(spark))
