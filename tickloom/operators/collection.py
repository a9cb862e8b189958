"""Data collection metrics: ticks per run, vendor outages and schedule coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    floor_time,
    in_collection_hours,
    poll_interval_seconds,
)
from tickloom.operators import feeds
from tickloom.operators.ordered import find_consecutive_runs
from tickloom.session import checkpoint_dataframe

# Run kinds triggered by the scheduler. Each collects the watchlist of the same name.
STOCK_RUN = "scheduled"
INDEX_RUN = "indices"


def ingest_counts(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each run's responses, ticks, requested symbols, and requested symbols that received no tick."""
    requested = runs.select("run_id", F.explode("symbols").alias("symbol")).withColumn(
        "asked", F.isnotnull("symbol")
    )
    received = feeds.parse_live_entries(responses).select(
        "run_id",
        "symbol",
        (F.coalesce("entry_index", F.lit(0)) == 0).alias("opens_response"),
        F.isnull("reason").alias("is_tick"),
    )
    counts = (
        requested.unionByName(received, allowMissingColumns=True)
        .groupBy("run_id", "symbol")
        .agg(
            F.count_if("opens_response").alias("responses"),
            F.count_if("is_tick").alias("ticks"),
            F.bool_or("asked").alias("asked"),
        )
        .groupBy("run_id")
        .agg(
            F.sum("responses").alias("response_count"),
            F.sum("ticks").alias("tick_count"),
            F.count_if("asked").alias("requested_symbols"),
            F.count_if(F.col("asked") & (F.col("ticks") == 0)).alias("missing_symbols"),
        )
    )
    return runs.select("run_id", "run_kind").join(counts, "run_id", "left").fillna(0)


def vendor_outages(responses: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return vendor outages (at least `min_failures` consecutive responses without a quote) and their recovery times."""
    order_cols = ["fetched_at", "response_id"]
    outcomes = checkpoint_dataframe(
        feeds.with_answered_flag(responses)
        .select("source", *order_cols, "answered")
        .distinct()
    )
    return (
        find_consecutive_runs(outcomes, ["source"], order_cols, "answered")
        .filter(~F.col("answered") & (F.col("length") >= min_failures))
        .select(
            "source",
            F.col("first.response_id").alias("first_response_id"),
            F.col("first.fetched_at").alias("started_at"),
            F.col("last.fetched_at").alias("last_failed_at"),
            F.col("length").alias("failed_count"),
            F.col("next.fetched_at").alias("recovered_at"),
        )
    )


def run_slots(runs: DataFrame) -> DataFrame:
    """Return each run's kind and `slot_start`, which is null unless the scheduler started it within collection hours."""
    run_kind = F.col("run_kind")
    started_at = F.col("started_at")
    is_scheduled = run_kind.isin(STOCK_RUN, INDEX_RUN) & in_collection_hours(started_at)
    slot_start = F.when(
        is_scheduled,
        floor_time(started_at, poll_interval_seconds(run_kind == INDEX_RUN)),
    )
    return runs.select("run_id", "run_kind", slot_start.alias("slot_start"))
