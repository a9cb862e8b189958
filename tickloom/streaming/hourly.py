"""Hourly statistics from the live topic, as per-batch partial aggregates merged on read or one upserted row per hour."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import floor_time
from tickloom.jobs.tick_store import upsert_hourly_stats
from tickloom.market import LIVE_TOPIC
from tickloom.operators.messages import TICK_COLUMNS, decode_ticks, decode_live_ticks
from tickloom.operators.tick_stats import (
    HOUR_KEY,
    hourly_stats,
    merge_hourly,
    with_hour,
)
from tickloom.operators.validation import get_valid_rows
from tickloom.session import cached, run_concurrently
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    HOURLY_LOG,
    HOURLY_PARTIALS,
    LATE_TICKS,
    LIVE_HOURLY_STATS,
    RAW_TICKS,
    with_origin_columns,
)
from tickloom.streaming.runner import StreamRun


def consume_ticks(messages: DataFrame, store: Store, run: StreamRun) -> StreamingQuery:
    """Upsert each micro-batch's raw ticks, append its hourly aggregates, and quarantine its malformed messages.

    To write the hourly aggregates to a relational database, give the store a `JdbcTable` for `HOURLY_LOG`.
    """

    def write_batch(load: str, batch_df: DataFrame) -> None:
        with cached(with_origin_columns(batch_df, "message_id")) as decoded_df:
            if decoded_df.isEmpty():
                return
            run_concurrently(
                store.spark,
                lambda: store.quarantine("tick_stream", load, decoded_df),
                lambda: store[RAW_TICKS].write(load, get_valid_rows(decoded_df)),
                lambda: store[HOURLY_LOG].write(
                    load, hourly_stats(get_valid_rows(decoded_df))
                ),
            )

    payload = F.when(F.isnotnull("reason"), F.col("msg_value")).alias("payload")
    ticks_df = decode_ticks(messages.filter(F.col("topic") == LIVE_TOPIC))
    tables = [
        store[RAW_TICKS],
        store[HOURLY_LOG],
        store.quarantine_table("tick_stream"),
    ]
    return run.for_each_batch(
        ticks_df.select("message_id", *TICK_COLUMNS, "reason", payload),
        write_batch,
        tables,
    )


def consumed_hours(store: Store) -> DataFrame:
    """Return the output of `consume_ticks` as one row per symbol and hour, with the raw tick count in `raw_rows`."""
    raw_counts_df = (
        with_hour(store[RAW_TICKS].read())
        .groupBy(*HOUR_KEY)
        .agg(F.count("*").alias("raw_rows"))
    )
    return (
        merge_hourly(store[HOURLY_LOG].read())
        .drop("volume_overflow")
        .join(raw_counts_df, list(HOUR_KEY), "left")
    )


def append_hourly_partials(
    messages: DataFrame, store: Store, run: StreamRun, seconds: int = 30
) -> StreamingQuery:
    """Append partial hourly aggregates for each arrival-time interval, which begins at `batch_start`."""
    ticks_df = decode_live_ticks(messages).withColumn(
        "batch_start", floor_time(F.col("received_at"), seconds)
    )
    return run.into_table(
        ticks_df,
        store.in_folder(HOURLY_PARTIALS),
        partial(hourly_stats, also_by=["batch_start"]),
    )


def hourly_partials(store: Store) -> DataFrame:
    """Return one row per arrival-time interval, symbol and hour, even if an interval spanned several micro-batches."""
    return merge_hourly(store[HOURLY_PARTIALS].read(), also_by=["batch_start"]).drop(
        "window_end", "volume_overflow"
    )


def keep_hourly_stats(
    messages: DataFrame,
    store: Store,
    run: StreamRun,
    grace: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Maintain one row per symbol and hour. Ticks received more than `grace` after their hour ends go to `LATE_TICKS`.

    Lateness is based on each tick's arrival time rather than on a watermark, so the result does not depend on
    batch boundaries. The output table holds the state: each micro-batch reads back only the partitions it affects.
    """
    table = store.in_folder(LIVE_HOURLY_STATS)
    is_late = F.col("received_at") > F.col("window_start") + (
        timedelta(hours=1) + grace
    )

    def write_batch(load: str, batch_df: DataFrame) -> None:
        with cached(batch_df) as ticks_df:
            run_concurrently(
                store.spark,
                lambda: store[LATE_TICKS].write(load, ticks_df.filter(is_late)),
                lambda: upsert_hourly_stats(ticks_df.filter(~is_late), table, load),
            )

    return run.for_each_batch(
        with_hour(decode_live_ticks(messages)), write_batch, [table, store[LATE_TICKS]]
    )
