"""Sessionize live ticks into periods of continuous feed activity per symbol.

Spark's session windows emit a session only once a watermark has closed it, and cannot reopen it. Here state is
stored in the table, so open sessions are visible immediately and an arbitrarily late tick can still merge two
sessions. Stored sessions are split at midnight, so a batch reads only the days it covers, and are merged on read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import floor_time
from tickloom.operators.messages import decode_live_ticks
from tickloom.session import cached
from tickloom.sources.store import Store
from tickloom.sources.tables import FEED_SESSIONS
from tickloom.streaming.runner import StreamRun

MAX_GAP = timedelta(minutes=30)


def keep_feed_sessions(
    messages: DataFrame, store: Store, run: StreamRun, max_gap: timedelta = MAX_GAP
) -> StreamingQuery:
    """Start a streaming query that updates the sessions table. A gap longer than `max_gap` starts a new session."""
    table = store.in_folder(FEED_SESSIONS)

    def write_batch(load_name: str, ticks: DataFrame) -> None:
        with cached(_aggregate_tick_spans(ticks, max_gap)) as new_spans:
            table.write(
                load_name,
                _merge_sessions(
                    _drop_tombstones(table.read(near=new_spans)), new_spans, max_gap
                ),
            )

    return run.for_each_batch(
        decode_live_ticks(messages).select("symbol", "ts"), write_batch, [table]
    )


def feed_sessions(store: Store, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Return the current sessions, merged across days. `max_gap` must match the value used to write them."""
    sessionized = _sessionize_spans(
        _drop_tombstones(store[FEED_SESSIONS].read()), ["symbol"], max_gap
    )
    return sessionized.filter(~F.col("is_absorbed")).select(
        "symbol", "session_start", "session_end", "tick_count"
    )


def _drop_tombstones(sessions: DataFrame) -> DataFrame:
    """Drop tombstones, which mark sessions merged into an earlier one, and flag the other rows as already stored."""
    return (
        sessions.filter(~F.col("is_absorbed"))
        .drop("is_absorbed", "load_name")
        .withColumn("is_added", F.lit(False))
    )


def _aggregate_tick_spans(ticks: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate ticks into one span per symbol, day and time bucket of length `max_gap`.

    Ticks in the same bucket always share a session, so even the busiest symbol reduces to a few rows.
    """
    bucket = floor_time(F.col("ts"), int(max_gap.total_seconds())).alias("bucket")
    return (
        ticks.groupBy("symbol", F.to_date("ts").alias("in_day"), bucket)
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count("*").alias("tick_count"),
        )
        .withColumn("is_added", F.lit(True))
        .drop("bucket")
    )


def _merge_sessions(
    stored_sessions: DataFrame, new_spans: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return sessions created or extended by `new_spans`, plus tombstones for stored sessions merged into them."""
    sessionized = _sessionize_spans(
        stored_sessions.unionByName(new_spans), ["symbol", "in_day"], max_gap
    )
    return sessionized.filter(
        F.col("is_touched") & ~(F.col("is_added") & F.col("is_absorbed"))
    )


def _sessionize_spans(
    spans: DataFrame, partition_keys: list[str], max_gap: timedelta
) -> DataFrame:
    """Group spans into sessions and assign each span its session's end time and total tick count.

    Every span except the first in its session is flagged `is_absorbed`.
    """
    ordered_window = Window.partitionBy(*partition_keys).orderBy(
        "session_start", "is_added"
    )
    max_prev_end = F.max("session_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(*partition_keys, "session")
    return (
        spans.withColumn(
            "is_absorbed",
            F.coalesce(F.col("session_start") <= max_prev_end + max_gap, F.lit(False)),
        )
        .withColumn("session", F.count_if(~F.col("is_absorbed")).over(ordered_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "tick_count": F.sum("tick_count").over(session_window),
                "is_touched": F.bool_or("is_added").over(session_window),
            }
        )
    )
