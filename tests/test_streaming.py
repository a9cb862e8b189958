"""Test that streaming jobs produce the expected results regardless of batch boundaries or interruptions."""

import os
import random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward import EdgeCaseTables
from tests.builders import (
    make_arrow_table,
    parse_timestamp,
    collect_sorted_rows,
    stopping_at,
    tick_json,
)
from tickloom.market import BACKFILL_TOPIC, LIVE_TOPIC
from tickloom.operators.tick_stats import HOUR_KEY
from tickloom.sources import tables
from tickloom.sources.databases import JdbcTable
from tickloom.sources.inputs import stream_table
from tickloom.sources.loads import LoadFolder
from tickloom.sources.store import Store
from tickloom.streaming import alerts, boards, hourly, sectors, sessions
from tickloom.streaming.runner import StreamRun

# Reference SQL name -> (job, table whose write is interrupted, result reader or None to read that table directly).
STREAMS = {
    "tick_stream_job": (hourly.consume_ticks, tables.HOURLY_LOG, hourly.consumed_hours),
    "stream_hourly_partials": (
        hourly.append_hourly_partials,
        tables.HOURLY_PARTIALS,
        hourly.hourly_partials,
    ),
    "stream_hourly_stats": (hourly.keep_hourly_stats, tables.LIVE_HOURLY_STATS, None),
    "stream_dedup_ticks": (boards.keep_distinct_ticks, tables.DISTINCT_TICKS, None),
    "stream_live_quotes": (boards.keep_live_quotes, tables.LIVE_QUOTES, None),
    "stream_five_minute_bars": (
        boards.keep_five_minute_bars,
        tables.FIVE_MINUTE_BARS,
        None,
    ),
    "stream_vendor_spread": (boards.keep_vendor_spreads, tables.VENDOR_SPREADS, None),
    "stream_feed_sessions": (
        sessions.keep_feed_sessions,
        tables.FEED_SESSIONS,
        sessions.feed_sessions,
    ),
    "stream_price_alerts": (alerts.raise_price_alerts, tables.PRICE_ALERTS, None),
    "stream_sector_activity": (
        sectors.keep_sector_activity,
        tables.SECTOR_ACTIVITY,
        None,
    ),
}


class LandingZone:
    """A streaming source directory where each message file is processed as one micro-batch."""

    def __init__(self, store, folder):
        self.store = store
        self.folder = folder
        self.files = 0
        (folder / "tick_messages.parquet").mkdir()

    def land(self, messages):
        self.files += 1
        path = self.folder / "tick_messages.parquet" / f"{self.files}.parquet"
        pq.write_table(messages, path)
        os.utime(path, (1_700_000_000 + self.files,) * 2)

    def land_tick(self, event_time, price=1, received=None, topic=LIVE_TOPIC):
        payload = tick_json("AAA", price, 1, parse_timestamp(event_time).isoformat())
        self.land(
            make_arrow_table(
                "tick_messages",
                [
                    (
                        self.files,
                        topic,
                        "AAA",
                        payload,
                        parse_timestamp(received or event_time),
                    )
                ],
            )
        )

    def start(self, job, every=None, **options):
        stream = stream_table(
            self.store.spark, str(self.folder), "tick_messages", files_per_batch=1
        )
        return job(
            stream,
            store=self.store,
            run=StreamRun(str(self.folder / "progress"), every, **options),
        )

    def catch_up(self, job, **options):
        query = self.start(job, **options)
        query.awaitTermination()
        return query


@pytest.fixture
def landing(store, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")
    return LandingZone(store, tmp_path)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables(seed=2).write(data_dir)
    return data_dir


def test_consumer_skips_empty_batches_and_quarantines_malformed_messages(
    store, landing, tmp_path
):
    landing.land_tick("10:00", topic=BACKFILL_TOPIC)
    landing.catch_up(hourly.consume_ticks)
    assert not (tmp_path / "store").exists()
    # Inject a synthetic malformed message.
    landing.land(
        make_arrow_table(
            "tick_messages", [(7, LIVE_TOPIC, None, "{oops", parse_timestamp("10:00"))]
        )
    )
    landing.catch_up(hourly.consume_ticks)
    assert collect_sorted_rows(
        store.quarantined("tick_stream"), "origin_id", "reason", "payload"
    ) == [(7, "malformed", "{oops")]


def test_running_consumer_appends_hourly_row_per_batch(store, landing):
    query = landing.start(hourly.consume_ticks, every="100 milliseconds")
    try:
        for event_time, price in [("10:00", 100), ("10:30", 104)]:
            landing.land_tick(event_time, price)
            query.processAllAvailable()
    finally:
        query.stop()
    hourly_df = store[tables.HOURLY_LOG].read()
    assert collect_sorted_rows(hourly_df, "window_start", "avg_price") == [
        (parse_timestamp("10:00"), 100),
        (parse_timestamp("10:00"), 104),
    ]
    assert collect_sorted_rows(
        hourly.consumed_hours(store), "avg_price", "raw_rows"
    ) == [(102, 2)]


def test_replayed_batch_does_not_duplicate_jdbc_rows(
    spark, landing, jdbc_options, tmp_path
):
    jdbc_table = JdbcTable(
        spark, tables.HOURLY_LOG, jdbc_options, HOUR_KEY, "VARCHAR(60)"
    )
    landing.store = Store(
        spark, str(tmp_path / "store"), {tables.HOURLY_LOG: jdbc_table}
    )
    landing.land_tick("10:00", 100)
    with stopping_at(tables.RAW_TICKS.name), pytest.raises(Exception, match="Stopped"):
        landing.catch_up(hourly.consume_ticks)
    landing.land_tick("10:30", 104)
    landing.catch_up(hourly.consume_ticks)
    jdbc_df = (
        spark.read.format("jdbc")
        .options(**jdbc_options, dbtable=tables.HOURLY_LOG.name)
        .load()
    )
    assert collect_sorted_rows(jdbc_df, "window_start", "avg_price") == [
        (parse_timestamp("10:00"), 100),
        (parse_timestamp("10:00"), 104),
    ]


def test_hourly_window_allows_exactly_ten_minutes_of_lateness(store, landing):
    landing.land_tick("10:59", 1, received="11:10:00.000001")
    landing.land_tick("10:00", 2, received="11:10")
    landing.catch_up(hourly.keep_hourly_stats)
    assert collect_sorted_rows(
        store[tables.LIVE_HOURLY_STATS].read(), "avg_price", "tick_count"
    ) == [(2, 1)]
    assert collect_sorted_rows(store[tables.LATE_TICKS].read(), "price") == [(1,)]


def test_out_of_order_ticks_merge_sessions_and_extend_session_start(store, landing):
    for event_time in ("10:00", "11:00", "10:30", "09:30"):
        landing.land_tick(event_time)
    landing.catch_up(sessions.keep_feed_sessions)
    assert collect_sorted_rows(sessions.feed_sessions(store)) == [
        ("AAA", parse_timestamp("09:30"), parse_timestamp("11:00"), 4)
    ]


def test_ticks_with_extreme_event_times_are_not_dropped(store, landing):
    for event_time in ("2099-01-01 00:00", "15:00", "1970-01-01 09:00", "15:01"):
        landing.land_tick(event_time, received="15:02")
    landing.catch_up(boards.keep_five_minute_bars)
    bars = store[tables.FIVE_MINUTE_BARS].read()
    assert collect_sorted_rows(bars, F.year("bucket_start"), "tick_count") == [
        (1970, 1),
        (2024, 2),
        (2099, 1),
    ]


def test_session_spans_midnight(store, landing):
    for event_time in ("2024-01-06 00:10", "2024-01-05 23:50", "2024-01-06 00:41"):
        landing.land_tick(event_time)
    landing.catch_up(sessions.keep_feed_sessions)
    expected = [
        (parse_timestamp("2024-01-06 00:10"), 2),
        (parse_timestamp("2024-01-06 00:41"), 1),
    ]
    assert (
        collect_sorted_rows(sessions.feed_sessions(store), "session_end", "tick_count")
        == expected
    )


def test_consumer_records_hourly_volume_overflow_without_failing(store, landing):
    payload = tick_json("AAA", 1, 10**18 - 1, parse_timestamp("10:00").isoformat())
    landing.land(
        make_arrow_table(
            "tick_messages",
            [
                (n, LIVE_TOPIC, "AAA", payload, parse_timestamp("10:00"))
                for n in range(10)
            ],
        )
    )
    landing.catch_up(hourly.consume_ticks)
    assert collect_sorted_rows(
        store[tables.HOURLY_LOG].read(), "total_volume", "volume_overflow"
    ) == [(None, 10**19 - 10)]
    assert collect_sorted_rows(
        hourly.consumed_hours(store), "total_volume", "tick_count"
    ) == [(None, 10)]


def test_files_listed_and_read_per_batch_stay_bounded(store, landing):
    original_read, file_counts = LoadFolder.read, []

    def read_and_count_files(self, *args):
        df = original_read(self, *args)
        file_counts.append(len(df.inputFiles()))
        assert len(list(self.folder.find("_live/*"))) <= 4
        return df

    with mock.patch.object(LoadFolder, "read", read_and_count_files):
        for days in (range(1, 4), range(4, 8)):
            for day in sorted([*days, *days]):
                landing.land_tick(f"2024-01-0{day} 10:00", day)
            landing.catch_up(hourly.keep_hourly_stats, fold_after=2)
    assert max(file_counts) <= 3
    hourly_df = store[tables.LIVE_HOURLY_STATS].read()
    assert collect_sorted_rows(hourly_df, "avg_price", "tick_count") == [
        (day, 2) for day in range(1, 8)
    ]
