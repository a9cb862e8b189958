"""Tests for batch job outputs, failure recovery and idempotency (no lost or duplicated rows on retry).

All vendor responses, including the malformed ones, are synthetic.
"""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    AS_OF,
    Stopped,
    make_arrow_table,
    parse_timestamp,
    make_df,
    collect_sorted_rows,
    stopping_at,
    tick_json,
)
from tests.comparison import assert_matches_reference_sql
from tickloom.jobs import (
    bar_loads,
    exports,
    ingestion,
    profile_loads,
    quoting,
    tick_store,
)
from tickloom.market import ALPHA_VANTAGE, BACKFILL_TOPIC, LIVE_TOPIC, YAHOO_FINANCE
from tickloom.operators.bars import current_bars
from tickloom.operators.messages import decode_valid_ticks
from tickloom.operators.ordered import MIN_PART_ROWS_SETTING
from tickloom.operators.profiles import current_profiles
from tickloom.operators.tick_search import bulk_tick_lookups
from tickloom.operators.tick_stats import daily_vwap, resample_ticks
from tickloom.plans.context import read_bars
from tickloom.sources import tables
from tickloom.sources.databases import KeyedConnectorTable
from tickloom.sources.inputs import read_table, stream_table
from tickloom.sources.store import Store
from tickloom.sources.views import read_logged_bars, read_logged_ticks


def quote(response_id, symbol, price, run_id=1):
    body = json.dumps({"Global Quote": {"05. price": price, "06. volume": "5"}})
    return response_id, run_id, ALPHA_VANTAGE, symbol, parse_timestamp("10:00"), body


def make_bar(bar_id, symbol, day, close, fetched_at="2024-03-29 18:00", open_price=8.0):
    return (
        bar_id,
        symbol,
        date(2024, 3, day),
        open_price,
        20.0,
        1.0,
        close,
        100,
        None,
        0.0,
        parse_timestamp(fetched_at),
    )


def make_history_response(response_id, symbol, closes, timeframe="daily"):
    """Build a history response from a mapping of day in March 2024 to closing price."""
    entries = {
        f"2024-03-{day:02d}": {"1. open": 1, "4. close": close, "5. volume": 1}
        for day, close in closes.items()
    }
    return (
        response_id,
        symbol,
        timeframe,
        parse_timestamp("10:00"),
        json.dumps({"Time Series (Daily)": entries}),
    )


def read_json_lines(output_dir):
    return [
        json.loads(line)
        for path in output_dir.glob("*/part-*")
        for line in path.read_text().splitlines()
    ]


@pytest.fixture
def fetched(spark):
    rows = [
        make_bar(1, "AAA", 28, 10.0),
        make_bar(2, "AAA", 29, 12.0),
        make_bar(3, "BBB", 29, 5.0, open_price=0.0),
    ]
    return make_df(spark, "daily_bars", rows)


@pytest.fixture
def profiles(spark):
    lookup = (
        1,
        "AAA",
        parse_timestamp("09:00"),
        '{"shortName":"Example","currency":"EUR"}',
    )
    return current_profiles(make_df(spark, "company_responses", [lookup]))


@pytest.mark.parametrize(
    "folder",
    [
        "append/stock_data",
        "keyed/stock_data",
        "quarantine/live",
        f"topics/{LIVE_TOPIC}",
    ],
)
def test_live_ingestion_recovers_from_failure_at_any_sink(spark, store, broker, folder):
    rows = [
        quote(1, "AAA", "1"),
        quote(1, "AAA", "1"),
        quote(2, "AAA", "2"),
        quote(3, "AAA", "-"),
    ]
    responses = make_df(spark, "live_responses", rows)
    with stopping_at(folder), pytest.raises(Stopped):
        ingestion.ingest_live(responses, store, broker, "day")
    if folder.endswith("stock_data"):
        assert broker.read(LIVE_TOPIC).isEmpty()
    assert ingestion.ingest_live(responses, store, broker, "day") == 2
    assert collect_sorted_rows(store[tables.TICK_LOG].read(), "price") == [(1,), (2,)]
    assert collect_sorted_rows(store[tables.TICKS].read(), "price") == [(2,)]
    assert collect_sorted_rows(
        decode_valid_ticks(broker.read(LIVE_TOPIC)), "symbol", "price"
    ) == [("AAA", 1), ("AAA", 2)]
    assert collect_sorted_rows(store.quarantined("live"), "origin_id", "reason") == [
        (3, "missing_price")
    ]


def test_live_and_backfill_with_same_load_name_both_write_and_use_separate_topics(
    spark, store, broker
):
    live = make_df(
        spark, "live_responses", [quote(1, "AAA", "1"), quote(2, "BBB", "2")]
    )
    series = '{"Time Series (Daily)":{"2024-01-02":{"4. close":"3","5. volume":"1"},"2024-02-30":{}}}'
    history = make_df(
        spark,
        "backfill_responses",
        [(1, "AAA", "daily", parse_timestamp("10:00"), series)],
    )
    assert ingestion.ingest_live(live, store, broker, "day", symbols=["BBB"]) == 1
    assert ingestion.backfill_history(history, store, broker, "day") == 1
    assert collect_sorted_rows(store[tables.TICK_LOG].read(), "price") == [(2,), (3,)]
    assert collect_sorted_rows(broker.read(LIVE_TOPIC), "msg_key") == [("BBB",)]
    assert collect_sorted_rows(broker.read(BACKFILL_TOPIC), "msg_key") == [("AAA",)]
    assert "2024-02-30" in store.quarantined("backfill").first().payload


def test_scheduled_collection_processes_responses_exactly_once_across_restarts(
    spark, store, broker, tmp_path
):
    run_specs = [
        (1, "scheduled", "10:04"),
        (2, "manual", "10:04"),
        (3, "scheduled", "17:00"),
    ]
    runs = make_df(
        spark,
        "ingest_runs",
        [
            (run_id, kind, parse_timestamp(time), None)
            for run_id, kind, time in run_specs
        ],
    )
    watchlists = make_df(
        spark, "watchlists", [("scheduled", "AAA")] * 2 + [("indices", "BBB")]
    )
    landing_dir = tmp_path / "live_responses.parquet"
    landing_dir.mkdir()

    def write_and_ingest(file_name, *responses):
        pq.write_table(
            make_arrow_table("live_responses", responses), landing_dir / file_name
        )
        stream = stream_table(spark, str(tmp_path), "live_responses")
        checkpoint = str(tmp_path / "progress")
        ingestion.collect_on_schedule(
            stream, runs, watchlists, store, broker, checkpoint
        ).awaitTermination()

    write_and_ingest(
        "a",
        quote(5, "AAA", "5"),
        quote(6, "BBB", "6"),
        quote(7, "AAA", "7", 2),
        quote(8, "AAA", "8", 3),
    )
    with stopping_at("collected_responses"), pytest.raises(Exception, match="Stopped"):
        write_and_ingest(
            "b",
            quote(5, "AAA", "5"),
            quote(4, "AAA", "4"),
            quote(9, "AAA", "9", run_id=99),
        )
    write_and_ingest("c", quote(4, "AAA", "4"))
    assert collect_sorted_rows(
        ingestion.ticks_per_slot(store), "slot_start", "tick_count", "price"
    ) == [(parse_timestamp("10:00"), 2, 5)]
    assert collect_sorted_rows(
        ingestion.ticks_per_run(store), "run_id", "response_count", "tick_count"
    ) == [(1, 3, 2)]
    assert collect_sorted_rows(
        decode_valid_ticks(broker.read(LIVE_TOPIC)), "price"
    ) == [(4,), (5,)]
    assert collect_sorted_rows(store[tables.TICKS].read(), "price", "write_count") == [
        (5, 2)
    ]
    assert collect_sorted_rows(
        store.quarantined("scheduled"), "origin_id", "reason"
    ) == [(9, "unknown_run")]


def test_history_load_writes_or_quarantines_every_record_and_document(spark, store):
    valid_record = {
        "Date": "2024-01-02 10:00:00",
        "Open": 1,
        "High": 1,
        "Low": 1,
        "Close": 1,
        "Volume": 1,
    }
    bodies = [
        json.dumps(
            {
                "data": [
                    valid_record,
                    valid_record | {"Close": None},
                    valid_record | {"Date": "soon"},
                ]
            }
        ),
        '{"error":"no"}',
        "{",
    ]
    documents = make_df(
        spark,
        "history_payloads",
        [(n, "AAA", parse_timestamp("10:00"), body) for n, body in enumerate(bodies)],
    )
    for _ in range(2):
        bar_loads.load_history(documents, store, "day")
    logged_bars = store[tables.BAR_LOG].read().where("created_at IS NOT NULL")
    assert collect_sorted_rows(logged_bars, "bar_date", "close") == [
        (date(2024, 1, 2), 1)
    ]
    assert collect_sorted_rows(store[tables.BARS].read(), "ts", "close") == [
        (parse_timestamp("2024-01-02 10:00"), None)
    ]
    assert collect_sorted_rows(
        store.quarantined("history"), "origin_id", "origin_index", "reason"
    ) == [
        (0, 1, "missing_close"),
        (0, 2, "missing_date"),
        (1, None, "vendor_error"),
        (2, None, "malformed"),
    ]


@pytest.mark.parametrize(
    "folder", ["taken_bars", "bar_loads", tables.BAR_LOG.path, tables.BARS.path]
)
def test_daily_load_resumes_after_failure_when_new_days_have_arrived(
    spark, store, folder
):
    rows = [
        make_bar(9, "AAA", 1, 1.0, "2024-03-01 23:59"),
        make_bar(2, "AAA", 1, 2.0, "2024-03-02 00:00"),
        make_bar(3, "AAA", 2, None, "2024-03-02 09:00"),
        make_bar(1, "AAA", 2, 4.0, "2024-03-04 09:00"),
    ]
    raw_bars = make_df(spark, "daily_bars", rows)
    bar_loads.load_daily_bars(raw_bars, store, through=date(2024, 3, 1))
    with stopping_at(folder), pytest.raises(Stopped):
        bar_loads.load_daily_bars(raw_bars, store, through=date(2024, 3, 2))
    for _ in range(2):
        bar_loads.load_daily_bars(raw_bars, store)
        store.compact()
    assert collect_sorted_rows(bar_loads.bar_load_report(store)) == [
        (date(2024, 3, 1), 1, 0, 1, 0, 1),
        (date(2024, 3, 2), 1, 1, 1, 1, 2),
        (date(2024, 3, 4), 1, 0, 0, 1, 2),
    ]
    expected_ids = ["daily.2024-03-01:9", "daily.2024-03-02:2", "daily.2024-03-04:1"]
    assert collect_sorted_rows(store[tables.BAR_LOG].read(), "id", "stock_splits") == [
        (row_id, 0) for row_id in expected_ids
    ]
    assert collect_sorted_rows(store[tables.BARS].read(), "close") == [(2,), (4,)]
    assert collect_sorted_rows(
        store.quarantined("daily_bars"), "origin_id", "reason"
    ) == [(3, "missing_close")]


def test_failed_or_stale_lookup_does_not_overwrite_profile(spark, store):
    loads = {
        "a": [(5, json.dumps({"shortName": "x" * 101}))],
        "b": [(4, '{"shortName":"Old"}'), (6, '{"error":"no"}')],
    }
    for load_name in ("a", "b", "b"):
        lookups = make_df(
            spark,
            "company_responses",
            [
                (n, "AAA", parse_timestamp("10:00"), body)
                for n, body in loads[load_name]
            ],
        )
        profile_loads.load_profiles(lookups, store, load_name)
    report = profile_loads.profile_load_report(store)
    assert collect_sorted_rows(
        report, "response_id", "appended_rows", "refused_rows"
    ) == [(5, 1, 1)]
    assert collect_sorted_rows(store.quarantined("refused_profiles"), "reason") == [
        ("name_too_long",)
    ]
    assert collect_sorted_rows(
        store.quarantined("failed_lookups"), "reason", "payload"
    ) == [("vendor_error", '{"error":"no"}')]


def test_rejected_quotes_are_quarantined_and_errors_are_not_persisted(
    spark, store, fetched, profiles
):
    requests = make_df(
        spark,
        "api_requests",
        [
            (
                1,
                "multiple",
                parse_timestamp("2024-03-29 18:00"),
                "AAA,BBB,NOPE,AAA",
                None,
                None,
                None,
            )
        ],
    )
    for _ in range(2):
        responses = quoting.process_multi_symbol_requests(
            requests, fetched, profiles, make_df(spark, "watchlists", []), store, "day"
        )
    assert collect_sorted_rows(
        responses, "symbol", "change_percent", "currency", "error"
    ) == [
        ("AAA", 50, "EUR", None),
        ("BBB", None, "USD", None),
        ("NOPE", None, None, "No data found for ticker NOPE"),
    ]
    assert collect_sorted_rows(store[tables.MULTI_QUOTE_LOG].read(), "symbol") == [
        ("AAA",)
    ]
    assert collect_sorted_rows(store[tables.MULTI_QUOTES].read(), "symbol") == [
        ("AAA",),
        ("BBB",),
    ]
    rejected = store.quarantined("multiple_stock_prices")
    assert collect_sorted_rows(rejected, "symbol", "reason") == [
        ("BBB", "missing_change_percent")
    ]


def test_publish_and_upsert_each_quarantine_invalid_ticks(spark, store, broker):
    rows = [
        (1, "AAA", 1, 1, parse_timestamp("10:00"), "v"),
        (2, "AAA", None, 1, parse_timestamp("10:01"), "v"),
        (3, "AAA", 1, 1, None, "v"),
    ]
    ticks = make_df(spark, "stored_ticks", rows)
    tick_store.publish_ticks(ticks, store, broker, BACKFILL_TOPIC, "day")
    tick_store.upsert_ticks(ticks, store, "day")
    assert collect_sorted_rows(
        broker.read(BACKFILL_TOPIC), "message_id", "topic", "msg_key"
    ) == [(1, BACKFILL_TOPIC, "AAA")]
    unpublished = store.quarantined("publish_ticks")
    assert collect_sorted_rows(unpublished, "origin_id", "reason") == [
        (2, "missing_price"),
        (3, "missing_ts"),
    ]
    assert collect_sorted_rows(
        store.quarantined("upsert_ticks"), "origin_id", "reason"
    ) == [(3, "missing_ts")]


def test_refresh_counts_each_message_once_and_writes_only_changed_hours(spark, store):
    stored_rows = [
        (n, "AAA", 10, 1, parse_timestamp(time), YAHOO_FINANCE)
        for n, time in enumerate(["09:00", "10:00"])
    ]
    new_ticks = [(20, "10:10"), (60, "10:20")]
    messages = [
        (
            n,
            BACKFILL_TOPIC,
            "AAA",
            tick_json("AAA", price, 1, parse_timestamp(time).isoformat()),
            parse_timestamp("18:00"),
        )
        for n, (price, time) in enumerate(new_ticks)
    ]
    tick_store.build_hourly_stats(
        make_df(spark, "stored_ticks", stored_rows), store, "base"
    )
    for load_name, count in [("a", 1), ("b", 2), ("b", 2), ("c", 2)]:
        tick_store.refresh_hourly_stats(
            make_df(spark, "tick_messages", messages[:count]), store, load_name
        )
    assert collect_sorted_rows(
        store[tables.HOURLY_STATS].read(),
        "window_start",
        "avg_price",
        "tick_count",
        "load_name",
    ) == [
        (parse_timestamp("09:00"), 10, 1, "base"),
        (parse_timestamp("10:00"), 30, 3, "b"),
    ]


def test_operators_match_reference_sql_on_tick_log(spark, store, data_root, set_conf):
    set_conf(MIN_PART_ROWS_SETTING, "3")
    data_dir = str(data_root / "sf0.001")
    tick_store.append_ticks(read_table(spark, data_dir, "stored_ticks"), store, "day")
    logged_ticks = read_logged_ticks(store)
    lookups = read_table(spark, data_dir, "tick_lookups")
    assert_matches_reference_sql(
        daily_vwap(logged_ticks).toArrow(), data_dir, "daily_vwap"
    )
    assert_matches_reference_sql(
        resample_ticks(logged_ticks).toArrow(), data_dir, "resample_ticks"
    )
    assert_matches_reference_sql(
        bulk_tick_lookups(lookups, logged_ticks).toArrow(),
        data_dir,
        "bulk_tick_lookups",
    )


def test_current_bars_prefers_latest_load_in_bar_log(spark, store, fetched):
    bar_loads.load_daily_bars(fetched, store)
    record = {
        "Date": "2024-03-29",
        "Open": 1,
        "High": 1,
        "Low": 1,
        "Close": 99,
        "Volume": 1,
    }
    document = (0, "AAA", parse_timestamp("10:00"), json.dumps({"data": [record]}))
    bar_loads.load_history(make_df(spark, "history_payloads", [document]), store, "day")
    current = current_bars(read_logged_bars(store))
    assert collect_sorted_rows(current, "symbol", "close") == [
        ("AAA", 10),
        ("AAA", 99),
        ("BBB", 5),
    ]


def test_every_history_request_gets_a_document_or_an_error(spark, fetched, tmp_path):
    request_specs = [
        (1, "AAA", None),
        (2, "AAA", None),
        (3, "NOPE", None),
        (4, "AAA", "2wk"),
    ]
    requested_at = parse_timestamp("2024-03-29 12:00")
    requests = make_df(
        spark,
        "api_requests",
        [
            (n, "historical", requested_at, *params, None, None)
            for n, *params in request_specs
        ],
    )
    exports.export_history_responses(
        requests, current_bars(fetched), str(tmp_path), "day"
    )
    documents = read_json_lines(tmp_path / "documents")
    histories = {
        doc["request_id"]: [record["Close"] for record in doc["data"]]
        for doc in documents
    }
    assert histories == {1: [10, 12], 2: [10, 12]}
    assert {
        doc["request_id"]: doc["error"] for doc in read_json_lines(tmp_path / "errors")
    } == {
        3: "No data found for ticker NOPE",
        4: "Unsupported period '2wk' or interval '1d'",
    }


def test_forecast_export_is_idempotent_and_writes_one_document_per_symbol(
    fetched, tmp_path
):
    for _ in range(2):
        exports.export_forecasts(
            current_bars(fetched), AS_OF, str(tmp_path), "day", days=1
        )
    assert sorted(read_json_lines(tmp_path), key=str) == [
        {
            "ticker": "AAA",
            "predictions": [{"date": "2024-03-30", "predicted_close": 14}],
        },
        {
            "ticker": "BBB",
            "predictions": [{"date": "2024-03-30", "predicted_close": 5}],
        },
    ]


def test_snapshot_contains_all_four_panels_for_each_requested_symbol(
    fetched, profiles, tmp_path
):
    snapshots = exports.export_snapshots(
        current_bars(fetched), profiles, AS_OF, str(tmp_path), "day", ["AAA"]
    )
    (snapshot,) = snapshots.collect()
    assert (snapshot.quote.price, snapshot.quote.currency) == (12, "EUR")
    assert [bar.close for bar in snapshot.bars] == [10, 12]
    assert tuple(snapshot.profile) == ("Example", "", "", "", "", "", 0, 0)
    assert [step.predicted_close for step in snapshot.predictions] == [
        14,
        16,
        18,
        20,
        22,
    ]


def test_close_series_export_is_partitioned_by_symbol_and_sorted_by_date(
    spark, data_root, set_conf, tmp_path
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    exports.export_close_series(
        read_bars(spark, str(data_root / "sf0.01")), str(tmp_path), "day"
    )
    partitions = [
        pq.read_table(path).to_pandas() for path in tmp_path.glob("*/*.parquet")
    ]
    symbols = [
        symbol for partition in partitions for symbol in partition["symbol"].unique()
    ]
    assert len(partitions) > 1
    assert len(symbols) == len(set(symbols))
    assert all(
        partition.equals(partition.sort_values(["symbol", "bar_date"]))
        for partition in partitions
    )


def test_published_ticks_have_unique_ids_and_are_aggregated_once(spark, store, broker):
    replayed_ticks = make_df(
        spark,
        "stored_ticks",
        [(900, "AAA", 10, 1, parse_timestamp("2024-03-01 00:30"), YAHOO_FINANCE)],
    )
    tick_store.publish_ticks(replayed_ticks, store, broker, BACKFILL_TOPIC, "replay")
    tick_store.refresh_hourly_stats(broker.read(BACKFILL_TOPIC), store, "a")
    responses = make_df(
        spark,
        "backfill_responses",
        [
            make_history_response(7, "AAA", {1: 30, 4: 40}),
            make_history_response(6, "AAA", {4: 20}),
        ],
    )
    ingestion.backfill_history(responses, store, broker, "day")
    with stopping_at("hourly_stats"), pytest.raises(Stopped):
        tick_store.refresh_hourly_stats(broker.read(BACKFILL_TOPIC), store, "b")
    tick_store.refresh_hourly_stats(broker.read(BACKFILL_TOPIC), store, "c")
    ids, prices = zip(
        *collect_sorted_rows(
            decode_valid_ticks(broker.read(BACKFILL_TOPIC)), "message_id", "price"
        ),
        strict=True,
    )
    assert (len(set(ids)), prices) == (4, (10, 20, 30, 40))
    assert collect_sorted_rows(
        store[tables.HOURLY_STATS].read(), "avg_price", "tick_count"
    ) == [(20, 2), (30, 2)]


def test_late_arriving_bars_update_both_tables_and_load_report(spark, store):
    initial_rows = [make_bar(1, "AAA", 1, 3.0, "2024-03-03 09:00")]
    late_rows = [
        make_bar(2, "AAA", 1, 1.0, "2024-03-01 09:00"),
        make_bar(3, "BBB", 1, 2.0, "2024-03-01 09:00"),
    ]
    for rows in (initial_rows, initial_rows + late_rows):
        bar_loads.load_daily_bars(make_df(spark, "daily_bars", rows), store)
    assert collect_sorted_rows(store[tables.BAR_LOG].read(), "close") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(store[tables.BARS].read(), "symbol", "close") == [
        ("AAA", 3),
        ("BBB", 2),
    ]
    report = bar_loads.bar_load_report(store)
    assert collect_sorted_rows(report) == [
        (date(2024, 3, 1), 2, 0, 2, 0, 2),
        (date(2024, 3, 3), 1, 0, 0, 1, 2),
    ]


def test_daily_load_writes_to_external_keyed_table(spark, fetched, tmp_path):
    external_table = KeyedConnectorTable(
        spark, tables.BARS, "parquet", {"path": str(tmp_path / "database")}
    )
    store = Store(spark, str(tmp_path / "store"), {tables.BARS: external_table})
    for _ in range(2):
        bar_loads.load_daily_bars(fetched, store)
    assert collect_sorted_rows(external_table.read(), "close") == [(5,), (10,), (12,)]


def test_hourly_records_roll_up_by_day_without_overwriting_daily_bars(
    spark, store, tmp_path
):
    def make_document(payload_id, interval, *records):
        keys = "Date", "Open", "High", "Low", "Close", "Volume"
        body = {
            "interval": interval,
            "data": [dict(zip(keys, record, strict=True)) for record in records],
        }
        return payload_id, "AAA", parse_timestamp("10:00"), json.dumps(body)

    hourly_records = [
        ("2024-03-04 16:00:00", 13, 13, 12, 12, 100),
        ("2024-03-05 10:00:00", 6, 9, 5, 8, 2),
    ]
    documents = [
        make_document(1, "1d", ("2024-03-04", 10, 14, 9, 12, 1000)),
        make_document(2, "1h", *hourly_records, ("2024-03-05 09:00:00", 1, 1, 1, 1, 1)),
        make_document(3, "1h", ("2024-03-05 09:00:00", 5, 7, 4, 6, 3)),
        make_document(4, "1wk", ("2024-03-05", 1, 1, 1, 1, 1)),
    ]
    for _ in range(2):
        bar_loads.load_history(
            make_df(spark, "history_payloads", documents), store, "day"
        )
    exports.export_stored_history(store, str(tmp_path / "out"), "day")
    (exported,) = read_json_lines(tmp_path / "out")
    assert (exported["period"], exported["interval"]) == ("max", "1d")
    assert [list(record.values())[:6] for record in exported["data"]] == [
        ["2024-03-04 00:00:00", 10, 14, 9, 12, 1000],
        ["2024-03-05 00:00:00", 5, 9, 4, 8, 5],
    ]


def test_hourly_stats_from_log_process_each_load_once_and_handle_bigint_overflow(
    spark, store
):
    def append_load(load_name, time, *volumes):
        rows = [
            (n, "AAA", 1, volume, parse_timestamp(time), None)
            for n, volume in enumerate(volumes)
        ]
        tick_store.append_ticks(make_df(spark, "stored_ticks", rows), store, load_name)

    append_load("a", "09:00", 1, None)
    append_load("b", "10:00", 2**62, 2**62)
    tick_store.update_hourly_stats_from_log(store)
    assert collect_sorted_rows(store[tables.LOGGED_HOURS].read(), "total_volume") == [
        (None,),
        (1,),
    ]
    append_load("c", "10:30", -5)
    with stopping_at("logged_hours"), pytest.raises(Stopped):
        tick_store.update_hourly_stats_from_log(store)
    for _ in range(2):
        store.compact()
        tick_store.update_hourly_stats_from_log(store)
    hourly_stats = store[tables.LOGGED_HOURS].read()
    assert collect_sorted_rows(
        hourly_stats, "load_name", "total_volume", "tick_count"
    ) == [("a", 1, 1), ("c", 2**63 - 5, 3)]


def test_backfill_loads_new_symbols_and_resumes_interrupted_load(spark, store, broker):
    rows = [
        make_history_response(1, "AAA", {1: 1, 4: "-"}),
        make_history_response(2, "BBB", {1: 2}),
        make_history_response(3, "CCC", {1: 3}),
    ]
    responses = make_df(
        spark,
        "backfill_responses",
        [*rows, make_history_response(4, "BBB", {}, "weekly")],
    )
    with stopping_at(tables.TICKS.path), pytest.raises(Stopped):
        ingestion.backfill_symbols(responses, store, broker, "a", ["AAA"])
    assert (
        ingestion.backfill_symbols(
            responses, store, broker, "b", ["AAA", "BBB"], timeframe="Daily"
        )
        == 1
    )
    assert collect_sorted_rows(store[tables.TICKS].read(), "symbol", "write_count") == [
        ("AAA", 1),
        ("BBB", 1),
    ]
    assert collect_sorted_rows(broker.read(BACKFILL_TOPIC), "msg_key") == [
        ("AAA",),
        ("BBB",),
    ]
    assert collect_sorted_rows(
        store.quarantined("backfill"), "origin_id", "reason"
    ) == [(1, "missing_price")]
    with pytest.raises(ValueError, match="timeframe"):
        ingestion.backfill_symbols(responses, store, broker, "c", timeframe="hourly")


def test_repair_fills_only_missing_bars_and_reports_unfilled_gaps(spark, store):
    bars = [make_bar(day, "AAA", day, 1.0) for day in (1, 4, 5, 6)] + [
        make_bar(7, "BBB", 1, 2.0),
        make_bar(8, "BBB", 4, None),
    ]
    bar_loads.import_bars(make_df(spark, "daily_bars", bars), store, "existing")
    responses = make_df(
        spark,
        "backfill_responses",
        [
            make_history_response(1, "BBB", {4: 8, 5: 8}),
            make_history_response(2, "BBB", {1: 9, 4: 9}),
        ],
    )
    report = bar_loads.repair_bars(responses, store, "a")
    assert collect_sorted_rows(
        report, "bar_date", "status", "open", "high", "close"
    ) == [
        (date(2024, 3, 4), "filled", 1, None, 9),
        (date(2024, 3, 5), "filled", 1, None, 8),
        (date(2024, 3, 6), "unfilled", None, None, None),
    ]
    assert collect_sorted_rows(
        bar_loads.repair_bars(responses, store, "b"), "status"
    ) == [("unfilled",)]
    assert collect_sorted_rows(
        store[tables.BARS].read().where("symbol = 'BBB'"), "close"
    ) == [(2,), (8,), (9,)]


def test_exports_json_responses_for_price_multiple_and_info_requests(
    spark, fetched, tmp_path
):
    request_specs = [
        ("price", "AAA"),
        ("multiple", 'BBB,["x"],BBB'),
        ("info", "AAA"),
        ("info", "BBB"),
        ("multiple", None),
    ]
    requested_at = parse_timestamp("2024-03-29 18:00")
    requests = [
        (n, route, requested_at, tickers, None, None, None)
        for n, (route, tickers) in enumerate(request_specs)
    ]
    lookups = make_df(
        spark,
        "company_responses",
        [
            (
                1,
                "AAA",
                parse_timestamp("09:00"),
                '{"shortName":"Example","currency":"EUR"}',
            )
        ],
    )
    inputs = (
        make_df(spark, "api_requests", requests * 2),
        fetched,
        lookups,
        make_df(spark, "watchlists", []),
    )
    responses = exports.export_service_responses(*inputs, str(tmp_path), "day")
    timestamp_field = {"timestamp": "2024-03-29 18:00:00"}
    empty_fields = dict.fromkeys(
        ["sector", "industry", "country", "website", "description"], ""
    )
    assert {
        line["request_id"]: line["answer"] for line in read_json_lines(tmp_path)
    } == {
        0: {
            "ticker": "AAA",
            "price": 12,
            "currency": "EUR",
            "change": 4,
            "change_percent": 50,
            **timestamp_field,
        },
        1: {
            "BBB": {
                "ticker": "BBB",
                "price": 5,
                "currency": "USD",
                "change": 5,
                "change_percent": None,
                **timestamp_field,
            },
            '["x"]': {"error": 'No data found for ticker ["x"]'},
        },
        2: {
            "ticker": "AAA",
            "name": "Example",
            "market_cap": 0,
            "employees": 0,
            **empty_fields,
        },
        3: {"error": "No data found for ticker BBB"},
        4: {},
    }
    counts = collect_sorted_rows(responses, "request_id", "symbol_count", "error_count")
    assert counts == [(0, 1, 0), (1, 2, 1), (2, 1, 0), (3, 1, 1), (4, 0, 0)]


def test_intraday_export_contains_only_bars_in_requested_period(spark, tmp_path):
    prices = {
        "02-29 10:00": 9,
        "03-01 10:05": 3,
        "03-01 10:40": 1,
        "03-04 09:00": 2,
        "03-30 00:00": 9,
    }
    rows = [
        (n, "AAA", price, 5, parse_timestamp(f"2024-{time}"), None)
        for n, (time, price) in enumerate(prices.items())
    ]
    ticks = make_df(spark, "stored_ticks", rows)
    summaries = exports.export_intraday_history(
        ticks, AS_OF, str(tmp_path), "a", intervals=["30m", "1h"]
    )
    assert collect_sorted_rows(
        summaries, "bar_interval", "record_count", "last_close"
    ) == [("1h", 2, 2), ("30m", 3, 2)]
    (hourly,) = (
        document
        for document in read_json_lines(tmp_path)
        if document["interval"] == "1h"
    )
    expected_values = {
        "Open": 3,
        "High": 3,
        "Low": 1,
        "Close": 1,
        "Volume": 10,
        "Dividends": 0,
        "Stock Splits": 0,
    }
    assert hourly["data"][0] == {"Date": "2024-03-01 10:00:00", **expected_values}
    last_day = exports.export_intraday_history(
        ticks, AS_OF, str(tmp_path), "b", "1d", ["1h"]
    )
    assert collect_sorted_rows(last_day, "first_ts") == [
        (parse_timestamp("2024-03-04 09:00"),)
    ]
    for invalid_kwargs in ({"period": "2wk"}, {"intervals": ["1d"]}):
        with pytest.raises(ValueError, match="unknown"):
            exports.export_intraday_history(
                ticks, AS_OF, str(tmp_path), "c", **invalid_kwargs
            )


def test_invalid_series_entries_and_rejected_single_quotes_are_quarantined(
    spark, store, fetched, profiles
):
    body = '{"Time Series (5min)":{"2024-03-01 10:00:00":{"4. close":"1","5. volume":"1"},"noon":{"4. close":"1"}}}'
    responses = make_df(
        spark,
        "backfill_responses",
        [(1, "AAA", "5min", parse_timestamp("10:00"), body)],
    )
    assert ingestion.unpack_intraday_series(responses, store, "day").count() == 1
    assert collect_sorted_rows(store.quarantined("intraday_series"), "reason") == [
        ("missing_volume,missing_ts",)
    ]
    requests = make_df(
        spark,
        "api_requests",
        [(1, "price", parse_timestamp("2024-03-29 18:00"), "BBB", None, None, None)],
    )
    for _ in range(2):
        quoting.process_price_requests(requests, fetched, profiles, store, "day")
    assert collect_sorted_rows(
        store.quarantined("stock_price"), "symbol", "reason"
    ) == [("BBB", "missing_change_percent")]
    assert (
        store[tables.QUOTE_LOG].read().count(),
        store[tables.QUOTES].read().count(),
    ) == (0, 1)
