"""Tests for parsing vendor responses and tick messages. All payloads, including corrupted ones, are synthetic."""

import json
import random
from decimal import Decimal

import pytest

from tests.builders import parse_timestamp, make_df, collect_sorted_rows, tick_json
from tickloom.market import ALPHA_VANTAGE, LIVE_TOPIC, YAHOO_FINANCE
from tickloom.operators import feeds
from tickloom.operators.bars import parse_bar_records
from tickloom.operators.messages import TICK_COLUMNS, decode_ticks, encode_ticks
from tickloom.operators.profiles import parse_lookups
from tickloom.operators.validation import get_valid_rows, get_rejected_rows

FETCHED_AT = parse_timestamp("15:00")
VALID_QUOTE = {
    "Global Quote": {
        "01. symbol": "OTHER",
        "05. price": "185.6400",
        "06. volume": "1200.9",
    }
}


def live(spark, source, *bodies):
    payloads = [
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    ]
    return make_df(
        spark,
        "live_responses",
        [
            (n, 1, source, "AAA", FETCHED_AT, payload)
            for n, payload in enumerate(payloads)
        ],
    )


def backfill(spark, timeframe, body):
    payload = body if isinstance(body, str) else json.dumps(body)
    return make_df(
        spark, "backfill_responses", [(1, "AAA", timeframe, FETCHED_AT, payload)]
    )


def decode_messages(spark, values):
    messages = make_df(
        spark,
        "tick_messages",
        [(n, LIVE_TOPIC, None, value, FETCHED_AT) for n, value in enumerate(values)],
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            decode_ticks(messages), "message_id", *TICK_COLUMNS, "reason"
        )
    ]


def test_global_quote_uses_requested_symbol_and_fetch_time(spark):
    ticks = feeds.global_quote_ticks(live(spark, ALPHA_VANTAGE, VALID_QUOTE))
    assert collect_sorted_rows(ticks, *TICK_COLUMNS) == [
        ("AAA", 185.64, 1200, FETCHED_AT, ALPHA_VANTAGE)
    ]


def test_quote_batch_rejects_only_invalid_entries(spark):
    quotes = [
        {
            "symbol": "BBB",
            "regularMarketPrice": 185.5,
            "regularMarketVolume": 1000,
            "regularMarketTime": 1704205800,
        },
        17,
        {"symbol": "^IDX", "regularMarketPrice": 4742.8},
        {
            "symbol": "CCC",
            "regularMarketPrice": "370",
            "regularMarketVolume": 0,
            "regularMarketTime": 1.5,
        },
    ]
    entries = feeds.parse_live_entries(
        live(spark, YAHOO_FINANCE, {"quoteResponse": {"result": quotes}})
    )
    assert collect_sorted_rows(
        get_valid_rows(entries), "entry_index", "symbol", "price", "ts"
    ) == [
        (0, "BBB", 185.5, parse_timestamp("2024-01-02 14:30")),
        (3, "CCC", 370.0, FETCHED_AT),
    ]
    assert collect_sorted_rows(get_rejected_rows(entries), "entry_index", "reason") == [
        (1, "missing_symbol,missing_price,missing_volume"),
        (2, "missing_volume"),
    ]


def test_response_without_quotes_is_rejected_with_raw_payload(spark):
    bodies = [
        "<html>",
        '{"Note":"wait"}',
        '{"quoteResponse":{"result":[]}}',
        json.dumps(VALID_QUOTE),
    ]
    entries = feeds.parse_live_entries(live(spark, YAHOO_FINANCE, *bodies))
    reasons = ["malformed", "rate_limited", "empty", "unrecognized"]
    assert collect_sorted_rows(entries, "response_id", "reason", "payload") == list(
        zip(range(4), reasons, bodies, strict=True)
    )


def test_response_is_classified_by_highest_priority_key_even_if_null(spark):
    cases = [
        ({"Note": "wait"} | VALID_QUOTE, "ok", None),
        ({"Global Quote": None, "Note": "wait"}, "malformed", None),
        ({"Global Quote": {}}, "malformed", None),
        ({"Error Message": "bad", "Note": "wait"}, "rate_limited", "wait"),
        ({"Error Message": "bad", "Note": None}, "rate_limited", None),
        ({"Error Message": "bad"}, "api_error", "bad"),
        ({"note": "wait"}, "unrecognized", None),
        (None, "malformed", None),
    ]
    statuses = feeds.classify_responses(
        live(spark, ALPHA_VANTAGE, *(case[0] for case in cases))
    )
    assert collect_sorted_rows(statuses, "response_id", "status", "message") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_chart_yields_one_entry_per_timestamp_aligned_by_index(spark):
    quote = {"close": [10.0, None, 12.0, 13.0, 99.0], "volume": [100, 200, None, 0, 9]}
    chart = {
        "timestamp": [1704205800, 1704206100, 1704206400, 1704206700],
        "indicators": {"quote": [quote]},
    }
    entries = feeds.parse_backfill_entries(
        backfill(spark, "Weekly", {"chart": {"result": [chart, chart]}})
    )
    assert collect_sorted_rows(get_valid_rows(entries), "ts", "price", "volume") == [
        (parse_timestamp("2024-01-02 14:30"), 10.0, 100),
        (parse_timestamp("2024-01-02 14:45"), 13.0, 0),
    ]
    assert collect_sorted_rows(get_rejected_rows(entries), "entry_index", "reason") == [
        (1, "missing_price"),
        (2, "missing_volume"),
    ]


def test_unknown_timeframe_is_rejected_even_with_valid_body(spark):
    body = {"Time Series (Daily)": {"2024-01-02": {"4. close": "1", "5. volume": "2"}}}
    assert collect_sorted_rows(
        feeds.daily_series_ticks(backfill(spark, None, body)), "ts"
    ) == [(parse_timestamp("2024-01-02 00:00"),)]
    entries = feeds.parse_backfill_entries(backfill(spark, "daily ", body))
    assert collect_sorted_rows(entries, "reason", "payload") == [
        ("unknown_timeframe", json.dumps(body))
    ]


def test_duplicate_series_keys_keep_last_entry(spark):
    def make_entry(time, close):
        return f'"2024-01-05 {time}":{{"4. close":"{close}","5. volume":"1"}}'

    series = ",".join(
        [
            make_entry("09:35:00", 1),
            make_entry("09:35:00", 2),
            make_entry("09:40:00", 3),
            make_entry("09:40:00", "-"),
        ]
    )
    entries = feeds.parse_intraday_entries(
        backfill(spark, "daily", f'{{"Time Series (5min)":{{{series}}}}}')
    )
    assert collect_sorted_rows(entries, "ts", "price", "reason") == [
        (parse_timestamp("09:35"), 2.0, None),
        (parse_timestamp("09:40"), None, "missing_price"),
    ]


def test_invalid_message_has_rejection_reason_and_null_fields(spark):
    values = [
        tick_json("AAA", 102, 20.9, "2024-01-05T10:30"),
        "{oops",
        tick_json(7, "x", 1, "2024-01-05T10:30Z"),
    ]
    assert decode_messages(spark, values) == [
        ("AAA", 102.0, 20, parse_timestamp("10:30"), YAHOO_FINANCE, None),
        (*[None] * 5, "malformed"),
        (*[None] * 5, "missing_symbol,missing_price,missing_ts"),
    ]


def test_compact_format_decoding_matches_json_parser(spark):
    rng = random.Random(3)
    valid_message = tick_json("A:B,é", 10.25, 305, "2024-02-29T10:30:59.5")
    positions = [rng.randrange(len(valid_message)) for _ in range(4000)]
    noise = [*'0139"\\.,:-e{} \t\n', ""]
    mutated = [
        valid_message[:n] + rng.choice(noise) + valid_message[n + rng.randrange(2) :]
        for n in positions
    ]
    decoded = decode_messages(spark, mutated)
    # Leading whitespace is insignificant in JSON, but bypasses the compact-format fast path.
    assert decoded == decode_messages(spark, [f" {value}" for value in mutated])
    assert 500 < sum(row[-1] is None for row in decoded) < 3500


def test_ticks_round_trip_at_second_precision(spark):
    ticks = [
        (
            1,
            'A"\\\n𝔸',
            Decimal("99999999999999.9999"),
            999_999_999_999_999_999,
            parse_timestamp("10:00:00.000001"),
            ALPHA_VANTAGE,
        ),
        (2, "", Decimal("-0.0001"), -1, parse_timestamp("1969-12-31 23:59:59.5"), ""),
        (3, "AAA", Decimal("19.2100"), 0, parse_timestamp("10:00"), YAHOO_FINANCE),
    ]
    messages = collect_sorted_rows(
        encode_ticks(make_df(spark, "stored_ticks", ticks)),
        "tick_id",
        "msg_key",
        "msg_value",
    )
    for (_, key, value), (_, symbol, price, volume, ts, source) in zip(
        messages, ticks, strict=True
    ):
        fields = json.loads(value, parse_float=Decimal)
        assert (key, parse_timestamp(fields.pop("timestamp"))) == (symbol, ts)
        assert fields == {
            "symbol": symbol,
            "price": price,
            "volume": volume,
            "source": source,
        }
    assert decode_messages(spark, [value for *_, value in messages]) == [
        (symbol, float(price), volume, ts.replace(microsecond=0), source, None)
        for _, symbol, price, volume, ts, source in ticks
    ]


@pytest.mark.parametrize("shape", ['%s,"x":1', '%s},{"y":2', '0,"body":%s', "%s,0"])
def test_all_parsers_reject_json_with_leading_or_trailing_content(spark, shape):
    history = make_df(
        spark,
        "history_payloads",
        [(1, "AAA", FETCHED_AT, shape % '{"data":[{"Date":"2024-01-02"}]}')],
    )
    lookups = make_df(
        spark,
        "company_responses",
        [(1, "AAA", FETCHED_AT, shape % '{"shortName":"X"}')],
    )
    responses = live(spark, ALPHA_VANTAGE, shape % json.dumps(VALID_QUOTE))
    for parsed in (
        parse_bar_records(history),
        parse_lookups(lookups),
        feeds.parse_live_entries(responses),
    ):
        assert collect_sorted_rows(parsed, "reason") == [("malformed",)]
    assert collect_sorted_rows(feeds.classify_responses(responses), "status") == [
        ("malformed",)
    ]
    assert decode_messages(
        spark, [shape % tick_json("AAA", 1, 1, "2024-01-02T10:00")]
    ) == [(None,) * 5 + ("malformed",)]
