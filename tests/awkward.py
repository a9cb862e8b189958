"""Generator for small input tables that exercise edge cases.

All data, including the malformed JSON, is synthetic. Values have low cardinality, so ties, duplicates and
boundary values are common. The data is also skewed: one symbol accounts for over a third of all rows.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table, tick_json
from tickloom.market import (
    ALPHA_VANTAGE,
    BACKFILL_TOPIC,
    BAR_INTERVALS,
    LIVE_TOPIC,
    PERIODS,
    YAHOO_FINANCE,
)
from tickloom.sources.inputs import SCHEMAS

EDGE_CASE_SYMBOLS = [
    "ZQORA",
    "zqora",
    " ZQORA",
    "^ONE",
    "^TWO",
    "",
    "𝔸",
    "Ｂ",
    "ELEVENCHARS",
]
EDGE_CASE_DATES = [
    "1969-12-31",
    "2024-02-27",
    "2024-03-04",
    "2024-03-09",
    "2024-03-11",
    "2024-03-11",
    "2024-03-13",
    "2024-03-31",
]
EDGE_CASE_TIMES = [
    "00:00",
    "08:59:59.999",
    "09:00",
    "09:05",
    "09:05:00.001",
    "09:35",
    "10:05:01",
    "16:55",
    "16:59:59.5",
    "17:00",
]
VALID_NUMBERS = [10, 10, 10.5, "10.50", 12.9, "7", 0, -3.7, 1e3]
INVALID_NUMBERS = [None, "NaN", "", "1,204.50", True, [1], 1e18]
INVALID_BODIES = [
    None,
    "",
    "[]",
    "null",
    "7",
    '{"cut":',
    "{}",
    "{} trailing",
    '{"Note":"wait"}',
    '{"error":"none"}',
]


class EdgeCaseTables:
    """Generates edge-case input data. Each table's rows come from the method with the same name."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def write(self, output_dir: Path) -> None:
        for name in SCHEMAS:
            pq.write_table(
                make_arrow_table(name, getattr(self, name)()),
                output_dir / f"{name}.parquet",
            )

    def tick_messages(self):
        for message_id in self._ids(700):
            ts = self._time()
            raw_ts = self._mostly(
                ts.isoformat(),
                [ts.isoformat(" "), f"{ts.isoformat()}Z", "2024-02-30T10:00", 5],
            )
            tick = tick_json(
                self._symbol(None, 7),
                self._number(),
                self._number(),
                raw_ts,
                self._source(),
            )
            value = self._mostly(
                self._pick([tick, tick, json.dumps(json.loads(tick), sort_keys=True)]),
                INVALID_BODIES,
            )
            delay = timedelta(minutes=self._pick([0, 0, 1, 15, 70, 3000, -2]))
            yield message_id, self._mostly(
                LIVE_TOPIC, [BACKFILL_TOPIC]
            ), None, value, ts + delay

    def stored_ticks(self):
        for tick_id in self._ids(900):
            price = self._pick([10] * 12 + [8, 12, 13, 0, -1, None])
            volume = self._pick([0, 5, 5, 9, 40, -2, None])
            yield tick_id, self._symbol(None), price, volume, self._mostly(
                self._time(), [None]
            ), self._source()

    def tick_lookups(self):
        for lookup_id in self._ids(120):
            source, start, end = (
                self._pick([None, value])
                for value in (self._source(), self._time(), self._time())
            )
            yield lookup_id, self._symbol(None, "UNKNOWN"), source, start, end

    def ingest_runs(self):
        for run_id in range(40):
            symbols = [self._symbol(None) for _ in range(self._pick([0, 2, 6]))]
            yield run_id, self._pick(
                ["scheduled", "indices", "manual"]
            ), self._time(), self._mostly(symbols, [None])

    def live_responses(self):
        for response_id in self._ids(260):
            quote = {"05. price": self._number(), "06. volume": self._number()}
            single = {"Global Quote": self._mostly(quote, [None, 3, {}])}
            batch = {
                "quoteResponse": {
                    "result": self._mostly(self._some(self._batch_quote), [None, {}])
                }
            }
            source, body = self._pick(
                [(ALPHA_VANTAGE, single), (YAHOO_FINANCE, batch)] * 3
                + [("Other", single)]
            )
            api_error = self._mostly(
                {},
                [
                    {"Note": None},
                    {"Error Message": "no"},
                    {"Note": 1, "Error Message": "no"},
                ],
            )
            payload = self._body(self._mostly(body, [{}]) | api_error)
            row = (
                response_id,
                self._random.randrange(42),
                source,
                self._symbol(None),
                self._time(),
                payload,
            )
            yield from [row] * self._mostly(1, [2, 30])

    def backfill_responses(self):
        for response_id in self._ids(70):
            quote = {
                "close": self._some(self._number),
                "volume": self._mostly(self._some(self._number), [None]),
            }
            result = {
                "timestamp": self._some(self._epoch),
                "indicators": {"quote": self._mostly([quote], [[]])},
            }
            body = {
                "Time Series (Daily)": self._series(
                    lambda: self._mostly(
                        self._pick(EDGE_CASE_DATES), ["2024-02-30", "2024-3-4"]
                    )
                ),
                "Time Series (5min)": self._series(lambda: str(self._time())),
                "chart": {
                    "result": self._mostly([result, {"timestamp": [1]}], [None, []])
                },
            }
            timeframe = self._pick(
                [
                    "daily",
                    "DAILY",
                    "",
                    None,
                    "daily ",
                    "Intraday",
                    "weekly",
                    "weekly",
                    "5min",
                ]
            )
            yield response_id, self._symbol(), timeframe, self._time(), self._body(body)

    def history_payloads(self):
        def make_record():
            keys = [
                "Open",
                "High",
                "Low",
                "Close",
                "Volume",
                "Dividends",
                "Stock Splits",
            ][: self._pick([5, 7])]
            day = self._mostly(
                self._pick([self._pick(EDGE_CASE_DATES), str(self._time())]),
                [None, "2023-02-29"],
            )
            return self._mostly(
                {"Date": day, **{key: self._number() for key in keys}}, [None, 4]
            )

        for payload_id in self._ids(60):
            interval = ["1d", None, "1h", "1h", "5m", "1wk", 7][payload_id % 7]
            body = self._body({"interval": interval, "data": self._some(make_record)})
            yield payload_id, self._symbol(), self._time(), body

    def daily_bars(self):
        days = [date(2023, 3, 27) + timedelta(n) for n in [*range(6), *range(281, 373)]]
        market_factors = {day: self._random.uniform(0.7, 1.3) for day in days}
        ids = iter(self._ids(5000))
        for symbol, base_price in zip(
            EDGE_CASE_SYMBOLS, [20, 1500, 0.5, 4000, 90, 10, 10, 10, 10], strict=True
        ):
            for day in days[-5:-4] if symbol == "" else days:
                for _ in range(5 if symbol == "ZQORA" else self._mostly(1, [0, 2])):
                    prices = [
                        round(
                            base_price * market_factors[day] * self._pick([1, 1, 1.01]),
                            3,
                        )
                        for _ in range(4)
                    ]
                    ohlc = [
                        self._mostly(p, [None, math.nan, math.inf, 0.0, -1.005], 0.04)
                        for p in prices
                    ]
                    split, dividend = (
                        self._mostly(0.0, [None, math.nan, -1.0, 1.25], 0.05)
                        for _ in range(2)
                    )
                    volume = self._pick([None, -5, 999, 1125, 999_999, 2_675_000])
                    yield next(
                        ids
                    ), symbol, day, *ohlc, volume, split, dividend, self._time()

    def company_responses(self):
        choices = {
            "shortName": ["Example", "𝔸" * 100, "x" * 101, " ", 5],
            "sector": ["Energy", "Energy", "Energy", "Banking", "ALL", "", None],
            "industry": ["Wells", "Wells", "Wells", "N/A"],
            "longBusinessSummary": ["Drills WELLS.", "Lends money.", "", "..."],
            "currency": ["USD", "JPY", "CAD", "GBp", "USDT", "", None],
            "marketCap": [2_675_000_000, 125_000_000, "1e9", 0.5, -4, "big"],
            "fullTimeEmployees": [161_000, 12.9, 0, -1234, None],
        }
        for response_id in self._ids(90):
            body = self._pick(
                [
                    {"sector": "Energy"},
                    {key: self._pick(values) for key, values in choices.items()},
                ]
            )
            yield response_id, self._symbol("NOBARS").replace(
                "^TWO", "^ONE"
            ), self._time(), self._body(body)

    def api_requests(self):
        for request_id in self._ids(400):
            route = self._pick(
                ["historical", "historical", "price", "multiple", "info", "predict"]
            )
            symbols = (
                ",".join(self._some(self._symbol))
                if route == "multiple"
                else self._symbol()
            )
            period = self._pick([*PERIODS, None, "1MO"])
            interval = self._pick([*BAR_INTERVALS, None, "1h"])
            days = self._pick(
                [None, "1", "0030", "0", "-3", "2.5", "10000", "٣", "5\n"]
            )
            row = (
                request_id,
                route,
                self._time(),
                self._mostly(symbols, [None, "UNKNOWN"]),
                period,
                interval,
                days,
            )
            yield from [row] * self._mostly(1, [2, 20])

    def watchlists(self):
        symbols_by_list = {
            "multi_quote": "ZQORA NONE",
            "scheduled": "ZQORA ZQORA 𝔸",
            "indices": "^ONE ^TWO ^ONE",
        }
        return [
            (name, symbol)
            for name, symbols in symbols_by_list.items()
            for symbol in symbols.split()
        ]

    def _mostly(self, default, edge_cases, probability=0.1):
        return (
            self._pick(edge_cases) if self._random.random() < probability else default
        )

    def _some(self, make_item):
        return [make_item() for _ in range(self._pick([0, 3, 4, 5]))]

    def _ids(self, count):
        return self._random.sample(range(2**40, 2**40 + 3 * count), count)

    def _symbol(self, *edge_cases):
        symbol = self._pick(["ZQORA"] * 5 + EDGE_CASE_SYMBOLS)
        return self._mostly(symbol, edge_cases) if edge_cases else symbol

    def _source(self):
        return self._mostly(self._pick([ALPHA_VANTAGE, YAHOO_FINANCE]), [None, "*"])

    def _time(self):
        return datetime.fromisoformat(
            f"{self._pick(EDGE_CASE_DATES)} {self._pick(EDGE_CASE_TIMES)}"
        )

    def _epoch(self):
        return self._mostly(
            self._pick([1710147600, "1710147900", 1710147600.0, -1]),
            [None, 1.5, 10**12, "soon"],
        )

    def _number(self):
        return self._mostly(self._pick(VALID_NUMBERS), INVALID_NUMBERS)

    def _body(self, value):
        return self._mostly(json.dumps(value), INVALID_BODIES)

    def _series(self, make_key):
        points = self._some(
            lambda: self._mostly(
                {"4. close": self._number(), "5. volume": self._number()}, [None, 1]
            )
        )
        return {make_key(): point for point in points}

    def _batch_quote(self):
        quote = {
            "symbol": self._symbol(None, 7),
            "regularMarketPrice": self._number(),
            "regularMarketVolume": self._number(),
            "regularMarketTime": self._epoch(),
        }
        return self._mostly(quote, [None, "text"])
