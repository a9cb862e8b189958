"""Tests for column expressions that parse untrusted JSON and format numbers."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import parse_timestamp, make_df
from tickloom.functions import display, payloads, times


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of a dictionary to its value."""

    def assert_outputs(column_fn, data_type, expected):
        inputs = make_df(spark, f"value {data_type}", [(value,) for value in expected])
        outputs = [row[0] for row in inputs.select(column_fn(F.col("value"))).collect()]
        assert dict(zip(expected, outputs, strict=True)) == expected

    return assert_outputs


def make_field_reader(reader, field_type):
    return lambda body: reader(payloads.parse_object(body, f"a {field_type}")["a"])


def test_parse_object_accepts_only_a_single_json_object(check):
    # Synthetic malformed payloads.
    malformed = [
        None,
        "",
        "null",
        "[{}]",
        '"a"',
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "{}]",
    ]
    malformed += [
        '{},"x":1',
        '{}},{"y":2',
        '0,"body":{}',
        '{},{"_end":"guess"}]',
        "{}] ",
    ]
    expected = dict.fromkeys(malformed, False) | dict.fromkeys(
        ["{}", ' {\n"b": [1]} '], True
    )
    check(
        lambda body: payloads.parse_object(body, "a string").isNotNull(),
        "string",
        expected,
    )


def test_text_requires_json_string_and_uses_last_exact_key_match(check):
    expected = {
        '{"a":"12"}': "12",
        '{"a":""}': "",
        '{"a":"\\u00e9"}': "é",
        '{"a":"x","a":"y"}': "y",
    }
    invalid = [
        '{"a":12}',
        '{"a":true}',
        '{"a":["x"]}',
        '{"A":"x"}',
        '{"a":"x","a":null}',
    ]
    check(
        make_field_reader(payloads.text, payloads.TEXT),
        "string",
        expected | dict.fromkeys(invalid),
    )


def test_numbers_may_be_quoted_but_must_be_well_formed_and_in_range(check):
    valid = {
        "1.5": 1.5,
        '"58.9400"': 58.94,
        "-0.25": -0.25,
        "2E3": 2000.0,
        "999999999999999999": 1e18,
    }
    invalid = [
        '"NaN"',
        '"Infinity"',
        '""',
        '"1,204.50"',
        '" 1"',
        '"1\\n"',
        '"1d"',
        '"0x10"',
    ]
    invalid += ["1e18", "1e999", "true", "[1]"]
    expected = {
        f'{{"a":{literal}}}': value
        for literal, value in (valid | dict.fromkeys(invalid)).items()
    }
    check(make_field_reader(payloads.number, payloads.SCALAR_TYPE), "string", expected)


def test_whole_numbers_truncate_exactly(check):
    expected = {
        "20.9": 20,
        "-20.9": -20,
        "1.5e3": 1500,
        "9007199254740993.9": 9007199254740993,
        "1" + "0" * 18: None,
    }
    check(payloads.whole_number, "string", expected)


def test_epoch_seconds_must_be_integral_and_in_timestamp_range(check):
    valid = {
        "1704205800": parse_timestamp("2024-01-02 14:30"),
        "-1.0": parse_timestamp("1969-12-31 23:59:59"),
    }
    check(
        payloads.epoch_time,
        "string",
        valid | dict.fromkeys(["1.5", "253402300800", "-62135596801", "9" * 17, "x"]),
    )


def test_iso_parsing_requires_valid_local_datetime_and_truncates_to_seconds(check):
    valid = {
        "2024-01-05T10:30": parse_timestamp("10:30"),
        "2024-01-05T10:59:59.999999999": parse_timestamp("10:59:59"),
    }
    invalid = [
        "2024-01-05 10:15",
        "2024-01-05T10:15Z",
        "2024-01-05",
        "2023-02-29T10:00",
        "2024-01-05T24:00",
    ]
    invalid += [
        "2024-01-05T10:15:60",
        "2024-01-05T10:15.5",
        "2024-01-05T10:15:00.1234567890",
        "0000-01-05T10:15",
    ]
    check(
        lambda text: payloads.parse_time(text, payloads.ISO_LOCAL_DATETIME_PATTERN),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_floor_time_rounds_down_before_and_after_epoch(check):
    bucket_starts = {
        "10:04:59.999999": "10:00",
        "10:05": "10:05",
        "1969-12-31 23:59": "1969-12-31 23:55",
    }
    expected = {
        parse_timestamp(time): parse_timestamp(start)
        for time, start in bucket_starts.items()
    }
    check(lambda ts: times.floor_time(ts, 300), "timestamp", expected)


def test_two_decimals_rounds_exact_binary_value(check):
    rng = random.Random(1)
    values = [n / 1000 for n in range(-3000, 3000, 5)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-5, 11) for _ in range(500)]
    expected = {
        value: str(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in values
    }
    edge_cases = {
        1.005: "1.00",
        0.125: "0.13",
        2.675: "2.67",
        -0.001: "-0.00",
        math.inf: None,
        None: None,
    }
    check(display.two_decimals, "double", expected | edge_cases)


@pytest.mark.parametrize(
    ("currency", "expected"),
    [
        (
            "USD",
            {1.005: "$1.01", 998.999: "$999.00", 999.995: "$1,000.00", math.nan: None},
        ),
        ("EUR", {-1234567.5: "-€1,234,567.50"}),
        ("JPY", {1234.5: "¥1,235", 0.4: "¥0"}),
        ("CAD", {0.0: "CA$0.00", -0.001: "-CA$0.00"}),
        ("CHF", {3.0: "CHF 3.00"}),
    ],
)
def test_format_currency_rounds_shortest_decimal_representation(
    check, currency, expected
):
    check(
        lambda value: display.format_currency(value, F.lit(currency)),
        "double",
        expected,
    )


def test_compact_volume_selects_suffix_by_magnitude(check):
    expected = {
        999: "999",
        1000: "1.00K",
        999_999: "1000.00K",
        2_500_000_000: "2500.00M",
        -5000: "-5000",
        None: None,
    }
    check(display.compact_volume, "bigint", expected)


def test_settled_cents_ignores_float_error_and_avoids_negative_zero(check):
    expected = {
        15.504999999999: "15.51",
        15.5049: "15.50",
        -0.245: "-0.25",
        -0.004: "0.00",
    }
    check(display.settled_cents, "double", expected)
