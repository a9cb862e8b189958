"""Example-based and round-trip tests for bars, forecasts, documents and reports."""

import json
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    AS_OF,
    parse_timestamp,
    make_bars,
    make_df,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_reference_sql
from tickloom.functions.prices import finite
from tickloom.operators import (
    bars,
    documents,
    forecast,
    profiles,
    quotes,
    reports,
    requests,
    returns,
)
from tickloom.plans import service
from tickloom.plans.context import read_bars

FRIDAY = date(2024, 1, 5)


@pytest.fixture
def week(spark):
    daily_values = [
        (2, 8.0, 11.0, 7.0, 10.0, 999, 0.0, 0.0),
        (3, 12.0, math.nan, 10.0, 12.0, None, None, math.nan),
        (4, 12.5, 13.0, 11.0, 11.0, 999_999, 0.0, 0.25),
        (5, 12.0, 16.0, 12.0, 15.0, 2_500_000, 2.0, 0.0),
    ]
    rows = [
        (day, "AAA", date(2024, 1, day), *values, parse_timestamp("18:00"))
        for day, *values in daily_values
    ]
    return bars.current_bars(make_df(spark, "daily_bars", rows))


@pytest.fixture
def no_profiles(spark):
    return profiles.current_profiles(make_df(spark, "company_responses", []))


def test_refetch_with_null_close_removes_bar(spark):
    closes = [1.0, None]
    rows = [
        (n, "AAA", FRIDAY, 1.0, 1.0, 1.0, close, 1, 0.0, 0.0, parse_timestamp("18:00"))
        for n, close in enumerate(closes)
    ]
    assert bars.current_bars(make_df(spark, "daily_bars", rows)).isEmpty()


def test_weekly_resampling_sums_dividends_and_multiplies_splits(week):
    assert collect_sorted_rows(bars.resample_bars(week, ["1wk"])) == [
        ("1wk", "AAA", date(2024, 1, 1), 8.0, 16.0, 7.0, 15.0, 3_500_998, 0.25, 2.0, 4)
    ]


@pytest.mark.parametrize(
    ("period", "kept"), [("1d", 1), ("5d", 5), ("1mo", 29), ("1y", 366), ("max", 400)]
)
def test_trailing_period_returns_expected_bar_count(spark, period, kept):
    assert (
        bars.trailing_period(
            make_bars(spark, {"AAA": [1] * 400}), period, AS_OF
        ).count()
        == kept
    )


def test_rejects_invalid_period_interval_and_forecast_horizon(week):
    with pytest.raises(ValueError, match="unknown period '1MO'"):
        bars.trailing_periods(week, FRIDAY, ["1mo", "1MO"])
    with pytest.raises(ValueError, match="unknown interval '1h'"):
        bars.resample_bars(week, ["1h"])
    with pytest.raises(ValueError, match="at least one day"):
        forecast.forecast_close(week, FRIDAY, days=0)


def test_forecast_extrapolates_one_bar_per_calendar_day(week):
    expected = [(date(2024, 1, 6 + n), pytest.approx(15.5 + 1.4 * n)) for n in range(5)]
    assert (
        collect_sorted_rows(
            forecast.forecast_close(week, FRIDAY), "forecast_date", "predicted_close"
        )
        == expected
    )


def test_single_bar_trend_has_zero_slope(week):
    trend = forecast.fit_trend(week, date(2024, 1, 2))
    assert collect_sorted_rows(
        trend, "bar_count", "slope", "intercept", "r_squared"
    ) == [(1, 0.0, 10.0, None)]


def test_reports_match_dashboard_formatting(week, no_profiles):
    history_report = reports.history_report(week, no_profiles)
    thursday = collect_sorted_rows(
        history_report, "bar_date", "date_text", "change_text", "volume_text"
    )[2]
    assert thursday[1:] == ("Jan 4, 2024", "▼ $1.50 (-12.00%)", "1000.00K")
    quote_report = reports.quote_report(quotes.latest_quotes(week, no_profiles, FRIDAY))
    assert collect_sorted_rows(quote_report, "price_text", "change_text") == [
        ("15.00 USD", "▲ 3.00 (25.00%)")
    ]
    forecast_report = reports.forecast_report(
        forecast.forecast_close(week, FRIDAY, days=1)
    )
    assert collect_sorted_rows(forecast_report) == [("AAA", 1, "2024-01-06", "$15.50")]


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    series = make_bars(spark, {"AAA": [10, 10, 5, 10, 20, 10], "UP": [1, 1, 2]})
    assert collect_sorted_rows(returns.max_drawdown(series)) == [
        ("AAA", 0.5, date(2024, 3, 24), date(2024, 3, 26), date(2024, 3, 27)),
        ("UP", 0.0, None, None, None),
    ]


def test_history_document_serializes_missing_values_as_null_or_zero(week):
    document = json.loads(documents.history_documents(week, FRIDAY).first().document)
    assert (document["ticker"], document["period"], document["interval"]) == (
        "AAA",
        "1mo",
        "1d",
    )
    assert [record["Date"] for record in document["data"]] == [
        f"2024-01-0{day} 00:00:00" for day in (2, 3, 4, 5)
    ]
    missing_fields = {"High": None, "Volume": None, "Stock Splits": 0, "Dividends": 0}
    assert (
        document["data"][1]
        == {"Date": "2024-01-03 00:00:00", "Open": 12, "Low": 10, "Close": 12}
        | missing_fields
    )


def test_bars_round_trip_through_history_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    exported = service.history_documents(spark, data_dir)
    parsed = bars.parse_bar_records(
        exported.withColumns({"payload_id": F.lit(0), "body": F.col("document")})
    )
    month_bars = read_bars(spark, data_dir).filter(
        F.col("bar_date").between(date(2024, 3, 1), AS_OF)
    )
    columns = [
        "symbol",
        "bar_date",
        *(finite(F.col(name)) for name in bars.PRICE_COLUMNS),
        "volume",
    ]
    columns += [F.zeroifnull(finite(F.col(name))) for name in bars.ACTION_KEYS]
    assert collect_sorted_rows(parsed, *columns) == collect_sorted_rows(
        month_bars, *columns
    )
    expected_summary = month_bars.groupBy("symbol").agg(
        F.count("*"), F.min("bar_date"), F.max("bar_date")
    )
    assert collect_sorted_rows(exported.drop("document")) == collect_sorted_rows(
        expected_summary
    )


def test_history_response_matches_export_for_same_period_and_interval(spark, week):
    request_log = make_df(
        spark,
        "api_requests",
        [
            (
                1,
                "historical",
                parse_timestamp("2024-01-04 08:00"),
                "AAA",
                "5d",
                "1wk",
                None,
            )
        ],
    )
    response = documents.build_history_responses(
        requests.history_requests(request_log), week
    ).first()
    export = documents.history_documents(week, date(2024, 1, 4), "5d", "1wk").first()
    prices = {"Open": 8, "High": 13, "Low": 7, "Close": 11}
    record = {
        "Date": "2024-01-01 00:00:00",
        "Volume": 1_000_998,
        "Stock Splits": 0,
        "Dividends": 0.25,
    } | prices
    expected = {"ticker": "AAA", "period": "5d", "interval": "1wk", "data": [record]}
    assert json.loads(response.document) == json.loads(export.document) == expected


def test_forecast_documents_list_consecutive_days_ending_at_final_prediction(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    responses = service.forecast_documents(spark, data_dir)
    assert_matches_reference_sql(
        responses.drop("document").toArrow(), data_dir, "forecast_answers"
    )
    for response in responses.collect():
        assert (response.document is not None) == (response.status == "ok")
        if response.document:
            document = json.loads(response.document)
            predictions = document["predictions"]
            days_left = [
                (response.final_date - date.fromisoformat(prediction["date"])).days
                for prediction in predictions
            ]
            assert days_left == list(reversed(range(len(days_left))))
            assert (document["ticker"], predictions[-1]["predicted_close"]) == (
                response.symbol,
                response.final_close,
            )
