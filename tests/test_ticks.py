"""Example-based tests for the tick operators."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import parse_timestamp, make_df, collect_sorted_rows
from tickloom.market import ALPHA_VANTAGE, YAHOO_FINANCE
from tickloom.operators import (
    schedule,
    sketches,
    tick_quality,
    tick_search,
    tick_stats,
    watchlists,
)

FRIDAY = date(2024, 1, 5)
NEW_YORK = "America/New_York"


def make_ticks(spark, *ticks, symbol="AAA"):
    """Build a stored_ticks DataFrame from (time, price, volume[, source]) tuples."""
    rows = [
        (
            n,
            symbol,
            tick[1],
            tick[2],
            parse_timestamp(tick[0]),
            (*tick, YAHOO_FINANCE)[3],
        )
        for n, tick in enumerate(ticks)
    ]
    return make_df(spark, "stored_ticks", rows)


def test_hourly_window_includes_start_and_excludes_end(spark):
    ticks = make_ticks(
        spark,
        ("10:00", 100, 10),
        ("10:30", None, 20),
        ("10:59:59.999", 104, None),
        ("11:00", None, None),
    )
    assert collect_sorted_rows(tick_stats.hourly_stats(ticks)) == [
        (
            "AAA",
            parse_timestamp("10:00"),
            parse_timestamp("11:00"),
            102.0,
            104.0,
            100.0,
            30,
            3,
            None,
        ),
        (
            "AAA",
            parse_timestamp("11:00"),
            parse_timestamp("12:00"),
            None,
            None,
            None,
            None,
            1,
            None,
        ),
    ]


def test_resampling_builds_intervals_from_their_common_divisor(spark):
    ticks = make_ticks(
        spark, ("10:29", 5, 1), ("10:29", 4, 1), ("10:30", 9, None), ("09:00", 7, 1)
    )
    assert collect_sorted_rows(
        tick_stats.resample_ticks(ticks, ["90m", "1h"]).drop("symbol")
    ) == [
        ("1h", parse_timestamp("09:00"), 7.0, 7.0, 7.0, 7.0, 1, 1),
        ("1h", parse_timestamp("10:00"), 5.0, 9.0, 4.0, 9.0, 2, 3),
        ("90m", parse_timestamp("09:00"), 7.0, 7.0, 4.0, 4.0, 3, 3),
        ("90m", parse_timestamp("10:30"), 9.0, 9.0, 9.0, 9.0, 0, 1),
    ]
    with pytest.raises(ValueError, match="unknown interval '7m'"):
        tick_stats.resample_ticks(ticks, ["7m"])


def test_resampling_supports_local_market_open_and_25_hour_dst_day(spark):
    def collect_bucket_counts(times, interval, **options):
        ticks = make_ticks(spark, *((time, 1, 1) for time in times))
        return collect_sorted_rows(
            tick_stats.resample_ticks(ticks, [interval], NEW_YORK, **options),
            "bucket_start",
            "tick_count",
        )

    assert collect_bucket_counts(
        ["14:29", "14:30", "15:59"], "90m", offset_minutes=570
    ) == [(parse_timestamp("13:00"), 1), (parse_timestamp("14:30"), 2)]
    assert collect_bucket_counts(["2024-11-03 04:00", "2024-11-04 04:59"], "1d") == [
        (parse_timestamp("2024-11-03 04:00"), 2)
    ]


def test_schedule_supports_local_time_zone(spark):
    ticks = make_ticks(spark, ("2024-03-08 21:52", 1, 1))
    date_range = (date(2024, 3, 8), date(2024, 3, 11))
    slots = collect_sorted_rows(
        schedule.sample_on_schedule(ticks, *date_range, NEW_YORK), "slot_ts"
    )
    assert slots[:2] == [
        (parse_timestamp("2024-03-08 21:55"),),
        (parse_timestamp("2024-03-11 13:00"),),
    ]
    coverage = schedule.polling_coverage(ticks, *date_range, NEW_YORK)
    assert collect_sorted_rows(coverage, "covered_slots", "longest_gap_slots") == [
        (0, 96),
        (1, 94),
    ]


def test_vwap_ignores_unchanged_or_decreasing_cumulative_volume(spark):
    ticks = make_ticks(
        spark,
        ("09:00", 10, 100),
        ("09:05", 50, 100),
        ("09:10", 50, 20),
        ("09:15", 20, 400),
    )
    assert collect_sorted_rows(
        tick_stats.daily_vwap(ticks), "traded_volume", "vwap", "tick_count"
    ) == [(400, 17.5, 4)]


def test_sampling_forward_fills_across_slots_and_weekends(spark):
    ticks = make_ticks(
        spark, ("09:02", 10, 1), ("09:10", 11, 1), ("2024-01-06 12:00", 12, 1)
    )
    prices = dict(
        collect_sorted_rows(
            schedule.sample_on_schedule(ticks, FRIDAY, FRIDAY + timedelta(3)),
            "slot_ts",
            "price",
        )
    )
    assert len(prices) == 95 + 96
    assert [
        prices.get(parse_timestamp(slot))
        for slot in ("09:00", "09:05", "09:10", "16:55")
    ] == [None, 10, 11, 11]
    assert prices[parse_timestamp("2024-01-08 09:00")] == 12


def test_schedule_is_empty_on_weekends_and_rejects_reversed_date_range(spark):
    ticks = make_ticks(spark, ("09:02", 10, 1))
    assert schedule.sample_on_schedule(
        ticks, FRIDAY + timedelta(1), FRIDAY + timedelta(2)
    ).isEmpty()
    with pytest.raises(ValueError, match="before it starts"):
        schedule.polling_coverage(ticks, FRIDAY, FRIDAY - timedelta(1))


def test_coverage_uses_fewer_slots_for_indices_and_counts_empty_day_as_one_gap(spark):
    ticks = make_ticks(
        spark,
        ("09:00", 1, 1),
        ("09:14", 1, 1),
        ("16:00", 1, 1),
        ("17:00", 1, 1),
        symbol="^IDX",
    )
    coverage = schedule.polling_coverage(ticks, FRIDAY, FRIDAY + timedelta(3)).drop(
        "symbol", "source"
    )
    assert collect_sorted_rows(coverage) == [
        (FRIDAY, 32, 2, 27),
        (FRIDAY + timedelta(3), 32, 0, 32),
    ]


def test_collection_hours_follow_daylight_saving(spark):
    ticks = make_ticks(spark, ("2024-03-08 13:30", 1, 1), ("2024-03-11 13:30", 1, 1))
    assert collect_sorted_rows(
        schedule.collection_hours(ticks, [NEW_YORK]), "tick_id", "local_hour"
    ) == [(1, 9)]


def test_vendor_divergence_matches_ticks_up_to_exactly_five_minutes_old(spark):
    alpha_vantage_ticks = [
        (time, 11, 1, ALPHA_VANTAGE) for time in ("10:05", "10:05:00.000001")
    ]
    ticks = make_ticks(spark, ("10:00", 7, 1), ("10:00", 10, 1), *alpha_vantage_ticks)
    assert collect_sorted_rows(
        tick_quality.vendor_divergence(ticks), "tick_id", "gap_percent"
    ) == [(2, 10.0), (3, None)]


def test_time_range_bounds_are_inclusive_in_any_time_zone(spark):
    ticks = make_ticks(
        spark,
        ("09:59:59.999999", 1, 1),
        ("10:00", 1, 1),
        ("11:00", 1, 1),
        ("11:00:00.000001", 1, 1),
    )
    end = datetime(2024, 1, 5, 12, tzinfo=timezone(timedelta(hours=1)))
    assert collect_sorted_rows(
        tick_search.ticks_between(ticks, "AAA", parse_timestamp("10:00"), end),
        "tick_id",
    ) == [(1,), (2,)]


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_bulk_lookup_is_exact_after_running_totals_overflow_long(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tick_search, "_MAX_BROADCAST_SYMBOLS", broadcast_limit)
    ticks = make_ticks(
        spark,
        ("09:00", 10**13, 2**62),
        ("09:01", 10**13, 2**62),
        ("10:00", 1, 3),
        ("10:01", 2, 4),
    )
    ranges = [("09:00", "09:00"), ("10:00", "10:30"), ("09:30", "09:40")]
    lookups = make_df(
        spark,
        "tick_lookups",
        [
            (n, "AAA", None, parse_timestamp(start), parse_timestamp(end))
            for n, (start, end) in enumerate(ranges)
        ],
    )
    assert collect_sorted_rows(tick_search.bulk_tick_lookups(lookups, ticks))[1:] == [
        (1, 2, 7, 1.5, parse_timestamp("10:00"), parse_timestamp("10:01")),
        (2, 0, 0, None, None, None),
    ]


def test_filters_by_preset_and_custom_watchlists(spark):
    symbols_df = make_df(
        spark, "symbol string", [("AAPL",), ("aapl",), ("^DJI",), (None,)]
    )
    presets = watchlists.preset_watchlists(spark)
    expected_sizes = {
        "dashboard": 37,
        "indices": 4,
        "manual": 5,
        "multi_quote": 3,
        "scheduled": 7,
    }
    assert (
        dict(collect_sorted_rows(presets.groupBy("list_name").count()))
        == expected_sizes
    )
    assert collect_sorted_rows(watchlists.filter_by_symbols(symbols_df, presets)) == [
        ("AAPL",),
        ("^DJI",),
    ]
    assert collect_sorted_rows(watchlists.filter_by_symbols(symbols_df, ["aapl"])) == [
        ("aapl",)
    ]
    assert collect_sorted_rows(watchlists.filter_by_symbols(symbols_df, [])) == []


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark):
    tick_counts = {"BIG": 200_000, "TWO": 2, "ONE": 1, "ODD": 37}
    ticks = (
        make_df(spark, "symbol string, size int", tick_counts.items())
        .select(
            "symbol",
            F.explode(F.sequence(F.lit(1), "size")).alias("price"),
            F.lit(parse_timestamp("10:00")).alias("ts"),
        )
        .repartition(7)
    )
    for row in sketches.approx_price_quantiles(ticks).collect():
        assert row.tick_count == tick_counts[row.symbol]
        for name, quantile in sketches.QUANTILES.items():
            assert row[name].is_integer()
            assert (
                abs(row[name] - quantile * row.tick_count) <= 0.01 * row.tick_count + 1
            )


def test_approx_symbol_counts_are_within_tolerance_and_ignore_duplicates(spark):
    event_time = F.when(F.col("id") < 3, parse_timestamp("2024-01-04 09:30")).otherwise(
        parse_timestamp("10:30")
    )
    symbol = F.when(F.col("id") == 0, "").otherwise(F.col("id").cast("string"))
    ticks = spark.range(100_003).select(
        symbol.alias("symbol"), F.lit("v").alias("source"), event_time.alias("ts")
    )
    estimates = collect_sorted_rows(
        sketches.approx_active_symbols(ticks),
        "grain",
        "bucket_start",
        "symbol_estimate",
    )
    assert estimates == [
        ("day", parse_timestamp("2024-01-04 00:00"), 3),
        ("day", parse_timestamp("00:00"), pytest.approx(100_000, rel=0.03)),
        ("hour", parse_timestamp("2024-01-04 09:00"), 3),
        ("hour", parse_timestamp("10:00"), pytest.approx(100_000, rel=0.03)),
        ("week", parse_timestamp("2024-01-01 00:00"), pytest.approx(100_003, rel=0.03)),
    ]
    estimates_with_duplicates = sketches.approx_active_symbols(
        ticks.union(ticks).repartition(5)
    )
    assert (
        collect_sorted_rows(
            estimates_with_duplicates, "grain", "bucket_start", "symbol_estimate"
        )
        == estimates
    )


@pytest.mark.parametrize(
    ("volumes", "total"),
    [
        ([2**62, 2**62 - 1], 2**63 - 1),
        ([2**62, 2**62], None),
        ([-(2**63), -1], None),
        ([2**62, 2**62, -9], 2**63 - 9),
    ],
)
def test_total_volume_is_exact_or_null_on_overflow(spark, volumes, total):
    ticks = make_df(
        spark,
        "stored_ticks",
        [
            (n, "AAA", 1, volume, parse_timestamp("10:00"), "v")
            for n, volume in enumerate(volumes)
        ],
    )
    assert collect_sorted_rows(tick_stats.hourly_stats(ticks), "total_volume") == [
        (total,)
    ]
    assert collect_sorted_rows(tick_stats.tick_bars(ticks, 5), "volume") == [(total,)]
