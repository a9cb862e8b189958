"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import physical_plan
from tickloom.operators.ordered import MIN_PART_ROWS_SETTING
from tickloom.operators.relational import fan_out_responses, join_dimension
from tickloom.plans import analytics, bars, ingestion, quality, storage, ticks


@pytest.fixture
def plan_of(spark, data_root, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    return lambda query: physical_plan(query(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (ticks.ticks_by_symbol, "EqualTo(symbol,ZQORA)"),
        (ticks.ticks_between, "GreaterThanOrEqual(ts,"),
        (ticks.ticks_by_source, "EqualTo(source,Yahoo Finance)"),
        (ingestion.global_quote_ticks, "EqualTo(source,Alpha Vantage)"),
        (analytics.fit_trend, "GreaterThan(bar_date,2024-02-29)"),
        (quality.reconcile_store_with_topics, "GreaterThanOrEqual(ts,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, query, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(r"PushedFilters: \[(.*?)\]", plan_of(query))
    )


def test_current_bars_scan_prunes_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<bar_id:bigint,symbol:string,bar_date:date,close:double>"
        in plan_of(analytics.fit_trend)
    )


@pytest.mark.parametrize(
    "query",
    [
        ingestion.union_sources,
        ingestion.chart_ticks,
        ingestion.bars_from_records,
        quality.reconcile_store_with_topics,
    ],
)
def test_each_json_body_is_parsed_once(plan_of, query):
    assert plan_of(query).count("parseJson") == 1


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ingestion.decode_ticks, 0),
        (ticks.hourly_stats, 1),
        (ticks.daily_vwap, 1),
        (quality.stale_price_runs, 1),
        (bars.resample_bars, 2),
        (analytics.max_drawdown, 2),
        (analytics.forecast_backtest, 2),
    ],
)
def test_downstream_operators_reuse_partitioning(plan_of, query, shuffles):
    assert plan_of(query).count("Exchange") == shuffles


def test_single_file_input_is_repartitioned_only_when_large_enough(spark, data_root):
    assert "RoundRobin" in physical_plan(
        ingestion.chart_ticks(spark, str(data_root / "sf0.1"))
    )
    assert "Exchange" not in physical_plan(
        ingestion.chart_ticks(spark, str(data_root / "sf0.001"))
    )


def test_top_movers_applies_partial_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(analytics.top_movers))


def test_dimension_too_large_to_broadcast_uses_skew_join(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    facts = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    )
    with_counts = join_dimension(facts, facts.groupBy("key").count(), ["key"])
    joined = with_counts.groupBy("key").agg(F.max(F.col("id") + F.col("count")))
    assert len(joined.collect()) == 501
    assert "skew=true" in physical_plan(joined)


def test_fan_out_balances_large_hot_key_response_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "32")
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("question")
    )
    requests = spark.range(6000).select(F.col("id").alias("request_id"), join_key)
    responses = (
        spark.range(500)
        .toDF("question")
        .withColumn("bytes", F.when(F.col("question") == 0, 200).otherwise(10))
    )
    joined = fan_out_responses(requests, responses, ["question"]).select(
        F.spark_partition_id().alias("task"), "bytes"
    )
    partition_stats = (
        joined.toArrow().to_pandas().groupby("task")["bytes"].agg(["sum", "count"])
    )
    assert partition_stats["count"].sum() == 6000
    assert partition_stats["sum"].max() < 3 * partition_stats["sum"].sum() / 32


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (ticks.daily_vwap, 1),
        (quality.vendor_divergence, 1),
        (quality.stale_price_runs, 1),
        (quality.price_outliers, 2),
    ],
)
def test_skewed_groups_reuse_one_shuffle_for_aggregation_and_ordering(
    spark, data_root, set_conf, query, scans
):
    set_conf(MIN_PART_ROWS_SETTING, "3")
    set_conf("spark.sql.shuffle.partitions", "64")
    result = query(spark, str(data_root / "sf0.001"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert "_part" in plan
    assert plan.count("FileScan") == scans


def test_merge_report_uses_single_scan(plan_of):
    assert plan_of(storage.merge_ticks).count("FileScan") == 1
