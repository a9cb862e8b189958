"""Test running aggregates and consecutive runs against plain Python, with and without group splitting."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tickloom.operators import ordered


@pytest.fixture(
    params=["1", "7", "1000000"], ids=["tiny parts", "small parts", "whole groups"]
)
def any_parts(request, set_conf):
    set_conf(ordered.MIN_PART_ROWS_SETTING, request.param)
    set_conf("spark.sql.shuffle.partitions", "64")


def sample_rows(values):
    rng = random.Random(5)
    keys = ["hot"] * 8 + ["a", "b", ""]
    return sorted(
        (rng.choice(keys), rng.randrange(6), n, rng.choice(values)) for n in range(400)
    )


def make_shuffled_df(spark, rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return make_df(
        spark, "key string, at int, id bigint, value bigint", shuffled
    ).repartition(3)


@pytest.mark.usefixtures("any_parts")
def test_running_aggregates_match_python_reference(spark):
    rows = sample_rows([None] * 20 + list(range(-9, 9)))
    expected = []
    for row in rows:
        preceding = [
            other[3]
            for other in rows
            if other[0] == row[0] and other < row and other[3] is not None
        ]
        following = [
            other[3]
            for other in rows
            if other[0] == row[0] and other > row and other[3] is not None
        ]
        sums = (sum(frame) if frame else None for frame in (preceding, following))
        expected.append(
            (*row, max(preceding, default=None), min(following, default=None), *sums)
        )
    value = F.col("value")
    result = ordered.with_running_aggregates(
        make_shuffled_df(spark, rows),
        ["key"],
        ["at", "id"],
        high=ordered.max_before(value),
        low=ordered.min_after(value),
        past=ordered.sum_before(value),
        ahead=ordered.sum_after(value),
    )
    assert collect_sorted_rows(result) == expected


@pytest.mark.usefixtures("any_parts")
@pytest.mark.parametrize(
    "values", [[1, 2], [1] * 30 + [2]], ids=["short runs", "runs across many parts"]
)
def test_consecutive_runs_are_maximal(spark, values):
    rows = sample_rows(values)
    runs = [list(run) for _, run in groupby(rows, lambda row: (row[0], row[3]))]
    expected = [
        (
            run[0][0],
            run[0][1:3],
            run[-1][1:3],
            len(run),
            run[0][3],
            next_run[0][1:3] if next_run[0][0] == run[0][0] else None,
        )
        for run, next_run in zip(runs, [*runs[1:], [[None]]], strict=True)
    ]
    result = ordered.find_consecutive_runs(
        make_shuffled_df(spark, rows), ["key"], ["at", "id"], "value"
    )
    assert (
        collect_sorted_rows(result, "key", "first", "last", "length", "value", "next")
        == expected
    )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark, set_conf):
    set_conf(ordered.MIN_PART_ROWS_SETTING, "100")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(60_000).select(
        F.lit("hot").alias("key"), F.timestamp_seconds(F.lit(0)).alias("ts"), "id"
    )
    with_counts = ordered.with_running_aggregates(
        df, ["key"], ["ts", "id"], earlier=ordered.sum_before(F.lit(1))
    )
    result = (
        with_counts.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert (result["earlier"].fillna(0) == result["id"]).all()
    assert result["task"].value_counts(normalize=True).max() < 1 / 3
