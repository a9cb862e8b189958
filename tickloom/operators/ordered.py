"""Skew-tolerant running aggregates and runs of equal values over ordered groups.

A plain window processes a whole group in one task, and one symbol or vendor can hold a third of all rows.
Here, oversized groups are range-partitioned into parts. The window runs within each part, and one summary
row per part propagates the result across part boundaries. Split points come from a sample, but they only
affect load balancing: every row is processed, and any split points give the same result.

Group keys must not be null, and `order_by` must break ties between rows whose order matters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickloom.operators.relational import with_columns_once
from tickloom.session import checkpoint_dataframe

# Session setting: groups of about this many rows or fewer are never split.
MIN_PART_ROWS_SETTING = "spark.tickloom.minPartRows"
_DEFAULT_MIN_PART_ROWS = 32_000
# Limits the split points collected to the driver and the size of the broadcast table of part summaries.
_MAX_PARTS = 16_384
_PARTS_PER_SHUFFLE_PARTITION = 4
_SAMPLES_PER_PART = 20
# Approximate minimum size of a stored row, used to estimate a table's row count from its size.
_BYTES_PER_ROW = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate `value` over a window. Expanding frames run in linear time, so lookahead sorts in descending order."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows. For a struct that starts with the sort columns, this is the latest value."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, or null if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over following rows, or null if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    like: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate.

    `like` has the same key and sort columns as `df` but is cheaper to scan; it is sampled to choose split points.
    """
    partitioned = _split_large_groups(df, keys, order_by, like)
    if partitioned is None:
        return df.withColumns(
            {
                name: agg.over(agg.value, keys, order_by)
                for name, agg in aggregates.items()
            }
        )

    part_keys = [*keys, "_part"]
    partial_aggregates = (
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    )
    from_other_parts = F.struct(
        *(
            agg.over(F.col(name), keys, ["_part"]).alias(name)
            for name, agg in aggregates.items()
        )
    )
    join_key = F.struct(*part_keys)
    summaries = (
        partitioned.filter("_is_cut").groupBy(*part_keys).agg(*partial_aggregates)
    )
    carryover = summaries.select(
        join_key.alias("_carried_to"), from_other_parts.alias("_carried")
    )
    return (
        partitioned.withColumns(
            {
                name: agg.over(agg.value, part_keys, order_by)
                for name, agg in aggregates.items()
            }
        )
        .join(F.broadcast(carryover), join_key == F.col("_carried_to"), "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col("_carried")[name])
                for name, agg in aggregates.items()
            }
        )
        .select(*df.columns, *aggregates)
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null `value_column` (gaps and islands).

    Besides the keys and the value, each run has its `length` and three structs of the sort columns: its
    `first` and `last` row, and the `next` row of the group, which is null after the final run.
    """
    columns = [*keys, value_column, "first", "last", "length", "next"]
    sort_key = F.struct(*order_by)
    initial_run = {
        "first": sort_key,
        "last": sort_key,
        "length": F.lit(1),
        "next": F.when(F.lit(False), sort_key),
    }
    partitioned = _split_large_groups(df, keys, order_by)
    if partitioned is None:
        return _merge_adjacent_runs(
            df.withColumns(initial_run), keys, order_by, value_column
        ).select(*columns)

    part_runs = _merge_adjacent_runs(
        partitioned.withColumns(initial_run),
        [*keys, "_is_cut", "_part"],
        order_by,
        value_column,
    )
    # Only the first and last runs of a part can continue across a part boundary.
    at_boundary = F.col("_is_cut") & (F.col("_is_first") | F.isnull("next"))
    merged_runs = _merge_adjacent_runs(
        part_runs.filter(at_boundary), keys, ["first"], value_column
    )
    return (
        part_runs.filter(~at_boundary)
        .select(*columns)
        .unionByName(merged_runs.select(*columns))
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Merge each open run (one whose `next` is null) with the following runs of the same value."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    open_run_value = F.when(F.isnull("next"), F.col(value_column))
    flagged = runs.withColumns(
        {
            "_starts": ~F.lag(open_run_value)
            .over(window)
            .eqNullSafe(F.col(value_column)),
            "_ends": ~F.lead(value_column).over(window).eqNullSafe(open_run_value),
            "_rows": F.sum("length").over(cumulative_window),
            "_following": F.lead("first").over(window),
        }
    )
    run_start = F.when(
        F.col("_starts"),
        F.struct("first", (F.col("_rows") - F.col("length")).alias("rows_before")),
    )
    return (
        flagged.withColumn(
            "_start", F.last(run_start, ignorenulls=True).over(cumulative_window)
        )
        .filter("_ends")
        .select(
            *keys,
            value_column,
            "_start.first",
            "last",
            (F.col("_rows") - F.col("_start.rows_before")).alias("length"),
            F.coalesce("next", "_following").alias("next"),
            (F.col("_start.rows_before") == 0).alias("_is_first"),
        )
    )


def _split_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame | None:
    """Add `_part`, increasing in sort order within a group, and `_is_cut`. Return None if no group needs splitting.

    The result is repartitioned by part, and all downstream uses share a single scan and shuffle.
    """
    dtypes = dict(df.dtypes)
    sort_key = F.struct(
        F.xxhash64(*keys).alias("_group"),
        *(
            (
                F.unix_micros(name).alias(name)
                if dtypes[name] == "timestamp"
                else F.col(name)
            )
            for name in order_by
        ),
    )
    sort_keys = (df if like is None else like).select(sort_key.alias("place"))
    split_points = _choose_split_points(sort_keys)
    if not split_points:
        return None

    is_split = F.xxhash64(*keys).isin({point.group for point in split_points})
    partitioned = df.withColumns(
        {"_place": sort_key, "_is_cut": is_split, "_part": F.lit(0)}
    )
    # A row's part is the number of split points at or before it. Each step of this binary search finds one more bit
    # of that number. The steps are separate projections because a loop over an array would run in interpreted mode.
    for bit in reversed(range(len(split_points).bit_length())):
        pivots_json = ",".join(
            point.place_json for point in split_points[2**bit - 1 :: 2 ** (bit + 1)]
        )
        pivot = F.get(
            F.from_json(
                F.lit(f"[{pivots_json}]"), ArrayType(sort_keys.schema["place"].dataType)
            ),
            "_part",
        )
        next_bit = F.when(F.col("_is_cut") & (pivot <= F.col("_place")), 1).otherwise(0)
        partitioned = partitioned.withColumn("_part", F.col("_part") * 2 + next_bit)
    shuffled = partitioned.drop("_place").repartition(*keys, "_part")
    # Stop Catalyst from pushing each consumer's filters and projections below the shuffle, which prevents exchange reuse.
    return with_columns_once(
        shuffled,
        **{
            name: F.col(name)
            for name in shuffled.columns
            if name not in (*keys, "_part")
        },
    )


def _choose_split_points(sort_keys: DataFrame) -> list[Row]:
    """Return the split points in ascending order, each with its `group` hash and its sort key as `place_json`."""
    conf = sort_keys.sparkSession.conf
    min_part_rows = int(conf.get(MIN_PART_ROWS_SETTING, str(_DEFAULT_MIN_PART_ROWS)))
    num_parts = min(
        _PARTS_PER_SHUFFLE_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        _MAX_PARTS,
    )
    estimated_rows = _get_input_bytes(sort_keys) // _BYTES_PER_ROW or sort_keys.count()
    # Skip sampling if the table is small enough for a single task.
    if estimated_rows <= _PARTS_PER_SHUFFLE_PARTITION * min_part_rows:
        return []

    # The estimate may be many times too high, so oversample and infer the actual row count from the sample size.
    fraction = min(
        _SAMPLES_PER_PART
        / max(min_part_rows, estimated_rows / num_parts / _SAMPLES_PER_PART),
        1.0,
    )
    sample = checkpoint_dataframe(sort_keys.sample(fraction, seed=0))
    sample_size = sample.count()
    stride = max(round(fraction * min_part_rows), math.ceil(sample_size / num_parts), 1)
    if sample_size <= _PARTS_PER_SHUFFLE_PARTITION * stride:
        return []
    rank = (
        F.row_number()
        .over(Window.partitionBy("place._group").orderBy("place"))
        .alias("rank")
    )
    ranked = sample.select(
        F.col("place._group").alias("group"),
        rank,
        F.to_json("place").alias("place_json"),
    )
    return sorted(ranked.filter(F.col("rank") % stride == 0).collect())


def _get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the files that `df` scans, or 0 if it reads from a cache or checkpoint."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    )
    return sum(
        relation.sizeInBytes()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
