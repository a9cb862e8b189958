"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import shuffle_partitions
from tickloom.session import materialize

_MAX_BROADCAST_ROWS = 250_000
_RANGES_PER_PARTITION = 8
# Keys with more rows than this are hot keys, which are handled separately to avoid task skew.
_HOT_KEY_ROW_THRESHOLD = 16
_FILE_OFFSET_BITS = 40


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough. Expects materialized, narrow, fixed-width rows."""
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def text_fingerprint(text: Column) -> Column:
    """Return the 16-byte MD5 digest of a text, treating null as an empty string."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def write_order_key() -> Column:
    """Return a sort key that follows the write order of a sorted table and is constant within each file split.

    Spark reads files largest first, several per task, so the order can only be recovered from file names and offsets.
    Rows that were not read from a file get 0.
    """
    part_number = F.regexp_extract(
        F.input_file_name(), r"/part-(\d+)[^/]*$", 1
    ).try_cast("long")
    return F.shiftleft(F.zeroifnull(part_number), _FILE_OFFSET_BITS) + F.greatest(
        F.input_file_block_start(), F.lit(0)
    )


def find_hot_keys(df: DataFrame, key_col: str) -> DataFrame | None:
    """Return the hot values of a narrow key column, with a broadcast hint if small, or None if there are none."""
    hot_keys = materialize(
        df.groupBy(key_col)
        .count()
        .filter(F.col("count") > _HOT_KEY_ROW_THRESHOLD)
        .select(key_col)
    )
    return None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)


def salt_hot_keys(df: DataFrame) -> DataFrame:
    """Salt hot values of the `draw` hash column so that their rows spread across all hash ranges.

    The salt is a zero-based row number per key, so the resulting hashes do not depend on the input partitioning.
    """
    hot_keys = find_hot_keys(df, "draw")
    if hot_keys is None:
        return df
    position_cols = {
        "range": F.spark_partition_id(),
        "arrival": F.monotonically_increasing_id(),
    }
    hot_rows = materialize(
        df.join(hot_keys, "draw", "left_semi").withColumns(position_cols)
    )
    numbered = with_prefix_sum(
        hot_rows, range_totals(hot_rows, "draw", F.lit(1)), "draw", F.lit(1), "arrival"
    )
    salted = numbered.withColumn("draw", F.xxhash64("draw", "before")).select(
        *df.columns
    )
    return salted.unionByName(df.join(hot_keys, "draw", "left_anti"))


def hash_range(df: DataFrame, hash_col: str) -> Column:
    """Bucket a 64-bit hash by its leading bits into ordered, equal-width ranges, a few per shuffle partition."""
    bits = (
        _RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    return F.shiftright(hash_col, 64 - bits)


def range_totals(df: DataFrame, group_col: str, amount: Column) -> DataFrame:
    """Sum `amount` per group and `range` as `total`, adding `before` (the sum of earlier ranges) and `group_total`."""
    totals = df.groupBy(group_col, "range").agg(F.sum(amount).alias("total"))
    group_window = Window.partitionBy(group_col)
    prefix_sum = F.sum("total").over(group_window.orderBy("range")) - F.col("total")
    return materialize(
        totals.withColumns(
            {"before": prefix_sum, "group_total": F.sum("total").over(group_window)}
        )
    )


def with_prefix_sum(
    df: DataFrame, totals: DataFrame, group_col: str, amount: Column, *order_cols: str
) -> DataFrame:
    """Add `group_total` and `before`, the exclusive prefix sum of `amount` per group, using `range_totals` output.

    Each window partition covers only one range, so a group of any size is distributed across all tasks.
    """
    range_window = (
        Window.partitionBy("place")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    join_key = F.struct(group_col, "range").alias("place")
    range_offsets = broadcast_if_small(totals.select(join_key, "before", "group_total"))
    joined = df.withColumn("place", join_key).join(range_offsets, "place")
    return joined.withColumn(
        "before", F.col("before") + F.sum(amount).over(range_window) - amount
    ).drop("place")
