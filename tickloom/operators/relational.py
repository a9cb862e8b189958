"""Relational helpers: last-write-wins deduplication, skew-safe joins and single-evaluation columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REQUESTS_PER_SALT = 8
_SALTS_PER_PARTITION = 8


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key, ordered by `order_cols`, plus any extra `aggregates`.

    Uses an aggregation instead of a ranking window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_cols) == 1:
        # Aggregating columns separately allows hash aggregation for numeric rows and pruning of unused columns.
        return grouped.agg(
            *(F.max_by(name, order_cols[0]).alias(name) for name in value_cols),
            *aggregates,
        )
    latest = grouped.agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest"),
        *aggregates,
    )
    return latest.select(
        *("_latest.*" if name == "_latest" else name for name in latest.columns)
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a dimension with few rows per key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise splits
    skewed partitions. Splitting requires a shuffle directly before both sides of the join, which a dimension
    just grouped by the join keys would skip. Adding the key hash to the join condition forces that shuffle.
    """
    key_hash = {"_key_hash": F.xxhash64(*join_keys)}
    joined = facts.withColumns(key_hash).join(
        dimension.withColumns(key_hash), [*join_keys, *key_hash], how
    )
    return joined.drop(*key_hash)


def fan_out_responses(
    requests: DataFrame,
    responses: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join each `request_id` to its response with a salted join, for responses much larger than their requests.

    AQE only sees the small join input and would not split it. Requests for hot keys are therefore salted, with
    the response replicated once per salt. An explicit repartition stops AQE from coalescing the small partitions.
    """
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_salts = F.least(
        F.ceil(F.count("*") / _REQUESTS_PER_SALT),
        F.lit(_SALTS_PER_PARTITION * num_partitions),
    )
    hot_keys = (
        requests.groupBy(*join_keys)
        .agg(required_salts.alias("_lanes"))
        .filter(F.col("_lanes") > 1)
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted_keys = [*join_keys, "_lane"]
    salted_requests = join_dimension(requests, hot_keys, join_keys).withColumn(
        "_lane", F.pmod(F.xxhash64("request_id"), num_salts)
    )
    replicated_responses = join_dimension(responses, hot_keys, join_keys).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    repartitioned_requests = salted_requests.drop("_lanes").repartition(
        num_partitions, *salted_keys
    )
    return repartitioned_requests.join(
        replicated_responses.drop("_lanes"), salted_keys, how
    ).drop("_lane")


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions such as JSON parsing.

    Catalyst inlines a projected expression into every downstream filter that references it. It cannot push a
    filter through the generator that yields the column, so this evaluates each expression once per row.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols,
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def explode_constants(
    df: DataFrame, col_name: str, values: Sequence[object]
) -> DataFrame:
    """Replicate each row once per distinct value in a small list of constants, so one scan covers all of them."""
    return df.withColumn(col_name, F.explode(F.lit(list(dict.fromkeys(values)))))
