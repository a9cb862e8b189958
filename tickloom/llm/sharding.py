"""Assign documents to evenly sized shards, co-locating linked documents with balanced label propagation.

Based on Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs" (2013). Linked documents
start evenly distributed. Each round joins edges to shard labels and proposes moving each document to the shard with
the most neighbours. Moves are approved up to shard capacity, prioritised by edge cut reduction per byte. Unlinked
documents skip label propagation and are assigned last to even out the shard sizes.

Capacity is enforced on hash buckets of documents. The bucket count depends on the number of shards, not corpus size.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    broadcast_if_small,
    hash_range,
    range_totals,
    salt_hot_keys,
    with_prefix_sum,
)
from tickloom.operators.relational import join_dimension
from tickloom.session import materialize

MAX_SHARDS = 512

_BUCKETS_PER_SHARD = 512
_MOVE_BUCKETS = 1 << 16
# Move priority (edge cut reduction per byte) is quantised into grades on a base-16 log scale.
_PRIORITY_GRADES = 4
_MOVE_BUCKET_KEYS = ["shard", "wanted", "grade", "lane"]


def byte_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text plus one separator byte. A null text has size 1."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def group_links(documents: DataFrame, key: Column) -> DataFrame:
    """Link each `doc_id` to `other_id`, the smallest id with the same key. Null keys produce no links."""
    members = documents.select("doc_id", key.alias("key"))
    groups = members.groupBy("key").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("members")
    )
    linked = join_dimension(
        members, groups.filter(F.col("members") > 1), ["key"], "inner"
    )
    return linked.filter(F.col("doc_id") != F.col("other_id")).select(
        "doc_id", "other_id"
    )


def shard_documents(
    documents: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    size: Column | None = None,
    slack: float = 0.01,
    max_rounds: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return each row as a `document` struct with its `size`, `shard` and contiguous `slot` (both zero-based).

    `links` holds undirected (`doc_id`, `other_id`) edges. `size` defaults to `byte_size`. No move pushes a shard more
    than `slack` above the mean size, so groups that exceed this capacity remain split. Propagation stops when no
    more moves are possible, or after `max_rounds`.

    Links are deduplicated, and self-loops and links to null or unknown ids are ignored. Rows that share a linked id
    move together unless they exceed the mean shard size, in which case they are distributed like unlinked rows.
    Every row gets a unique slot in its shard, including duplicates and rows with a null id. Null sizes count as 0.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards")
    size = (
        byte_size(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col("doc_id").cast("long"),
        size.alias("size"),
    )
    rows = salt_hot_keys(
        rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    )
    sizes = materialize(rows.drop("document"))
    loads = [0] * num_shards
    mean_load = (sizes.agg(F.sum("size")).first()[0] or 0) / num_shards

    edges = _symmetrise_links(links)
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    can_colocate = ((F.count("*") == 1) | (F.sum("size") <= mean_load)).alias(
        "moves_as_one"
    )
    nodes = sizes.groupBy("doc_id").agg(
        F.sum("size").alias("size"), F.min("draw").alias("draw"), can_colocate
    )
    nodes = materialize(
        nodes.filter("moves_as_one").drop("moves_as_one").join(degrees, "doc_id")
    )
    initial_assignments = _assign_buckets_to_shards(
        nodes, F.col("size") * F.col("degree"), loads, mean_load
    ).withColumnRenamed("dealt", "shard")
    labels = materialize(
        _with_bucket(nodes, num_shards).join(initial_assignments, "lot")
    )
    labels = _propagate_labels(
        labels, edges, loads, (1 + slack) * mean_load, max_rounds
    )
    labels = broadcast_if_small(labels.select("doc_id", "shard"))
    unlinked_assignments = _assign_buckets_to_shards(
        sizes.join(labels, "doc_id", "left_anti"), F.lit(0), loads, mean_load
    )

    def assign_shards(df: DataFrame) -> DataFrame:
        joined = (
            _with_bucket(df, num_shards)
            .join(labels, "doc_id", "left")
            .join(unlinked_assignments, "lot", "left")
        )
        return joined.withColumns(
            {"shard": F.coalesce("shard", "dealt"), "range": hash_range(df, "draw")}
        )

    counts = range_totals(assign_shards(sizes), "shard", F.lit(1))
    indexed = with_prefix_sum(
        assign_shards(rows), counts, "shard", F.lit(1), "draw", "doc_id"
    )
    return indexed.select("document", "size", "shard", F.col("before").alias("slot"))


def _symmetrise_links(links: DataFrame) -> DataFrame:
    endpoints = [
        F.col(name).cast("long")
        for name in ("doc_id", "other_id", "other_id", "doc_id")
    ]
    edges = links.select(F.stack(F.lit(2), *endpoints).alias("doc_id", "other_id"))
    return materialize(edges.filter(F.col("doc_id") != F.col("other_id")).distinct())


def _with_bucket(df: DataFrame, num_shards: int) -> DataFrame:
    return df.withColumn("lot", F.pmod("draw", F.lit(num_shards * _BUCKETS_PER_SHARD)))


def _assign_buckets_to_shards(
    df: DataFrame, weight: Column, loads: list[int], target_load: float
) -> DataFrame:
    """Greedily assign each hash bucket (`lot`) to a shard (`dealt`). Updates `loads` in place.

    Buckets are processed by descending `weight`, then size. Each goes to the shard with the lowest weight, then load,
    that stays within `target_load`, falling back to the least loaded shard. This spreads high-degree documents
    across shards and leaves capacity for their neighbours.
    """
    buckets = (
        _with_bucket(df, len(loads))
        .groupBy("lot")
        .agg(F.sum(weight).alias("pull"), F.sum("size").alias("size"))
    )
    buckets = buckets.toArrow().sort_by(
        [("pull", "descending"), ("size", "descending"), ("lot", "ascending")]
    )
    shard_loads = np.array(loads)
    shard_weights = np.zeros(len(loads))
    assignments = []
    for bucket in buckets.to_pylist():
        shard = np.lexsort(
            (
                shard_loads,
                np.where(
                    shard_loads + bucket["size"] <= target_load, shard_weights, np.inf
                ),
            )
        )[0]
        shard_loads[shard] += bucket["size"]
        shard_weights[shard] += bucket["pull"]
        assignments.append(shard)
    loads[:] = shard_loads.tolist()
    table = pa.table(
        {"lot": buckets["lot"], "dealt": pa.array(assignments, pa.int32())}
    )
    return F.broadcast(df.sparkSession.createDataFrame(table))


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    loads: list[int],
    capacity: float,
    max_rounds: int,
) -> DataFrame:
    """Run label propagation and return the final shard labels. Updates `loads` in place.

    Neighbours that move simultaneously could swap shards indefinitely. To avoid this oscillation, documents moving
    towards a higher-degree neighbour move in even rounds, and the rest in odd rounds.
    """
    num_sub_buckets = max(_MOVE_BUCKETS // (len(loads) ** 2 * _PRIORITY_GRADES), 1)
    proposals, idle_rounds = None, 0
    for round_index in range(max_rounds):
        if not idle_rounds:
            proposals = materialize(_propose_moves(labels, edges))
        eligible = proposals.filter(F.col("is_follower") == (round_index % 2 == 0))
        eligible = eligible.withColumn(
            "lane", F.pmod(F.hash("doc_id", F.lit(round_index)), F.lit(num_sub_buckets))
        )
        approved = _approve_moves(
            eligible.groupBy(*_MOVE_BUCKET_KEYS).agg(
                *(F.sum(x).alias(x) for x in ("size", "gain"))
            ),
            loads,
            capacity,
        )
        idle_rounds = 0 if approved else idle_rounds + 1
        if idle_rounds == 2:
            break
        if approved:
            approved_keys = pa.table(
                {
                    name: pa.array([bucket[name] for bucket in approved], pa.int32())
                    for name in _MOVE_BUCKET_KEYS
                }
            )
            moves = eligible.join(
                F.broadcast(labels.sparkSession.createDataFrame(approved_keys)),
                _MOVE_BUCKET_KEYS,
                "left_semi",
            )
            joined = labels.join(moves.select("doc_id", "wanted"), "doc_id", "left")
            labels = materialize(
                joined.withColumn("shard", F.coalesce("wanted", "shard")).drop("wanted")
            )
    return labels


def _propose_moves(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the moves that reduce the edge cut, with their target shard (`wanted`) and cut reduction (`gain`)."""
    rank = F.struct("degree", F.bitwise_not("doc_id").alias("age")).alias("rank")
    neighbours = labels.select(
        F.col("doc_id").alias("other_id"), F.col("shard").alias("wanted"), rank
    )
    votes = edges.join(neighbours, "other_id").groupBy("doc_id", "wanted")
    votes = votes.agg(F.count("*").alias("votes"), F.max("rank").alias("rank"))
    current_shard_votes = F.sum(
        F.when(F.col("wanted") == F.col("shard"), F.col("votes")).otherwise(0)
    )
    candidates = votes.join(labels, "doc_id").groupBy(
        "doc_id", "size", "degree", "shard"
    )
    candidates = candidates.agg(
        F.max(F.struct("votes", "rank", "wanted")).alias("best"),
        current_shard_votes.alias("at_home"),
    )
    gain = F.col("best.votes") - F.col("at_home")
    priority_grade = F.least(
        F.floor(F.log(16.0, 1 + F.col("size") / gain)), F.lit(_PRIORITY_GRADES - 1)
    ).cast("int")
    return candidates.filter(gain > 0).select(
        "doc_id",
        "size",
        "shard",
        "best.wanted",
        gain.alias("gain"),
        priority_grade.alias("grade"),
        (F.col("best.rank") > rank).alias("is_follower"),
    )


def _approve_moves(
    move_buckets: DataFrame, loads: list[int], capacity: float
) -> list[Row]:
    """Return the move buckets approved under the shard capacity limit. Updates `loads` in place.

    All moves are applied tentatively so that full shards can swap documents. Each overloaded shard then rolls back
    its lowest-priority incoming moves, which may in turn overload their source shards. In the worst case, every
    move is rolled back.
    """
    limits = [max(load, capacity) for load in loads]
    incoming_by_shard: defaultdict[int, list[Row]] = defaultdict(list)
    for bucket in sorted(
        move_buckets.collect(), key=lambda bucket: (bucket.size / bucket.gain, bucket)
    ):
        incoming_by_shard[bucket.wanted].append(bucket)
        loads[bucket.shard] -= bucket.size
        loads[bucket.wanted] += bucket.size
    while overloaded := [
        shard for shard, load in enumerate(loads) if load > limits[shard]
    ]:
        for shard in overloaded:
            while loads[shard] > limits[shard]:
                bucket = incoming_by_shard[shard].pop()
                loads[shard] -= bucket.size
                loads[bucket.shard] += bucket.size
    return [bucket for incoming in incoming_by_shard.values() for bucket in incoming]
