"""Approximate k-nearest-neighbour graph by inner product, built with NN-descent.

Based on Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures"
(2011): a neighbour of a neighbour is likely to be a neighbour too. A node's *neighbourhood* consists of its neighbours
and some of its reverse neighbours. Each round joins the neighbourhoods to their members' vectors, scores all pairs
within each neighbourhood, and keeps the top candidates seen so far for every node.

A single graph covers all vectors. Nodes are hash-partitioned into blocks, and a block fetches each vector it needs
only once. Neighbourhood size is bounded, so hub vectors do not cause task skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    unflatten_lists,
    flatten_lists,
    segment_ids,
    positions_in_segment,
    prepare_workers,
    run_offsets,
)
from tickloom.llm.vectors import is_valid_vector, to_padded_matrix, vectors_to_matrix
from tickloom.operators.relational import join_dimension
from tickloom.session import materialize

# Maximum number of vector elements sent to a single task.
MAX_VECTOR_ELEMENTS_PER_TASK = 24 << 20

_NEIGHBOUR_LIST_SCHEMA = (
    "node long, neighbours array<long>, scores array<double>, changes long"
)
_CANDIDATES_PER_NEIGHBOURHOOD = 2
_NEIGHBOURHOODS_PER_MATMUL = 32
_MIN_BLOCK_SIZE = 64


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph-based vector index.

    `nodes` has one row per distinct vector: its smallest id as `node`, its `embedding`, and its adjacent nodes as
    `links`. `members` maps every indexed `vec_id` to its `node`.
    """

    nodes: DataFrame
    members: DataFrame

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.nodes.write.parquet(f"{path}/nodes")
        self.members.write.parquet(f"{path}/members")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourGraph:
        """Load a saved index."""
        return cls(
            spark.read.parquet(f"{path}/nodes"), spark.read.parquet(f"{path}/members")
        )


def deduplicate_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one valid `embedding` per non-null `vec_id`, keeping the one that sorts last among duplicates."""
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    valid_rows = rows.filter(
        F.isnotnull("vec_id") & is_valid_vector(F.col("embedding"))
    )
    return valid_rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def build_neighbour_graph(
    embeddings: DataFrame,
    degree: int = 40,
    *,
    min_change: float = 0.1,
    max_rounds: int = 20,
    seed: int = 0,
) -> NeighbourGraph:
    """Index all vectors, stopping once a round replaces at most `min_change` of the `degree` neighbours per node.

    Null, empty and zero vectors, vectors with null or non-finite elements, and rows without an id are excluded.
    Rows are deduplicated by id. Identical vectors share a node. Shorter vectors are zero-padded.
    """
    prepare_workers(embeddings.sparkSession)
    rows = materialize(deduplicate_valid_embeddings(embeddings))
    vectors = materialize(
        rows.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    duplicates = rows.join(vectors.filter(F.col("copies") > 1), "embedding").select(
        "vec_id", "node"
    )
    members = materialize(
        duplicates.union(vectors.filter(F.col("copies") == 1).select("node", "node"))
    )
    vectors = vectors.select("node", "embedding")

    num_nodes, dimension = get_count_and_dimension(vectors)
    num_blocks = choose_block_count(
        vectors.sparkSession, num_nodes, 2 * degree, num_nodes, dimension
    )
    refine = partial(
        _refine_neighbour_lists,
        vectors=vectors,
        block=hash_to_block("node", num_blocks),
        degree=degree,
    )
    lists = refine(
        _build_random_neighbourhoods(vectors, num_nodes // degree + 1, seed),
        None,
        introductions=degree,
    )
    for _ in range(max_rounds):
        lists = refine(
            _build_neighbourhoods(lists, degree),
            lists,
            introductions=_CANDIDATES_PER_NEIGHBOURHOOD,
        )
        if (
            lists.agg(F.sum("changes")).first()[0] or 0
        ) <= min_change * degree * num_nodes:
            break
    return NeighbourGraph(
        materialize(vectors.join(_build_neighbourhoods(lists, degree), "node", "left")),
        members,
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    count, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, dimension or 0


def choose_block_count(
    spark: SparkSession, num_queries: int, fanout: int, num_nodes: int, dimension: int
) -> int:
    """Choose enough blocks to use all cores and keep the vectors each block fetches within the per-task limit."""
    min_blocks = (
        math.ceil(num_queries * fanout * dimension / MAX_VECTOR_ELEMENTS_PER_TASK)
        if num_nodes * dimension > MAX_VECTOR_ELEMENTS_PER_TASK
        else 1
    )
    return max(
        min_blocks,
        min(spark.sparkContext.defaultParallelism, num_queries // _MIN_BLOCK_SIZE),
        1,
    )


def hash_to_block(key: str, num_blocks: int) -> Column:
    """Hash an id column to a `block` number."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).alias("block")


def find_row_indices(nodes: np.ndarray, table: pa.Table) -> np.ndarray:
    """Return the row index of each node in `table`, which must contain all of them."""
    return (
        pc.index_in(nodes, table["node"].combine_chunks()).to_numpy().astype(np.int64)
    )


def _build_random_neighbourhoods(
    vectors: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Hash the nodes into `num_buckets` neighbourhoods twice, so that the initial graph is connected."""
    replicated = vectors.select(
        F.col("node").alias("member"), F.explode(F.lit([0, 1])).alias("deal")
    )
    bucket = F.pmod(
        F.xxhash64("member", "deal", F.lit(seed)), F.lit(num_buckets)
    ) * 2 + F.col("deal")
    return replicated.groupBy(bucket.alias("node")).agg(
        F.sort_array(F.collect_list("member")).alias("links")
    )


def _build_neighbourhoods(lists: DataFrame, degree: int) -> DataFrame:
    """Return each `node` with `links` to its neighbours and its `degree` nearest reverse neighbours."""
    edges = lists.select(
        F.col("node").alias("admirer"), F.inline(F.arrays_zip("neighbours", "scores"))
    )
    nearest_first = Window.partitionBy("neighbours").orderBy(
        F.desc("scores"), "admirer"
    )
    reverse_neighbours = (
        edges.withColumn("place", F.row_number().over(nearest_first))
        .filter(F.col("place") <= degree)
        .groupBy(F.col("neighbours").alias("node"))
        .agg(F.collect_list("admirer").alias("admirers"))
    )
    links = F.sort_array(
        F.array_union("neighbours", F.coalesce("admirers", "neighbours"))
    )
    return lists.join(reverse_neighbours, "node", "left").select(
        "node", links.alias("links")
    )


def _refine_neighbour_lists(
    circles: DataFrame,
    lists: DataFrame | None,
    vectors: DataFrame,
    block: Column,
    degree: int,
    introductions: int,
) -> DataFrame:
    """Run one NN-descent round over the neighbourhoods in `circles` and return the updated neighbour lists.

    Each member gets up to `introductions` candidates from each neighbourhood it belongs to.
    """
    circles = materialize(circles).withColumn("block", block)
    if lists is None:
        lookup = vectors.withColumn("bar", F.lit(None).cast("double"))
    else:
        lookup = vectors.join(
            lists.select("node", F.get("scores", degree - 1).alias("bar")), "node"
        )
    required = circles.select("block", F.explode("links").alias("node")).distinct()
    fetched = join_dimension(required, lookup, ["node"], "inner").select(
        F.col("block").alias("asker"), *lookup.columns
    )
    cogrouped = circles.groupBy("block").cogroup(fetched.groupBy("asker"))
    candidates = cogrouped.applyInArrow(
        lambda neighbourhoods, members: _propose_candidates(
            neighbourhoods, members, degree, introductions
        ),
        _NEIGHBOUR_LIST_SCHEMA,
    )
    if lists is not None:
        candidates = candidates.unionByName(lists.withColumn("changes", F.lit(0)))
    by_block = candidates.withColumn("block", block).groupBy("block")
    return materialize(
        by_block.applyInArrow(
            lambda table: _merge_neighbour_lists(table, degree), _NEIGHBOUR_LIST_SCHEMA
        )
    )


def _propose_candidates(
    circles: pa.Table, members: pa.Table, degree: int, introductions: int
) -> pa.Table:
    """Return each neighbourhood member's top candidates that score above `bar`, its worst neighbour's score."""
    members = members.sort_by("node")
    vectors = vectors_to_matrix(members["embedding"])
    thresholds = members["bar"].fill_null(-np.inf).to_numpy()
    links, offsets = flatten_lists(circles["links"])
    member_indices = to_padded_matrix(find_row_indices(links, members), offsets, -1)
    candidates = []
    for batch in np.array_split(
        member_indices, len(member_indices) // _NEIGHBOURHOODS_PER_MATMUL + 1
    ):
        batch_vectors = vectors[batch]
        is_valid = batch >= 0
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        np.copyto(
            scores,
            -np.inf,
            where=~is_valid[:, None, :] | np.eye(batch.shape[1], dtype=bool),
        )
        for _ in range(introductions):
            best = scores.argmax(axis=2, keepdims=True)
            score = np.take_along_axis(scores, best, axis=2)[..., 0]
            np.put_along_axis(scores, best, -np.inf, axis=2)
            is_candidate = is_valid & (score > thresholds[batch])
            target = np.take_along_axis(batch, best[..., 0], axis=1)
            candidates.append(
                (batch[is_candidate], target[is_candidate], score[is_candidate])
            )
    sources, targets, scores = map(np.concatenate, zip(*candidates, strict=True))
    return _select_top_neighbours(
        members["node"].to_numpy(),
        sources,
        targets,
        scores,
        np.ones(len(scores), bool),
        degree,
    )


def _merge_neighbour_lists(lists: pa.Table, degree: int) -> pa.Table:
    """Merge each node's existing neighbour list, marked by `changes` = 0, with its candidate lists."""
    lists = lists.sort_by("changes")
    neighbours, offsets = flatten_lists(lists["neighbours"])
    ids, indices = np.unique(
        np.concatenate([lists["node"].to_numpy(), neighbours]), return_inverse=True
    )
    row = segment_ids(offsets)
    scores = flatten_lists(lists["scores"])[0]
    return _select_top_neighbours(
        ids,
        indices[row],
        indices[len(lists) :],
        scores,
        lists["changes"].to_numpy()[row] > 0,
        degree,
    )


def _select_top_neighbours(
    ids: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    scores: np.ndarray,
    is_new: np.ndarray,
    degree: int,
) -> pa.Table:
    """Return the top `degree` targets for each source, keeping the first occurrence of a duplicate pair.

    `sources` and `targets` are indices into `ids`, which is sorted in ascending order.
    """
    selected = np.unique(sources * len(ids) + targets, return_index=True)[1]
    selected = selected[np.lexsort((-scores[selected], sources[selected]))]
    selected = selected[positions_in_segment(run_offsets(sources[selected])) < degree]
    offsets = run_offsets(sources[selected])
    return pa.table(
        {
            "node": ids[sources[selected[offsets[:-1]]]],
            "neighbours": unflatten_lists(ids[targets[selected]], offsets),
            "scores": unflatten_lists(scores[selected], offsets),
            "changes": np.add.reduceat(is_new[selected].astype(np.int64), offsets[:-1]),
        }
    )
