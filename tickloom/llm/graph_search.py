"""Maximum inner product search over a neighbour graph, using greedy beam search.

Each query keeps a *beam* of its best nodes so far. Each iteration joins the *frontier* (the nodes just added to the
beam) to its neighbours, fetches their vectors, and scores them. A query has converged when its frontier is empty.
All queries advance together in hash-partitioned blocks that fetch each node only once, so the graph is never broadcast.
"""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    Batches,
    unflatten_lists,
    lengths_to_offsets,
    flatten_lists,
    map_batches,
    prepare_workers,
)
from tickloom.llm.neighbour_graph import (
    NeighbourGraph,
    choose_block_count,
    hash_to_block,
    get_count_and_dimension,
    find_row_indices,
    deduplicate_valid_embeddings,
)
from tickloom.llm.vectors import to_padded_matrix, vectors_to_matrix
from tickloom.operators.relational import join_dimension
from tickloom.session import materialize

logger = logging.getLogger(__name__)

_ENTRY_POINTS = 16
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int = 20, *, beam: int = 100
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Queries have a `vec_id` and an `embedding`, and are validated and deduplicated like indexed rows. A query never
    matches its own id. Ties are broken by the smaller id. A wider `beam` increases recall and cost. The search starts
    from a few fixed entry points, plus the node of the query's own vector if it is indexed.
    """
    spark = queries.sparkSession
    prepare_workers(spark)
    beam = max(beam, k + 1)
    entry_points = (
        graph.nodes.select("node")
        .orderBy(F.xxhash64("node"))
        .limit(_ENTRY_POINTS)
        .toArrow()["node"]
    )
    start_nodes = F.array_compact(
        F.array(
            "node", *(F.lit(node).cast("long") for node in entry_points.to_pylist())
        )
    )
    active = materialize(
        deduplicate_valid_embeddings(queries)
        .join(graph.nodes.select("embedding", "node"), "embedding", "left")
        .select(
            F.col("vec_id").alias("query_id"),
            "embedding",
            F.array().cast("array<long>").alias("nodes"),
            F.array().cast("array<double>").alias("scores"),
            start_nodes.alias("frontier"),
        )
    )
    node_count, dimension = get_count_and_dimension(graph.nodes)
    lookups_per_query = beam * (graph.nodes.agg(F.max(F.size("links"))).first()[0] or 0)
    finished = [active.limit(0)]
    while node_count and (active_count := active.count()):
        advanced = materialize(
            _advance(
                active,
                graph.nodes,
                choose_block_count(
                    spark, active_count, lookups_per_query, node_count, dimension
                ),
                beam,
            )
        )
        finished.append(advanced.filter(F.size("frontier") == 0))
        active = advanced.filter(F.size("frontier") > 0)

    beams = reduce(DataFrame.unionByName, finished)
    top_nodes = F.arrays_zip(F.slice("nodes", 1, k + 1), F.slice("scores", 1, k + 1))
    candidates = beams.select("query_id", F.inline(top_nodes).alias("node", "score"))
    # Among duplicate vectors only the smallest ids can reach the top k. Keep one extra in case of a self-match.
    duplicate_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = graph.members.withColumn("copy", duplicate_rank).filter(
        F.col("copy") <= k + 1
    )
    return _rank_top_k(join_dimension(candidates, members, ["node"], "inner"), k)


def search_with_target_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    *,
    target: float = 0.93,
    beam: int = 100,
) -> tuple[DataFrame, float]:
    """Run `search_graph`, doubling the beam width until recall reaches `target`, and return the results and recall.

    The required width grows with the number and spread of the vectors, so no fixed value suits every dataset.
    If a wider beam does not improve recall, the search stops below the target and logs a warning.
    """
    embeddings = join_dimension(graph.members, graph.nodes, ["node"], "inner")
    previous_recall = -1.0
    while True:
        results = materialize(search_graph(graph, queries, k, beam=beam))
        recall = measure_recall(results, embeddings, queries, k)
        logger.log(
            logging.INFO if recall >= target else logging.WARNING,
            "recall %.3f with a beam of %d",
            recall,
            beam,
        )
        if recall >= target or recall <= previous_recall:
            return results, recall
        beam, previous_recall = 2 * max(beam, k), recall


def measure_recall(
    results: DataFrame,
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    sample_size: int = 256,
) -> float:
    """Compute recall@k of `results` against a brute-force search, on a hash-based sample of the queries.

    Returns 1 if there are no true neighbours to find.
    """
    sampled_queries = (
        deduplicate_valid_embeddings(queries)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )
    query_ids = sampled_queries["vec_id"].to_numpy()
    query_vectors = vectors_to_matrix(sampled_queries["embedding"])

    def find_nearest_per_batch(batches: Batches) -> Batches:
        for batch in (unsorted.sort_by("vec_id") for unsorted in batches):
            vectors = vectors_to_matrix(batch["embedding"], query_vectors.shape[1])
            ids = batch["vec_id"].to_numpy()
            scores = query_vectors @ vectors[:, : query_vectors.shape[1]].T
            # Break ties here so that a batch with many duplicate vectors emits no more rows than any other.
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            rows = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
            columns = top_indices.ravel()
            yield pa.record_batch(
                {
                    "query_id": query_ids[rows],
                    "vec_id": ids[columns],
                    "score": scores[rows, columns],
                }
            )

    ground_truth = _rank_top_k(
        map_batches(
            deduplicate_valid_embeddings(embeddings),
            find_nearest_per_batch,
            _RESULT_SCHEMA,
        ),
        k,
    ).select("query_id", "vec_id")
    recall = (
        ground_truth.join(results, ground_truth.columns, "left")
        .agg(F.avg(F.isnotnull("rank").cast("int")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    neighbours = candidates.filter(F.col("vec_id") != F.col("query_id"))
    return neighbours.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _advance(
    active: DataFrame, nodes: DataFrame, block_count: int, beam: int
) -> DataFrame:
    """Run one search iteration. Each block fetches its frontier nodes' links and vectors, and the linked vectors."""
    query_block = hash_to_block("query_id", block_count).alias("asker")
    frontier = active.select(
        query_block, F.explode("frontier").alias("node")
    ).distinct()
    links = frontier.join(nodes.select("node", "links"), "node")
    candidate = F.explode(
        F.concat(F.array("node"), F.coalesce("links", F.array()))
    ).alias("node")
    vectors = (
        links.select("asker", candidate)
        .distinct()
        .join(nodes.select("node", "embedding"), "node")
    )
    node_data = links.unionByName(vectors, allowMissingColumns=True)
    by_block = active.withColumn(
        "block", hash_to_block("query_id", block_count)
    ).groupBy("block")
    return by_block.cogroup(node_data.groupBy("asker")).applyInArrow(
        lambda left, right: _beam_search_step(left, right, beam), active.schema
    )


def _beam_search_step(queries: pa.Table, node_data: pa.Table, beam: int) -> pa.Table:
    has_vector = node_data["embedding"].is_valid().to_numpy()
    vector_rows = node_data.filter(has_vector).sort_by("node")
    link_rows = node_data.filter(~has_vector)
    ids = vector_rows["node"].to_numpy()
    vectors = vectors_to_matrix(vector_rows["embedding"])
    query_vectors = vectors_to_matrix(queries["embedding"], vectors.shape[1])[
        :, : vectors.shape[1]
    ]
    links, link_offsets = flatten_lists(link_rows["links"])
    adjacency = to_padded_matrix(find_row_indices(links, vector_rows), link_offsets, -1)
    adjacency = np.column_stack(
        [find_row_indices(link_rows["node"].to_numpy(), vector_rows), adjacency]
    )
    frontiers, frontier_offsets = flatten_lists(queries["frontier"])
    frontiers = np.split(find_row_indices(frontiers, link_rows), frontier_offsets[1:-1])

    beams = []
    for query_vector, frontier, beam_nodes, beam_scores in zip(
        query_vectors,
        frontiers,
        _split(queries["nodes"]),
        _split(queries["scores"]),
        strict=True,
    ):
        candidates = np.sort(np.append(adjacency[frontier], -1))
        candidates = candidates[1:][candidates[1:] != candidates[:-1]]
        new_candidates = candidates[~np.isin(ids[candidates], beam_nodes)]
        nodes = np.concatenate([beam_nodes, ids[new_candidates]])
        scores = np.concatenate(
            [beam_scores, np.einsum("ij,j->i", vectors[new_candidates], query_vector)]
        )
        top_indices = np.lexsort((nodes, -scores))[:beam]
        beams.append(
            (
                nodes[top_indices],
                scores[top_indices],
                nodes[top_indices[top_indices >= len(beam_nodes)]],
            )
        )
    list_columns = (
        unflatten_lists(
            np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays)))
        )
        for arrays in zip(*beams, strict=True)
    )
    columns = [queries["query_id"], queries["embedding"], *list_columns]
    return pa.table(
        columns, names=["query_id", "embedding", "nodes", "scores", "frontier"]
    )


def _split(lists: pa.ChunkedArray) -> list[np.ndarray]:
    values, offsets = flatten_lists(lists)
    return np.split(values, offsets[1:-1])
