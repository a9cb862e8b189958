"""Tests for nearest-neighbour graph construction and search against brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.llm.corpora import INVALID_VECTORS, make_embeddings
from tickloom.llm.graph_search import (
    measure_recall,
    search_graph,
    search_with_target_recall,
)
from tickloom.llm.neighbour_graph import NeighbourGraph, build_neighbour_graph


def test_reloaded_sparse_graph_meets_target_recall_for_indexed_and_new_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3100, 12)) * rng.uniform(0.5, 2, size=(3100, 1))
    all_embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    embeddings = all_embeddings.filter("vec_id < 3000")
    queries = all_embeddings.filter("vec_id >= 2900")
    build_neighbour_graph(embeddings, degree=16).save(str(tmp_path))
    graph = NeighbourGraph.load(spark, str(tmp_path))
    assert (
        graph.members.count()
        == graph.nodes.filter(F.size("links").between(16, 32)).count()
        == 3000
    )

    neighbours = search_graph(graph, queries, k=10, beam=30)
    query_ids, ranks, ids, scores = (
        np.reshape(column, (200, 10))
        for column in zip(*collect_sorted_rows(neighbours), strict=True)
    )
    exact_scores = vectors[2900:] @ vectors[:3000].T
    exact_scores[range(100), range(2900, 3000)] = -np.inf
    np.testing.assert_allclose(
        scores, np.take_along_axis(exact_scores, ids, axis=1), rtol=1e-12
    )
    assert (
        (ranks == np.arange(1, 11)).all()
        and (np.diff(scores) < 0).all()
        and (ids != query_ids).all()
    )
    recall = (
        (ids[:, :, None] == np.argsort(-exact_scores)[:, None, :10]).any(axis=2).mean()
    )
    assert recall >= 0.9
    assert measure_recall(neighbours, embeddings, queries, k=10) == pytest.approx(
        recall
    )


def test_beam_width_increases_when_recall_is_below_target(spark, caplog):
    embeddings = make_embeddings(
        spark, enumerate(np.random.default_rng(9).normal(size=(400, 24)).tolist())
    )
    graph = build_neighbour_graph(embeddings, degree=8, max_rounds=1)
    _, recall = search_with_target_recall(
        graph, embeddings.filter("vec_id < 50"), k=10, beam=16
    )
    assert "with a beam of 16" in caplog.text
    assert recall >= 0.93


def test_handles_ties_duplicates_and_invalid_rows(spark):
    rows = [(n, [1.0, 0.0]) for n in range(100, 400)] + [
        (50, [1.0, 5.0]),
        (60, [2.0]),
        (60, [2.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = make_embeddings(spark, [*rows, *enumerate(INVALID_VECTORS)])
    queries = embeddings.filter("vec_id < 50 OR vec_id IN (60, 100, 399)")
    assert collect_sorted_rows(
        search_graph(build_neighbour_graph(embeddings), queries, k=3)
    ) == [
        *[(60, 1, 50, 2), (60, 2, 100, 2), (60, 3, 101, 2)],
        *[(100, 1, 60, 2), (100, 2, 50, 1), (100, 3, 101, 1)],
        *[(399, 1, 60, 2), (399, 2, 50, 1), (399, 3, 100, 1)],
    ]


@pytest.mark.parametrize(
    ("copies", "expected"), [(0, []), (2, [(0, 1, 1, 4), (1, 1, 0, 4)])]
)
def test_handles_empty_input_and_single_distinct_vector(spark, copies, expected):
    embeddings = make_embeddings(spark, [(n, [2.0]) for n in range(copies)])
    neighbours = search_graph(build_neighbour_graph(embeddings), embeddings)
    assert (
        collect_sorted_rows(neighbours),
        measure_recall(neighbours, embeddings, embeddings),
    ) == (expected, 1)
