"""Tests for the quality ranker, evaluated on held-out data. All clean and junk texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import quality, queries
from tickloom.llm.text_features import FEATURE_COUNT, text_features


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents in which a fraction doc_id / 200 of the words is uppercased and suffixed with "!!"."""
    rng = random.Random(2)
    word_lists = (generate_text(rng, 400).split() for _ in range(200))
    degraded = (
        [f"{word.upper()}!!" for word in words[: 2 * n]] + words[2 * n :]
        for n, words in enumerate(word_lists)
    )
    return make_documents(spark, enumerate(map(" ".join, degraded)))


@pytest.fixture(scope="module")
def ranker(spark, graded):
    rng = random.Random(3)
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(400)] + [
        (None, 1),
        (999, 1),
    ]
    return quality.fit_ranker(
        graded, make_df(spark, "winner_id long, loser_id long", pairs)
    )


def test_features_are_bounded_and_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "echo echo", "echo echo!", "x" * 300_000]
    batch_features = text_features(pa.array(texts))
    assert batch_features.shape == (len(texts), FEATURE_COUNT)
    assert ((batch_features >= 0) & (batch_features <= 1)).all()
    np.testing.assert_array_equal(
        batch_features,
        [text_features(pa.array([text], pa.string()))[0] for text in texts],
    )


def test_ranker_generalizes_to_unseen_documents(graded, ranker):
    ids, strengths = np.array(
        collect_sorted_rows(
            graded.filter("doc_id % 2 = 1"), "doc_id", ranker.strength(graded)
        )
    ).T
    assert np.corrcoef(ids, strengths.argsort().argsort())[0, 1] < -0.99


@pytest.mark.parametrize("share", [0, 0.25, 1])
def test_quantile_cutoff_drops_requested_fraction(graded, ranker, share):
    quality_cut = quality.cut_by_quantile(graded, ranker, share, keep_from=0.3)
    filtered = quality_cut.keep(graded)
    assert (filtered.count(), quality_cut.dropped_share, filtered.columns) == (
        200 * (1 - share),
        share,
        graded.columns,
    )
    assert collect_sorted_rows(filtered, "doc_id") == collect_sorted_rows(
        quality_cut.scores.filter("is_kept AND score >= 0.3"), "doc_id"
    )


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark, graded):
    documents = graded.union(
        make_documents(
            spark,
            [*enumerate(EDGE_CASE_TEXTS, 300), (None, "one"), (0, "one"), (0, "one")],
        )
    )
    labels = [(n, int(n < 100)) for n in range(200)] * 2 + [
        (None, 1),
        (300, None),
        (301, 7),
        (5, 0),
    ]
    quality_cut = quality.learn_quality_cut(
        documents,
        with_conflicting_columns(make_df(spark, "doc_id long, quality int", labels)),
    )
    scores = collect_sorted_rows(quality_cut.scores, "doc_id", "score")
    assert len(scores) == documents.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert (dict(scores)[300], dict(scores)[303]) == (
        dict(scores)[301],
        dict(scores)[None],
    )
    assert (
        quality_cut.scores.filter(
            "doc_id BETWEEN 1 AND 199 AND is_kept != (doc_id < 100)"
        ).count()
        <= 2
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["no labels", "only good ones"])
def test_keeps_all_documents_without_training_pairs(spark, graded, labels):
    labels = make_df(spark, "doc_id long, quality int", labels)
    assert quality.learn_quality_cut(graded, labels).keep(graded).count() == 200


def test_held_out_labels_are_predicted_without_leakage(spark, data_root):
    documents, labels = (
        queries.read_corpus_table(spark, f"{data_root}/sf0.01", name)
        for name in ("documents", "labels")
    )
    scores = queries.quality_scores(spark, f"{data_root}/sf0.01")
    held_out = scores.filter("held_out").join(labels, "doc_id")
    assert (
        held_out.agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).first()[0]
        > 0.97
    )
    flipped_if_held_out = F.abs(
        F.col("quality") - queries.is_held_out(F.col("doc_id")).cast("int")
    )
    retrained = queries.quality_cut(
        documents.repartition(5), labels.withColumn("quality", flipped_if_held_out)
    )
    assert collect_sorted_rows(
        retrained.scores, "doc_id", "score"
    ) == collect_sorted_rows(scores, "doc_id", "score")
