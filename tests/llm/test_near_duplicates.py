"""Tests for the n-gram Jaccard join and embedding deduplication against a brute-force all-pairs comparison."""

import math
import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    INVALID_VECTORS,
    make_documents,
    replace_random_words,
    make_embeddings,
    generate_text,
)
from tickloom.llm.batches import map_groups
from tickloom.llm.jaccard_join import (
    Banding,
    choose_banding,
    cluster_by_jaccard,
    deduplicate_by_cluster,
)
from tickloom.llm.vector_dedup import HyperplaneLSH, cosine_components


def brute_force_clusters(ids, is_linked):
    """Return sorted (id, degree, smallest id in the connected component) tuples, one per row."""
    edges = [pair for pair in combinations(range(len(ids)), 2) if is_linked(*pair)]
    degrees = np.bincount(np.ravel(edges), minlength=len(ids))
    components = corpora.find_connected_components(len(ids), edges)
    min_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return corpora.sort_rows(zip(ids, degrees, min_ids, strict=True))


def ngram_set(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    numeric_texts = [" ".join(map(str, range(length))) for length in (7, 8, 9)]
    all_texts = [
        *EDGE_CASE_TEXTS,
        *["ONE", "one two", "a b c d e " * 9, "a b c d e " * 2, *numeric_texts],
        *[base_text] * 120,
        *(replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(90)),
        *(f"{boilerplate}\n{generate_text(rng, rng.randrange(40))}" for _ in range(60)),
        *[
            *edit_chain,
            long_text,
            replace_random_words(rng, long_text, 50),
            long_text[:60_000],
        ],
    ]
    ids = rng.sample(range(1, 9000), len(all_texts))
    return [
        *zip(ids, all_texts, strict=True),
        *[(0, base_text)] * 2,
        (0, "other"),
        (None, base_text),
        *[(None, "x")] * 2,
    ]


@pytest.mark.parametrize(
    "block_ngrams", [512 << 10, 5000], ids=["whole buckets", "split buckets"]
)
def test_jaccard_clusters_and_link_counts_match_brute_force(spark, texts, block_ngrams):
    ids = [row[0] for row in texts]
    ngrams = [ngram_set(row[1]) for row in texts]
    expected = brute_force_clusters(
        ids,
        lambda a, b: 9 * len(ngrams[a] & ngrams[b])
        >= 4 * (len(ngrams[a]) + len(ngrams[b])),
    )
    clusters = cluster_by_jaccard(
        make_documents(spark, texts), block_ngrams=block_ngrams
    )
    assert collect_sorted_rows(clusters, "doc_id", "n_links", "class_id") == expected
    without_counts = cluster_by_jaccard(
        make_documents(spark, texts), count_links=False, block_ngrams=block_ngrams
    )
    assert collect_sorted_rows(
        without_counts, "doc_id", "class_id"
    ) == collect_sorted_rows(clusters, "doc_id", "class_id")


def test_many_near_duplicates_are_clustered_with_few_verifications_per_text(spark):
    rng = random.Random(13)
    base_text = generate_text(rng, 150)
    documents = make_documents(
        spark, [(n, replace_random_words(rng, base_text, 1)) for n in range(1200)]
    )
    with mock.patch(
        "tickloom.llm.jaccard_join.map_groups", wraps=map_groups
    ) as map_groups_spy:
        clusters = cluster_by_jaccard(documents, count_links=False, block_ngrams=10_000)
    assert collect_sorted_rows(clusters.groupBy("class_id").count()) == [(0, 1200)]
    assert (
        sum(call.args[0].count() for call in map_groups_spy.call_args_list) <= 4 * 1200
    )


def test_exact_duplicate_rows_are_verified_and_kept_once(spark):
    text = generate_text(random.Random(14), 99)
    documents = make_documents(
        spark, [*[(1, text)] * 500, *[(None, f"{text} more")] * 500, (2, "own")]
    )
    with mock.patch(
        "tickloom.llm.jaccard_join.map_groups", wraps=map_groups
    ) as map_groups_spy:
        clusters = cluster_by_jaccard(documents)
    assert map_groups_spy.call_args.args[0].count() == 2
    assert collect_sorted_rows(clusters.groupBy("class_id", "n_links").count()) == [
        (1, 999, 1000),
        (2, 0, 1),
    ]
    assert collect_sorted_rows(
        deduplicate_by_cluster(documents, clusters), "doc_id", "text"
    ) == [(1, text), (2, "own")]


def test_jaccard_join_handles_invalid_utf8(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    documents = spark.range(2).select(
        F.col("id").alias("doc_id"), F.lit(b"a \xff\xc3").cast("string").alias("text")
    )
    assert collect_sorted_rows(cluster_by_jaccard(documents), "class_id") == [
        (0,),
        (0,),
    ]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(random.Random(5), 99)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (2, "own"),
        *[(None, None)] * 2,
    ]
    documents = make_documents(spark, rows)
    deduplicated = deduplicate_by_cluster(documents, cluster_by_jaccard(documents))
    assert deduplicated.columns == documents.columns
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        make_documents(spark, [rows[1], rows[4], rows[5]])
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.999)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows = banding = choose_banding(threshold, recall, 128)
    assert (
        Banding(bands - 1, rows).recall(threshold) < recall <= banding.recall(threshold)
    )
    assert Banding(128 // (rows + 1), rows + 1).recall(threshold) < recall
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(threshold, recall, 1)


def test_jaccard_recall_at_threshold_matches_theoretical_recall(spark):
    rows = [
        (2 * n + variant, " ".join(f"{n}x{w}" for w in range(44 + 10 * variant)))
        for n in range(1500)
        for variant in (0, 1)
    ]
    num_matched = (
        cluster_by_jaccard(make_documents(spark, rows), recall=0.9, max_hashes=40)
        .filter("n_links = 1")
        .count()
    )
    assert num_matched / len(rows) == pytest.approx(
        choose_banding(0.8, 0.9, 40).recall(0.8), abs=0.025
    )


@pytest.mark.parametrize(
    "block_size", [1024, 16], ids=["whole buckets", "split buckets"]
)
def test_cosine_components_and_link_counts_match_brute_force(spark, block_size):
    rng = np.random.default_rng(6)
    centre = rng.normal(size=12)
    arc = [[math.cos(0.3 * step), math.sin(0.3 * step)] for step in range(15)]
    valid_vectors = [
        *rng.normal(size=(150, 12)),
        *(centre + 0.2 * rng.normal(size=(90, 12))),
        *[centre] * 130,
        *arc,
    ]
    unit_vectors = np.array(
        [
            np.pad(vector, (0, 12 - len(vector))) / np.linalg.norm(vector)
            for vector in valid_vectors
        ]
    )
    vectors = [
        list(np.multiply(vector, 1e200 if n % 50 == 0 else 1))
        for n, vector in enumerate(valid_vectors)
    ]
    ids = [
        None,
        7,
        *rng.permutation(len(valid_vectors) + len(INVALID_VECTORS) - 2).tolist(),
    ]
    expected = brute_force_clusters(
        ids,
        lambda a, b: b < len(unit_vectors)
        and unit_vectors[a] @ unit_vectors[b] >= 0.95,
    )
    embeddings = make_embeddings(
        spark, zip(ids, vectors + INVALID_VECTORS, strict=True)
    )
    components = cosine_components(embeddings, recall=1 - 1e-7, block_size=block_size)
    assert collect_sorted_rows(components) == [
        (*row, row[0] is not None and row[0] == row[2]) for row in expected
    ]


def test_lsh_collision_rate_at_threshold_matches_target_recall():
    bases = np.linalg.qr(np.random.default_rng(7).normal(size=(4000, 64, 2)))[0]
    first = bases[..., 0]
    second = bases @ [0.95, math.sqrt(1 - 0.95**2)]
    lsh = HyperplaneLSH.reaching(0.9, 0.95, 1_000_000)
    assert 0.88 < (lsh.codes(first) == lsh.codes(second)).any(axis=1).mean() < 0.95


def test_empty_input_returns_empty_result(spark):
    assert cluster_by_jaccard(make_documents(spark, [])).isEmpty()
    assert cosine_components(make_embeddings(spark, [])).isEmpty()
