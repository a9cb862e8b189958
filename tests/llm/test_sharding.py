"""Tests for sharding by balanced label propagation: even shard sizes, a small edge cut and contiguous slots."""

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tickloom.llm.sharding import group_links, shard_documents

LINKS_SCHEMA = "doc_id long, other_id long"


def run_sharding(documents, links, num_shards, **options):
    result = shard_documents(documents, links, num_shards, **options)
    assignments = (
        result.select("document.doc_id", "document.text", "size", "shard", "slot")
        .toArrow()
        .to_pandas()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    )
    return assignments


def shard_skew_ratio(assignments, num_shards):
    return (
        assignments.groupby("shard")["size"].sum().max()
        * num_shards
        / assignments["size"].sum()
    )


def test_communities_are_colocated_when_shards_are_at_capacity(spark):
    rng = random.Random(9)
    links = [(n, n - n % 20 + rng.randrange(20)) for n in range(800) for _ in range(5)]
    links += [(rng.randrange(800), rng.randrange(800)) for _ in range(100)]
    documents = make_documents(
        spark, [(n, "x" * rng.randrange(50, 150)) for n in range(800)]
    )
    assignments = run_sharding(
        documents, make_df(spark, LINKS_SCHEMA, links), 4, slack=0.05
    )
    shard_by_doc_id = dict(
        zip(assignments["doc_id"], assignments["shard"], strict=True)
    )
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in links) < 0.15 * len(
        links
    )
    assert shard_skew_ratio(assignments, 4) <= 1.05


def test_duplicate_texts_share_a_shard_unless_they_exceed_capacity(spark):
    rng = random.Random(10)
    texts = [generate_text(rng, rng.randint(5, 60)) for _ in range(500)]
    hot_text = generate_text(rng, 30)
    documents = make_documents(
        spark, enumerate(texts + texts[:40] * 2 + [hot_text] * 300)
    )
    assignments = run_sharding(documents, group_links(documents, F.col("text")), 8)
    shards_per_text = assignments.groupby("text")["shard"].nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == [hot_text]
    assert shard_skew_ratio(assignments, 8) <= 1.01


def test_near_capacity_groups_get_one_shard_each(spark):
    documents = make_documents(
        spark, [(n, f"group {n % 4}" if n < 360 else f"{n} own") for n in range(400)]
    )
    assignments = run_sharding(documents, group_links(documents, F.col("text")), 4)
    assert (
        assignments.groupby("text")["shard"].nunique().max(),
        shard_skew_ratio(assignments, 4),
    ) == (1, 1)


@pytest.mark.parametrize(
    "hot_id", [None, 0, 5000], ids=["no id", "linked id", "unlinked id"]
)
def test_shards_stay_balanced_with_skewed_doc_ids(spark, hot_id):
    documents = make_documents(
        spark,
        [(n, "some words") for n in range(2000)] + [(hot_id, "some words")] * 1000,
    )
    assignments = run_sharding(
        documents, make_df(spark, LINKS_SCHEMA, [(0, 1), (2, 3)]), 8
    )
    assert len(assignments) == 3000
    assert shard_skew_ratio(assignments, 8) <= 1.01


def test_handles_edge_case_rows_and_links(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, "again"),
        (None, "a"),
        (None, "a"),
        (9, "é" * 200_000),
    ]
    links = make_df(
        spark, LINKS_SCHEMA, [(0, 1), (1, 0), (0, 1), (2, 2), (None, 3), (3, 77)]
    )
    assignments = run_sharding(make_documents(spark, rows), links, 3)
    assert sorted(assignments["size"]) == sorted(
        len((text or "").encode()) + 1 for _, text in rows
    )
    assert assignments[assignments["doc_id"] <= 1]["shard"].nunique() == 1


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert run_sharding(
        make_documents(spark, []), make_df(spark, LINKS_SCHEMA, []), 8
    ).empty
    with pytest.raises(ValueError, match="shards"):
        shard_documents(make_documents(spark, []), make_df(spark, LINKS_SCHEMA, []), 0)
