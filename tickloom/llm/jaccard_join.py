"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Identical texts are deduplicated into one *node*, so exact duplicates add no comparisons.
2. Nodes are shuffled on the band hashes of their signatures. Nodes that share a band hash form a *bucket*.
3. Each of those nodes is assigned to a *block* of bounded size, together with other nodes from its largest bucket.
4. Two blocks, or a block and itself, form a *tile* if a bucket has members in both. Only those members are sent to it.
5. A task verifies a tile's pairs against their full n-gram sets. Each pair is compared in at most one tile.

As a result, candidate pairs are never materialized as rows, each text is shuffled about once rather than once per band
or candidate, and a bucket of any size is distributed across tasks without missing a pair.

Counting the links among n distinct near-duplicates takes O(n^2) comparisons. Clustering alone does not: a first pass
connects them through random blocks, and tiles are skipped for blocks already known to be connected.

Words are split on ASCII whitespace and lowercased. A text with fewer than n words is a single n-gram, so it only
matches texts with the same words. Null, empty and blank texts are therefore all duplicates of each other.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    Batches,
    unflatten_lists,
    map_batches,
    map_groups,
    run_offsets,
    split_text_batches,
)
from tickloom.llm.frames import broadcast_if_small, find_hot_keys, text_fingerprint
from tickloom.llm.links import LINK_SUMMARY_SCHEMA, summarise_links, with_components
from tickloom.llm.words import hash_ngrams, mix64, split_words
from tickloom.operators.components import connected_components
from tickloom.operators.relational import join_dimension
from tickloom.session import materialize

# Small enough that a slice's n-grams stay in the CPU cache while all hash functions are applied.
_SLICE_BYTES = 512 << 10
# A text counts as at least this many n-grams towards a block's size, which bounds the number of pairs per tile.
_MIN_WEIGHT = 512
_MATRIX_CELLS = 4 << 20
_RANDOM_TILE_ROUNDS = 3


class Banding(NamedTuple):
    """LSH banding parameters for a signature of `bands` times `rows` MinHash values."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the banding with the most rows per band (fewest false positives) that meets `recall` at `threshold`."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    *,
    count_links: bool = True,
    recall: float = 0.9999,
    max_hashes: int = 128,
    block_ngrams: int = 512 << 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's `doc_id`, `n_links` to other rows, and `class_id`.

    Two rows are linked if their similarity is at least `threshold`. A pair exactly at the threshold is found with
    probability `recall`, and more similar pairs with higher probability. Repeated rows are treated like any other
    duplicates. Rows with a null id are clustered too; `class_id` is the cluster's smallest non-null id, or null if
    it has none.

    `is_first` marks the rows with the cluster's smallest id, limited to one text if that id has several, and
    `row_key` identifies a row by id and text. If `count_links` is false, `n_links` is omitted and large groups of
    near-duplicates are processed in linear time.
    """
    sketch = partial(
        _compute_band_hashes,
        n=n,
        banding=choose_banding(threshold, recall, max_hashes),
        seed=seed,
    )
    keyed = documents.select(
        _row_key().alias("row_key"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    row_key_type = keyed.schema["row_key"].dataType.simpleString()
    sketches = materialize(
        map_batches(
            keyed, sketch, f"row_key {row_key_type}, weight long, bands array<long>"
        )
    )
    distinct_texts = sketches.groupBy("row_key.fingerprint").agg(
        F.min("row_key").alias("row_key"),
        F.count("*").alias("copies"),
        F.first("weight").alias("weight"),
        F.first("bands").alias("bands"),
    )
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )
    # Deduplicate hot keys first, since all rows with the same id and text would be shuffled to the same tiles.
    if (hot_keys := find_hot_keys(sketches, "row_key")) is not None:
        keyed = keyed.join(hot_keys, "row_key", "left_anti").union(
            _deduplicate_by_row_key(keyed, hot_keys)
        )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        assignments = materialize(
            assignments.join(nodes.select("node", "row_key", "copies"), "node")
        )
        tiles = keyed.join(broadcast_if_small(assignments), "row_key").drop("row_key")
        return map_groups(
            tiles,
            ["low", "high"],
            partial(_verify_tile, n=n, threshold=threshold),
            LINK_SUMMARY_SCHEMA,
        )

    members = _bucket_members(nodes)
    leader_groups = _assign_leader_groups(members)
    large_bucket_members = members.filter(F.col("bucket_weight") > block_ngrams)
    if count_links or large_bucket_members.isEmpty():
        summaries = verify_tiles(
            _assign_candidate_tiles(members, leader_groups, block_ngrams)
        )
    else:
        known_links = materialize(
            verify_tiles(_assign_random_tiles(large_bucket_members, block_ngrams))
        )
        summaries = known_links.union(
            verify_tiles(
                _assign_candidate_tiles(
                    members,
                    _regroup_large_components(leader_groups, known_links, block_ngrams),
                    block_ngrams,
                )
            )
        )

    linked = with_components(
        nodes.select("node", "fingerprint", "row_key", "copies"), summaries
    )
    representatives = linked.groupBy("root").agg(F.min("row_key").alias("first"))
    clusters = join_dimension(
        linked.select("fingerprint", "root", "n_links"),
        representatives,
        ["root"],
        "inner",
    )
    return join_dimension(
        sketches.select("row_key", "row_key.fingerprint"),
        clusters,
        ["fingerprint"],
        "inner",
    ).select(
        "row_key.doc_id",
        F.col("first.doc_id").alias("class_id"),
        *(["n_links"] if count_links else []),
        (F.col("row_key") == F.col("first")).alias("is_first"),
        "row_key",
    )


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep exactly one document per `cluster_by_jaccard` cluster, choosing the smallest id and keeping all columns."""
    keyed = documents.select(
        _row_key().alias("row_key"), F.struct("*").alias("document")
    )
    key_counts = materialize(clusters.filter("is_first").groupBy("row_key").count())
    unique_keys = key_counts.filter(F.col("count") == 1)
    duplicate_keys = key_counts.filter(F.col("count") > 1)
    # These keys cover nearly every document, so they are not broadcast. A shuffle hash join avoids sorting the texts.
    deduplicated = keyed.join(unique_keys.hint("shuffle_hash"), "row_key", "left_semi")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            _deduplicate_by_row_key(keyed, broadcast_if_small(duplicate_keys))
        )
    return deduplicated.select("document.*")


def _deduplicate_by_row_key(keyed: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one row per key in `row_keys`. Partial aggregation collapses duplicates before they are shuffled."""
    return keyed.join(row_keys, "row_key", "left_semi").dropDuplicates(["row_key"])


def _row_key() -> Column:
    """Build a key that sorts by id with nulls last. As a struct, it is also null-safe in equality comparisons."""
    fingerprint = text_fingerprint(F.col("text").cast("string")).alias("fingerprint")
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        fingerprint,
    )


def _hash_text_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    return hash_ngrams(split_words(pc.utf8_lower(texts)), n)


def _compute_band_hashes(
    batches: Batches, n: int, banding: Banding, seed: int
) -> Batches:
    """Compute each text's LSH band hashes. Multiplying by an odd number permutes the 32-bit n-gram hashes."""
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=math.prod(banding), dtype=np.uint32
        )
        | 1
    )
    for batch in split_text_batches(batches, _SLICE_BYTES):
        ngrams, offsets = _hash_text_ngrams(batch["text"], n)
        hashes32 = ngrams.astype(np.uint32) | 1
        signatures = np.array(
            [
                np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
                for multiplier in multipliers
            ]
        )
        bands = mix64(np.arange(1, banding.bands + 1, dtype=np.uint64))[:, None]
        for minhashes in signatures.reshape(banding.rows, banding.bands, -1):
            bands = mix64(bands + minhashes)
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "weight": np.maximum(np.diff(offsets), _MIN_WEIGHT),
                "bands": unflatten_lists(
                    bands.T.ravel().view(np.int64),
                    np.arange(len(batch) + 1) * banding.bands,
                ),
            }
        )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per `node` and shared `band`, with that bucket's `leader` and `bucket_weight`."""
    banded = nodes.select(
        "node",
        F.xxhash64("fingerprint").alias("draw"),
        "weight",
        F.explode("bands").alias("band"),
    )
    buckets = banded.groupBy("band").agg(
        F.count("*").alias("members"),
        F.min("draw").alias("leader"),
        F.sum("weight").alias("bucket_weight"),
    )
    shared_buckets = materialize(buckets.filter(F.col("members") > 1).drop("members"))
    return materialize(banded.join(broadcast_if_small(shared_buckets), "band"))


def _assign_leader_groups(members: DataFrame) -> DataFrame:
    """Assign each node its largest bucket's `leader`. Near-duplicates share many buckets, and usually one leader."""
    leader = F.min_by("leader", F.struct(-F.col("bucket_weight"), "leader")).alias(
        "leader"
    )
    return members.groupBy("node", "draw", "weight").agg(
        leader, F.lit(False).alias("is_connected")
    )


def _regroup_large_components(
    leader_groups: DataFrame, summaries: DataFrame, block_ngrams: int
) -> DataFrame:
    """Move each known connected component that exceeds the block size into its own leader group."""
    roots = connected_components(summaries)
    with_roots = leader_groups.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = with_roots.groupBy("root").agg(
        F.sum("weight").alias("total"), F.xxhash64(F.min("draw")).alias("name")
    )
    joined = join_dimension(
        with_roots, components.filter(F.col("total") > block_ngrams), ["root"]
    )
    return materialize(
        joined.withColumns(
            {
                "leader": F.coalesce("name", "leader"),
                "is_connected": F.isnotnull("name"),
            }
        )
    )


def _with_block(leader_groups: DataFrame, block_ngrams: int) -> DataFrame:
    block_counts = leader_groups.groupBy("leader").agg(
        F.ceil(F.sum("weight") / block_ngrams).alias("blocks")
    )
    block = F.xxhash64("leader", F.pmod(F.xxhash64("draw", "leader"), "blocks"))
    return join_dimension(leader_groups, block_counts, ["leader"], "inner").withColumn(
        "block", block
    )


def _assign_random_tiles(members: DataFrame, block_ngrams: int) -> DataFrame:
    """Assign each node to a few single-block tiles, each chosen at random from one of its buckets."""
    replicated = members.withColumn(
        "deal", F.explode(F.lit(list(range(_RANDOM_TILE_ROUNDS))))
    )
    leader = F.min_by(
        F.xxhash64("band", "deal"), F.xxhash64("band", "deal", "draw")
    ).alias("leader")
    blocks = _with_block(
        replicated.groupBy("node", "draw", "weight", "deal").agg(leader), block_ngrams
    )
    return blocks.select(
        "node", "block", F.col("block").alias("low"), F.col("block").alias("high")
    )


def _assign_candidate_tiles(
    members: DataFrame, leader_groups: DataFrame, block_ngrams: int
) -> DataFrame:
    """Return each `node` and its `block` once per tile (block pair `low`, `high`) in which it has a candidate."""
    blocks = _with_block(leader_groups, block_ngrams).select(
        "node", "leader", "is_connected", "block"
    )
    member_blocks = materialize(members.select("node", "band").join(blocks, "node"))
    band_blocks = member_blocks.select(
        "band", F.col("leader").alias("host"), F.col("block").alias("other")
    ).distinct()
    # Match leader groups before expanding to blocks, so block pairs within a connected group are never generated.
    candidates = member_blocks.join(band_blocks.drop("other").distinct(), "band")
    to_verify = candidates.filter(
        ~F.col("is_connected") | (F.col("host") != F.col("leader"))
    )
    tile_cols = [
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ]
    return (
        join_dimension(to_verify, band_blocks, ["band", "host"], "inner")
        .select("node", "block", *tile_cols)
        .distinct()
    )


def _verify_tile(
    tile: pa.RecordBatch, n: int, threshold: float
) -> pa.RecordBatch | None:
    # Deduplicate by node, since duplicate rows are only removed upstream for hot keys.
    tile = tile.take(np.unique(tile["node"].to_numpy(), return_index=True)[1])
    if len(tile) < 2:
        return None
    ngrams, offsets = _hash_text_ngrams(tile["text"], n)
    ngram_sets = [
        _sorted_unique(ngrams[start:stop]) for start, stop in pairwise(offsets)
    ]
    sizes = np.array([len(ngram_set) for ngram_set in ngram_sets])
    blocks = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    intersections = _intersection_sizes(ngram_sets, low_rows, high_rows)
    rows, columns = np.nonzero(
        intersections / (sizes[low_rows, None] + sizes[high_rows] - intersections)
        >= threshold
    )
    left, right = low_rows[rows], high_rows[columns]
    is_canonical_pair = (left < right) | (blocks[left] != blocks[right])
    return summarise_links(tile, left[is_canonical_pair], right[is_canonical_pair])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def _intersection_sizes(
    ngram_sets: list[np.ndarray], low_rows: np.ndarray, high_rows: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes for two groups of sets by multiplying 0/1 matrices of shared n-grams."""
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams)
    doc_freqs = np.diff(run_offsets(ngrams[order]))
    rows = np.repeat(
        np.arange(len(ngram_sets)), [len(ngram_set) for ngram_set in ngram_sets]
    )[order][np.repeat(doc_freqs > 1, doc_freqs)]
    shared_count = np.count_nonzero(doc_freqs > 1)
    columns = np.repeat(np.arange(shared_count), doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(low_rows), len(high_rows)))
    chunk_width = max(_MATRIX_CELLS // len(ngram_sets), 1)
    for first_column in range(0, shared_count, chunk_width):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + chunk_width]
        )
        incidence = np.zeros(
            (len(ngram_sets), min(chunk_width, shared_count - first_column)), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - first_column] = 1
        intersections += incidence[low_rows] @ incidence[high_rows].T
    return intersections
