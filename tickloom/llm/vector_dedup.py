"""Detect near-duplicate embeddings with random hyperplane locality-sensitive hashing (LSH).

Two vectors fall on the same side of a random hyperplane with probability 1 - angle / pi (Charikar, "Similarity
estimation techniques from rounding algorithms", 2002). Each hash table buckets the vectors by a few of these sign
bits. Exact cosine similarity is computed within each bucket, and a pair is counted only in the first table where it
collides. Identical vectors are deduplicated before comparison. Large buckets are split into blocks, and each pair
of blocks (a tile) is processed independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import Batches, unflatten_lists, map_batches, map_groups
from tickloom.llm.frames import broadcast_if_small
from tickloom.llm.links import LINK_SUMMARY_SCHEMA, summarise_links, with_components
from tickloom.llm.vectors import is_valid_vector, vectors_to_matrix
from tickloom.operators.relational import join_dimension
from tickloom.session import materialize

# At roughly this many unrelated vectors per bucket, comparison cost matches shuffle cost.
_TARGET_BUCKET_SIZE = 128


@dataclass(frozen=True)
class HyperplaneLSH:
    """A set of LSH tables, each keyed by the sign bits of random hyperplane projections."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def reaching(
        cls, recall: float, threshold: float, vector_count: int, seed: int = 0
    ) -> HyperplaneLSH:
        """Choose enough bits to keep buckets small and enough tables to achieve `recall` at `threshold`."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")
        bits = max((vector_count // _TARGET_BUCKET_SIZE).bit_length(), 1)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), bits, seed
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's hash code (bucket id) in each table."""
        sign_bits = (
            vectors
            @ _random_hyperplanes(vectors.shape[1], self.tables * self.bits, self.seed)
            > 0
        )
        return sign_bits.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def cosine_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.999,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns `vec_id`, `n_links` (links to other rows), `component_id` (the component's smallest id) and `kept` for
    each row. `kept` is true where `vec_id` equals `component_id`.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`. A pair exactly at the
    threshold is found with probability `recall`, and more similar pairs with higher probability.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked. Shorter vectors are
    zero-padded. Duplicate rows link to each other. A row with a null id can be linked but is never kept.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    valid_rows = rows.filter(is_valid_vector(F.col("embedding")))
    distinct = valid_rows.groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    tables = HyperplaneLSH.reaching(recall, threshold, nodes.count(), seed)
    verify = partial(_verify_tile, tables=tables, threshold=threshold)
    summaries = map_groups(
        _assign_tiles(nodes, tables, block_size),
        ["table", "code", "low", "high"],
        verify,
        LINK_SUMMARY_SCHEMA,
    )

    linked = with_components(nodes.drop("embedding"), summaries)
    components = join_dimension(
        linked,
        linked.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
        "inner",
    )
    # Only duplicated vectors need to be joined back to the input to recover their rows.
    unique_rows = components.filter(F.col("copies") == 1).select(
        F.col("first_id").alias("vec_id"), "n_links", "component_id"
    )
    duplicated_nodes = (
        nodes.filter(F.col("copies") > 1)
        .select("node", "embedding")
        .join(components, "node")
    )
    duplicate_rows = valid_rows.join(duplicated_nodes, "embedding").select(
        *unique_rows.columns
    )
    invalid_rows = rows.filter(~is_valid_vector(F.col("embedding"))).select(
        "vec_id", F.lit(0), "vec_id"
    )
    is_representative = F.coalesce(
        F.col("vec_id") == F.col("component_id"), F.lit(False)
    )
    return (
        unique_rows.union(duplicate_rows)
        .union(invalid_rows)
        .withColumn("kept", is_representative)
    )


@lru_cache(maxsize=4)
def _random_hyperplanes(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Return hyperplane normals as columns, sampled row by row so fewer dimensions give a prefix of each normal."""
    return np.random.default_rng(seed).standard_normal((dimensions, count))


def _normalise_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    vectors = vectors_to_matrix(embeddings)
    # Scale first to avoid overflow or underflow when squaring the components.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_tiles(
    nodes: DataFrame, tables: HyperplaneLSH, block_size: int
) -> DataFrame:
    """Bucket each vector in every table and replicate it to each (`low`, `high`) tile that includes its `block`."""

    def add_codes(batches: Batches) -> Batches:
        for batch in batches:
            codes = tables.codes(_normalise_embeddings(batch["embedding"]))
            yield batch.append_column(
                "codes",
                unflatten_lists(
                    codes.ravel(), np.arange(len(batch) + 1) * tables.tables
                ),
            )

    vectors = nodes.select("node", "copies", "embedding")
    hashed = materialize(
        map_batches(vectors, add_codes, f"{vectors.schema.toDDL()}, codes array<long>")
    )
    entries = hashed.select(
        *vectors.columns, F.posexplode("codes").alias("table", "code")
    )
    buckets = entries.groupBy("table", "code").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    large_buckets = materialize(buckets.filter(F.col("blocks") > 1))
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        entries.join(broadcast_if_small(large_buckets), ["table", "code"], "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _verify_tile(
    tile: pa.RecordBatch, tables: HyperplaneLSH, threshold: float
) -> pa.RecordBatch | None:
    unit_vectors = _normalise_embeddings(tile["embedding"])
    block_ids = tile["block"].to_numpy()
    low_indices, high_indices = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    rows, columns = np.nonzero(
        unit_vectors[low_indices] @ unit_vectors[high_indices].T >= threshold
    )
    left = low_indices[rows]
    right = high_indices[columns]
    is_canonical_pair = (left < right) | (block_ids[left] != block_ids[right])
    left = left[is_canonical_pair]
    right = right[is_canonical_pair]
    if len(left):
        for previous_codes in tables.codes(unit_vectors).T[: tile["table"][0].as_py()]:
            is_new = previous_codes[left] != previous_codes[right]
            left, right = left[is_new], right[is_new]
    return summarise_links(tile, left, right)
