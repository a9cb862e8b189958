"""Build clusters from verified links without materializing the links as rows.

A group of n near-duplicates has O(n^2) links. Each verification task emits only one row per node, with its match
count and one node that it is connected to. This is enough to keep link counts and connected components exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.components import connected_components
from tickloom.session import materialize

LINK_SUMMARY_SCHEMA = "node long, neighbour long, partners long"


def summarise_links(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch | None:
    """Summarise links between rows of `batch` as `LINK_SUMMARY_SCHEMA`, weighting each `node` by its `copies`."""
    if not len(left):
        return None
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    linked = np.flatnonzero(link_counts)
    roots = _component_roots(len(nodes), left, right)
    return pa.record_batch(
        {
            "node": nodes[linked],
            "neighbour": nodes[roots[linked]],
            "partners": link_counts[linked].astype(np.int64),
        }
    )


def with_components(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add each node's component `root` and `n_links`, the number of other rows that each of its `copies` links to.

    Each link must be counted in exactly one summary.
    """
    summaries = materialize(summaries)
    link_counts = summaries.groupBy("node").agg(F.sum("partners").alias("partners"))
    joined = nodes.join(link_counts, "node", "left").join(
        connected_components(summaries), "node", "left"
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    return materialize(
        joined.withColumns(
            {"root": F.coalesce("root", "node"), "n_links": n_links}
        ).drop("partners")
    )


def _component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component, using union-find with pointer jumping."""
    roots = np.arange(node_count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
