"""Small test corpora and brute-force reference implementations. All texts and vectors are synthetic."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df
from tickloom.llm.encoding import tokenizer_path
from tickloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER

BYTE_FILE = tokenizer_path(BYTE_TOKENIZER)
WORD_FILE = tokenizer_path(WORD_TOKENIZER)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "We're sure they've 12,345.6 items;  it'll do!\r\n\n  Next",
    "Ünïcödé ΟΔΟΣ İstanbul é 日本語　   😀\x00\x1c end ",
    "before <|endoftext|> after.<|endoftext|><|startoftext|>x<|endof",
]
INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size draw range before node root copies block row_key document strength score part start shard target lot"


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names, which operators must tolerate and leave unchanged."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS.split(), "with.dot"]}
    )


def make_documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples."""
    padded = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", padded).repartition(
            num_partitions
        )
    )


def make_embeddings(spark: SparkSession, rows) -> DataFrame:
    """Build an embeddings DataFrame from (id, vector) tuples."""
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    syllables = "an ber co de el fi go hu in ka lo mi ne or pa ri su ta".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", "."]) for word in words)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def find_connected_components(num_nodes: int, edges) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
