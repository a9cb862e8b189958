"""Queries that run the corpus operators on a data directory with production settings.

The directory contains `documents.parquet` (`doc_id`, `text`, `source`), `labels.parquet` (`doc_id`, `quality`) and
`embeddings.parquet` (`vec_id`, `embedding`). Vocabulary files are looked up in `TOKENIZER_DIR`.
"""

from __future__ import annotations

import zlib
from importlib.resources import files
from itertools import cycle, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import Batches, flatten_lists, map_batches
from tickloom.llm.curriculum import (
    Schedule,
    Source,
    plan_curriculum,
    row_fingerprint,
    word_count,
)
from tickloom.llm.encoding import tokenizer_path
from tickloom.llm.frames import text_fingerprint
from tickloom.llm.graph_search import search_with_target_recall
from tickloom.llm.jaccard_join import cluster_by_jaccard
from tickloom.llm.neighbour_graph import build_neighbour_graph
from tickloom.llm.packing import pack_sequences, sequence_pieces
from tickloom.llm.prefix_counts import (
    max_prefix_length,
    prefix_token_counts,
    total_tokens,
)
from tickloom.llm.quality import QualityCut, learn_quality_cut
from tickloom.llm.sharding import byte_size, group_links, shard_documents
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.vector_dedup import cosine_components
from tickloom.session import configure, materialize, new_temp_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
KEEP_FROM_SCORE = 0.3
SHARDS = 8
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024
NEIGHBOURS, QUERY_SPACING = 20, 20

# Mean weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE, MAX_EPOCHS = 1.5, 2
MAX_SOURCES = 100_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, with all its columns."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def load_reference_sql(name: str) -> str:
    """Load a packaged DuckDB statement that tests use as the reference for a query."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_cut(documents: DataFrame, labels: DataFrame) -> QualityCut:
    """Fit a quality filter for the documents, excluding the held-out labels."""
    return learn_quality_cut(
        documents, labels.filter(~is_held_out(F.col("doc_id"))), KEEP_FROM_SCORE
    )


def build_diverging_schedules(documents: DataFrame) -> dict[Source, Schedule]:
    """Build weight schedules that average `SOURCE_WEIGHTS`, starting at half their spread and diverging over time.

    Weights are assigned to sources in code point order, nulls last. Raises ValueError above `MAX_SOURCES` sources.
    """
    sources = [
        row.source
        for row in documents.select(F.col("source").cast("string"))
        .distinct()
        .take(MAX_SOURCES + 1)
    ]
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"a curriculum takes at most {MAX_SOURCES} sources; group them first"
        )
    sources.sort(key=lambda source: (source is None, source))
    mean = sum(SOURCE_WEIGHTS) / len(SOURCE_WEIGHTS)
    ramps = [
        [(0.0, weight - (weight - mean) / 2), (1.0, weight + (weight - mean) / 2)]
        for weight in SOURCE_WEIGHTS
    ]
    return dict(zip(sources, cycle(ramps)))


def source_mix(documents: DataFrame, **precomputed: Column) -> DataFrame:
    """Plan a curriculum with `build_diverging_schedules`, using the texts or `precomputed` size and identity."""
    return plan_curriculum(
        documents,
        build_diverging_schedules(documents),
        MIX_SHARE,
        MAX_EPOCHS,
        **precomputed,
    )


def training_pieces(documents: DataFrame, stretch: Column | None = None) -> DataFrame:
    """Pack the documents and return each piece with its sequence position, its `token_ids` and their checksum."""
    sequences = pack_sequences(
        documents, tokenizer_path(BYTE_TOKENIZER), 0, SEQUENCE_TOKENS, stretch=stretch
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    position = ("sequence_id", "offset", "stretch")
    return sequence_pieces(sequences).select(
        "doc_id", "piece", "start", "length", checksum, *position, "token_ids"
    )


def orc_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC, and read back each document's offset, length and checksum."""
    path = new_temp_path(spark)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    tokenized = read_token_files(spark, path)
    return map_batches(
        tokenized,
        _compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, whether it passes the filter, and whether its label was held out."""
    model = quality_cut(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    predicted = (F.col("score") >= KEEP_FROM_SCORE).cast("int").alias("predicted")
    return model.scores.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        predicted,
        "strength",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on 5-word shingles."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    text = F.col("text")
    metadata = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            F.col("doc_id").cast("long"),
            byte_size(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            text_fingerprint(text).alias("fingerprint"),
        )
    )
    sharded = shard_documents(
        metadata,
        group_links(metadata, F.col("fingerprint")),
        SHARDS,
        size=F.col("size"),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "document.doc_id",
        "size",
        "document.text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within packed sequences of 2,048 tokens."""
    return training_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "stretch", "token_ids"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product of every 20th vector, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0)
    neighbours, _ = search_with_target_recall(
        build_neighbour_graph(embeddings), queries, NEIGHBOURS
    )
    return neighbours


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the limit, and how many characters fit."""
    prefix_counts = prefix_token_counts(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    counts = F.col("prefix_tokens")
    is_over_limit = total_tokens(counts) > TOKEN_LIMIT
    return prefix_counts.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_tokens(counts).alias("n_tokens"),
        is_over_limit.alias("over_limit"),
        F.when(is_over_limit, max_prefix_length(counts, TOKEN_LIMIT))
        .otherwise(F.size(counts))
        .alias("chars_within_limit"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component at cosine similarity 0.95, and whether it is retained."""
    return cosine_components(read_corpus_table(spark, data_dir, "embeddings"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first appearance in training."""
    metadata_cols = word_count(F.col("text")).alias("size"), row_fingerprint().alias(
        "identity"
    )
    metadata = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", *metadata_cols
        )
    )
    plan = source_mix(metadata, size=F.col("size"), identity=F.col("identity"))
    return plan.select(
        F.col("document.doc_id").cast("long").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def _compute_checksums(batches: Batches) -> Batches:
    for batch in batches:
        token_ids, offsets = flatten_lists(batch["token_ids"])
        checksums = [
            zlib.crc32(token_ids[start:stop].astype("<u4"))
            for start, stop in pairwise(offsets)
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
