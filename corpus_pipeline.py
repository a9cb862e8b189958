"""Pipeline that turns raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.curriculum import training_order
from tickloom.llm.frames import write_order_key
from tickloom.llm.jaccard_join import cluster_by_jaccard, deduplicate_by_cluster
from tickloom.llm.queries import (
    quality_cut,
    read_corpus_table,
    source_mix,
    training_pieces,
)
from tickloom.session import configure, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality ranker trained on the labels in `sf_dir`. Null text is scored as empty text."""
    return quality_cut(docs, read_corpus_table(spark, sf_dir, "labels")).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster duplicate rows and identical or near-duplicate texts, keeping one row (the smallest id) per cluster."""
    configure(spark)
    return deduplicate_by_cluster(docs, cluster_by_jaccard(docs, count_links=False))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, one row per time sampled. Documents with no words are never sampled."""
    configure(spark)
    return training_order(source_mix(docs)).select("document.*")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position. A document sampled twice is packed twice.

    Sorting sequences by `stretch` and `sequence_id` follows the write order of the mixed documents.
    """
    configure(spark)
    return training_pieces(docs, write_order_key())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared directory.

    Empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
