"""Tests for the corpus queries on sample data, using reference SQL where the result is expressible in SQL."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.comparison import assert_tables_equal
from tests.llm.corpora import BYTE_FILE, WORD_FILE
from tickloom.llm import queries
from tickloom.llm.encoding import load_tokenizer
from tickloom.llm.graph_search import measure_recall


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def run_reference_sql(data_dir, query_name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(queries.load_reference_sql(query_name)).to_arrow_table()


def encode_documents(data_dir, tokenizer_file):
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    return [
        encoded.ids
        for encoded in load_tokenizer(tokenizer_file).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def test_token_file_checksums_match_encoded_documents(spark, data_dir):
    expected = [
        zlib.crc32(np.array([*ids, 2], "<u4"))
        for ids in encode_documents(data_dir, WORD_FILE)
    ]
    assert [
        row[-1] for row in collect_sorted_rows(queries.orc_token_files(spark, data_dir))
    ] == expected


def test_token_counts_and_packed_lengths_match_tokenizer(spark, data_dir):
    counts = list(map(len, encode_documents(data_dir, BYTE_FILE)))
    assert [
        row[2:4] for row in collect_sorted_rows(queries.token_counts(spark, data_dir))
    ] == [(n, n > 1024) for n in counts]
    packed_lengths = (
        queries.packed_pieces(spark, data_dir).groupBy("doc_id").sum("length")
    )
    assert [length - 1 for _, length in collect_sorted_rows(packed_lengths)] == counts


def test_near_duplicate_clusters_match_reference_sql(spark, data_dir):
    clusters = queries.near_duplicate_classes(spark, data_dir).toArrow()
    assert_tables_equal(clusters, run_reference_sql(data_dir, "near_duplicate_classes"))


def test_mix_targets_match_reference_sql_and_are_met_within_half_a_document(
    spark, data_dir
):
    mix = queries.curriculum_mix(spark, data_dir)
    expected = run_reference_sql(data_dir, "source_targets")
    assert_tables_equal(mix.select(*expected.column_names).toArrow(), expected)
    by_source = mix.join(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id"
    ).groupBy("source", "target")
    assert all(
        row[-1]
        for row in by_source.agg(
            F.abs(F.sum("taken") - F.col("target")) <= F.max("size") / 2
        ).collect()
    )


def test_shards_are_balanced_and_colocate_identical_texts(spark, data_dir):
    shards = queries.balanced_shards(spark, data_dir).toArrow().to_pandas()
    assert list(shards.groupby("shard")["size"].sum()) == pytest.approx(
        [shards["size"].sum() / 8] * 8, rel=0.01
    )
    assert shards.groupby("text_crc32")["shard"].nunique().max() == 1


def test_nearest_neighbour_search_meets_target_recall(spark, data_root):
    embeddings = queries.read_corpus_table(spark, f"{data_root}/sf0.1", "embeddings")
    neighbours = queries.nearest_neighbours(spark, f"{data_root}/sf0.1")
    assert (
        measure_recall(neighbours, embeddings, embeddings.where("vec_id % 20 = 0"))
        >= 0.9
    )
