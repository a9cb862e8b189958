"""Tests for encoding, prefix counts, token files and packing, with full-text tokenization as the reference."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tests.builders import physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    BYTE_FILE,
    EDGE_CASE_TEXTS,
    WORD_FILE,
    make_documents,
    generate_text,
)
from tickloom.llm.encoding import encode_texts, load_tokenizer
from tickloom.llm.packing import Piece, pack_best_fit, pack_sequences, sequence_pieces
from tickloom.llm.prefix_counts import (
    count_prefixes,
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
    truncate_to_budget,
)
from tickloom.llm.token_files import read_manifest, read_token_files, write_token_files

TOKENIZERS = {path: load_tokenizer(path) for path in (BYTE_FILE, WORD_FILE)}
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  .,|<>'1Aéß́Σ語😀",
    "  ",
    "'re",
    "'ll",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


def encode_token_ids(text, path=BYTE_FILE):
    return TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        *(generate_text(rng, rng.randrange(60)) for _ in range(300)),
    ]
    doc_ids = rng.sample(range(-50, 5000), len(texts))
    return [*zip(doc_ids, texts, strict=True), (None, "no id"), *[(7000, "twice")] * 2]


@pytest.mark.parametrize("path", TOKENIZERS, ids=["bytes", "words"])
@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.none() | TEXTS, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(path, texts):
    token_ids, offsets = encode_texts(pa.array(texts, pa.string()), path, 2)
    expected = [[*encode_token_ids(text, path), 2] for text in texts]
    assert (token_ids.tolist(), offsets.tolist()) == (
        sum(expected, []),
        list(accumulate(map(len, expected), initial=0)),
    )


def test_chunk_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("tickloom.llm.encoding._MAX_REMEMBERED_BYTES", 2000)
    for text in (generate_text(random.Random(seed), 80) for seed in range(5)):
        assert encode_texts(pa.array([text]), BYTE_FILE, 0)[0].tolist() == [
            *encode_token_ids(text),
            0,
        ]


def test_unrecognized_tokenizer_encodes_full_texts_and_rejects_prefix_counts(tmp_path):
    tokenizer = load_tokenizer(BYTE_FILE)
    path = str(tmp_path / "spaced.json")
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    assert encode_texts(pa.array(["a, b."]), path, 0)[0].tolist() == [
        *tokenizer.encode("a, b.").ids,
        0,
    ]
    with pytest.raises(ValueError, match="byte-level"):
        count_prefixes(pa.array(["a"]), path)


@settings(max_examples=400, deadline=None, database=None)
@given(text=TEXTS | st.sampled_from(EDGE_CASE_TEXTS[1:]))
def test_prefix_counts_match_encoding_each_prefix(text):
    expected = [len(encode_token_ids(text[: index + 1])) for index in range(len(text))]
    assert count_prefixes(pa.array(["first text", None, text]), BYTE_FILE).to_pylist()[
        1:
    ] == [[], expected]


def test_stored_prefix_counts_support_lookups_and_truncation(spark, rows, tmp_path):
    prefix_token_counts(make_documents(spark, rows), BYTE_FILE).write.parquet(
        str(tmp_path / "counts")
    )
    counts_df = spark.read.parquet(str(tmp_path / "counts"))
    counts_col = F.col("prefix_tokens")
    for text, *actual in collect_sorted_rows(
        counts_df,
        "text",
        total_tokens(counts_col),
        *(tokens_in_prefix(counts_col, n) for n in (0, 25)),
    ):
        assert actual == [
            len(encode_token_ids(text)),
            0,
            len(encode_token_ids((text or "")[:25])),
        ]
    short_texts = {
        doc_id: text
        for doc_id, text in rows[:40]
        if text is not None and len(text) < 500
    }
    for budget in (0, 7):
        truncated = truncate_to_budget(
            counts_df.filter(F.col("doc_id").isin(*short_texts)), budget
        )
        assert "Arrow" not in physical_plan(truncated)
        for doc_id, text, n_tokens in truncated.collect():
            prefixes = (
                short_texts[doc_id][:length]
                for length in range(len(short_texts[doc_id]), -1, -1)
            )
            assert text == next(
                prefix for prefix in prefixes if len(encode_token_ids(prefix)) <= budget
            )
            assert n_tokens == len(encode_token_ids(text))


def test_token_files_round_trip_as_one_stream_in_doc_id_order(spark, rows, tmp_path):
    write_token_files(make_documents(spark, rows), str(tmp_path), WORD_FILE, 2, files=4)
    actual = collect_sorted_rows(
        read_token_files(spark, str(tmp_path)),
        "start",
        "doc_id",
        "n_tokens",
        "token_ids",
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    encoded_docs = [[*encode_token_ids(text, WORD_FILE), 2] for _, text in sorted_rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    assert actual == [
        (offset, row[0], len(token_ids), token_ids)
        for row, token_ids, offset in zip(
            sorted_rows, encoded_docs, offsets, strict=False
        )
    ]
    assert read_manifest(spark, str(tmp_path)).count() == 4


def test_orc_reads_split_by_stripe_and_prune_by_index_and_bloom_filter(
    spark, set_conf, tmp_path
):
    documents = spark.range(0, 40_000, 2).select(
        F.col("id").alias("doc_id"), F.md5(F.hex("id")).alias("text")
    )
    write_token_files(
        documents, str(tmp_path), BYTE_FILE, 0, files=1, stripe_bytes=64 << 10
    )
    orc_file = orc.ORCFile(next(tmp_path.glob("tokens/*.orc")))
    assert (
        orc_file.nstripes > 3,
        orc_file.row_index_stride,
        orc_file.file_version,
    ) == (True, 1000, "0.12")

    def count_scanned_rows(doc_id):
        df = spark.read.orc(f"{tmp_path}/tokens").filter(F.col("doc_id") == doc_id)
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(20_000) <= 1000
    assert count_scanned_rows(20_501) == 0
    filtered = read_token_files(spark, str(tmp_path), [20_000, 20_501])
    assert collect_sorted_rows(filtered, "doc_id") == [(20_000,)]
    assert "PushedFilters: [In(doc_id" in physical_plan(filtered)
    set_conf("spark.sql.files.maxPartitionBytes", "100k")
    assert (
        read_token_files(spark, str(tmp_path))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )


@pytest.mark.parametrize(
    ("open_bins", "bins"),
    [
        (1, [[10], [5], [7, 2], [6, 4]]),
        (2, [[10], [7, 2], [6, 4], [5]]),
        (3, [[10], [6, 4], [7, 2], [5]]),
    ],
)
def test_best_fit_selects_tightest_bin_and_closes_fullest_first(open_bins, bins):
    pieces = [Piece(0, 0, 0, length, b"") for length in (5, 10, 7, 2, 6, 4)]
    assert [
        [piece.length for piece in packed_bin]
        for packed_bin in pack_best_fit(pieces, 10, open_bins)
    ] == bins


@pytest.mark.parametrize(("lookahead", "most_waste"), [(1, 1.1), (2048, 1.01)])
def test_packed_sequences_contain_every_token_exactly_once(
    spark, rows, lookahead, most_waste
):
    sequences = pack_sequences(
        make_documents(spark, rows), BYTE_FILE, 0, 64, lookahead=lookahead
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*encode_token_ids(text), 0], "<u4")
        offsets = sorted({0, *range(len(token_ids) % 64, len(token_ids), 64)})
        expected.update(
            (doc_id, n, offsets[n], part.tobytes())
            for n, part in enumerate(np.split(token_ids, offsets[1:]))
        )
    pieces = sorted(
        sequence_pieces(sequences).collect(), key=lambda piece: piece.offset
    )
    assert (
        Counter(
            (piece.doc_id, piece.piece, piece.start, bytes(piece.token_ids))
            for piece in pieces
        )
        == expected
    )
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 64
    assert len(sequence_lengths) <= most_waste * sequence_lengths.total() / 64


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = make_documents(spark, [])
    write_token_files(empty_df, str(tmp_path), WORD_FILE, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert pack_sequences(empty_df, BYTE_FILE, 0).isEmpty()
    assert prefix_token_counts(empty_df, BYTE_FILE).isEmpty()
