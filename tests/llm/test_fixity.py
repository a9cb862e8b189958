"""Tests for reading corrupted WARC files and locating the corruption. All records and corruption are synthetic."""

import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tickloom.llm import fixity
from tickloom.llm.warc import read_spans


def record(number, size=300):
    body = random.Random(number).randbytes(size) + b"\r\n\r\nWARC/1.1\r\n"
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:test:{number}>\r\ncontent-length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def zipped(number, size=300):
    return gzip.compress(record(number, size), mtime=0)


def flip_byte(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]


@pytest.fixture(scope="module")
def tree_of(spark, tmp_path_factory):
    def build_tree(files):
        replica_dir = tmp_path_factory.mktemp("replica") / "a [b] %20"
        for name, records in files.items():
            (replica_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (replica_dir / name).write_bytes(b"".join(records))
        archives = fixity.list_archives(spark, str(replica_dir))
        return fixity.write_merkle_tree(
            archives, str(replica_dir.with_name("tree")), range_bytes=1000, fan_out=4
        )

    return build_tree


FILES = {
    "one.warc.gz": [zipped(n) for n in range(60)],
    "deep/two é.warc": [record(n) for n in range(100, 105)],
    "three.warc": [record(200)],
    "intact.warc.gz": [zipped(300, 3_000_000), zipped(301), zipped(301)],
}


@pytest.fixture(scope="module")
def trusted(tree_of):
    return tree_of(FILES)


@pytest.fixture(scope="module")
def damaged(tree_of):
    corrupted_records = [
        flip_byte(content, 50) if n == 41 else content
        for n, content in enumerate(FILES["one.warc.gz"])
    ]
    remaining_records = [record(n) for n in (100, 101, 102, 104)]
    return tree_of(
        FILES
        | {
            "one.warc.gz": corrupted_records,
            "deep/two é.warc": remaining_records,
            "three.warc": [],
            "new.warc": [b"junk"],
        }
    )


@pytest.mark.parametrize("make", [record, zipped])
@settings(max_examples=150, deadline=None, database=None)
@given(victim=st.integers(0, 2), place=st.integers(0, 50_000))
def test_flipped_byte_changes_only_the_containing_span(make, victim, place):
    records = [make(0), make(1, 40_000), make(2, 0)]
    corrupted = [
        flip_byte(data, place % len(data)) if n == victim else data
        for n, data in enumerate(records)
    ]
    before, after = (
        list(read_spans(io.BytesIO(b"".join(data)), make is zipped))
        for data in (records, corrupted)
    )
    assert [span.record_id for span in before] == [f"<urn:test:{n}>" for n in range(3)]
    assert [span.length for span in after] == list(map(len, records))
    assert [n for n in range(3) if before[n].digest != after[n].digest] == [victim]


@pytest.mark.parametrize("make", [record, zipped])
@pytest.mark.parametrize("length", [0, 5, -1])
def test_empty_and_truncated_files_yield_one_unreadable_span(make, length):
    content = make(1)[:length]
    (span,) = read_spans(io.BytesIO(content), make is zipped)
    assert (span.length, span.is_record) == (len(content), False)


def test_identical_replicas_have_same_root_digest_and_empty_diff(trusted, tree_of):
    replica_tree = tree_of(dict(reversed(FILES.items())))
    assert fixity.root_digest(trusted) == fixity.root_digest(replica_tree)
    assert fixity.diff_merkle_trees(trusted, replica_tree).isEmpty()


@pytest.mark.parametrize("listed", [1000, 0], ids=["by filters", "by joins"])
def test_diff_locates_each_type_of_corruption(trusted, damaged, monkeypatch, listed):
    monkeypatch.setattr(fixity, "_MAX_LISTED_NODES", listed)
    size = len(record(100))
    offset = sum(map(len, FILES["one.warc.gz"][:41]))
    assert fixity.root_digest(trusted) != fixity.root_digest(damaged)
    assert collect_sorted_rows(
        fixity.diff_merkle_trees(trusted, damaged),
        "file",
        "status",
        "record_id",
        "offset",
        "found_offset",
    ) == [
        ("deep/two é.warc", "missing", "<urn:test:103>", 3 * size, None),
        ("deep/two é.warc", "moved", "<urn:test:104>", 4 * size, 3 * size),
        ("new.warc", "extra", None, None, 0),
        ("one.warc.gz", "altered", "<urn:test:41>", offset, offset),
        ("three.warc", "missing", "<urn:test:200>", 0, None),
    ]


def test_diff_skips_matching_subtrees(trusted, damaged):
    in_matching_subtree = (F.col("file") == "one.warc.gz") & (F.col("offset") < 4000)
    tampered = damaged.withColumn(
        "digest",
        F.when(in_matching_subtree, F.lit(b"forged")).otherwise(F.col("digest")),
    )
    assert (
        fixity.diff_merkle_trees(trusted, tampered)
        .filter("file = 'one.warc.gz'")
        .count()
        == 1
    )


def test_handles_nulls_duplicates_missing_files_and_empty_input(
    spark, trusted, tmp_path
):
    (tmp_path / "a.warc").write_bytes(record(1))
    entries = [
        (None, "x"),
        ("b", None),
        ("gone", f"{tmp_path}/gone"),
        *[("a", f"file://{tmp_path}/a.warc")] * 2,
    ]
    archives = with_conflicting_columns(
        make_df(spark, "file string, path string", entries)
    )
    assert collect_sorted_rows(
        fixity.write_merkle_tree(archives, f"{tmp_path}/tree"), "height"
    ) == [(height,) for height in range(6)]
    empty_tree = fixity.write_merkle_tree(archives.limit(0), f"{tmp_path}/empty")
    assert fixity.root_digest(empty_tree) is None
    assert collect_sorted_rows(
        fixity.diff_merkle_trees(trusted, empty_tree), "status"
    ) == [("missing",)] * sum(map(len, FILES.values()))
