"""Audit the fixity (data integrity) of WARC replicas using Merkle trees.

Each replica is hashed in place into a tree that is a small fraction of its size and can be reused in later audits:

| Height | A node covers |
| --- | --- |
| 0 | one record, or the unreadable bytes between two records |
| 1, 2 | the records that start in an aligned offset range, and a group of consecutive ranges |
| 3 | a file |
| 4 | the files whose names hash to the same bucket |
| 5 | the replica |

An audit compares the two roots, then descends only into the children of nodes that differ.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.batches import Batches, map_batches, shuffle_partitions
from tickloom.llm.warc import Span, read_spans
from tickloom.session import materialize
from tickloom.sources.files import Folder

FILE_HEIGHT, ROOT_HEIGHT = 3, 5

_TREE_SCHEMA = (
    "node string, parent string, digest binary, file string, offset long, length long, "
    "is_record boolean, record_id string, target_uri string, height int"
)
_FILE_GROUPS = 4096
_READ_BUFFER_BYTES = 4 << 20
_NODES_PER_BATCH = 8192
# Up to this many differing nodes are pushed down as an IN filter to skip row groups; larger sets use a semi join.
_MAX_LISTED_NODES = 1000


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List `.warc` and `.warc.gz` files recursively, as `file` (relative to the folder) and the full `path`.

    Spark does not list empty files, so a file truncated to zero bytes counts as missing.
    """
    root = Folder(spark, folder)
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    files = spark.read.format("binaryFile").options(**options).load(root.pattern(""))
    return files.select(
        F.substr("path", F.lit(len(root.qualified_path()) + 2)).alias("file"), "path"
    )


def write_merkle_tree(
    archives: DataFrame, path: str, range_bytes: int = 256 << 10, fan_out: int = 64
) -> DataFrame:
    """Build a Merkle tree from the output of `list_archives`, write it to a new folder, and return it.

    Trees are comparable if they use the same `range_bytes` and `fan_out`. Tasks stream the files through Arrow, so
    they must be on a shared mount, HDFS or an object store that Arrow can access. Records are never shuffled.

    Rows containing nulls are dropped, and duplicate file names resolve to the smallest path. Files that no longer exist
    are skipped. Any other read error is raised rather than reported as corruption. Empty input produces an empty tree.
    """
    spark = archives.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_TREE_SCHEMA))

    def hash_files(batches: Batches) -> Batches:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            nodes = _build_file_nodes(
                archive["file"],
                _read_archive_spans(archive["path"]),
                range_bytes,
                fan_out,
            )
            while chunk := list(islice(nodes, _NODES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    files = (
        archives.select("file", "path")
        .dropna()
        .repartition(shuffle_partitions(spark), "file")
    )
    files = (
        files.groupBy("file")
        .agg(F.min("path").alias("path"))
        .sortWithinPartitions("file")
    )
    map_batches(files, hash_files, _TREE_SCHEMA).write.partitionBy("height").parquet(
        f"{path}/files"
    )
    groups = _build_parent_nodes(
        spark.read.schema(_TREE_SCHEMA).parquet(f"{path}/files"),
        FILE_HEIGHT,
        F.lit("root"),
    )
    root = _build_parent_nodes(groups, FILE_HEIGHT + 1, F.lit(None).cast("string"))
    groups.unionByName(root).write.partitionBy("height").parquet(f"{path}/top")
    return read_merkle_tree(spark, path)


def read_merkle_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved tree: one row per `node` with its `height`, `parent` and `digest`, plus span details for leaves."""
    file_nodes, top_nodes = (
        spark.read.schema(_TREE_SCHEMA).parquet(f"{path}/{subdir}")
        for subdir in ("files", "top")
    )
    return file_nodes.unionByName(top_nodes)


def root_digest(tree: DataFrame) -> str | None:
    """Return the root's hex digest, which covers the whole replica, or None if the replica has no files."""
    root = tree.where(F.col("height") == ROOT_HEIGHT).select("digest").first()
    return root and root.digest.hex()


def diff_merkle_trees(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the spans that differ between a trusted tree and a replica's. Matching roots short-circuit with no rows.

    Each row has `file`, `status`, `record_id`, `target_uri`, the trusted `offset`, `length` and `digest`, and their
    `found_` counterparts from the replica. The status is `moved` if the bytes are intact at another offset, `altered`
    if different bytes start at the same offset, and `missing` otherwise. Spans found only in the replica are `extra`.
    """
    trees = trusted.withColumn("is_trusted", F.lit(True)).unionByName(
        replica.withColumn("is_trusted", F.lit(False))
    )
    nodes = trees.where(F.col("height") == ROOT_HEIGHT)
    for height in reversed(range(ROOT_HEIGHT)):
        is_same = (F.count("*") == 2) & (F.min("digest") == F.max("digest"))
        compared = nodes.groupBy("node").agg(is_same.alias("is_same"))
        differing = compared.where(~F.col("is_same")).select(
            F.col("node").alias("parent")
        )
        parent_ids = [row.parent for row in differing.take(_MAX_LISTED_NODES + 1)]
        nodes = trees.where(F.col("height") == height)
        if len(parent_ids) <= _MAX_LISTED_NODES:
            nodes = nodes.where(F.col("parent").isin(parent_ids))
        else:
            nodes = nodes.join(materialize(differing), "parent", "left_semi")
        if not parent_ids:
            break
    return _classify_span_differences(nodes)


def _read_archive_spans(path: str) -> Iterator[Span]:
    # Spark's paths are not percent-encoded, so only their scheme and host can be parsed as a URI.
    scheme, has_host, remainder = path.partition("://")
    if has_host and scheme != "file":
        host, _, file_path = remainder.partition("/")
        filesystem, base_path = FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}://{host}/"
        )
        file_path = f"{base_path.rstrip('/')}/{file_path}"
    else:
        filesystem = LocalFileSystem()
        file_path = remainder or path.removeprefix("file:")
    try:
        stream = filesystem.open_input_file(file_path)
    except FileNotFoundError:
        return
    with io.BufferedReader(stream, _READ_BUFFER_BYTES) as file:
        yield from read_spans(file, is_gzipped=file_path.endswith(".gz"))


def _build_file_nodes(
    file: str, spans: Iterator[Span], range_bytes: int, fan_out: int
) -> Iterator[dict]:
    """Yield a file's tree nodes in a single pass, keeping only one running hash per ancestor of the current span."""
    group = str(int.from_bytes(hashlib.sha256(file.encode()).digest()) % _FILE_GROUPS)
    hashes = [hashlib.sha256(bytes([height])) for height in range(1, FILE_HEIGHT + 2)]
    ancestors: list[str] = []

    def finalize_nodes(next_ancestors: list[str | None]) -> Iterator[dict]:
        for level, node in enumerate(ancestors[:FILE_HEIGHT]):
            if node != next_ancestors[level]:
                digest, hashes[level] = hashes[level].digest(), hashlib.sha256(
                    bytes([level + 1])
                )
                hashes[level + 1].update(digest)
                yield {
                    "height": level + 1,
                    "node": node,
                    "parent": ancestors[level + 1],
                    "digest": digest,
                    "file": file,
                }

    for span in spans:
        range_index = span.offset // range_bytes
        span_ancestors = [
            f"{file}#{range_index}",
            f"{file}#{range_index // fan_out}",
            file,
            group,
        ]
        yield from finalize_nodes(span_ancestors)
        ancestors = span_ancestors
        hashes[0].update(span.offset.to_bytes(8) + span.digest)
        yield {"height": 0, "parent": ancestors[0], "file": file, **span._asdict()}
    yield from finalize_nodes([None] * FILE_HEIGHT)


def _build_parent_nodes(tree: DataFrame, height: int, grandparent: Column) -> DataFrame:
    """Build the parents of the nodes at `height` by hashing their children's names and digests in sorted order."""
    child = F.concat(F.sha2("node", 256), F.hex("digest"))
    digest = F.unhex(F.sha2(F.array_join(F.sort_array(F.collect_list(child)), ""), 256))
    parents = (
        tree.where(F.col("height") == height)
        .groupBy("parent")
        .agg(digest)
        .toDF("node", "digest")
    )
    return parents.withColumns({"parent": grandparent, "height": F.lit(height + 1)})


def _classify_span_differences(spans: DataFrame) -> DataFrame:
    """Drop spans that are identical in both trees, and classify the rest by matching on digest, then on offset."""
    span = F.struct(
        "offset",
        "length",
        F.lower(F.hex("digest")).alias("digest"),
        "record_id",
        "target_uri",
    )
    side_aggs = [
        F.max(F.when(F.col("is_trusted") == side, span)) for side in (True, False)
    ]
    match_window = Window.partitionBy("file", "offset", "digest")
    differing = spans.withColumn("twins", F.count("*").over(match_window)).where(
        F.col("twins") == 1
    )
    occurrence = F.row_number().over(
        Window.partitionBy("file", "digest", "is_trusted").orderBy("offset")
    )
    by_content = differing.withColumn("repeat", occurrence).groupBy(
        "file", "digest", "repeat"
    )
    by_content = by_content.agg(
        side_aggs[0].alias("trusted"), side_aggs[1].alias("found")
    )
    is_paired = F.isnotnull("trusted") & F.isnotnull("found")
    by_offset = by_content.groupBy(
        "file",
        is_paired.alias("is_moved"),
        F.coalesce("trusted.offset", "found.offset"),
    )
    status = (
        F.when(F.col("is_moved"), "moved")
        .when(is_paired, "altered")
        .when(F.isnull("found"), "missing")
    )
    return by_offset.agg(
        F.max("trusted").alias("trusted"), F.max("found").alias("found")
    ).select(
        "file",
        status.otherwise("extra").alias("status"),
        *(
            F.coalesce(f"trusted.{name}", f"found.{name}").alias(name)
            for name in ("record_id", "target_uri")
        ),
        *(f"trusted.{name}" for name in ("offset", "length", "digest")),
        *(
            F.col(f"found.{name}").alias(f"found_{name}")
            for name in ("offset", "length", "digest")
        ),
    )
