"""Read and write token ids as ORC files sorted by document id.

Token ids are stored in an integer column, which ORC run-length encodes and bit-packs. Each stripe has a row index
with min/max statistics and a Bloom filter on `doc_id`, so readers can split a file by stripe, and document lookups
skip non-matching files, stripes and row groups.

A dataset is a directory with the ORC files in `tokens` and one row per file in `manifest`, which is written last.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    BATCH_BYTES,
    Batches,
    unflatten_lists,
    select_id_and_text,
    map_batches,
    shuffle_partitions,
    split_text_batches,
)
from tickloom.llm.encoding import encode_texts
from tickloom.llm.frames import broadcast_if_small

_TOKEN_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, token_ids array<int>"
)
_MANIFEST_SCHEMA = "part int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    files: int | None = None,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Tokenize each text, append `end_id` and write a new dataset. `files` defaults to the shuffle partition count.

    Null texts are treated as empty and produce only `end_id`. Null ids sort first. Rows with duplicate ids are all
    written, ordered deterministically by text hash. Encoding runs after the shuffle, so token ids are never shuffled.
    """
    spark = documents.sparkSession
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = select_id_and_text(documents).repartitionByRange(
        files or shuffle_partitions(spark), *sort_keys
    )
    encode = partial(_encode_partition, tokenizer_file=tokenizer_file, end_id=end_id)
    orc_options = {
        "compression": "zstd",
        # ORC 0.12 uses RLEv2 integer encoding, which supports bit-packing.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(rows_per_index_entry, 1000),
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_batches(
        partitioned.sortWithinPartitions(*sort_keys), encode, _TOKEN_SCHEMA
    ).write.options(**orc_options).orc(f"{path}/tokens")
    _build_manifest(_scan(spark, path)).write.orc(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`, optionally filtered to `doc_ids`.

    Downstream filters on `doc_id` are also pushed down to the ORC indexes.
    """
    tokens = _scan(spark, path)
    if doc_ids is not None:
        tokens = tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    with_offsets = tokens.join(
        broadcast_if_small(read_manifest(spark, path).select("part", "start")), "part"
    )
    return with_offsets.select(
        "doc_id",
        (F.col("start") + F.col("start_in_part")).alias("start"),
        "n_tokens",
        "token_ids",
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's `part` number, document id range, counts and `start` (global token offset)."""
    return spark.read.schema(_MANIFEST_SCHEMA).orc(f"{path}/manifest")


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")


def _encode_partition(batches: Batches, tokenizer_file: str, end_id: int) -> Batches:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in split_text_batches(batches, BATCH_BYTES):
        token_ids, offsets = encode_texts(batch["text"], tokenizer_file, end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), partition_id, np.int32),
                "start_in_part": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": unflatten_lists(token_ids, offsets),
            }
        )
        tokens_written += len(token_ids)


def _build_manifest(tokens: DataFrame) -> DataFrame:
    file_stats = tokens.groupBy("part").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    # An unpartitioned window is safe here because there is only one row per file.
    return file_stats.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    )
