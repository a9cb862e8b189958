"""Utilities for running NumPy code on size-limited Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import new_temp_path
from tickloom.sources.files import Folder

Batches = Iterable[pa.RecordBatch]

# Maximum bytes a task processes at a time, unless a single row is larger.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Set a default Arrow batch size limit and ship this library to the Python workers.

    Its modules are then imported rather than pickled, so they can cache tokenizers across tasks.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    # If the package is not a directory, it was imported from an archive passed to `--py-files`.
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(_PACKAGE.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = Folder(spark, new_temp_path(spark))
    archive_name = f"{_PACKAGE.name}-{Path(folder.path).name}.zip"
    folder.create_file(archive_name, zip_buffer.getvalue())
    sc.addPyFile(folder.child(archive_name))
    _contexts_with_package.add(sc)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers and apply a function from this library with `mapInArrow`."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: function(_iter_releasing_memory(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Group rows by integer keys and apply a function to each group. The caller must limit group sizes.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch. The work is compute-intensive, so
    the partition count is fixed to prevent small partitions from being coalesced.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        for groups in _iter_complete_groups(batches, keys):
            if results := [
                result for result in map(function, groups) if result is not None
            ]:
                yield pa.concat_batches(results)

    partitioned = rows.repartition(
        shuffle_partitions(rows.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return map_batches(partitioned, apply_to_groups, schema)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types the batch functions expect, plus any `extra_columns`."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )


def split_text_batches(batches: Batches, max_bytes: int) -> Batches:
    """Split batches so that the `text` in each exceeds `max_bytes` by at most one document."""
    for batch in batches:
        for start, stop in spans_by_size(batch["text"], max_bytes):
            yield batch[start:stop]


def spans_by_size(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, stop) row ranges that each exceed `max_bytes` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return pairwise(run_offsets((np.cumsum(sizes) - sizes) // max_bytes).tolist())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Zero-copy inverse of `flatten_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def flatten_lists(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and offsets of a list array. Nulls are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def _iter_releasing_memory(batches: Batches) -> Batches:
    """Yield batches, releasing unused memory after each one.

    Arrow and NumPy use separate allocators, and each would otherwise retain its peak memory for the worker's lifetime.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def _iter_complete_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the groups completed by each batch of sorted rows, buffering groups that span batches."""
    pending_slices: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        complete_groups = []
        for start, stop in pairwise(run_offsets(*key_columns).tolist()):
            key = [column[start] for column in key_columns]
            if pending_slices and key != current_key:
                complete_groups.append(
                    pending_slices[0]
                    if len(pending_slices) == 1
                    else pa.concat_batches(pending_slices)
                )
                pending_slices = []
            current_key = key
            pending_slices.append(batch[start:stop])
        yield complete_groups
    if pending_slices:
        yield [pa.concat_batches(pending_slices)]
