"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Follows Csirik and Johnson, "Bounded space on-line bin packing: best is better than first" (2001): each piece goes
to the fullest open sequence it fits in, and the fullest sequence is closed when too many are open. Each partition
is tokenized and packed as one stream, so there is no shuffle and input order is roughly preserved.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    BATCH_BYTES,
    Batches,
    unflatten_lists,
    lengths_to_offsets,
    select_id_and_text,
    map_batches,
    segment_ids,
    run_offsets,
    split_text_batches,
)
from tickloom.llm.encoding import encode_texts

_SEQUENCE_SCHEMA = (
    "stretch long, sequence_id long, n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id long, piece int, start long, length long, offset long>>"
)
_ID_BYTES = 4
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A whole document or a slice of one, with its index (`number`) and token offset (`start`) in the document."""

    doc_id: int | None
    number: int
    start: int
    length: int
    token_ids: bytes


class OpenBins:
    """Open bins indexed by free space. Bit `n` of the bitset is set if some bin has room for exactly `n` tokens."""

    def __init__(self) -> None:
        self._bitset = 0
        self._by_space: defaultdict[int, list[list[Piece]]] = defaultdict(list)
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def put(self, free_space: int, pieces: list[Piece]) -> None:
        """Add an open bin."""
        self._by_space[free_space].append(pieces)
        self._bitset |= 1 << free_space
        self._count += 1

    def take_fullest(self, min_space: int = 0) -> tuple[int, list[Piece]] | None:
        """Pop the fullest bin with at least `min_space` free and return its free space and pieces, or None."""
        eligible_bits = self._bitset >> min_space
        if not eligible_bits:
            return None
        free_space = min_space + (eligible_bits & -eligible_bits).bit_length() - 1
        pieces = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._bitset ^= 1 << free_space
        self._count -= 1
        return free_space, pieces


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open_bins: int
) -> Iterator[list[Piece]]:
    """Pack pieces in arrival order and yield bins as they close, keeping at most `max_open_bins` open."""
    bins = OpenBins()
    for piece in pieces:
        best_fit = bins.take_fullest(piece.length)
        if best_fit is None and piece.length < capacity and len(bins) == max_open_bins:
            yield bins.take_fullest()[1]
        free_space, bin_pieces = best_fit or (capacity, [])
        bin_pieces.append(piece)
        if free_space == piece.length:
            yield bin_pieces
        else:
            bins.put(free_space - piece.length, bin_pieces)
    while bins:
        yield bins.take_fullest()[1]


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    *,
    open_bins: int = 1024,
    lookahead: int = 2048,
    stretch: Column | None = None,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, `token_ids` (little-endian 32-bit) and `pieces`.

    `end_id` is appended to each text. Only documents longer than `capacity` are split: the first piece holds the
    remainder and the rest are full. Each buffer of `lookahead` pieces is packed longest first; 1 is strictly
    online. Null text is treated as empty. Every row is packed, including those with null or duplicate ids.

    `stretch` numbers the stages of a training run, for example by `write_order_key`; null is treated as 0. Rows of
    a stage should be contiguous. Sorting the output by `stretch` and `sequence_id` gives the training order.

    Sequences never span partitions or stages, so each partition or stage may leave a partially filled sequence.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError("capacity, open_bins and lookahead must be positive")

    def pack_partition(batches: Batches) -> Batches:
        next_id = TaskContext.get().partitionId() << 32
        for stretch_id, group in _group_by_stretch(batches):
            pieces = _sort_longest_first(
                _tokenize_and_split(group, tokenizer_file, end_id, capacity), lookahead
            )
            bins = pack_best_fit(pieces, capacity, open_bins)
            while closed_bins := list(islice(bins, _TOKENS_PER_BATCH // capacity + 1)):
                yield _sequence_batch(closed_bins, stretch_id, next_id)
                next_id += len(closed_bins)

    stretch = F.zeroifnull(F.lit(stretch).cast("long")).alias("stretch")
    return map_batches(
        select_id_and_text(documents, stretch), pack_partition, _SEQUENCE_SCHEMA
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece`, `start` in its document, `length`, `offset` and its `token_ids`.

    Each row also carries the `stretch` and `sequence_id` of its sequence.
    """
    tokens = F.substring(
        "token_ids", F.col("offset") * _ID_BYTES + 1, F.col("length") * _ID_BYTES
    )
    return sequences.select(
        F.inline("pieces"), "stretch", "sequence_id", "token_ids"
    ).withColumn("token_ids", tokens)


def _group_by_stretch(batches: Batches) -> Iterator[tuple[int, Batches]]:
    runs = (
        batch[a:b]
        for batch in batches
        for a, b in pairwise(run_offsets(batch["stretch"].to_numpy()).tolist())
    )
    return groupby(runs, key=lambda run: run["stretch"][0].as_py())


def _tokenize_and_split(
    batches: Batches, tokenizer_file: str, end_id: int, capacity: int
) -> Iterator[Piece]:
    for batch in split_text_batches(batches, BATCH_BYTES):
        token_ids, offsets = encode_texts(batch["text"], tokenizer_file, end_id)
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]), strict=True
        ):
            for index, stop in enumerate(
                range(
                    len(doc_tokens) % capacity or capacity,
                    len(doc_tokens) + 1,
                    capacity,
                )
            ):
                start = max(stop - capacity, 0)
                yield Piece(
                    doc_id, index, start, stop - start, doc_tokens[start:stop].tobytes()
                )


def _sort_longest_first(pieces: Iterator[Piece], lookahead: int) -> Iterator[Piece]:
    while buffer := list(islice(pieces, lookahead)):
        yield from sorted(buffer, key=lambda piece: -piece.length)


def _sequence_batch(
    bins: list[list[Piece]], stretch: int, first_id: int
) -> pa.RecordBatch:
    doc_ids, indices, starts, lengths, _ = zip(
        *(piece for bin_pieces in bins for piece in bin_pieces), strict=True
    )
    piece_offsets = lengths_to_offsets(lengths)
    bin_offsets = lengths_to_offsets([len(bin_pieces) for bin_pieces in bins])
    pieces = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "piece": pa.array(indices, pa.int32()),
        "start": pa.array(starts, pa.int64()),
        "length": pa.array(lengths, pa.int64()),
        "offset": piece_offsets[:-1]
        - piece_offsets[bin_offsets[segment_ids(bin_offsets)]],
    }
    return pa.record_batch(
        {
            "stretch": np.full(len(bins), stretch, np.int64),
            "sequence_id": first_id + np.arange(len(bins)),
            "n_tokens": np.diff(piece_offsets[bin_offsets]),
            "token_ids": [
                b"".join(piece.token_ids for piece in bin_pieces) for bin_pieces in bins
            ],
            "pieces": unflatten_lists(
                pa.record_batch(pieces).to_struct_array(), bin_offsets
            ),
        }
    )
