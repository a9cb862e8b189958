"""Vectorised word splitting and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import lengths_to_offsets, flatten_bytes, positions_in_segment

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Word hashes, byte lengths and last bytes for a batch of texts, with per-text word offsets in `edges`."""

    hashes: np.ndarray
    lengths: np.ndarray
    endings: np.ndarray
    edges: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and hash each word. Null texts produce no words."""
    data, byte_offsets = flatten_bytes(texts)
    # Insert a separator space before each text, plus eight trailing spaces to keep 8-byte reads in bounds.
    padded = np.insert(data, np.append(byte_offsets, [len(data)] * 7), ord(" "))
    is_space = (padded == ord(" ")) | ((padded >= ord("\t")) & (padded <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    word_offsets = np.searchsorted(starts, byte_offsets + np.arange(len(byte_offsets)))
    return TokenizedTexts(
        _hash_ranges(padded, starts, lengths),
        lengths,
        padded[starts + lengths - 1],
        word_offsets,
    )


def hash_ngrams(words: TokenizedTexts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ordered n-gram hashes and per-text offsets. A text with fewer than `n` words gives one padded n-gram."""
    word_counts = np.diff(words.edges)
    padded = np.insert(words.hashes, np.repeat(words.edges[1:], n), 0)
    window_hashes = np.zeros(max(len(padded) - n + 1, 0), np.uint64)
    for shift in range(n):
        window_hashes *= _GOLDEN
        window_hashes += padded[shift : shift + len(window_hashes)]
    ngram_counts = np.maximum(word_counts - n + 1, 1)
    offsets = lengths_to_offsets(ngram_counts)
    return (
        mix64(
            window_hashes[
                np.repeat(lengths_to_offsets(word_counts + n)[:-1], ngram_counts)
                + positions_in_segment(offsets)
            ]
        ),
        offsets,
    )


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Most words fit in a single chunk."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_indices] - 1) // 8
    chunk_offsets = lengths_to_offsets(extra_chunk_counts)
    byte_offsets = 8 * positions_in_segment(chunk_offsets) + 8
    chunk_lengths = np.minimum(
        np.repeat(lengths[long_indices], extra_chunk_counts) - byte_offsets, 8
    )
    chunks = (
        uint64_view[np.repeat(starts[long_indices], extra_chunk_counts) + byte_offsets]
        & _LOW_BYTE_MASKS[chunk_lengths]
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(chunks + byte_offsets.astype(np.uint64) * _GOLDEN), chunk_offsets[:-1]
    )
    return hashes
