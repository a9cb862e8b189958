"""Text features for the quality ranker: byte frequencies, word lengths and repetition statistics.

No vocabulary is required, so one model serves all languages. Every feature is computed over the full text.
"""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import flatten_bytes, segment_ids
from tickloom.llm.words import hash_ngrams, split_words

_MAX_WORD_LENGTH = 24
_REPEATED_NGRAM_SIZES = (1, 3)
_REPEAT_DISTANCES = (1, 2, 3)
# Classes for a word's last character: uppercase letters, digits, periods and commas, and other punctuation.
_ENDING_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    string.punctuation.replace(".", "").replace(",", ""),
)
_IS_ENDING = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _ENDING_CHAR_CLASSES
    ]
)
_PASSAGE_WORDS = 24
_TEXT_INDEX_BITS = 24

FEATURE_COUNT = (
    256
    + _MAX_WORD_LENGTH
    + len(_REPEATED_NGRAM_SIZES)
    + 2 * (len(_REPEAT_DISTANCES) + len(_ENDING_CHAR_CLASSES))
    + 1
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and values in [0, 1]. Null texts are treated as empty.

    Byte and word length proportions are square-root transformed to stabilise variance across rare and common values.
    Word-level flags are reported both as a fraction of the text and as the maximum fraction in any sliding window,
    so boilerplate cannot mask a low-quality passage.
    """
    data, offsets = flatten_bytes(texts)
    words = split_words(texts)
    text_indices = segment_ids(words.edges)
    word_counts = np.diff(words.edges)
    byte_counts = np.array(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in pairwise(offsets)
        ]
    )
    length_bins = (
        text_indices * _MAX_WORD_LENGTH
        + np.minimum(words.lengths, _MAX_WORD_LENGTH)
        - 1
    )
    length_counts = np.bincount(
        length_bins, minlength=len(texts) * _MAX_WORD_LENGTH
    ).reshape(len(texts), -1)
    repeat_counts = [
        _count_repeats(*hash_ngrams(words, n)) for n in _REPEATED_NGRAM_SIZES
    ]
    flag_masks = [
        *(
            _repeats_at_distance(words.hashes, text_indices, distance)
            for distance in _REPEAT_DISTANCES
        ),
        *_IS_ENDING[:, words.endings],
    ]
    flagged_positions = [np.flatnonzero(mask) for mask in flag_masks]
    totals = repeat_counts + [
        np.bincount(text_indices[positions], minlength=len(texts))
        for positions in flagged_positions
    ]
    fractions = np.column_stack(totals) / np.maximum(word_counts, 1)[:, None]
    max_passage_fractions = [
        _max_passage_fraction(positions, text_indices[positions], len(texts))
        for positions in flagged_positions
    ]
    brevity = 1 / np.sqrt(1 + word_counts)
    return np.column_stack(
        [
            _sqrt_proportions(byte_counts),
            _sqrt_proportions(length_counts),
            fractions,
            *max_passage_fractions,
            brevity,
        ]
    )


def _sqrt_proportions(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _count_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    hash_bits = 64 - _TEXT_INDEX_BITS
    keys = np.sort(
        segment_ids(offsets).astype(np.uint64) << hash_bits | hashes >> _TEXT_INDEX_BITS
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> hash_bits).astype(np.int64),
        minlength=len(offsets) - 1,
    )


def _repeats_at_distance(
    hashes: np.ndarray, text_indices: np.ndarray, distance: int
) -> np.ndarray:
    """Return a mask of the words that repeat `distance` words later in the same text."""
    return (hashes[distance:] == hashes[:-distance]) & (
        text_indices[distance:] == text_indices[:-distance]
    )


def _max_passage_fraction(
    positions: np.ndarray, text_indices: np.ndarray, text_count: int
) -> np.ndarray:
    """Return each text's maximum fraction of flagged word `positions` in any window of `_PASSAGE_WORDS` words."""
    padded_positions = positions + text_indices * _PASSAGE_WORDS
    max_counts = np.zeros(text_count, np.int64)
    np.maximum.at(
        max_counts,
        text_indices,
        np.searchsorted(padded_positions, padded_positions + _PASSAGE_WORDS)
        - np.arange(len(padded_positions)),
    )
    return max_counts / _PASSAGE_WORDS
