"""Encode text with the `tokenizers` library, caching token ids to avoid re-tokenizing repeated words.

Texts are split into chunks at positions that are token boundaries regardless of context. A text's token ids are
the concatenation of its chunks' ids, and most chunks are cache hits.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.batches import unflatten_bytes, lengths_to_offsets, flatten_bytes

# The pre-tokenizer split used by word-level vocabularies, and the normalizers that never cross a chunk boundary.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_MAX_REMEMBERED_BYTES = 32 << 20
_CHUNKS_PER_CALL = 2048
_EMPTY_CACHE = pa.schema(
    {"chunk": pa.large_binary(), "result": pa.large_binary()}
).empty_table()


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file, in `TOKENIZER_DIR` by default. The path must exist on every executor."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_byte_level(config: dict) -> bool:
    """Return whether the tokenizer config splits unmodified text with the standard byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_standard_regex = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        uses_standard_regex
        and config["normalizer"] is None
        and _has_plain_added_tokens(config)
    )


def build_safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split. Unrecognized tokenizers get no split points."""
    split_table = np.zeros((256, 256), bool)
    if is_byte_level(config) or _is_word_level(config):
        split_table[
            np.ix_([*range(0x21, 0x7F), *range(0x80, 0xC0)], list(b" \t\r\n"))
        ] = True
        split_table[
            np.ix_(
                list((string.ascii_letters + string.digits).encode()),
                list(string.punctuation.encode()),
            )
        ] = True
        for token in config["added_tokens"]:
            for left_byte, right_byte in pairwise(token["content"].encode()):
                split_table[left_byte, right_byte] = False
    return split_table


class ChunkCache:
    """Memoize an expensive function that maps chunks to 32-bit integers, and apply it to whole texts."""

    def __init__(
        self, split_table: np.ndarray, compute: Callable[[list[str]], list[bytes]]
    ) -> None:
        self._cuts = split_table.T.ravel()
        self._compute = compute
        self._known = _EMPTY_CACHE

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated integer results and per-text offsets. Null texts are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = self._chunk_edges(data, text_offsets)
        chunks = unflatten_bytes(data, chunk_offsets).dictionary_encode()
        values, value_offsets = flatten_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            values.view("<i4"),
            value_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def _chunk_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 3, bool)
        if len(data) > 1:
            is_boundary[1 : len(data)] = self._cuts[
                np.ndarray(len(data) - 1, "<u2", data, strides=1)
            ]
        # Non-ASCII whitespace starts with one of these UTF-8 lead bytes, and whitespace runs must not be split.
        lead_indices = np.flatnonzero(data >= 0xC2)
        is_boundary[lead_indices[data[lead_indices] == 0xC2] + 2] = False
        is_boundary[
            lead_indices[np.isin(data[lead_indices], (0xE1, 0xE2, 0xE3))] + 3
        ] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the results for distinct chunks. Cache misses are computed in sorted order to group shared prefixes."""
        match_indices = pc.index_in(self._known["chunk"], chunks)
        cached_results = self._known["result"].filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        miss_indices = miss_indices[pc.sort_indices(chunks.take(miss_indices))]
        new_entries = pa.table(
            {
                "chunk": chunks.take(miss_indices),
                "result": self._computed(chunks.take(miss_indices)),
            }
        )
        has_capacity = self._known.get_total_buffer_size() < _MAX_REMEMBERED_BYTES
        self._known = pa.concat_tables(
            [
                (
                    self._known
                    if has_capacity
                    else self._known.filter(match_indices.is_valid())
                ),
                new_entries,
            ]
        )
        results = pa.concat_arrays(
            [*cached_results.chunks, *new_entries["result"].chunks]
        )
        return results.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _computed(self, chunks: pa.Array) -> pa.Array:
        texts = (
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        )
        results: list[bytes] = []
        while batch := list(islice(texts, _CHUNKS_PER_CALL)):
            results += self._compute(batch)
        return pa.array(results, pa.large_binary())


def encode_texts(
    texts: pa.Array, tokenizer_file: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts, appending `end_id` to each. Return the concatenated token ids and per-text offsets."""
    token_ids, offsets = _get_encoder(tokenizer_file).apply(texts)
    return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str) -> ChunkCache:
    tokenizer = load_tokenizer(tokenizer_file)

    def encode(chunks: list[str]) -> list[bytes]:
        encoded = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoded.ids, "<i4").tobytes()
        offsets = 4 * lengths_to_offsets(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(chunks))
        )
        return [id_bytes[start:stop] for start, stop in pairwise(offsets.tolist())]

    return ChunkCache(build_safe_split_table(json.loads(tokenizer.to_str())), encode)


def _is_word_level(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    is_chunk_local = all(step in _LOCAL_NORMALIZERS for step in steps)
    return (
        pre_tokenizers[:1] == [_WORD_SPLIT]
        and is_chunk_local
        and _has_plain_added_tokens(config)
    )


def _has_plain_added_tokens(config: dict) -> bool:
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(token[flag] for token in config["added_tokens"] for flag in flags)
