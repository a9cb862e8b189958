"""Compute the exact token count of every prefix of a text with dynamic programming.

Truncating a text can change its last tokens, so counts cannot be derived from the full text's token offsets. But a
token sequence is a valid byte-pair encoding if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So exactly one of the tokens ending at a position
can follow the last token of the preceding prefix, and

    count[position] = count[position - length of that token] + 1.

Once the counts are stored, truncation and token budget queries are plain column expressions.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    BATCH_BYTES,
    Batches,
    unflatten_lists,
    select_id_and_text,
    map_batches,
    split_text_batches,
)
from tickloom.llm.encoding import (
    ChunkCache,
    is_byte_level,
    load_tokenizer,
    build_safe_split_table,
)

# Vocabulary files map printable Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(0x100)) - _PRINTABLE_BYTES))
}

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
# The pre-tokenizer keeps these intact, but splits their first two characters when the third is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_STEP_CACHE_SIZE = 1 << 17


def prefix_token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `text` and `prefix_tokens`, whose n-th entry is the token count of the first n characters.

    The tokenizer must be a byte-level BPE. A special token counts as one token once it is complete. Null text is
    treated as empty and has no entries. Rows are processed independently, so ids may be null or duplicated.
    """

    def add_prefix_counts(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, BATCH_BYTES // 2):
            yield batch.append_column(
                "prefix_tokens", count_prefixes(batch["text"], tokenizer_file)
            )

    return map_batches(
        select_id_and_text(documents),
        add_prefix_counts,
        "doc_id long, text string, prefix_tokens array<int>",
    )


def count_prefixes(texts: pa.Array, tokenizer_file: str) -> pa.ListArray:
    """Return the token counts of all non-empty prefixes of each text."""
    deltas, offsets = _get_count_delta_cache(tokenizer_file).apply(texts)
    cumulative = np.cumsum(np.insert(deltas, 0, 0), dtype=np.int32)
    return unflatten_lists(
        cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)), offsets
    )


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to `num_chars` characters."""
    index = F.least(F.lit(num_chars), F.size(prefix_tokens)).cast("int") - 1
    return F.coalesce(F.get(prefix_tokens, index), F.lit(0)).cast("long")


def max_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens.

    Appending a character can merge tokens and lower the count, so the search runs from the end.
    """
    within_budget = F.transform(F.reverse(prefix_tokens), lambda count: count <= budget)
    position_from_end = F.nullif(F.array_position(within_budget, True), F.lit(0))
    return F.coalesce(F.size(prefix_tokens) + 1 - position_from_end, F.lit(0)).cast(
        "int"
    )


def truncate_to_budget(prefix_counts: DataFrame, budget: Column | int) -> DataFrame:
    """Given `prefix_token_counts` output, return `doc_id`, the longest `text` prefix within budget, and `n_tokens`."""
    counts = F.col("prefix_tokens")
    length = F.col("kept")
    with_length = prefix_counts.select(
        "doc_id", "text", counts, max_prefix_length(counts, budget).alias("kept")
    )
    return with_length.select(
        "doc_id",
        F.left("text", length).alias("text"),
        tokens_in_prefix(counts, length).alias("n_tokens"),
    )


class PrefixCounter:
    """Prefix token counter for one tokenizer. Consecutive words reuse the DP table for their common prefix."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._model = tokenizer.model
        self._tokens = set(tokenizer.get_vocab(with_added_tokens=False))
        self._token_starts = {
            token[:length] for token in self._tokens for length in range(len(token) + 1)
        }
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._advance = lru_cache(_STEP_CACHE_SIZE)(self._advance)
        self._may_follow = lru_cache(_STEP_CACHE_SIZE)(self._may_follow)
        self._spelled = ""
        # One entry per prefix of the last word: (token count, last token, longest suffix that is a token prefix).
        self._table = [(0, "", "")]

    def counts(self, text: str) -> list[int]:
        """Return the token counts of `text[:1]`, `text[:2]` and so on."""
        if _PLAIN_WORD.fullmatch(text):
            return self._word_counts(text)
        counts = [0]
        for match in self._special.finditer(text):
            base_count = counts[-1]
            counts += [
                base_count + count
                for count in self.counts(text[len(counts) - 1 : match.end() - 1])
            ]
            counts.append(counts[match.start()] + 1)
        base_count = counts[-1]
        return counts[1:] + [
            base_count + count
            for count in self._ordinary_counts(text[len(counts) - 1 :])
        ]

    def _ordinary_counts(self, text: str) -> list[int]:
        counts: list[int] = []
        base_count, prev_base_count, prev_word = 0, 0, ""
        for _, (start, stop) in self._split(text):
            word = text[start:stop]
            word_counts = self._word_counts(word)
            counts += [base_count + count for count in word_counts]
            if word in _LONG_CONTRACTIONS:
                counts[start + 1] = base_count + 2
            elif prev_word and _WHITE_SPACE.fullmatch(prev_word + word[0]):
                # The last character of a whitespace run is split off only when more text follows.
                counts[start] = (
                    prev_base_count + self._word_counts(prev_word + word[0])[-1]
                )
            base_count, prev_base_count, prev_word = (
                base_count + word_counts[-1],
                base_count,
                word,
            )
        return counts

    def _word_counts(self, word: str) -> list[int]:
        encoded = word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        table = self._table
        common_prefix_len = 0
        for new, old in zip(encoded, self._spelled, strict=False):
            if new != old:
                break
            common_prefix_len += 1
        del table[common_prefix_len + 1 :]
        for byte in encoded[common_prefix_len:]:
            suffix, candidates = self._advance(table[-1][2] + byte)
            for token in candidates:
                count, prev_token, _ = table[-len(token)]
                if self._may_follow(prev_token, token):
                    table.append((count + 1, token, suffix))
                    break
            else:
                raise ValueError(
                    "the tokenizer does not encode every row of bytes by ranked merges"
                )
        self._spelled = encoded
        if len(encoded) == len(word):
            return [entry[0] for entry in table[1:]]
        return [
            table[offset][0] for offset in accumulate(map(len, map(str.encode, word)))
        ]

    def _advance(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix of `text` that is a token prefix, and all suffixes that are complete tokens."""
        suffixes = [
            text[start:]
            for start in range(len(text) + 1)
            if text[start:] in self._token_starts
        ]
        return suffixes[0], tuple(
            suffix for suffix in suffixes if suffix in self._tokens
        )

    def _may_follow(self, prev: str, token: str) -> bool:
        return [part.value for part in self._model.tokenize(prev + token)] == (
            [prev, token] if prev else [token]
        )


@lru_cache(maxsize=1)
def _get_count_delta_cache(tokenizer_file: str) -> ChunkCache:
    """Return a cache of per-character token count deltas."""
    tokenizer = load_tokenizer(tokenizer_file)
    config = json.loads(tokenizer.to_str())
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        not is_byte_level(config)
        or config["model"]["type"] != "BPE"
        or any(map(config["model"].get, unsupported))
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
    counter = PrefixCounter(tokenizer)

    def compute_deltas(chunks: list[str]) -> list[bytes]:
        return [
            array("i", map(sub, counts, [0, *counts])).tobytes()
            for counts in map(counter.counts, chunks)
        ]

    return ChunkCache(build_safe_split_table(config), compute_deltas)
