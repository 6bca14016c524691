"""Token hashing and binary indicator features for text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerpulse.llm.batches import (
    blocks,
    sizes_to_offsets,
    get_text_buffer,
    find_class_ranges,
    sliding_uint64,
    owners,
)

BLANK, LETTERS, MARKS, LINE_BREAK = range(4)
FEATURE_BITS = 40
_UNSORTED_PAIRS = 1 << 21

Occurrences = Iterable[tuple[np.ndarray, np.ndarray]]
"""For each feature kind, the text index and feature id of every occurrence."""

Extractor = Callable[[pa.Array], Occurrences]


def _byte_class(byte: int) -> int:
    if byte >= 0x80 or chr(byte).isalnum():
        return LETTERS
    return LINE_BREAK if byte == 0x0A else BLANK if byte <= 0x20 else MARKS


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint8)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def combine_hashes(values: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    """Combine ``values`` and ``other`` element-wise into 64-bit hashes."""
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values + other) * np.uint64(0x9E3779B97F4A7C15)


def to_feature_ids(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Convert hashes to feature ids, with ``kind`` (0 to 15) in the top four bits.

    Among equally informative features, lower kinds are preferred.
    """
    kind_shift = FEATURE_BITS - 4
    return (hashes >> np.uint64(64 - kind_shift)).view(np.int64) | (kind << kind_shift)


class Tokens(NamedTuple):
    """Runs of alphanumerics, punctuation or line breaks, each with the row index of its text."""

    rows: np.ndarray
    classes: np.ndarray
    heads: np.ndarray
    """The first eight bytes of each token."""
    last_bytes: np.ndarray
    hashes: np.ndarray


def iter_token_blocks(texts: pa.Array) -> Iterator[Tokens]:
    """Yield all tokens of ``texts`` in order, in blocks of bounded size."""
    return (_tokenise(*block) for block in blocks(texts))


def _tokenise(rows: np.ndarray, pieces: pa.Array) -> Tokens:
    data, text_offsets = get_text_buffer(pieces)
    classes = _BYTE_CLASSES.take(data)
    # Outside ASCII, classify Latin-1 symbols and the General Punctuation block as punctuation.
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punct = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    classes[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = MARKS
    runs = find_class_ranges(classes, text_offsets)
    windows = sliding_uint64(data)
    lengths = runs.ends - runs.starts
    prefixes = windows[runs.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = combine_hashes(prefixes, lengths.view(np.uint64))
    # For long tokens, hash each remaining 8-byte part with its offset and sum the results.
    long_tokens = np.flatnonzero(lengths > 8)
    part_offsets = sizes_to_offsets((lengths[long_tokens] - 1) // 8)
    token_idx = owners(part_offsets)
    offset = 8 * (np.arange(len(token_idx)) - part_offsets[token_idx] + 1)
    positions = runs.starts[long_tokens][token_idx] + np.minimum(
        offset, lengths[long_tokens][token_idx] - 8
    )
    part_hashes = combine_hashes(
        combine_hashes(windows[positions], offset.view(np.uint64)), 0
    )
    hashes[long_tokens] = combine_hashes(
        hashes[long_tokens], np.add.reduceat(part_hashes, part_offsets[:-1])
    )
    return Tokens(
        rows[runs.owners], classes[runs.starts], prefixes, data[runs.ends - 1], hashes
    )


def deduplicate_pairs(
    pairs: Occurrences, times: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, feature id) pairs, keeping at most ``times`` copies of each."""

    def sort_and_deduplicate(parts: list[np.ndarray]) -> np.ndarray:
        keys = np.concatenate(parts)
        keys.sort()
        keep_mask = np.ones(len(keys), bool)
        np.not_equal(keys[times:], keys[:-times], out=keep_mask[times:])
        return keys[keep_mask]

    buffer = [np.empty(0, np.int64)]
    for rows, feature_ids in pairs:
        buffer.append((rows << FEATURE_BITS) | feature_ids)
        if sum(map(len, buffer)) > 2 * len(buffer[0]) + _UNSORTED_PAIRS:
            buffer = [sort_and_deduplicate(buffer)]
    keys = sort_and_deduplicate(buffer)
    return keys >> FEATURE_BITS, keys & (2**FEATURE_BITS - 1)


@dataclass(frozen=True)
class FeatureSet:
    """Selected ``features`` of an extractor, each mapped to a column of the feature matrix."""

    extract: Extractor
    features: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def indicators(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero (row, column) indices of the binary feature matrix, sorted by row."""
        indices = (
            (rows, self._index.get_indexer(ids)) for rows, ids in self.extract(texts)
        )
        return deduplicate_pairs(
            (rows[cols >= 0], cols[cols >= 0]) for rows, cols in indices
        )


@dataclass(frozen=True)
class HashedFeatures:
    """All features of an extractor, mapped to ``2 ** bits`` columns by feature hashing."""

    extract: Extractor
    bits: int

    def indicators(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero (row, column) indices of the binary feature matrix, sorted by row."""
        return deduplicate_pairs(
            (
                rows,
                (
                    combine_hashes(ids.view(np.uint64), 0) >> np.uint64(64 - self.bits)
                ).view(np.int64),
            )
            for rows, ids in self.extract(texts)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -500)))
