"""Byte-pair encoding (BPE) rules from a tokenizer file: pre-tokenization, merging and decoding."""

from __future__ import annotations

import heapq
import json
import re
from array import array
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from ledgerpulse.llm.batches import (
    sizes_to_offsets,
    get_text_buffer,
    to_list_array,
    slices,
)

# The ByteLevel pre-tokenizer's built-in split pattern.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPECIAL_MARK = "# "
"""Prefix marking a word as a special token. No regular word has a space after punctuation."""

_MAX_BATCHED_WORD_LENGTH = 64
_SPLIT_BYTES = 64 << 10
"""Bytes of text to split per batch. Short words use 25 times their size as Python objects."""


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, else the next unused one from U+0100."""
    unused = iter(range(0x100, 0x200))
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(unused))
        for b in range(256)
    ]


def _decode_utf8(encoded: pa.Array) -> pa.Array:
    """Decode bytes to strings, copying only if malformed UTF-8 must be replaced with U+FFFD."""
    try:
        return encoded.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in encoded.to_pylist()], pa.string()
        )


def get_stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def get_split_pattern(spec: dict) -> regex.Pattern:
    """Return the pre-tokenizer regex. Raises ``ValueError`` if the tokenizer is unsupported."""
    model = spec["model"]
    steps = get_stage_steps(spec["pre_tokenizer"])
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": source},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            pattern = regex.compile(source)
        case _:
            raise ValueError(f"Unsupported pre-tokenizer: {steps}")
    allowed_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if not pattern.search(" \t\n"):
        allowed_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [
        *(
            step
            for step in get_stage_steps(spec["normalizer"])
            if step not in allowed_normalizers
        ),
        *(
            step
            for step in get_stage_steps(spec["decoder"])
            if step["type"] != "ByteLevel"
        ),
        *(option for option in options if model.get(option)),
        *(
            t
            for t in spec["added_tokens"]
            if " " in t["content"] or any(map(t.get, flags))
        ),
    ]
    if unsupported or model["type"] != "BPE":
        raise ValueError(f"Unsupported tokenizer: {unsupported or model['type']}")
    return pattern


class BpeRules:
    """A byte-level BPE tokenizer built from the contents of a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._pattern = get_split_pattern(spec)
        model = spec["model"]
        alphabet = bytes_to_unicode()
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_words = {
            (_SPECIAL_MARK + token).encode(): i for token, i in special_ids.items()
        }
        self._size = max([*vocabulary.values(), *special_ids.values()]) + 1

        self._inner_ids = np.array([vocabulary[char] for char in alphabet])
        self._final_ids = np.array([vocabulary[char + suffix] for char in alphabet])
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[a] * self._size + vocabulary[b] for a, b in merges]
        )
        self._merged = np.array([vocabulary[a + b] for a, b in merges])

        escaped_tokens = [
            re.escape(token) for token in sorted(special_ids, key=len, reverse=True)
        ]
        self._special = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
        self._needs_care = "|".join([r"[^\x00-\x{2ff}]", *escaped_tokens])
        self._lower = {"type": "Lowercase"} in get_stage_steps(spec["normalizer"])
        splitter_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(splitter_spec))
        self._bytes_of_letters = {ord(char): byte for byte, char in enumerate(alphabet)}

        self._spells_bytes = spec["decoder"] is not None
        to_bytes = self._to_bytes if self._spells_bytes else str.encode
        id_to_bytes = {i: to_bytes(token) for token, i in vocabulary.items()}
        id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(self._size)], pa.binary()
        )

    def _to_bytes(self, token: str) -> bytes:
        return token.translate(self._bytes_of_letters).encode("latin-1")

    def _split_carefully(self, chunk: str) -> list[str]:
        """Split using ``tokenizers``, whose Unicode version differs from Python's."""
        words, normalizer = [], self._splitter.normalizer
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                words.append(_SPECIAL_MARK + part)
                continue
            part = normalizer.normalize_str(part) if normalizer else part
            pre_tokens = self._splitter.pre_tokenizer.pre_tokenize_str(part)
            words += (self._to_bytes(word).decode() for word, _ in pre_tokens)
        return words

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each text chunk into normalised words."""
        batches = [chunks[span] for span in slices(chunks, _SPLIT_BYTES)] or [chunks]
        return pa.concat_arrays([self._split_some(batch) for batch in batches])

    def _split_some(self, chunks: pa.Array) -> pa.ListArray:
        # Fast path: Latin text without combining marks is already NFC-normalised and behaves the
        # same in every Unicode version, so the regex alone can split it.
        needs_fallback = pc.match_substring_regex(chunks, self._needs_care)
        latin = pc.if_else(needs_fallback, "", chunks).to_numpy(zero_copy_only=False)
        words = list(
            map(self._pattern.findall, map(str.lower, latin) if self._lower else latin)
        )
        for i in np.flatnonzero(needs_fallback).tolist():
            words[i] = self._split_carefully(chunks[i].as_py())
        flat_words = pa.array(list(chain.from_iterable(words)), pa.large_string())
        return to_list_array(
            sizes_to_offsets(np.fromiter(map(len, words), np.int64)), flat_words
        )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one word in near-linear time, using a heap of adjacent pairs."""
        ids = array("i", word.astype(np.intc).tobytes())
        length = len(word)
        tombstone = -1
        next_idx = array("i", range(1, length + 1))
        prev_idx = array("i", range(-1, length))
        ranks = self._rank_of_pair
        merged_ids = memoryview(self._merged)

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or ids[left] == tombstone or next_idx[left] == length:
                return None
            return ranks.get(ids[left] * self._size + ids[next_idx[left]])

        heap = [
            rank * length + i
            for i in range(length)
            if (rank := get_pair_rank(i)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), length)
            if rank != get_pair_rank(left):
                continue
            right = next_idx[left]
            ids[left], ids[right] = merged_ids[rank], tombstone
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for i in (prev_idx[left], left):
                if (rank := get_pair_rank(i)) is not None:
                    heapq.heappush(heap, rank * length + i)
        return [token_id for token_id in ids if token_id != tombstone]

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words as token ids, merging the lowest-ranked, leftmost pair first.

        Words of equal length are batched as matrix rows. Each step merges one pair per row, which
        shrinks the matrix by one column, then adds the words whose length matches the new width.
        """
        data, offsets = get_text_buffer(words)
        ids = self._inner_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        ids[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        result = np.full(len(ids), -1, np.int32)
        sizes = lengths.copy()
        for i in np.flatnonzero(lengths > _MAX_BATCHED_WORD_LENGTH):
            merged = self._merge_long(ids[starts[i] : offsets[i + 1]])
            result[starts[i] : starts[i] + len(merged)], sizes[i] = merged, len(merged)

        max_width = min(lengths.max(initial=0), _MAX_BATCHED_WORD_LENGTH)
        no_merge = len(self._merged)
        rows = np.empty(0, np.intp)
        matrix = np.empty((0, max_width), ids.dtype)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_rows = np.flatnonzero(lengths == width)
            rows = np.append(rows, new_rows)
            matrix = np.vstack([matrix, ids[starts[new_rows, None] + columns]])
            pairs = matrix[:, :-1] * self._size + matrix[:, 1:]
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            sort_keys = np.where(ranks < 0, no_merge, ranks) * width + columns[:-1]
            rank, merge_pos = np.divmod(
                sort_keys.min(axis=1, initial=no_merge * width), width
            )
            done = rank == no_merge
            result[starts[rows[done], None] + columns], sizes[rows[done]] = (
                matrix[done],
                width,
            )
            rows = rows[~done]
            matrix = matrix[~done]
            rank = rank[~done]
            merge_pos = merge_pos[~done]
            matrix = np.where(
                columns[:-1] < merge_pos[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(rows)), merge_pos] = self._merged[rank]
        return to_list_array(sizes_to_offsets(sizes), result[result >= 0])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self._size))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(tokens.is_valid())[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            to_list_array(offsets, tokens), b"" if self._spells_bytes else b" "
        )
        return _decode_utf8(joined)
