"""Count the BPE tokens in every prefix of a text using dynamic programming.

Removing the last token from an encoding leaves a valid encoding of the remaining text, so a prefix
has one more token than the prefix before its last token. That last token is the only one ending at
that position that is *compatible* with the preceding token: encoding their concatenated bytes
yields the same two tokens (Berglund and van der Merwe; van Antwerpen and Neubeck). Merges are never
applied to the text itself.

If the tokenizer uses an end-of-word suffix, each prefix is encoded as a complete word. Each
position then has a word-internal last token, which longer prefixes build on, and a word-final one.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, normalizers

from ledgerpulse.llm.batches import (
    MemoizedFunction,
    blocks,
    sizes_to_offsets,
    get_text_buffer,
    find_chunk_boundaries,
    split_at_offsets,
    to_list_array,
)
from ledgerpulse.llm.bpe_rules import (
    bytes_to_unicode,
    get_split_pattern,
    get_stage_steps,
)

_NO_TOKEN = -1
_BLOCK_BYTES = 5 << 20
_FIRST_COMBINING_MARK = "\N{COMBINING GRAVE ACCENT}"

# One character per class that split patterns distinguish: letter, number, whitespace, other.
_PLACEHOLDER_CHARS = "x1\t!"
# (pattern, offset) pairs. Truncating a text `offset` characters into a word that starts with
# `pattern` changes how it splits, by breaking a contraction or merging adjacent whitespace.
_RESPLIT_PATTERNS = ((re.compile(r"'(?=\w\w)"), 2), (re.compile(r"\s(?<=\s\s)"), 1))


class _LazyDict(dict):
    """A dict that computes and caches each value on first access."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        self[key] = value = self._compute(key)
        return value


class WordCounter:
    """Prefix token counter for single words.

    Words and ``merges`` use one Latin-1 character per byte. Token ids are assigned in creation
    order: single bytes first, then one per merge.
    """

    def __init__(self, merges: Iterable[Sequence[str]], end_of_word_suffix: str):
        alphabet = [chr(byte) for byte in range(256)]
        base_tokens = [
            *alphabet,
            *(char + end_of_word_suffix for char in alphabet if end_of_word_suffix),
        ]
        vocab = {token: token_id for token_id, token in enumerate(base_tokens)}
        self._single_bytes = len(base_tokens)
        self._parts: list[tuple[int, int] | None] = [None] * len(base_tokens)
        self._merges_after: list[dict[int, int]] = [{} for _ in base_tokens]
        # A token is unreachable if its own bytes encode to something else.
        reachable = dict(vocab)
        for first, second in merges:
            if first not in vocab or second not in vocab or first + second in vocab:
                raise ValueError(
                    f"Unsupported tokenizer: misplaced merge of {first!r}, {second!r}"
                )
            left = vocab[first]
            right = vocab[second]
            merged_id = len(self._parts)
            if (
                first in reachable
                and second in reachable
                and self.stay_apart(left, right)
            ):
                reachable[first + second] = merged_id
            vocab[first + second] = self._merges_after[left][right] = merged_id
            self._parts.append((left, right))
            self._merges_after.append({})
        self._tokens = reachable
        self._word_end = end_of_word_suffix
        stripped_tokens = (
            token.removesuffix(end_of_word_suffix) for token in reachable
        )
        self._beginnings = {
            token[:end] for token in stripped_tokens for end in range(len(token) + 1)
        }
        self._endings = _LazyDict(self._tokens_ending)

        # DP state per prefix of the previous word: its longest suffix that is a token prefix, its
        # word-internal last token and count, and its count as a complete word.
        self._word = ""
        self._table = ([""], [_NO_TOKEN], array("i", [0]), array("i", [0]))

    def _tokens_ending(self, text: str) -> tuple:
        """Return ``text`` and the word-internal and word-final tokens ending it, as (id, length)."""
        suffixes = [text[start:] for start in range(len(text))]
        internal_tokens, final_tokens = (
            [
                (self._tokens[suffix + marker], len(suffix))
                for suffix in suffixes
                if suffix + marker in self._tokens
            ]
            for marker in ("", self._word_end)
        )
        return text, internal_tokens, final_tokens

    def stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge across the boundary outranks those that form the two tokens.

        Merges adjacent to the boundary are undone in reverse order. For equal ranks, the leftmost
        merge counts as earlier.
        """
        merge_pairs = self._parts
        merge_ranks = self._merges_after
        num_base_tokens = self._single_bytes
        rank_limit = len(merge_pairs)
        while merge_ranks[left].get(right, rank_limit) >= rank_limit:
            if left > right and left >= num_base_tokens:
                rank_limit, left = left, merge_pairs[left][1]
            elif right >= num_base_tokens:
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def prefix_counts(self, word: str) -> array:
        """Count the tokens in each non-empty prefix, reusing those shared with the previous word."""
        token_prefixes = self._beginnings
        suffix_tokens = self._endings
        is_compatible = self.stay_apart
        suffixes, last_tokens, internal_counts, final_counts = self._table
        shared_len = 0
        for char, prev_char in zip(word, self._word):
            if char != prev_char:
                break
            shared_len += 1
        del (
            suffixes[shared_len + 1 :],
            last_tokens[shared_len + 1 :],
            internal_counts[shared_len + 1 :],
            final_counts[shared_len + 1 :],
        )
        for next_char in word[shared_len:]:
            suffix = suffixes[-1] + next_char
            while suffix not in token_prefixes:
                suffix = suffix[1:]
            suffix, internal_tokens, final_tokens = suffix_tokens[suffix]
            for token, length in final_tokens:
                if last_tokens[-length] == _NO_TOKEN or is_compatible(
                    last_tokens[-length], token
                ):
                    break
            final_counts.append(internal_counts[-length] + 1)
            for token, length in internal_tokens:
                if last_tokens[-length] == _NO_TOKEN or is_compatible(
                    last_tokens[-length], token
                ):
                    break
            internal_counts.append(internal_counts[-length] + 1)
            last_tokens.append(token)
            suffixes.append(suffix)
        self._word = word
        return final_counts[1:]


class PrefixCounter:
    """Prefix token counter for arbitrary text, built from a byte-level BPE's ``tokenizers`` JSON.

    Lowercasing and character classes are delegated to that library, because its Unicode version
    differs from Python's. Raises ``ValueError`` if the tokenizer's counts cannot be reproduced.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._pattern = get_split_pattern(spec)
        model = spec["model"]
        byte_decoder = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = ([token.translate(byte_decoder) for token in pair] for pair in pairs)
        self._words = WordCounter(merges, model.get("end_of_word_suffix") or "")

        special_tokens = [token["content"] for token in spec["added_tokens"]]
        if any(token in other for token, other in permutations(special_tokens, 2)):
            raise ValueError(
                "Unsupported tokenizer: one special token contains another"
            )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        steps = get_stage_steps(spec["normalizer"])
        self._compose = (
            normalizers.NFC().normalize_str if {"type": "NFC"} in steps else str
        )
        lowercase = (
            normalizers.Lowercase().normalize_str
            if {"type": "Lowercase"} in steps
            else str
        )
        self._lower = _LazyDict(lambda code_point: lowercase(chr(code_point)))
        pre_tokenizer_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(
            json.dumps(pre_tokenizer_spec)
        ).pre_tokenizer
        self._classes = _LazyDict(self._stand_in)
        self._known_words = MemoizedFunction(self._by_word)
        self._known_chunks = MemoizedFunction(self._by_chunk)

    def _stand_in(self, code_point: int) -> str:
        """Return an ASCII placeholder that the split pattern treats the same as ``code_point``."""

        def get_split_offsets(c: str) -> list:
            return [
                span
                for _, span in self._splitter.pre_tokenize_str(
                    f"x{c}x 1{c}1 !{c}! {c}{c}"
                )
            ]

        if chr(code_point).isascii() and chr(code_point).isprintable():
            return chr(code_point)
        return next(
            char
            for char in _PLACEHOLDER_CHARS
            if get_split_offsets(char) == get_split_offsets(chr(code_point))
        )

    def _by_word(self, words: pa.Array) -> pa.ListArray:
        """Return the per-byte token count deltas for each word."""
        order = pc.sort_indices(words).to_numpy()
        data, offsets = get_text_buffer(words.take(order))
        latin1_text = data.tobytes().decode("latin-1")
        counts = array("i")
        for start, end in pairwise(offsets.tolist()):
            counts += self._words.prefix_counts(latin1_text[start:end])
        deltas = np.diff(counts, prepend=np.intc(0))
        deltas[offsets[:-1]] = 1
        return to_list_array(offsets, deltas).take(np.argsort(order))

    def _in_normalised(self, text: str, boundaries: np.ndarray) -> np.ndarray:
        """Count tokens per prefix, including the empty one. Words never cross ``boundaries``."""
        char_classes = text.translate(self._classes)
        find_words = self._pattern.finditer
        words = chain.from_iterable(
            find_words(char_classes, *part) for part in pairwise(boundaries.tolist())
        )
        spans = np.fromiter(chain.from_iterable(map(regex.Match.span, words)), np.int32)
        data = np.frombuffer(text.encode() + b" ", np.uint8)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        split_offsets = np.concatenate([[0], byte_offsets[spans], byte_offsets[-1:]])
        is_word = np.arange(len(split_offsets) - 1) % 2 == 1
        word_deltas = self._known_words(
            split_at_offsets(data, split_offsets).filter(is_word)
        )
        deltas = np.zeros(len(data), np.int32)
        deltas[1:][np.repeat(is_word, np.diff(split_offsets))] = word_deltas.values
        base_counts = np.cumsum(deltas, out=deltas)[byte_offsets]

        counts = base_counts.copy()
        starts = spans[::2]
        ends = spans[1::2]
        part_starts = boundaries[np.searchsorted(boundaries, starts, "right") - 1]
        prev_starts = np.maximum(np.append(0, starts[:-1]), part_starts)
        for pattern, offset in _RESPLIT_PATTERNS:
            match_starts = np.fromiter(
                map(re.Match.start, pattern.finditer(char_classes)), np.int32
            )
            for i in np.flatnonzero(
                np.isin(starts, match_starts) & (starts + offset <= ends)
            ):
                resplit_words = find_words(
                    char_classes, prev_starts[i], starts[i] + offset
                )
                latin1_words = (
                    text[slice(*word.span())].encode().decode("latin-1")
                    for word in resplit_words
                )
                num_tokens = sum(
                    self._words.prefix_counts(word)[-1] for word in latin1_words
                )
                counts[starts[i] + offset] = base_counts[prev_starts[i]] + num_tokens
        return counts

    def _by_chunk(self, chunks: pa.Array) -> pa.StructArray:
        """Return each chunk's ``composed`` text and per-character token count deltas (``steps``)."""
        composed, sizes, special_parts = [], [], []
        for text in chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            parts = self._special.split(text)
            if not text.isascii() and max(text) >= _FIRST_COMBINING_MARK:
                parts[::2] = map(self._compose, parts[::2])
                text = "".join(parts)
            # A special token is treated as ordinary text until its last character.
            for i in range(1, len(parts), 2):
                sizes += (len(parts[i - 1]) + len(parts[i]) - 1, 1)
                special_parts.append((len(sizes), len(parts[i])))
            sizes.append(len(parts[-1]))
            composed.append(text)

        full_text = "".join(composed)
        boundaries = sizes_to_offsets(sizes)
        lowercased = full_text.translate(self._lower)
        if len(lowercased) == len(full_text):
            deltas = np.diff(self._in_normalised(lowercased, boundaries))
        else:
            offset_map = sizes_to_offsets(
                np.fromiter((len(self._lower[ord(c)]) for c in full_text), np.uint8)
            )
            deltas = np.diff(
                self._in_normalised(lowercased, offset_map[boundaries])[offset_map]
            )
        for boundary_idx, length in special_parts:
            last_idx = boundaries[boundary_idx] - 1
            deltas[last_idx] = 1 - deltas[last_idx + 1 - length : last_idx].sum()
        columns = [
            pa.array(composed, pa.string()),
            to_list_array(sizes_to_offsets([*map(len, composed)]), deltas),
        ]
        return pa.StructArray.from_arrays(columns, ["composed", "steps"])

    def tables(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return the composed texts and the token count of the prefix ending at each character."""
        parts, deltas = [], array("i")
        for rows, fragments in blocks(texts, _BLOCK_BYTES):
            data, offsets = get_text_buffer(fragments)
            chunk_offsets = find_chunk_boundaries(data, offsets)
            chunks, chunk_deltas = self._known_chunks(
                split_at_offsets(data, chunk_offsets)
            ).flatten()
            parts.append(
                (
                    rows,
                    pc.binary_join(
                        to_list_array(np.searchsorted(chunk_offsets, offsets), chunks),
                        "",
                    ),
                )
            )
            deltas.frombytes(chunk_deltas.values.to_numpy().view(np.uint8))
        rows, fragments = zip(*parts)
        fragment_offsets = np.searchsorted(
            np.concatenate(rows), np.arange(len(texts) + 1)
        )
        composed = pc.binary_join(
            to_list_array(fragment_offsets, pa.concat_arrays(fragments)), ""
        )
        counts = np.frombuffer(deltas, np.intc)
        text_offsets = sizes_to_offsets(pc.utf8_length(composed))
        for text_counts in np.split(counts, text_offsets[1:-1]):
            np.cumsum(text_counts, dtype=np.intc, out=text_counts)
        return composed, to_list_array(text_offsets, counts)
