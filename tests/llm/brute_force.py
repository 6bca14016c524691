"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby
from os.path import commonprefix

import numpy as np
from xxhash import xxh3_64_intdigest, xxh64_intdigest

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def compute_simhash(text: str | None, size: int = 3) -> int:
    tokens = words(text)
    shingles = (
        [tokens[n : n + size] for n in range(max(len(tokens) - size + 1, 1))]
        if tokens
        else []
    )
    bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def find_simhash_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    pairs = fingerprints.items()
    edges = [
        (a, b)
        for a, x in pairs
        for b, y in pairs
        if (x ^ y).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def find_marked_runs(mask) -> list[tuple[int, int]]:
    runs, start = [], 0
    for is_marked, run in groupby(mask):
        end = start + len(list(run))
        runs += [(start, end)] if is_marked else []
        start = end
    return runs


def remove_repeated_substrings(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's maximal spans covered by duplicate windows, and its remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        raw[n : n + length] for raw in encoded for n in range(len(raw) - length + 1)
    )
    results = []
    for raw in encoded:
        mask = bytearray(len(raw))
        for n in range(len(raw) - length + 1):
            if counts[raw[n : n + length]] > 1:
                mask[n : n + length] = b"\1" * length
        results.append(
            (
                find_marked_runs(mask),
                bytes(b for b, is_duplicate in zip(raw, mask) if not is_duplicate),
            )
        )
    return results


def find_repeated_unit_spans(texts: list[str]) -> list[list[tuple[int, int]]]:
    """Return each text's byte spans of previously seen lines and winnowed 26-word shingles."""
    first_seen, results = {}, []
    for doc_index, raw in enumerate(map(str.encode, texts)):
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", raw))
        tokens = [
            unicodedata.normalize("NFKC", match[0].decode()).casefold()
            for match in matches
        ]
        hashes = [xxh3_64_intdigest(token.encode()) for token in tokens]
        shingle_hashes = [
            (a + b * 0x9E3779B97F4A7C15) % 2**64 >> 32
            for a, b in zip(hashes, hashes[25:])
        ]
        selected = {
            min(range(n, n + 25), key=shingle_hashes.__getitem__)
            for n in range(len(matches) - 49)
        }
        units = [
            (matches[n].start(), matches[n + 25].end(), *tokens[n : n + 26])
            for n in selected
        ]
        for line in re.finditer(rb"[^\n]*\n|[^\n]+", raw):
            line_tokens = [
                token
                for token, match in zip(tokens, matches)
                if line.start() <= match.start() < line.end()
            ]
            units += [(*line.span(), *line_tokens)] if line_tokens else []
        mask = bytearray(len(raw))
        for start, end, *unit in sorted(units):
            first_doc_index, first_end = first_seen.setdefault(
                tuple(unit), (doc_index, end)
            )
            start = max(start, first_end) if first_doc_index == doc_index else start
            mask[start:end] = b"\1" * (end - start)
        results.append(find_marked_runs(mask))
    return results


def compute_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, in-vocabulary count and add-one smoothed log10 score."""
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    total = counts.total() + len(counts) + 1
    frequencies = [[counts[token] for token in [*words(text), None]] for text in texts]
    return [
        (len(c), sum(map(bool, c)), sum(math.log10((n + 1) / total) for n in c))
        for c in frequencies
    ]


def top_k(
    queries: dict, candidates: dict, k: int, exclude_own: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if not (exclude_own and vec_id == query_id)
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return rows


def are_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    a, b = left[prefix_length:], right[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def find_spelling_variants(counts: dict[str, int], dominance: int = 5) -> list[tuple]:
    """Return (word, canonical form, root, count, neighbour count, canonical form count) rows."""
    neighbours = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if abs(len(left) - len(right)) < 2 and are_one_edit_apart(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    canonical_forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        canonical_forms[word] = (
            best if best and counts[best] >= dominance * counts[word] else None
        )

    def find_root(word: str) -> str:
        return find_root(canonical_forms[word]) if canonical_forms[word] else word

    return [
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(form),
        )
        for word, form in canonical_forms.items()
    ]


def find_periodic_runs(
    tokens: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, length, period) rows by comparing the sequence with itself at every shift."""
    symbols = np.unique(np.array(tokens, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        is_match = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        starts, ends = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2).T
        for n in np.flatnonzero(
            ends + period - starts >= max(min_words, min_repeats * period)
        ):
            min_periods.setdefault(
                (int(starts[n]), int(ends[n] + period - starts[n])), period
            )
    runs = [(start, length, period) for (start, length), period in min_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(tokens: list[str], runs: list[tuple]) -> str:
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(token for n, token in enumerate(tokens) if n not in dropped)


def summarize_periodic_runs(tokens: list[str]) -> tuple:
    """Return run count, the max-exponent run, its exponent, and run and collapsed-text digests."""
    runs = find_periodic_runs(tokens)
    best = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digests = (
        sha256(text.encode()).hexdigest()
        for text in (runs_csv, collapsed(tokens, runs))
    )
    return (
        len(runs),
        *([*best, 1000 * best[1] // best[2]] if best else [None] * 4),
        *digests,
    )
