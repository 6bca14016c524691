"""Tests for the column-wise Burrows-Wheeler transform (BWT) and substring deduplication built on it."""

from __future__ import annotations

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from ledgerpulse.llm import queries, suffix_dedup
from ledgerpulse.llm.collection_bwt import sorted_suffixes
from ledgerpulse.llm.suffix_dedup import RepeatSearchConfig, remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    to_sorted_tuples,
)


@pytest.mark.parametrize("phases", [1, 2, 5, 40])
@pytest.mark.parametrize(
    ("count", "alphabet"), [(1, b"a"), (9, b"\0a"), (30, b"\0ab\xff")]
)
def test_bwt_matches_naive_suffix_sort(tmp_path, phases, count, alphabet):
    strings = np.random.default_rng(count).choice(
        np.frombuffer(alphabet, np.uint8), (count, 24)
    )
    actual = [
        rows.tolist() for rows in sorted_suffixes(strings, phases, tmp_path.as_uri())
    ]
    assert len(actual) == min(phases, 25) and not any(tmp_path.iterdir())
    for phase, rows in enumerate(reversed(actual)):
        starts = [
            (n, column) for n in range(count) for column in range(phase, 25, phases)
        ]
        suffixes = sorted(
            (strings[n, column:].tobytes(), n, column) for n, column in starts
        )
        previous_suffixes = [b"", *(suffix for suffix, _, _ in suffixes)]
        assert rows == [
            (
                strings[n, column - 1] if column else 0,
                len(commonprefix([suffix, previous])),
                n,
                column,
            )
            for (suffix, n, column), previous in zip(suffixes, previous_suffixes)
        ]


def assert_matches_brute_force(spark, texts, config):
    actual = (
        remove_repeats(table(spark, enumerate(texts)), config)
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force.remove_repeated_substrings(texts, config.min_bytes)
    assert [(row.removed_spans, row.kept_bytes) for row in actual] == expected
    expected_spans = [
        spans
        for spans, _ in brute_force.remove_repeated_substrings(texts, config.window)
    ]
    assert [row.repeated_spans for row in actual] == expected_spans
    assert all(
        row.n_removed + len(row.kept_bytes) == len(row.text.encode()) for row in actual
    )


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(
            min_bytes=12, anchor_bytes=4, collection_pieces=64, phases=1
        ),
        RepeatSearchConfig(min_bytes=12, anchor_bytes=2, anchor_pieces=3, phases=4),
        RepeatSearchConfig(min_bytes=9),
    ],
    ids=["one phase", "crowded anchors", "whole windows as anchors"],
)
def test_random_small_alphabet_texts_match_brute_force(spark, search):
    rng = random.Random(1)
    texts = ["".join(rng.choices("a\0é", k=rng.randrange(60))) for _ in range(80)]
    assert_matches_brute_force(spark, texts, search)


def test_repeat_boundary_cases_match_brute_force(spark):
    exact, short, split = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        f"1{exact[:400]}2",
        f"3{exact[:400]}4",
        f"5{short[:399]}6",
        f"7{short[:399]}8",
        split[:250],
        split[250:],
        split[:500] + "9",
        "a" * 400,
        "b" * 401,
        "<" + "abc" * 700 + ">" + "de" * 3000,
        (generate_text(4, 90) + "!") * 2,
    ]
    assert_matches_brute_force(spark, texts, RepeatSearchConfig())


def test_passage_shared_by_all_documents_is_partitioned_by_longer_anchors(spark):
    line = generate_text(1, 64)
    passage = generate_text(2, 120)
    assert 300 < len(line.encode()) < 400
    texts = [
        f"{generate_text(n, 9)} {line} {generate_text(n % 40, 70)} {passage} {n}"
        for n in range(10, 70)
    ]
    assert_matches_brute_force(spark, texts, RepeatSearchConfig(anchor_pieces=8))


def test_identical_pieces_are_detected_only_through_lcp(tmp_path, monkeypatch):
    def sorted_suffixes_with_zero_lcp(*args):
        for suffixes in map(np.copy, sorted_suffixes(*args)):
            suffixes["lcp"] = 0
            yield suffixes

    def find_repeats() -> list[tuple]:
        batches = suffix_dedup._find_repeat_ranges(
            pieces, RepeatSearchConfig(min_bytes=8), tmp_path.as_uri()
        )
        return [
            tuple(row.values())[2:] for batch in batches for row in batch.to_pylist()
        ]

    piece = dict(
        piece_id=1, piece_hash=1, lead=0, windows=1, copies=9, bytes=b"abcdefgh"
    )
    pieces = pa.RecordBatch.from_pylist([piece])
    assert find_repeats() == [(4, 0, 4), (8, 0, 8)]
    monkeypatch.setattr(suffix_dedup, "sorted_suffixes", sorted_suffixes_with_zero_lcp)
    assert find_repeats() == []


def test_long_repeat_removal_matches_brute_force(spark, small_dir, small_texts):
    results = brute_force.remove_repeated_substrings(list(small_texts.values()), 400)
    sizes = [len(text.encode()) for text in small_texts.values()]
    low_threshold_results = brute_force.remove_repeated_substrings(
        list(small_texts.values()), 200
    )
    span_lengths = [
        [0, *(end - start for start, end in spans)]
        for spans, _ in low_threshold_results
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
            sum(lengths),
            max(lengths),
        )
        for doc_id, size, (spans, kept_bytes), lengths in zip(
            small_texts, sizes, results, span_lengths
        )
    ]
    assert any(
        row[-1] and not row[2] for row in expected
    ), "some repeats are too short to go"
    assert to_sorted_tuples(queries.long_repeat_removal(spark, small_dir)) == sort_rows(
        expected
    )


def test_handles_edge_case_rows(spark, odd_docs):
    raw = LONG_TEXT.encode()
    start = raw.index(b" ", 2**18 - 300)
    end = raw.index(b" ", 2**18 + 500)
    excerpt_df = table(spark, [(9, raw[start:end].decode())])
    result_df = remove_repeats(
        odd_docs.unionByName(excerpt_df, allowMissingColumns=True)
    )
    kept_bytes = [
        b"" if n in (4, 5, 6, 8) else (row[1] or "").encode()
        for n, row in enumerate(EDGE_CASE_ROWS)
    ]
    kept_bytes[-1] = raw[:start] + raw[end:]
    expected = [
        (row[0], content, "own bytes")
        for row, content in zip(EDGE_CASE_ROWS, kept_bytes)
    ]
    assert to_sorted_tuples(result_df, "doc_id", "kept_bytes", "bytes") == sort_rows(
        [*expected, (9, b"", None)]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeats(no_docs).count() == 0
