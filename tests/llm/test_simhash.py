"""Tests for SimHash fingerprints, the Hamming-distance range join and connected components."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerpulse.llm import queries, simhash
from ledgerpulse.llm.simhash import SimHashConfig
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    to_sorted_tuples,
)


@given(st.text("aAbÉé \t\n\x0b\x1c\x85 ", max_size=30), st.integers(1, 4))
def test_fingerprint_matches_brute_force(text, shingle_size):
    actual = simhash.fingerprint(
        text.encode(), SimHashConfig(shingle_words=shingle_size)
    )
    assert actual == brute_force.compute_simhash(text, shingle_size)


def test_shingles_span_block_boundaries(monkeypatch):
    monkeypatch.setattr(simhash, "_BLOCK_BYTES", 7)
    for text in (generate_text(1, 40), "ab" + " " * 40 + "cd", "x" * 30):
        assert simhash.fingerprint(text.encode()) == brute_force.compute_simhash(text)


@pytest.mark.parametrize(
    ("distance", "segments"), [(2, 32), (2, 4), (0, 16), (1, 2), (3, 8), (4, 16)]
)
def test_range_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segments
):
    rng, values = random.Random(distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        bit_positions = [0, 1, 2, 3, 31, 32, 62, 63]
        for _ in range(30):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(5)))
            )
    signed_values = sorted(value - (value >> 63 << 64) for value in values)
    pairs = combinations(signed_values, 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    fingerprints_df = table(spark, zip(signed_values * 2), "fingerprint long")
    config = SimHashConfig(max_distance=distance, segments=segments)
    pairs_df = simhash.find_similar_pairs(fingerprints_df, config)
    assert set(map(tuple, pairs_df.distinct().collect())) == expected


def test_near_duplicates_are_grouped_transitively(spark):
    words, texts = generate_text(1, 1500).split(), {}
    for i in range(60):
        words[i * 20] = "edit"
        texts[100 - i] = " ".join(words)
    texts |= {doc_id: generate_text(doc_id, 50) for doc_id in range(2, 20)}
    fingerprints = {
        doc_id: brute_force.compute_simhash(text) for doc_id, text in texts.items()
    }
    expected = brute_force.find_simhash_components(fingerprints)
    assert any(
        (fingerprints[n] ^ fingerprints[component_id]).bit_count() > 2
        for n, component_id in expected.items()
    )
    result_df = simhash.find_near_duplicates(table(spark, texts.items()))
    assert dict(to_sorted_tuples(result_df, "doc_id", "component_id")) == expected


def test_query_matches_brute_force(spark, small_dir, small_texts):
    fingerprints = {
        doc_id: brute_force.compute_simhash(text)
        for doc_id, text in small_texts.items()
    }
    component_ids = brute_force.find_simhash_components(fingerprints)
    result_df = queries.simhash_components(spark, small_dir)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert to_sorted_tuples(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)


def test_edge_case_rows(odd_docs):
    result_df = simhash.find_near_duplicates(odd_docs)
    unique_rows = [(n, n, 1, True) for n in (4, 6, None, -(2**63), 2**63 - 1)]
    blank_rows = [(n, 1, 4, n == 1) for n in (1, 2, 3, None)]
    duplicate_rows = [
        (5, 5, 2, True),
        (5, 5, 2, False),
        (6, 6, 2, True),
        (None, 6, 2, False),
    ]
    columns = ("doc_id", "component_id", "group_size", "kept")
    assert to_sorted_tuples(result_df, *columns) == sort_rows(
        unique_rows + blank_rows + duplicate_rows
    )
    fingerprints = dict(to_sorted_tuples(result_df, "doc_id", "fingerprint"))
    assert (fingerprints[1], fingerprints[2**63 - 1] % 2**64) == (
        0,
        brute_force.compute_simhash(LONG_TEXT),
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected = [
        (*row, "own root")
        for n, row in enumerate(EDGE_CASE_ROWS)
        if n not in (1, 2, 5, 8, 10)
    ]
    assert to_sorted_tuples(
        deduped_df, "doc_id", "text", "source", "root"
    ) == sort_rows(expected)


def test_empty_input(no_docs):
    assert simhash.find_near_duplicates(no_docs).count() == 0


def test_only_bounded_hot_key_lists_are_broadcast(spark, saved_plans):
    result_df = simhash.find_near_duplicates(
        table(spark, [(n, generate_text(n % 20, 30)) for n in range(30)])
    )
    plans = (
        "".join(saved_plans) + result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert set(re.findall(r"BroadcastHashJoin \[.*?\], \[(\w+)#", plans)) == {"_key"}
    assert dict(to_sorted_tuples(result_df, "doc_id", "component_id")) == {
        n: n % 20 for n in range(30)
    }
