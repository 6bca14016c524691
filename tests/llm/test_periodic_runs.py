"""Tests for suffix trees and periodic run detection."""

from __future__ import annotations

import random
import re
import tracemalloc
from itertools import permutations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerpulse.llm import periodic_runs, queries
from ledgerpulse.llm.batches import sizes_to_offsets
from ledgerpulse.llm.documents import WORD_PATTERN
from ledgerpulse.llm.periodic_runs import RepetitionConfig, find_all_runs, find_runs
from ledgerpulse.llm.suffix_trees import SuffixForest, SuffixTree
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    table,
    to_sorted_tuples,
)

SYMBOLS_STRATEGY = st.lists(st.integers(0, 2), max_size=25)
REPEATED_PATTERNS_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 6)), max_size=6
)


def flatten_with_bounds(texts) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(texts, []), np.int32), sizes_to_offsets(
        [len(text) for text in texts]
    )


@given(SYMBOLS_STRATEGY)
def test_suffix_tree_has_one_node_per_branching_substring(symbols):
    text = [*symbols, -1]
    successors = {}
    for start in range(len(text)):
        for end in range(start + 1, len(text)):
            successors.setdefault(tuple(text[start:end]), set()).add(text[end])
    branch_depths = [
        len(substring)
        for substring, next_symbols in successors.items()
        if len(next_symbols) > 1
    ]
    assert sorted(SuffixTree(text).depths) == sorted([0, *branch_depths])


@settings(deadline=None)
@given(st.lists(SYMBOLS_STRATEGY, max_size=3))
def test_suffix_forest_ranks_suffixes_and_computes_longest_common_prefixes(texts):
    forest = SuffixForest(*flatten_with_bounds(texts))
    for text, offset in zip(texts, forest.starts):
        positions = range(len(text) + 1)
        by_rank = sorted(positions, key=lambda pos: forest.ranks[offset + pos])
        assert by_rank == sorted(positions, key=lambda pos: text[pos:])
        pairs = np.array(list(permutations(positions, 2)), int).reshape(-1, 2)
        expected = [len(commonprefix([text[a:], text[b:]])) for a, b in pairs]
        assert forest.common_extension(*(pairs + offset).T).tolist() == expected


@settings(deadline=None, max_examples=400)
@given(
    st.lists(REPEATED_PATTERNS_STRATEGY, max_size=4),
    st.integers(1, 8),
    st.integers(2, 5),
    st.sampled_from([3, 999]),
)
def test_finds_all_runs_regardless_of_tree_size(
    text_specs, min_words, min_repeats, tree_words
):
    texts = [
        [symbol for pattern, repeats in spec for symbol in pattern * repeats]
        for spec in text_specs
    ]
    symbols, bounds = flatten_with_bounds(texts)
    expected = [
        [offset + start, length, period]
        for text, offset in zip(texts, bounds)
        for start, length, period in brute_force.find_periodic_runs(
            text, min_words, min_repeats
        )
    ]
    runs = find_all_runs(
        symbols, bounds, RepetitionConfig(min_words, min_repeats, tree_words)
    )
    assert runs.tolist() == expected


def test_finds_nested_runs_in_fibonacci_word():
    previous, word = [0], [0, 1]
    while len(word) < 2000:
        previous, word = word, word + previous
    runs = find_all_runs(
        *flatten_with_bounds([word]), RepetitionConfig(min_words=1, min_repeats=2)
    )
    assert list(map(tuple, runs)) == brute_force.find_periodic_runs(word, 1, 2)
    assert len(runs) > len(word) / 2


def test_long_text_is_split_into_small_trees_without_missing_runs(monkeypatch):
    forest_sizes = []

    def spy_suffix_forest(symbols, bounds):
        forest_sizes.append(len(symbols))
        return SuffixForest(symbols, bounds)

    monkeypatch.setattr(periodic_runs, "SuffixForest", spy_suffix_forest)
    noise = random.Random(1).sample(range(10, 10**6), 20_000)
    text = noise[:990] + [1, 2, 3] * 9 + noise[990:] + [4] * 1500
    runs = find_all_runs(
        *flatten_with_bounds([text]), RepetitionConfig(tree_words=1000)
    )
    assert runs.tolist() == [[990, 27, 3], [20_027, 1500, 1]]
    assert max(forest_sizes) < 2600 and sum(forest_sizes) >= len(text)


def test_single_long_run_stays_within_memory_bound():
    symbols, bounds = flatten_with_bounds([[1, 2, 3] * 30_000])
    tracemalloc.start()
    runs = find_all_runs(symbols, bounds, RepetitionConfig())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs.tolist() == [[0, 90_000, 3]] and peak < 400 * len(symbols)


def test_finds_and_collapses_runs_in_known_examples(spark):
    texts = [
        "a a a a a",
        "so\tno no no no no no\n",
        "x y " * 4,
        "x y " * 3 + "x",
        "A a " * 3,
    ]
    texts.append("b b b b b b c " * 4 + "b")
    rows = find_runs(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [(row.runs, row.collapsed, row.n_dropped) for row in rows] == [
        ([], "a a a a a", 0),
        ([(1, 6, 1)], "so no", 5),
        ([(0, 8, 2)], "x y", 6),
        ([], "x y x y x y x", 0),
        ([], "A a A a A a", 0),
        ([(0, 6, 1), (0, 29, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "b c", 27),
    ]


def test_summary_selects_highest_exact_exponent_and_earliest_run_on_ties(spark):
    def make_periodic_text(name, period, length):
        return " ".join(f"{name}{n % period}" for n in range(length))

    tied_text = f"{make_periodic_text('a', 3, 12)} {make_periodic_text('b', 2, 8)}"
    nearly_tied_text = (
        f"{make_periodic_text('a', 2001, 8005)} {make_periodic_text('b', 2000, 8001)}"
    )
    summary_df = queries.summarise_periodic_runs(
        table(spark, [(1, tied_text), (2, nearly_tied_text)])
    )
    columns = ("doc_id", "start", "period", "exponent_milli")
    assert to_sorted_tuples(summary_df, *columns) == [
        (1, 0, 3, 4000),
        (2, 8005, 2000, 4000),
    ]


def test_summaries_match_brute_force(spark, small_dir, small_texts):
    expected = [
        (n, *brute_force.summarize_periodic_runs(re.findall(WORD_PATTERN, t)))
        for n, t in small_texts.items()
    ]
    assert any(row[1] for row in expected)
    assert to_sorted_tuples(
        queries.summarise_periodic_runs(queries.read_documents(spark, small_dir))
    ) == sort_rows(expected)


def test_edge_case_rows(spark, odd_docs):
    periodic_df = table(spark, [(9, f"{LONG_TEXT} {'谢谢 😀 ' * 50_000}")])
    result_df = find_runs(odd_docs.unionByName(periodic_df, allowMissingColumns=True))
    expected = [
        (doc_id, [], " ".join(re.findall(WORD_PATTERN, text or "")))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    expected.append((9, [(220_000, 100_000, 2)], f"{LONG_TEXT} 谢谢 😀"))
    assert to_sorted_tuples(result_df, "doc_id", "runs", "collapsed") == sort_rows(
        expected
    )


def test_empty_input(no_docs):
    assert queries.summarise_periodic_runs(no_docs).count() == 0


def test_config_rejects_min_repeats_of_one():
    with pytest.raises(ValueError):
        RepetitionConfig(min_repeats=1)
