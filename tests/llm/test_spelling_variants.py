"""Tests for word automata and spelling variant grouping. All misspellings are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerpulse.llm import queries, spelling_variants
from ledgerpulse.llm.spelling_variants import (
    SpellingConfig,
    group_variants,
    find_near_pairs,
)
from ledgerpulse.llm.word_automata import Acceptor, one_edit_pairs
from ledgerpulse.llm.workspace import Workspace
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, table, to_sorted_tuples

PERMISSIVE_SPELLING = SpellingConfig(letters=r"\S", min_length=1, min_count=1)


def word_set_strategy(length: int):
    return st.sets(
        st.text("abc", min_size=length, max_size=length), min_size=1, max_size=30
    )


def compute_expected_variants(texts) -> list[tuple]:
    normalised_texts = (" ".join(brute_force.words(text)) for text in texts)
    counts = Counter(
        word
        for text in normalised_texts
        for word in re.findall("[a-z\xc0-\xff]{6,}", text)
    )
    return sort_rows(
        brute_force.find_spelling_variants({w: n for w, n in counts.items() if n >= 5})
    )


@given(word_set_strategy(4), word_set_strategy(3))
def test_acceptor_has_one_state_per_distinct_suffix_set(longer, shorter):
    acceptor = Acceptor()
    assert acceptor.add(longer) != acceptor.add(shorter)
    suffix_sets = {
        frozenset(other[n:] for other in words if other[:n] == word[:n])
        for words in (longer, shorter)
        for word in words
        for n in range(len(word) + 1)
    }
    assert len(acceptor.arcs) == len(suffix_sets)


@given(word_set_strategy(4), word_set_strategy(5))
def test_one_edit_pairs_returns_each_pair_once(shorter, longer):
    shorter, longer = ({f"{word} " for word in words} for words in (shorter, longer))
    acceptor = Acceptor()
    actual = one_edit_pairs(acceptor, acceptor.add(shorter), acceptor.add(longer))
    candidate_pairs = [*combinations(sorted(shorter), 2), *product(shorter, longer)]
    assert sorted(actual) == sorted(
        pair for pair in candidate_pairs if brute_force.are_one_edit_apart(*pair)
    )


@pytest.mark.parametrize(
    "automaton_letters", [50_000, 1], ids=["halved once", "halved to the end"]
)
def test_dense_mixed_length_vocabulary_matches_brute_force(spark, automaton_letters):
    rng = random.Random(1)
    words = ("".join(rng.choices("aé😀", k=rng.randint(1, 7))) for _ in range(900))
    counts = {word: 2 ** rng.randrange(7) for word in words}
    docs = table(spark, [(None, f"{word} " * n) for word, n in counts.items()])
    config = replace(
        PERMISSIVE_SPELLING, dominance=2, automaton_letters=automaton_letters
    )
    expected = brute_force.find_spelling_variants(counts, dominance=2)
    assert to_sorted_tuples(group_variants(docs, config)) == sort_rows(expected)


def test_words_with_common_prefix_and_suffix_are_split_into_small_partitions(spark):
    words = [
        f"international{''.join(core)}isationalistic"
        for core in product("abcd", repeat=4)
    ]
    config = SpellingConfig(automaton_letters=100)
    with Workspace(spark) as workspace:
        counts_df = workspace.save(
            table(spark, [(word, 1) for word in words], "word string, n long")
        )
        partitioned_df = spelling_variants._partition_words(
            counts_df, config, workspace
        )
        assert (
            partitioned_df.selectExpr("max(members * (high - low))").first()[0] <= 100
        )
        assert (
            find_near_pairs(counts_df, workspace, config).count()
            == len(words) * 4 * 3 // 2
        )


def test_groups_variants_in_known_examples(spark):
    counts = {"Colour": 125, "colours": 25, "colourz": 5, "colourzz": 4, "color": 900}
    counts |= {"banana": 625, "bananas": 125, "bananass": 25, "bananasss": 5}
    counts |= {"tiedxa": 25, "tiedxÀ": 25, "tiedxb": 5, "almost": 24, "almosy": 5}
    docs = table(spark, enumerate(f"{word}, " * n for word, n in counts.items()))
    actual = {row.word: row[1:] for row in group_variants(docs).collect()}
    assert actual == {
        "colour": (None, "colour", 125, 2, None),
        "colours": ("colour", "colour", 25, 2, 125),
        "colourz": ("colour", "colour", 5, 2, 125),
        "banana": (None, "banana", 625, 1, None),
        "bananas": ("banana", "banana", 125, 2, 625),
        "bananass": ("bananas", "banana", 25, 2, 125),
        "bananasss": ("bananass", "banana", 5, 1, 25),
        "tiedxa": (None, "tiedxa", 25, 2, None),
        "tiedxÀ": (None, "tiedxÀ", 25, 2, None),
        "tiedxb": ("tiedxa", "tiedxa", 5, 2, 25),
        "almost": (None, "almost", 24, 1, None),
        "almosy": (None, "almosy", 5, 1, None),
    }


def test_sample_documents_match_brute_force(spark, small_dir, small_texts):
    result_df = group_variants(queries.read_documents(spark, small_dir))
    assert to_sorted_tuples(result_df) == compute_expected_variants(
        small_texts.values()
    )


def test_edge_case_rows(spark, odd_docs):
    long_words = ("ab" * 40_000 + " ") * 25 + (
        "ab" * 30_000 + "b" + "ab" * 9_999 + " "
    ) * 5
    docs = odd_docs.unionByName(
        table(spark, [(9, long_words)]), allowMissingColumns=True
    )
    expected = compute_expected_variants(
        [*(text for _, text, _ in EDGE_CASE_ROWS), long_words]
    )
    assert any(
        len(word) == 79_999 and parent_form for word, parent_form, *_ in expected
    )
    assert to_sorted_tuples(group_variants(docs)) == expected


def test_empty_input(no_docs):
    assert group_variants(no_docs).count() == 0


def test_config_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError):
        SpellingConfig(dominance=1)
