"""Tests for line, paragraph and passage deduplication."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import col

from ledgerpulse.llm import queries
from ledgerpulse.llm.line_dedup import DedupUnitConfig, remove_repeated_units
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    to_sorted_tuples,
)

LINES_ONLY = DedupUnitConfig(passage_words=None)


def run_line_dedup(spark, texts, *args, **kwargs) -> list[str]:
    deduped_df = remove_repeated_units(table(spark, enumerate(texts)), *args, **kwargs)
    return [row.text for row in deduped_df.orderBy("doc_id").collect()]


def test_keeps_first_occurrence_and_reports_original_offsets(spark):
    texts = ["Ünï café\nfirst\nfirst\n", "é\n\n  ÜNÏ \t ｃａｆé\r\nFIRST\nown\nfirst"]
    rows = (
        remove_repeated_units(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["Ünï café\nfirst\n", "é\n\nown\n"]
    assert [row.removed_spans for row in rows] == [[(18, 24)], [(4, 34), (38, 43)]]
    assert [row.n_removed for row in rows] == [6, 35]


def test_line_dedup_matches_brute_force(spark, small_texts):
    seen, expected = set(), []
    for _, text in sorted(small_texts.items()):
        expected.append("")
        for line in re.findall(r".*\n|.+", text):
            words = tuple(line.casefold().split())
            expected[-1] += "" if words and words in seen else line
            seen.add(words)
    assert (
        run_line_dedup(
            spark, [text for _, text in sorted(small_texts.items())], LINES_ONLY
        )
        == expected
    )


def test_query_matches_brute_force_for_lines_and_passages(
    spark, small_dir, small_texts
):
    texts = [text for _, text in sorted(small_texts.items())]
    rows = (
        queries.texts_without_repeated_lines(spark, small_dir)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_spans for row in rows] == brute_force.find_repeated_unit_spans(
        texts
    )


def test_short_and_blank_lines_are_removed_only_within_duplicate_passages(spark):
    block = "".join(f"{generate_text(n, 12)}\n\n" for n in range(8))
    texts = [block, block, f"{generate_text(0, 12)}\n\nown"]
    assert (
        run_line_dedup(spark, texts, DedupUnitConfig(min_words=20, passage_words=None))
        == texts
    )
    first, second, third = run_line_dedup(spark, texts, DedupUnitConfig(min_words=20))
    assert (first, third) == (block, texts[2]) and len(second.split()) <= 48


def test_paragraph_dedup_with_min_words_and_custom_rank(spark):
    texts = ["a b\nc d\n\nx\n\ne f", "a b\nother\n\nx\n\nA B C\nD\n"]
    config = DedupUnitConfig(paragraphs=True, min_words=2)
    assert run_line_dedup(spark, texts, config, rank=-col("doc_id")) == [
        "x\n\ne f",
        texts[1],
    ]


def test_deduplicates_inline_passages_and_preserves_surrounding_text(spark):
    rng = random.Random(1)
    originals = []
    duplicate_parts = []
    for seed in range(40):
        passage = generate_text(seed, rng.choice([50, 51, 80, 200]))
        originals.append(
            f"{generate_text(100 + seed, 30)} < {passage} > {generate_text(200 + seed, 30)}"
        )
        duplicate_parts.append(
            (
                generate_text(300 + seed, 30) + " [ ",
                passage,
                " ] " + generate_text(400 + seed, 30),
            )
        )
    actual = run_line_dedup(spark, [*originals, *map("".join, duplicate_parts)])
    assert actual[:40] == originals
    for text, (prefix, passage, suffix) in zip(actual[40:], duplicate_parts):
        assert text.startswith(prefix) and text.endswith(suffix)
        remaining_words = text.removeprefix(prefix).removesuffix(suffix).split()
        assert len(remaining_words) <= min(len(passage.split()) - 26, 48)


def test_periodic_text_keeps_first_passage(spark):
    assert run_line_dedup(spark, ["la " * 500])[0].split() == ["la"] * 50


def test_query_retains_no_duplicate_input_passages(spark, small_dir, small_texts):
    seen = set()
    for row in queries.texts_without_repeated_lines(spark, small_dir).collect():
        raw = small_texts[row.doc_id].encode()
        offsets = [
            0,
            *(offset for span in row.removed_spans for offset in span),
            len(raw),
        ]
        retained_segments = [
            raw[start:end].decode() for start, end in zip(offsets[::2], offsets[1::2])
        ]
        assert "".join(retained_segments) == row.text
        segment_words = map(brute_force.words, retained_segments)
        passages = {
            tuple(words[n : n + 50])
            for words in segment_words
            for n in range(len(words) - 49)
        }
        assert not passages & seen
        seen |= passages


def test_edge_case_rows(odd_docs):
    deduped_df = remove_repeated_units(odd_docs)
    texts = ["" if n == 8 else row[1] or "" for n, row in enumerate(EDGE_CASE_ROWS)]
    expected = [(row[0], text, "own start") for row, text in zip(EDGE_CASE_ROWS, texts)]
    assert to_sorted_tuples(deduped_df, "doc_id", "text", "start") == sort_rows(
        expected
    )
    assert set(deduped_df.columns) == {*odd_docs.columns, "n_removed"}


def test_empty_input(no_docs):
    assert remove_repeated_units(no_docs).count() == 0
