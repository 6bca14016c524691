"""Tests for chunk-based exact deduplication."""

from __future__ import annotations

from hashlib import sha256

import pytest

from ledgerpulse.llm import queries
from ledgerpulse.llm.exact_dedup import (
    ChunkingConfig,
    chunk_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from ledgerpulse.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    to_sorted_tuples,
)
from tests.support.compare import assert_same_rows, connect_duckdb

SENTENCES = [generate_text(seed, 8) + ". " for seed in range(400)]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir).sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    )
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_query_matches_brute_force(spark, small_dir, small_texts):
    expected = []
    for doc_id, text in small_texts.items():
        matching_ids = [
            other_id
            for other_id, other_text in small_texts.items()
            if other_text == text
        ]
        digest = sha256(text.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                max(matching_ids),
                len(matching_ids),
                doc_id == max(matching_ids),
                digest,
            )
        )
    assert to_sorted_tuples(queries.exact_duplicates(spark, small_dir)) == sort_rows(
        expected
    )


def test_chunks_reconstruct_text_and_realign_after_edit(spark):
    texts = [
        "".join(SENTENCES),
        "A new start. " + "".join(SENTENCES),
        "x" * 50_000,
        "😀.\n" * 999,
    ]
    chunks_df = chunk_documents(table(spark, enumerate(texts)))
    doc_chunks = [[] for _ in texts]
    for row in chunks_df.orderBy("position").collect():
        doc_chunks[row.doc_id].append(row.chunk)
    assert list(map("".join, doc_chunks)) == texts
    assert (
        len(doc_chunks[0]) > 10
        and doc_chunks[0][1:] == doc_chunks[1][1 - len(doc_chunks[0]) :]
    )
    assert (
        max(len(chunk) for chunks in doc_chunks for chunk in chunks)
        == 256 * ChunkingConfig().most_pieces
    )
    assert "Python" not in chunks_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = [a + b for a in SENTENCES[:8] for b in SENTENCES[:8]] * 2
    result_df = find_exact_duplicates(
        table(spark, enumerate(texts)), ChunkingConfig(1, 1, digest_bits=1)
    )
    expected = [(n, n % 64 + 64, 2, n >= 64) for n in range(128)]
    assert to_sorted_tuples(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(expected)


def test_invalid_utf8_is_compared_as_bytes(spark):
    docs = spark.sql("""SELECT doc_id, string(raw) AS text
           FROM VALUES (1, X'61FF'), (2, X'61FE'), (3, X'61FF') AS t(doc_id, raw)""")
    assert to_sorted_tuples(find_exact_duplicates(docs), "doc_id", "keep_id") == [
        (1, 3),
        (2, 2),
        (3, 3),
    ]


def test_edge_case_rows(odd_docs):
    actual = to_sorted_tuples(
        find_exact_duplicates(odd_docs), "doc_id", "keep_id", "group_size", "kept"
    )
    unique_rows = [(n, n, 1, True) for n in (3, 4, 6, None, -(2**63), 2**63 - 1)]
    empty_rows = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    duplicate_rows = [
        (5, 5, 2, True),
        (5, 5, 2, False),
        (6, 6, 2, True),
        (None, 6, 2, False),
    ]
    assert actual == sort_rows(unique_rows + empty_rows + duplicate_rows)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_drop_exact_duplicates_preserves_all_columns(
    odd_docs, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected = [
        (*row, "own kept")
        for n, row in enumerate(EDGE_CASE_ROWS)
        if n not in (0, 5, 8, 10)
    ]
    assert to_sorted_tuples(
        deduped_df, "doc_id", "text", "source", "kept"
    ) == sort_rows(expected)


def test_heavily_duplicated_row_is_kept_once(spark):
    docs = spark.range(250_001).selectExpr(
        "bigint(NULL) AS doc_id", "string(NULL) AS text"
    )
    counts_df = find_exact_duplicates(docs).groupBy("kept", "group_size").count()
    assert to_sorted_tuples(counts_df) == [
        (False, 250_001, 250_000),
        (True, 250_001, 1),
    ]


def test_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).count() == 0
