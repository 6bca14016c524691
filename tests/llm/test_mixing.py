"""Tests for temperature-based source mixing: the exponent, weights and sampling schedule."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from ledgerpulse.llm import queries
from ledgerpulse.llm.mixing import (
    MixtureConfig,
    mix_sources,
    build_mixture_schedule,
    compute_source_weights,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    sort_rows,
    table,
    to_sorted_tuples,
)

SOURCE_SIZES = {"web": 900, "books": 90, "code": 10}


def entropy(weights) -> float:
    return -np.sum(weights * np.log2(weights))


@pytest.fixture(scope="module")
def weigh(spark):
    totals_df = table(
        spark, [(1000 * size,) for size in SOURCE_SIZES.values()], "source_tokens long"
    )
    return (
        lambda **kwargs: compute_source_weights(totals_df, MixtureConfig(**kwargs))
        .toArrow()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def docs(spark):
    sources = Counter(SOURCE_SIZES).elements()
    rows = [(n, "w " * (5 + n % 11), source) for n, source in enumerate(sources)]
    return table(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def schedule(docs):
    return (
        build_mixture_schedule(docs, MixtureConfig(budget_tokens=6000))
        .toArrow()
        .to_pandas()
    )


def test_weights_are_temperature_scaled_to_target_entropy(weigh):
    result = weigh(target_entropy=1.2, max_epochs=100)
    scaled_tokens = result.source_tokens**result.exponent
    assert result.weight.to_numpy() == pytest.approx(
        scaled_tokens / scaled_tokens.sum()
    )
    assert entropy(result.weight) == pytest.approx(1.2, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy(weigh):
    result = weigh(evenness=1, max_epochs=2.5)
    assert (result.weight * 1_000_000 / result.source_tokens).max() == pytest.approx(
        2.5, abs=1e-5
    )
    assert (result.quota <= 2.5 * result.source_tokens).all()
    with pytest.raises(ValueError, match="epochs"):
        weigh(budget_tokens=5_000_000)


def test_evenness_bounds_give_proportional_and_uniform_weights(weigh):
    proportional = weigh(evenness=0)
    assert proportional.quota.tolist() == proportional.source_tokens.tolist()
    assert weigh(evenness=1, max_epochs=100).weight.tolist() == pytest.approx(
        [1 / 3] * 3, abs=1e-5
    )


def test_quotas_are_met_with_full_epochs_and_one_partial_epoch(schedule):
    assert schedule.n_tokens.sum() == pytest.approx(6000, abs=3 * 8)
    for source, rows in schedule.groupby("source"):
        assert abs(rows.n_tokens.sum() - rows.quota.iloc[0]) <= 8
        assert not rows.duplicated(["doc_id", "epoch"]).any()
        assert (rows.groupby("epoch").size().iloc[:-1] == SOURCE_SIZES[source]).all()
    assert schedule.epoch.max() == 3


def spark_xxhash64(*values: bytes) -> int:
    """Reproduce Spark's multi-column ``xxhash64``, where each hash seeds the next."""
    digest = 42
    for value in values:
        digest = xxh64_intdigest(value, digest)
    return int.from_bytes(digest.to_bytes(8), signed=True)


def test_schedule_matches_reference_block_shuffle(docs, schedule):
    rows = docs.collect()
    seed = bytes(4)
    expected = []
    sizes = np.array(
        [sum(len(r.text.split()) for r in rows if r.source == s) for s in SOURCE_SIZES]
    )
    target_entropy = 0.25 * entropy(sizes / sizes.sum()) + 0.75 * math.log2(
        len(SOURCE_SIZES)
    )
    low, high = 0.0, 1.0
    for _ in range(50):
        exponent = (low + high) / 2
        weights = sizes**exponent / (sizes**exponent).sum()
        too_uniform = (
            entropy(weights) >= target_entropy or (6000 * weights / sizes).max() > 4
        )
        low, high = (exponent, high) if too_uniform else (low, exponent)
    for source, quota in zip(SOURCE_SIZES, np.round(6000 * weights)):
        candidates, tokens_read = [], 0
        for row in (row for row in rows if row.source == source):
            row_hash = spark_xxhash64(
                seed, row.doc_id.to_bytes(8, "little"), row.text.encode()
            )
            block = (row_hash % (math.isqrt(len(rows)) + 1)).to_bytes(8, "little")
            for epoch in range(4):
                block_sort_key = spark_xxhash64(
                    seed, f"={source}".encode(), epoch.to_bytes(4, "little"), block
                )
                candidates.append(
                    (epoch, block_sort_key, row_hash, row.doc_id, len(row.text.split()))
                )
        for epoch, _, _, doc_id, n_tokens in sorted(candidates):
            if tokens_read + n_tokens / 2 < quota:
                expected.append((doc_id, epoch, (tokens_read + n_tokens / 2) / quota))
            tokens_read += n_tokens
    assert sorted(zip(schedule.doc_id, schedule.epoch, schedule.position)) == sorted(
        expected
    )


def test_blocks_are_contiguous_and_reshuffled_each_epoch(schedule):
    books = schedule[schedule.source == "books"].sort_values("position")
    block_starts = books[(books.block.diff() != 0) | (books.epoch.diff() != 0)]
    assert not block_starts.duplicated(["epoch", "block"]).any()
    first_epoch, second_epoch = (
        block_starts.block[block_starts.epoch == n].tolist() for n in (0, 1)
    )
    assert first_epoch[: len(second_epoch)] != second_epoch


def test_first_half_of_schedule_matches_source_weights(schedule):
    first_half = schedule[schedule.position < 0.5].groupby("source")
    shares = first_half.n_tokens.sum() / 3000
    assert shares.tolist() == pytest.approx(first_half.weight.max().tolist(), abs=0.01)


def test_sample_depends_on_seed_but_not_partitioning(docs, schedule):
    repartitioned_df = mix_sources(
        docs.repartition(7), MixtureConfig(budget_tokens=6000)
    )
    reseeded_df = mix_sources(docs, MixtureConfig(budget_tokens=6000, seed=1))
    sampled_ids = sort_rows(zip(schedule.doc_id.tolist()))
    assert (
        to_sorted_tuples(repartitioned_df, "doc_id")
        == sampled_ids
        != to_sorted_tuples(reseeded_df, "doc_id")
    )


def test_query_preserves_token_count_and_uses_no_python_udfs(
    spark, small_dir, small_texts
):
    mixed_df = queries.source_mixture(spark, small_dir)
    total_words = sum(len(text.split()) for text in small_texts.values())
    assert mixed_df.agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        total_words, rel=0.05
    )
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_edge_case_rows(odd_docs):
    mixed_df = mix_sources(odd_docs, MixtureConfig(evenness=0))
    assert mixed_df.columns == odd_docs.columns
    assert set(mixed_df.dtypes) - set(odd_docs.dtypes) == {
        ("epoch", "int"),
        ("position", "double"),
    }
    expected = [
        (*row, 0, "own block") for row in EDGE_CASE_ROWS if (row[1] or "").strip()
    ]
    assert to_sorted_tuples(
        mixed_df, "doc_id", "text", "source", "epoch", "block"
    ) == sort_rows(expected)


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, "same", "web", n) for n in range(20)]
    schema = f"{DOCUMENT_SCHEMA}, note int"
    forward, backward = (
        to_sorted_tuples(
            mix_sources(
                table(spark, input_rows, schema), MixtureConfig(budget_tokens=7)
            ),
            "note",
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward and len(forward) == 7


def test_null_source_gets_quota_with_custom_token_count(odd_docs):
    schedule_df = build_mixture_schedule(
        odd_docs, MixtureConfig(evenness=1, budget_tokens=12), tokens=lit(1)
    )
    assert Counter(to_sorted_tuples(schedule_df, "source")) == {
        ("web",): 4,
        ("books",): 4,
        (None,): 4,
    }


def test_empty_input(no_docs):
    assert build_mixture_schedule(no_docs).count() == 0
