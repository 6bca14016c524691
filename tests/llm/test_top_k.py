"""Tests for exact top-k search."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col

from ledgerpulse.llm import queries
from ledgerpulse.llm.top_k import TilingConfig, quantise, top_k
from tests.llm import brute_force
from tests.llm.corpus import (
    sort_rows,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, connect_duckdb

INTEGER_VECTOR_SCHEMA = "vec_id long, vector array<long>"


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir).sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    )
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(shard_components=30, tile_scores=25, fan_in=3)],
)
def test_breaks_ties_by_smaller_id_regardless_of_tiling(spark, tiling):
    rng = random.Random(1)
    vectors = {
        n: [1, 1, 1] if n % 3 else rng.choices([-1, 0, 1], k=3) for n in range(-99, 300)
    }
    query_vectors = {n: vector for n, vector in vectors.items() if n % 7 == 0}
    input_dfs = (
        table(spark, side.items(), INTEGER_VECTOR_SCHEMA)
        for side in (query_vectors, vectors)
    )
    assert to_sorted_tuples(top_k(*input_dfs, 5, tiling=tiling)) == sort_rows(
        brute_force.top_k(query_vectors, vectors, 5)
    )


@pytest.mark.parametrize("size", [2**28, 2**31])
def test_large_integers_are_not_rounded(spark, size):
    vectors = {n: [size + n % 5, n - size, 1] for n in range(30)} | {
        30: [size, size, 1]
    }
    query_vectors = {30: [size - 1, size - 3, 7]}
    input_dfs = (
        table(spark, side.items(), INTEGER_VECTOR_SCHEMA)
        for side in (query_vectors, vectors)
    )
    result_df = top_k(*input_dfs, 40, exclude_own=False)
    assert to_sorted_tuples(result_df) == sort_rows(
        brute_force.top_k(query_vectors, vectors, 40, exclude_own=False)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (2, [0.75]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (8, [3e38, 0.0]),
        (None, [9.0, 9.0]),
    ]
    float_df = with_conflicting_columns(
        table(spark, rows, "vec_id long, vector array<float>")
    )
    quantised_df = float_df.withColumn("vector", quantise(col("vector")))
    actual = to_sorted_tuples(
        top_k(quantised_df.filter("vec_id IN (1, 4, 6)"), quantised_df, 5)
    )
    assert actual == [(1, 1, 8, 2**63 - 1), (1, 2, 2, 256 * 128), (1, 3, 3, 0)]
    unquantised_df = float_df.filter("vec_id != 8")
    assert to_sorted_tuples(
        top_k(unquantised_df.filter("vec_id = 2"), unquantised_df, 5)
    ) == [(2, 1, 1, 0.5), (2, 2, 3, 0.0)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = table(spark, [], INTEGER_VECTOR_SCHEMA)
    single_df = table(spark, [(1, [1])], INTEGER_VECTOR_SCHEMA)
    assert [
        top_k(a, b, 3).count()
        for a, b in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    ] == [0, 0, 0]
