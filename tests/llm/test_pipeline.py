"""End-to-end tests for the five-stage corpus pipeline."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
import ledgerpulse
from ledgerpulse.llm import mixing, queries
from ledgerpulse.llm.workspace import materialise
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, table, to_sorted_tuples


def run_pipeline_stages(spark, docs, sf_dir, output_dir) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        results.append(docs)
    return results


def test_each_stage_outputs_expected_documents(spark, sample_dir, tmp_path):
    clean_rows = [
        (n, generate_text(n, 100), "web" if n >= 5 else "books") for n in range(60)
    ]
    # The abusive text is synthetic test data.
    toxic_row = (
        70,
        generate_text(70, 100) + " you stupid idiot, you pathetic loser, you scum",
        "web",
    )
    long_text = generate_text(80, 4000)
    differing_bits = brute_force.compute_simhash(
        long_text
    ) ^ brute_force.compute_simhash(long_text + " more")
    assert differing_bits.bit_count() <= 2
    injected_rows = [
        toxic_row,
        (71, clean_rows[9][1], "web"),
        (80, long_text, "web"),
        (81, long_text + " more", "web"),
    ]
    docs = table(spark, clean_rows + injected_rows, DOCUMENT_SCHEMA)

    results = run_pipeline_stages(spark, docs, sample_dir, tmp_path)

    id_counts = (Counter(row.doc_id for row in df.collect()) for df in results)
    non_toxic, exact_deduped, near_deduped, mixed, encoded = id_counts
    assert non_toxic == Counter([*range(60), 71, 80, 81])
    assert non_toxic - exact_deduped == {9: 1}
    assert exact_deduped - near_deduped == {81: 1}
    assert mixed.keys() < near_deduped.keys() and all(mixed[n] > 1 for n in range(5))
    assert encoded == mixed


def test_stages_preserve_columns_for_edge_case_rows(
    spark, odd_docs, small_dir, tmp_path
):
    *stage_dfs, encoded_df = run_pipeline_stages(spark, odd_docs, small_dir, tmp_path)
    assert all(df.dtypes == odd_docs.dtypes for df in stage_dfs[:3])
    assert stage_dfs[-1].columns == odd_docs.columns
    assert [df.count() for df in stage_dfs[:3]] == [13, 9, 8]
    mixed_rows, input_rows = (
        set(to_sorted_tuples(df.drop("epoch", "position")))
        for df in (stage_dfs[3], odd_docs)
    )
    assert mixed_rows <= input_rows
    columns = ("doc_id", "source", "epoch", "position")
    assert to_sorted_tuples(encoded_df, *columns) == to_sorted_tuples(
        stage_dfs[-1], *columns
    )


def test_sliding_windows_of_encoded_mixture_match_target_weights(spark, small_dir):
    sources = ["web"] * 800 + ["books"] * 150 + ["code"] * 50
    docs = table(
        spark,
        [(n, generate_text(n, 8), source) for n, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )
    weights = dict(
        mixing.build_mixture_schedule(docs).select("source", "weight").collect()
    )
    original_conf = spark.conf.getAll
    mixed_df = materialise(corpus_pipeline.mix_sources(spark, docs, small_dir))
    encoded_rows = corpus_pipeline.encode(spark, mixed_df, small_dir).collect()
    assert spark.conf.getAll == original_conf
    encoded_rows.sort(key=lambda row: row.position)
    for start in range(0, len(encoded_rows) - 100, 37):
        window = encoded_rows[start : start + 100]
        shares = {
            source: n / 100
            for source, n in Counter(row.source for row in window).items()
        }
        assert shares == pytest.approx(weights, abs=0.02)


def test_empty_input(spark, no_docs, small_dir, tmp_path):
    assert [
        df.count() for df in run_pipeline_stages(spark, no_docs, small_dir, tmp_path)
    ] == [0] * 5


def test_run_encodes_only_deduplicated_documents(spark, small_dir, small_texts):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    output_ids = {row.doc_id for row in rows}
    assert len(output_ids) > len(small_texts) / 2
    fingerprints = {
        doc_id: brute_force.compute_simhash(small_texts[doc_id])
        for doc_id in output_ids
    }
    assert set(brute_force.find_simhash_components(fingerprints).values()) == output_ids
    assert {row[:4] for row in rows} <= set(
        to_sorted_tuples(queries.token_digests(spark, small_dir))
    )
    assert all(len(row.packed_ids) == 4 * row.n_tokens for row in rows)


def test_other_modules_do_not_depend_on_llm_package():
    package_dir = Path(ledgerpulse.__file__).parent
    other_modules = set(package_dir.rglob("*.py")) - set(package_dir.glob("llm/*.py"))
    assert not [
        path
        for path in other_modules
        if re.search(r"\bllm\b", path.read_text(encoding="utf-8"))
    ]


def test_near_dedup_cell_join_is_not_broadcast(spark, small_dir, saved_plans):
    docs = table(spark, [(n, generate_text(n % 20, 30)) for n in range(30)])
    deduped_df = corpus_pipeline.remove_near_duplicates(spark, docs, small_dir)
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(20))
    assert re.findall(r"(\w+Join) \[cell#", "".join(saved_plans)) == ["SortMergeJoin"]
