"""Tests that processing long texts in chunks bounds memory without changing results."""

from __future__ import annotations

import os
import random
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ledgerpulse.llm import (
    batches,
    bpe,
    features,
    language_model,
    line_dedup,
    quality,
    toxicity,
)
from ledgerpulse.llm.bpe_rules import BpeRules
from ledgerpulse.llm.log_bilinear import LogBilinear
from ledgerpulse.llm.transducer import compile_transducer
from tests.llm.corpus import LONG_TEXT, generate_text

STEPS = [
    "toxicity",
    "quality",
    "lines",
    "paragraphs",
    "scores",
    "word_bpe_49k",
    "byte_bpe_50k",
]
POOLS = []
"""Keeps Arrow memory pools alive, since a pool must outlive all of its allocations."""


@pytest.fixture(params=STEPS)
def step(request, tmp_path, monkeypatch):
    """Return each operator's per-batch logic as a function from texts to output columns."""

    def to_record_batch(texts: pa.Array) -> pa.RecordBatch:
        key_columns = dict.fromkeys(
            ["doc_id", "key_id", "key_hash", "rank"], range(len(texts))
        )
        return pa.record_batch({"text": texts, **key_columns})

    if "bpe" in request.param:
        rules = BpeRules(
            Path(os.environ["TOKENIZER_DIR"], f"{request.param}.json").read_text()
        )
        (tmp_path / "lexicon").write_bytes(compile_transducer({}))
        monkeypatch.setattr(bpe.SparkFiles, "get", lambda name: str(tmp_path / name))
        return lambda texts: [
            bpe._encode_texts(texts, bpe.Codec(SimpleNamespace(value=rules), "lexicon"))
        ]
    if request.param == "scores":
        words, suffixes = (
            pa.array(values, pa.large_binary()) for values in ([b"ba", b"x"], [b"ada"])
        )
        vocabulary = language_model.Vocabulary(
            words, np.array([9, 4]), 1, suffixes, np.full(4, 10)
        )
        network = LogBilinear.untrained(
            vocabulary.mass / vocabulary.mass.sum(), 4, seed=0
        )
        return lambda texts: language_model._compute_partial_scores(
            to_record_batch(texts), vocabulary, network
        )
    if request.param in ("lines", "paragraphs"):
        config = line_dedup.DedupUnitConfig(paragraphs=request.param == "paragraphs")
        return lambda texts: line_dedup._hash_units(to_record_batch(texts), config)
    extractors = {
        "toxicity": toxicity._extract_word_features,
        "quality": quality._extract_ngram_features,
    }
    return features.HashedFeatures(extractors[request.param], 19).indicators


def test_small_chunk_sizes_do_not_change_results(step, monkeypatch):
    rng = random.Random(1)
    separators = [" "] * 9 + [
        "\n\n",
        "  ",
        " \n",
        ", ",
        " ! ? . ",
        "\xa0 ",
        "\N{EM SPACE}\n",
        "。\n",
    ]
    words = [*generate_text(1, 6).split(), "ba", "X", "we're"]
    texts = pa.array(
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(size))
        for size in (0, 300, 1, 0, 120)
    )
    baseline = step(texts)
    monkeypatch.setattr(batches, "PIECE_BYTES", 1)
    monkeypatch.setattr(batches.blocks, "__defaults__", (9,))
    monkeypatch.setattr(features, "_UNSORTED_PAIRS", 5)
    monkeypatch.setattr(line_dedup, "_PASSAGES_PER_BLOCK", 7)
    monkeypatch.setattr(language_model, "_BLOCK_TOKENS", 11)
    assert len(list(batches.blocks(texts))) > 200
    for actual, expected in zip(step(texts), baseline, strict=True):
        is_float = isinstance(expected, np.ndarray) and expected.dtype == float
        assert actual.tolist() == (
            pytest.approx(expected) if is_float else expected.tolist()
        )


def test_peak_memory_is_bounded_for_30_mb_text(step):
    texts = pa.array([f"{LONG_TEXT[:100_000]}\n" * 270])
    assert texts.nbytes > 30_000_000
    pool = pa.proxy_memory_pool(default_pool := pa.default_memory_pool())
    POOLS.append(pool)
    pa.set_memory_pool(pool)
    tracemalloc.start()
    try:
        step(texts)
        peak = tracemalloc.get_traced_memory()[1] + pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)
    assert peak < 9 * texts.nbytes


def test_training_passages_cover_each_trigram_once(monkeypatch):
    monkeypatch.setattr(language_model, "_PASSAGE_TOKENS", 4)
    words = pa.array([b"a", b"b", b"c"], pa.large_binary())
    vocabulary = language_model.Vocabulary(words, np.ones(3), 3, words[:0], np.ones(5))
    texts = pa.array(["a b c x a", "", "c b a", "b " * 9])
    batch = pa.record_batch({"draw": range(4), "text": texts})
    *_, passages = language_model._split_passages(batch, vocabulary)
    (trigrams,) = language_model._iter_trigram_blocks(
        passages.to_pylist(), vocabulary.unit_type
    )
    assert (
        len(passages) == 7
        and trigrams.tolist() == vocabulary.tokenise(texts).trigrams.tolist()
    )
