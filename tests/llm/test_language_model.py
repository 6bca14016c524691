"""Tests for the log-bilinear language model and document scoring."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgerpulse.llm import language_model, queries
from ledgerpulse.llm.language_model import TrainingConfig
from ledgerpulse.llm.log_bilinear import LogBilinear
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, table, to_sorted_tuples

NOISE_DISTRIBUTION = np.array([0.4, 0.3, 0.2, 0.05, 0.05])


@pytest.fixture
def network():
    model = LogBilinear.untrained(NOISE_DISTRIBUTION, dimensions=3, seed=1)
    model.state[0] = np.random.default_rng(2).normal(0, 0.6, model.state.shape[1])
    return model


def compute_reference_scores(network, parameters, prev2, prev1):
    context, target, position, bias = network._parts(parameters)
    predicted = context[prev2] @ position[0] + context[prev1] @ position[1]
    return target @ predicted + bias + np.log(NOISE_DISTRIBUTION)


def test_probabilities_match_softmax_of_scores(network):
    trigrams = np.array(list(product(range(5), repeat=3))).T
    log_probs = network.log_probabilities(trigrams).reshape(25, 5)
    for row, (prev2, prev1) in zip(log_probs, product(range(5), repeat=2)):
        scores = compute_reference_scores(network, network.state[0], prev2, prev1)
        assert row == pytest.approx(scores - np.log(np.exp(scores).sum()), abs=1e-5)


def test_contrastive_loss_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    trigrams = rng.integers(0, 5, (3, 8))
    noise = rng.integers(0, 5, (2, 3))

    def compute_loss(parameters):
        total = 0.0
        for n, (prev2, prev1, unit_id) in enumerate(trigrams.T):
            logits = compute_reference_scores(
                network, parameters, prev2, prev1
            ) - np.log(3 * NOISE_DISTRIBUTION)
            total += (
                np.logaddexp(0, -logits[unit_id])
                + np.logaddexp(0, logits[noise[n // 4]]).sum()
            )
        return total

    params = network.state[0].astype(float)
    expected = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-5
        for step in 1e-5 * np.eye(len(params))
    ]
    assert network.gradient(trigrams, noise) == pytest.approx(expected, abs=1e-3)


def test_model_learns_word_order_and_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    cycle = [f"w{n}" for n in range(12)] * 4
    texts = [" ".join(cycle[rng.randrange(12) :][:30]) for _ in range(1200)]
    texts += ["rarely barely fairly", "rarely odd"]
    config = TrainingConfig(min_count=5, epochs=2, common_words=12, listed_words=13)
    model = language_model.fit(table(spark, enumerate(texts)), config)

    eval_texts = [" ".join(cycle[:20]), " ".join(cycle[19::-1])]
    words = [*cycle[:12], "rarely", "barely", "fairly", "odd", "unseenely", "unseen"]
    scored_df = language_model.score(
        table(spark, enumerate([*eval_texts, "", *words])), model
    )
    forward, backward, empty, *single_word_rows = scored_df.orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < 3 * forward.score

    # Divide out each one-word text's end-token probability to get the first-token distribution.
    trigrams = model.vocabulary.tokenise(pa.array(words)).trigrams
    end_probs = np.exp(model.network.log_probabilities(trigrams)[1::2])
    first_token_probs = [
        10**row.score / end_prob for row, end_prob in zip(single_word_rows, end_probs)
    ]
    assert 10**empty.score + sum(first_token_probs) == pytest.approx(1, abs=1e-5)


def test_query_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, small_dir, small_texts
):
    is_held_out = {n: zlib.crc32(str(n).encode()) % 7 == 2 for n in small_texts}
    train_texts = [text for n, text in small_texts.items() if not is_held_out[n]]
    expected = dict(
        zip(
            small_texts,
            brute_force.compute_unigram_scores(train_texts, [*small_texts.values()]),
        )
    )
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        actual = (row.n_tokens, row.n_known, row.base_score)
        assert actual == pytest.approx(expected[row.doc_id], rel=1e-11)
        assert row.held_out == is_held_out[row.doc_id]
        assert row.train_tokens == sum(
            expected[n][0] for n in expected if not is_held_out[n]
        )
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.97 * sum(
        row.base_score for row in held_out_rows
    )


def test_score_is_sum_of_token_log_probabilities(spark, small_texts):
    train_texts = [*small_texts.values()][:60]
    held_out_texts = [*small_texts.values()][60:64]
    config = TrainingConfig(common_words=40, endings=30, listed_words=500)
    model = language_model.fit(table(spark, enumerate(train_texts)), config)
    counts = Counter(
        word.encode() for text in train_texts for word in [*brute_force.words(text), ""]
    )
    common_words = [b"", *model.vocabulary.words[:40].to_pylist()]
    suffixes = model.vocabulary.endings.to_pylist()

    def get_unit_id(word: bytes) -> int:
        return (
            common_words.index(word)
            if word in common_words
            else len(common_words) + [*suffixes, word[-3:]].index(word[-3:])
        )

    mass = np.array([0] * len(common_words) + [1] * (len(suffixes) + 1))
    for word, count in counts.items():
        mass[get_unit_id(word)] += count + 1
    context, target, position, bias = model.network._parts(
        model.network.state[0].astype(float)
    )
    expected = []
    for text in held_out_texts:
        prev2, prev1, total = 0, 0, 0.0
        for word in map(str.encode, [*brute_force.words(text), ""]):
            predicted = context[prev2] @ position[0] + context[prev1] @ position[1]
            weights = np.exp(target @ predicted + bias) * mass
            unit_id = get_unit_id(word)
            total += math.log10(
                weights[unit_id] / weights.sum() * (counts[word] + 1) / mass[unit_id]
            )
            prev2, prev1 = prev1, unit_id
        expected.append(total)
    scored_df = language_model.score(
        table(spark, enumerate(held_out_texts)), model
    ).orderBy("doc_id")
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected, rel=1e-6
    )


def test_sharded_training_learns_and_scores_are_independent_of_file_layout(
    spark, sample_dir, tmp_path
):
    docs = queries.read_table(spark, sample_dir, "documents")
    scores = []
    held_out = "crc32(string(doc_id)) % 7 = 2"
    for files in (1, 2, 24):
        docs.repartition(files).write.parquet(f"{tmp_path}/{files}")
        reloaded_df = spark.read.parquet(f"{tmp_path}/{files}")
        model = language_model.fit(
            reloaded_df.filter(f"NOT {held_out}"), TrainingConfig(shard_tokens=2**16)
        )
        rows = sorted(
            language_model.score(reloaded_df.filter(held_out), model).collect()
        )
        scores.append([row.score for row in rows])
    assert scores[1] == pytest.approx(scores[0], rel=1e-6) == scores[2]
    assert sum(scores[0]) / sum(row.n_tokens for row in rows) > -3.72


def test_edge_case_rows(odd_docs):
    model = language_model.fit(
        odd_docs, TrainingConfig(common_words=20, listed_words=100)
    )
    texts = [text for _, text, _ in EDGE_CASE_ROWS]
    expected = sorted(brute_force.compute_unigram_scores(texts, texts))
    rows = language_model.score(odd_docs, model).collect()
    actual = sorted((row.n_tokens, row.n_known, row.base_score) for row in rows)
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_empty_input(spark, no_docs):
    model = language_model.fit(no_docs)
    assert language_model.score(no_docs, model).count() == 0
    scored_df = language_model.score(table(spark, [(1, "two words")]), model)
    assert to_sorted_tuples(scored_df) == [
        (1, 3, 0, 0.0, pytest.approx(3 * math.log10(0.5), abs=0.1))
    ]
