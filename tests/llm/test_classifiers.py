"""Tests for the toxicity and quality classifiers. All sentences and labels here are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from ledgerpulse.llm import labelled, quality, queries, toxicity
from ledgerpulse.llm.features import deduplicate_pairs, iter_token_blocks
from ledgerpulse.llm.labelled import SamplingConfig
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    table,
    to_sorted_tuples,
)

LABEL_SCHEMA = "doc_id long, label int"
IDENTITY_TERMS = ("gay", "muslim", "deaf")


def fit_classifier(spark, classifier, examples, *fit_args):
    docs_df = table(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels_df = table(
        spark, [(n, label) for n, (_, label) in enumerate(examples)], LABEL_SCHEMA
    )
    return classifier.fit(docs_df, labels_df, *fit_args)


@pytest.fixture(scope="module")
def biased_examples():
    """Build examples where identity terms occur mostly in toxic texts and some insults are unique."""
    rng, examples = random.Random(1), []
    for n in range(600):
        group = rng.choice(
            IDENTITY_TERMS if n % 3 == 0 or n % 50 == 1 else ("tall", "new", "young")
        )
        insult = rng.choice(["an idiot", "a moron", f"a {n}x"])
        ending = (
            insult
            if n % 3 == 0
            else rng.choice(["an engineer", "a teacher", f"a {n}y"])
        )
        examples.append((f"My {group} neighbour is {ending}.", int(n % 3 == 0)))
    return examples


@pytest.fixture(scope="module")
def fair_model(spark, biased_examples):
    return fit_classifier(spark, toxicity, biased_examples)


def test_swaps_identity_terms_within_category():
    texts = pa.array(["A Gay man, a gay manager", "No groups here"])
    terms = (("gay", "straight"), ("man", "woman"))
    swapped = toxicity.swap_identities(texts, 0, terms).to_pylist()
    assert swapped == ["A straight woman, a straight manager", "No groups here"]


def test_pairing_removes_false_positives_on_neutral_mentions(
    spark, biased_examples, fair_model
):
    baseline_model = fit_classifier(
        spark, toxicity, biased_examples, toxicity.Training(pairing=0)
    )
    neutral = pa.array(
        [f"My {group} colleague is a nurse." for group in IDENTITY_TERMS]
    )
    abusive = pa.array(
        [f"My {group} colleague is an IDIOT!" for group in (*IDENTITY_TERMS, "new")]
    )
    assert (baseline_model.probabilities(neutral) >= toxicity.THRESHOLD).all()
    assert (fair_model.probabilities(neutral) < toxicity.THRESHOLD).all()
    assert (fair_model.probabilities(abusive) > 0.9).all()


def test_detects_toxicity_at_end_of_long_text(fair_model):
    clean_score, abusive_score = fair_model.probabilities(
        pa.array([LONG_TEXT, LONG_TEXT + " “Moron”…"])
    )
    assert clean_score < toxicity.THRESHOLD < abusive_score


def reference_tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+|\n+|(?:[^\w\s]|_)+", text)


def plain_word_features(text: str) -> set:
    words = [
        token.encode() for token in reference_tokenize(text.lower()) if token.isalnum()
    ]
    counts = Counter(
        (n, word[:n]) for word in words for n in (4, 5, 6, 7, 8) if len(word) >= n
    )
    counts.update(("whole", word) for word in words)
    return {
        *counts,
        *(("again", feature) for feature, count in counts.items() if count > 1),
    }


def plain_ngram_features(text: str) -> set:
    tokens = reference_tokenize(text)
    shapes = []
    last_word = None
    for token in tokens:
        word_shape = tuple(
            (c.isdigit(), c.isascii() and c.isupper()) for c in (token[0], token[-1])
        )
        shapes.append(
            token
            if not token.isalnum()
            else "again" if token == last_word else word_shape
        )
        last_word = token if token.isalnum() else last_word
    return {
        (kind, *items[start : start + size])
        for kind, items, max_size in (("token", tokens, 2), ("shape", shapes, 4))
        for size in range(1, max_size + 1)
        for start in range(len(items) - size + 1)
    }


@pytest.mark.parametrize(
    ("extract", "plain"),
    [
        (toxicity._extract_word_features, plain_word_features),
        (quality._extract_ngram_features, plain_ngram_features),
    ],
)
def test_pairwise_feature_overlap_matches_reference(extract, plain):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "ab",
        "7",
        "é",
        "idiot",
        "x" * 13,
        " ",
        " ",
        "\n",
        ",",
        "!?",
        "…",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(60)]
    rows, features = deduplicate_pairs(extract(pa.array(texts)))
    actual = [set(features[rows == n]) for n in range(60)]
    expected = list(map(plain, texts))
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (actual, expected)]
    assert overlaps[0] == overlaps[1]


def test_long_token_hash_depends_on_every_byte():
    words = ["a" * 70, *("a" * n + "b" + "a" * (69 - n) for n in range(70))]
    (tokens,) = iter_token_blocks(pa.array([" ".join(words)]))
    assert len(set(tokens.hashes)) == len(words)


def test_toxicity_fit_reaches_global_optimum_with_small_working_set(spark):
    rng = np.random.default_rng(1)
    words = ["gay", *(f"w{n}" for n in range(9))]
    features = (rng.random((400, len(words))) < 0.3).astype(float)
    labels = (features[:, :5].sum(axis=1) + rng.normal(0, 0.7, 400) > 2).astype(int)
    examples = [
        (" ".join(np.compress(row, words)), int(label))
        for row, label in zip(features, labels)
    ]
    options = dict(
        pairing=0.05, swaps=1, identity_terms=(("gay", "bi"),), features_per_pass=2
    )
    model = fit_classifier(spark, toxicity, examples, toxicity.Training(**options))

    def log_likelihood(y):
        return sum(n * np.log(n / len(y)) for n in (y.sum(), len(y) - y.sum()))

    split_log_likelihoods = [
        log_likelihood(labels[column == 1]) + log_likelihood(labels[column == 0])
        for column in features.T
    ]
    l1_penalties = 6 / np.clip(
        np.array(split_log_likelihoods) - log_likelihood(labels), 1e-6, 100
    )
    l1_penalties[labels @ features <= labels.mean() * features.sum(axis=0)] = np.inf
    weights, bias = np.zeros(len(words)), 0.0
    for _ in range(5000):
        errors = 1 / (1 + np.exp(-np.append(features @ weights, 0) - bias)) - np.append(
            labels, 0.1
        )
        gradient = errors[:-1] @ features + l1_penalties
        gradient[0] += 2 * 0.05 * features[:, 0].sum() * weights[0]
        weights = np.maximum(weights - gradient / 200, 0)
        bias = bias - errors.sum() / 200
    assert len(model.weights) == np.count_nonzero(weights) > 4
    actual_logits = model.logits(pa.array([text for text, _ in examples]))
    assert actual_logits == pytest.approx(features @ weights + bias, abs=1e-3)


def test_nbsvm_matches_dense_reference_solver():
    rng = np.random.default_rng(1)
    features = rng.random((120, 12)) < 0.4
    labels = features[:, :4].sum(axis=1) + rng.normal(0, 0.5, 120) > 1.5
    pos_counts, neg_counts = (
        1 + features[mask].sum(axis=0) for mask in (labels, ~labels)
    )
    scaled = features * np.log(
        pos_counts / pos_counts.sum() * neg_counts.sum() / neg_counts
    )
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12)
    signed = np.column_stack([scaled, np.ones(120)]) * (2 * labels[:, None] - 1)
    duals = np.zeros(120)
    for _ in range(50_000):
        duals = np.clip(duals + (1 - signed @ (duals @ signed)) / 100, 0, 1)

    matrix = pa.array([np.flatnonzero(row) for row in features])
    model = quality.fit_nbsvm(
        matrix, labels, 12, quality.TrainingConfig(1, 1, 1e-7, 5000)
    )
    assert [*model.weights, model.bias] == pytest.approx(duals @ signed, abs=1e-3)


def test_nbsvm_matches_analytical_solution():
    # Each example has a single feature, so x is 1 or -1 and the maximum-margin weights are 1.
    matrix = pa.array([[0], [0], [1], [1]])
    labels = np.array([True, True, False, False])
    config = quality.TrainingConfig(cost=100, tolerance=1e-9, max_epochs=1000)
    model = quality.fit_nbsvm(matrix, labels, 2, config)
    assert model.ratios == pytest.approx([np.log(3), -np.log(3)])
    assert [*model.weights, model.bias] == pytest.approx([1, 1, 0], abs=1e-6)
    soft_margin_model = quality.fit_nbsvm(matrix, labels, 2, replace(config, cost=0.1))
    assert soft_margin_model.weights == pytest.approx(
        [0.2, 0.2]
    ), "every dual variable stops at the cost"


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.93),
        (queries.quality_scores, "quality", 0.98),
    ],
)
def test_balanced_accuracy_on_held_out_documents(spark, data_root, query, label, least):
    data_dir = str(data_root / "sf0.1")
    scores = query(spark, data_dir).toArrow().to_pandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    assert len(scores) == queries.read_table(spark, data_dir, "documents").count()
    labels = queries.read_table(spark, data_dir, "labels").toArrow().to_pandas()
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() > least


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, small_dir, tmp_path, query
):
    scores_df = query(spark, small_dir)
    docs_df, labels_df = (
        queries.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flip_exprs = {
        name: expr(f"IF(held_out, 1 - {name}, {name})") for name in ("toxic", "quality")
    }
    flipped_df = (
        labels_df.join(scores_df, "doc_id")
        .withColumns(flip_exprs)
        .select(labels_df.columns)
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_sorted_tuples(query(spark, str(tmp_path))) == to_sorted_tuples(scores_df)


def test_training_set_respects_sampling_limits(spark):
    docs_df = table(spark, [(n, "text") for n in range(500)])
    labels_df = table(spark, [(n, n % 2) for n in range(500)], LABEL_SCHEMA)
    sizes = []
    for config in (
        SamplingConfig(max_rows=40),
        SamplingConfig(max_rows=40, max_entries=31),
    ):
        texts = labelled.sample_labelled_texts(docs_df, labels_df, config)
        examples = labelled.collect_examples(
            texts,
            lambda batch: [pa.array([[1, 2, 3]] * len(batch))],
            ["columns"],
            config,
        )
        sizes.append(examples.num_rows)
    assert sizes == [40, 10]


@pytest.mark.parametrize("classifier", [toxicity, quality])
def test_fits_and_scores_edge_case_rows(spark, odd_docs, classifier):
    labels = [
        (1, 0),
        (2, None),
        (3, 7),
        (4, 0),
        (5, 1),
        (5, 0),
        (6, 1),
        (None, 1),
        (2**63 - 1, 0),
    ]
    model = classifier.fit(odd_docs, table(spark, labels, LABEL_SCHEMA))
    scored_df = classifier.score(odd_docs, model)
    assert set(scored_df.columns) == set(odd_docs.columns)
    per_row_scores = [
        model.probabilities(pa.array([text or ""]))[0].item()
        for _, text, _ in EDGE_CASE_ROWS
    ]
    assert all(0 < score < 1 for score in per_row_scores)
    expected = [
        (row[0], score, "own label")
        for row, score in zip(EDGE_CASE_ROWS, per_row_scores)
    ]
    assert to_sorted_tuples(scored_df, "doc_id", "score", "label") == sort_rows(
        expected
    )


@pytest.mark.parametrize(("classifier", "default"), [(toxicity, 0.1), (quality, 0.5)])
def test_empty_tables(spark, no_docs, classifier, default):
    model = classifier.fit(no_docs, table(spark, [], LABEL_SCHEMA))
    assert classifier.score(no_docs, model).collect() == []
    assert model.probabilities(pa.array(["some text", ""])) == pytest.approx(
        [default] * 2
    )
