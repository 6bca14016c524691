"""Tests for model accuracy on held-out data and behaviour with little training data."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from ledgerpulse.models import categories, intent, peer_groups, propensity
from ledgerpulse.models.storage import load_model
from ledgerpulse.queries import models
from ledgerpulse.queries.models import TRAIN_BEFORE
from ledgerpulse.sinks.tables import read_table
from ledgerpulse.sources.landed import LandedFeeds
from ledgerpulse.sources.schemas import CUSTOMERS, TRANSACTIONS
from tests.support.bank import START, BankDataBuilder
from tests.support.compare import assert_same_rows, connect_duckdb, collect_as_dicts


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path to a dataset of about 1,000 customers, enough per label to measure quality."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def feeds(spark, large_dir):
    return LandedFeeds(spark, large_dir)


def test_intent_classifier_meets_macro_recall_threshold(spark, feeds, tmp_path):
    matches_by_label = defaultdict(list)
    for row in collect_as_dicts(
        intent.classify_intents(feeds, TRAIN_BEFORE, str(tmp_path))
    ):
        assert 0 <= row["confidence"] <= 1
        matches_by_label[row["label"]].append(row["intent_class"] == row["label"])
    recalls = {label: np.mean(matches) for label, matches in matches_by_label.items()}
    assert len(recalls) == 5 and np.mean(list(recalls.values())) > 0.75, recalls
    reported = read_table(spark, f"{tmp_path}/recall").collect()
    assert {row.label: row.recall for row in reported} == pytest.approx(recalls)


def test_predicts_categories_from_descriptions(spark, feeds, tmp_path):
    rows = collect_as_dicts(
        categories.predict_categories(feeds[TRANSACTIONS], TRAIN_BEFORE, str(tmp_path))
    )
    assert all(row["predicted_category"] for row in rows)
    accuracy = np.mean(
        [row["predicted_category"] == row["label"] for row in rows if row["label"]]
    )
    assert accuracy > 0.8
    assert read_table(spark, f"{tmp_path}/accuracy").first().accuracy == pytest.approx(
        accuracy
    )


def test_category_model_handles_uppercase_unicode_and_long_descriptions(
    spark, tmp_path
):
    bank = BankDataBuilder()
    train_ts = TRAIN_BEFORE - timedelta(days=1)
    for text, category in [
        ("Forno", "groceries"),
        ("药房", "health"),
        ("Trattoria", "dining"),
    ] * 3:
        bank.pay("c", -5, at=train_ts, description=text, merchant_category=category)
    cases = {
        "FORNO": "groceries",
        "药房 7": "health",
        "1 " * 10_000 + "trattoria": "dining",
    }
    expected = {
        bank.pay(
            "c", -5, at=TRAIN_BEFORE, description=text, merchant_category="wrong"
        ): category
        for text, category in cases.items()
    }
    unlabelled_seq = bank.pay("c", None, at=train_ts, merchant_category="")
    rows = models.category_from_description(spark, bank.land(tmp_path)).collect()
    predicted = {row.seq: row.predicted_category for row in rows}
    assert predicted.pop(unlabelled_seq) in cases.values()
    assert predicted == expected


@pytest.mark.parametrize(
    ("learn", "figures"),
    [
        (propensity.risk_scores, propensity.RISK_FEATURES),
        (propensity.opportunity_scores, propensity.OPPORTUNITY_FEATURES),
    ],
)
def test_scores_meet_auc_threshold_on_held_out_customers(
    spark, feeds, tmp_path, learn, figures
):
    scores_df = learn(feeds, str(tmp_path))
    rows = scores_df.collect()
    positives, negatives = (
        np.array([score for _, label, score in rows if label is target])
        for target in (True, False)
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc > 0.85
    reported = read_table(spark, f"{tmp_path}/quality").first()
    assert reported.roc_auc == pytest.approx(roc_auc, abs=0.01)

    features_df = propensity.with_model_features(
        scores_df.select("customer_id"), feeds, figures
    )
    rescored_df = propensity.score(
        features_df, load_model(spark, f"{tmp_path}/model"), "score"
    )
    assert rescored_df.where("score BETWEEN 0 AND 1").count() == len(rows)


def test_peer_groups_are_converged_compact_and_deterministic(
    feeds, large_dir, tmp_path
):
    members_df = peer_groups.peer_groups(feeds[TRANSACTIONS], f"{tmp_path}/first")
    repartitioned_df = feeds[TRANSACTIONS].repartition(5)
    assert_same_rows(
        members_df, peer_groups.peer_groups(repartitioned_df, f"{tmp_path}/second")
    )

    spend_sql = """SELECT customer_id, merchant_category, -amount::DOUBLE AS spent
                  FROM bank_transactions
                  WHERE amount < 0 AND merchant_category NOT IN
                      ('', 'internal_transfer', 'salary_income', 'b2b_transfer', 'investment')"""
    spend_pdf = connect_duckdb(large_dir).execute(spend_sql).df()
    pivoted = spend_pdf.pivot_table(
        "spent", "customer_id", "merchant_category", "sum", fill_value=0
    )
    shares = pivoted.div(pivoted.sum(axis=1), axis=0).to_numpy()
    actual = (
        members_df.toArrow().to_pandas().set_index("customer_id").loc[pivoted.index]
    )
    centroids = np.array([shares[actual.cluster == k].mean(axis=0) for k in range(8)])
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(shares)), actual.cluster]
    assert actual.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances - distances.min(axis=1) <= 0.001) >= 0.98
    assert (assigned_distances**2).sum() <= 0.6 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_category_model_supports_high_cardinality_labels(spark, tmp_path):
    bank, expected = BankDataBuilder(), {}
    labels = ["".join(letters) for letters in product("abcdefghijklmn", repeat=3)]
    for label in labels:
        bank.pay(
            "c",
            -5,
            at=START - timedelta(days=9),
            description=label,
            merchant_category=label,
        )
    for label in labels[::100]:
        expected[bank.pay("c", -5, at=START, description=label)] = label
    rows = models.category_from_description(spark, bank.land(tmp_path)).collect()
    assert (
        len(labels) > 2500
        and {row.seq: row.predicted_category for row in rows} == expected
    )


def test_clustering_supports_high_cardinality_categories(spark, tmp_path):
    bank = BankDataBuilder()
    rng = np.random.default_rng(1)
    spend = np.zeros((300, 12_020))
    for customer, row in enumerate(spend):
        row[40 * customer : 40 * customer + 40] = 1
        row[12_000 + rng.choice(20, 3)] = rng.integers(1, 9, 3)
        for category in np.flatnonzero(row):
            bank.pay(f"{customer:03}", -row[category], merchant_category=str(category))
    actual = (
        models.spend_mix_clusters(spark, bank.land(tmp_path))
        .sort("customer_id")
        .toArrow()
    )
    shares = spend / spend.sum(axis=1, keepdims=True)
    cluster_ids = actual["cluster"].to_numpy()
    centroids = [shares[cluster_ids == k].mean(axis=0) for k in range(8)]
    distances = np.array(
        [np.linalg.norm(shares - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[cluster_ids, np.arange(300)]
    assert actual["distance"].to_numpy() == pytest.approx(assigned_distances, abs=1e-7)
    assert np.mean(assigned_distances - distances.min(axis=0) <= 0.001) >= 0.98


def test_models_return_defaults_for_single_customer_without_training_data(
    spark, tmp_path
):
    bank = BankDataBuilder()
    bank.add(
        CUSTOMERS, customer_id="c", segment="pmi", pattern_type="pmi_deterioration"
    )
    bank.pay("c", -5, merchant_category="dining", pattern_phase="cash_stress")
    input_dir = bank.land(tmp_path)
    assert models.intent_classifier(spark, input_dir).first().intent_class == "ordinary"
    assert (
        models.category_from_description(spark, input_dir).first().predicted_category
        is None
    )
    assert models.risk_score_model(spark, input_dir).collect() == [("c", True, 0.5)]
    assert models.opportunity_score_model(spark, input_dir).collect() == [
        ("c", False, 0.5)
    ]
    assert models.spend_mix_clusters(spark, input_dir).collect() == [("c", 5, 0, 0.0)]


def test_risk_model_trains_in_session_with_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), count("*")).collect()
    bank = BankDataBuilder()
    for i in range(40):
        pattern = "pmi_deterioration" if i % 2 else "ordinary"
        bank.add(CUSTOMERS, customer_id=str(i), segment="pmi", pattern_type=pattern)
        bank.loan(str(i), credit_line_usage_pct=i / 4 + 70 * (i % 2))
    feeds = LandedFeeds(spark, bank.land(tmp_path / "input"))
    scores_df = propensity.risk_scores(feeds, f"{tmp_path}/output")
    assert [(row.risk_score > 0.5) == row.label for row in scores_df.collect()] == [
        True
    ] * 40

    model = load_model(spark, f"{tmp_path}/output/model")
    features_df = propensity.with_model_features(
        scores_df.select("customer_id"), feeds, propensity.RISK_FEATURES
    )
    for row in model.transform(propensity.score(features_df, model, "score")).collect():
        assert row.score == pytest.approx(row.probability[1], abs=1e-12)
