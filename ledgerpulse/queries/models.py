"""Queries that train models on the landed feeds and return predictions for unseen rows."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.models import categories, intent, peer_groups, propensity
from ledgerpulse.sinks.folders import create_scratch_folder
from ledgerpulse.sources.landed import LandedFeeds, read_landed_table
from ledgerpulse.sources.schemas import TRANSACTIONS

TRAIN_BEFORE = datetime(2025, 6, 1, tzinfo=UTC)


def spend_mix_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into eight peer groups by their share of spending per category."""
    output_path = create_scratch_folder(spark, "peer_groups").path
    return peer_groups.peer_groups(
        read_landed_table(spark, sf_dir, TRANSACTIONS), output_path
    )


def intent_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the intent of each transaction that arrived after the training period."""
    output_path = create_scratch_folder(spark, "intent_model").path
    return intent.classify_intents(
        LandedFeeds(spark, sf_dir), TRAIN_BEFORE, output_path
    )


def category_from_description(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict categories for uncategorised transactions and those after the training period."""
    output_path = create_scratch_folder(spark, "category_model").path
    transactions = read_landed_table(spark, sf_dir, TRANSACTIONS)
    return categories.predict_categories(transactions, TRAIN_BEFORE, output_path)


def risk_score_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score small businesses by their risk of deterioration."""
    output_path = create_scratch_folder(spark, "risk_model").path
    return propensity.risk_scores(LandedFeeds(spark, sf_dir), output_path)


def opportunity_score_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score customers by their propensity to buy a home or invest."""
    output_path = create_scratch_folder(spark, "opportunity_model").path
    return propensity.opportunity_scores(LandedFeeds(spark, sf_dir), output_path)
