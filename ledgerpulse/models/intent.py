"""Classify transaction intent from labelled history, in place of the external service."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, aliased_columns
from ledgerpulse.functions.times import timestamp
from ledgerpulse.models import token_classifier
from ledgerpulse.operators.enrichment import detect_events
from ledgerpulse.profile.build import IS_TRANSACTION
from ledgerpulse.scoring.events import with_requests
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.tables import write_table
from ledgerpulse.sources.schemas import Feeds
from ledgerpulse.vocabulary import DEFAULT_PATTERN

_CATEGORY = "lower(trim(request.category_code))"
_SIZE = token_classifier.amount_bucket("request.amount")

# Tokens are derived only from the scoring request, excluding its two id fields.
INTENT_TOKENS = f"""concat(
    array(concat_ws(':', 'category', {_CATEGORY}),
          concat_ws(':', 'size', {_SIZE}),
          concat_ws(':', 'category and size', {_CATEGORY}, {_SIZE}),
          concat_ws(':', 'customer',
                    request.segment, request.has_mortgage, request.has_investments)),
    transform(request.detected_patterns, pattern -> substring_index(pattern, ':', 1)))"""


def classify_intents(feeds: Feeds, train_before: datetime, output: str) -> DataFrame:
    """Train on the transactions that arrived before ``train_before`` and classify the others.

    Writes ``model``, ``predictions`` and the ``recall`` per label under ``output``, and returns the
    predictions. Nearly all transactions have the default label, so training uses balanced class
    weights.
    """
    transactions = with_requests(
        detect_events(feeds).filter(IS_TRANSACTION)
    ).selectExpr(
        "seq",
        "customer_id",
        f"coalesce(pattern_phase, '{DEFAULT_PATTERN}') AS label",
        f"{INTENT_TOKENS} AS tokens",
        f"record_ts < {timestamp(train_before)} AS is_example",
    )
    with ScratchSpace(transactions.sparkSession) as scratch:
        features_df = scratch.save(transactions)
        inference_df = features_df.filter("NOT is_example")
        if token_classifier.train(
            features_df.filter("is_example"), f"{output}/model", balanced=True
        ):
            classified = token_classifier.predict(
                inference_df, f"{output}/model", scratch
            )
        else:
            classified = extend(
                inference_df, predicted=f"'{DEFAULT_PATTERN}'", confidence="0D"
            )
        columns = (
            "seq",
            "customer_id",
            "label",
            "predicted AS intent_class",
            "confidence",
        )
        predictions = write_table(
            classified.selectExpr(*columns), f"{output}/predictions"
        )
    recall = predictions.groupBy("label").agg(
        *aliased_columns(
            transactions="count(*)", recall="avg(int(intent_class = label))"
        )
    )
    write_table(recall, f"{output}/recall")
    return predictions
