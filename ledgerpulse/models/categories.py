"""Predict merchant categories from booking texts, so that category rules cover every payment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend
from ledgerpulse.functions.times import timestamp
from ledgerpulse.models import token_classifier
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.tables import write_table

# Tokens: every word of the description (in any script), the channel, and the amount bucket.
BOOKING_TOKENS = rf"""concat(
    regexp_extract_all(lower(coalesce(description, '')), r'\p{{L}}+', 0),
    array(concat_ws(':', 'channel', channel, ''),
          concat_ws(':', 'size', {token_classifier.amount_bucket("amount")}, '')))"""


def predict_categories(
    transactions: DataFrame, train_before: datetime, output: str
) -> DataFrame:
    """Train on categorised transactions that arrived before ``train_before``; predict all others.

    Writes ``model``, ``predictions`` and their ``accuracy`` under ``output``, and returns the
    predictions.
    """
    features_df = transactions.filter("customer_id IS NOT NULL").selectExpr(
        "seq",
        "customer_id",
        "nullif(merchant_category, '') AS label",
        f"{BOOKING_TOKENS} AS tokens",
        f"label IS NOT NULL AND record_ts < {timestamp(train_before)} AS is_example",
    )
    inference_df = features_df.filter("NOT is_example")
    with ScratchSpace(features_df.sparkSession) as scratch:
        if token_classifier.train(features_df.filter("is_example"), f"{output}/model"):
            classified = token_classifier.predict(
                inference_df, f"{output}/model", scratch
            )
        else:
            classified = extend(inference_df, predicted="string(NULL)")
        predictions = write_table(
            classified.selectExpr(
                "seq", "customer_id", "label", "predicted AS predicted_category"
            ),
            f"{output}/predictions",
        )
    accuracy = predictions.selectExpr(
        "count(label) AS labelled", "avg(int(predicted_category = label)) AS accuracy"
    )
    write_table(accuracy, f"{output}/accuracy")
    return predictions
