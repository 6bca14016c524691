"""A multinomial naive Bayes classifier over sets of text tokens, stored as a table.

The model has one row per (token, label) pair seen in training. Training is an aggregation and
prediction is a join, so there is no limit on the number of labels or tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, aliased_columns
from ledgerpulse.operators.joins import salted_join
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.tables import read_table, write_table

_SMOOTHING = "0.01D"
# Every row gets an empty sentinel token. In training it counts examples; in the model it maps to
# the majority class, so rows with only out-of-vocabulary tokens still get a prediction.
_TOKEN_SET = "array_sort(array_union(array_compact(tokens), array('')))"


def amount_bucket(amount: str) -> str:
    """Return SQL for a token that encodes an amount's direction and log2 magnitude bucket."""
    return f"concat(IF({amount} < 0, 'out', 'in'), floor(log2(abs({amount}) + 1)))"


def train(train_df: DataFrame, model_path: str, *, balanced: bool = False) -> bool:
    """Fit and save a model that predicts ``label`` from ``tokens``; return False on empty input.

    With ``balanced``, all classes are weighted equally regardless of frequency. In the model table,
    ``unseen`` is the log probability of a token never seen with the label, and ``gain`` is the
    increase over that baseline for the row's token.
    """
    with ScratchSpace(train_df.sparkSession) as scratch:
        pairs = train_df.selectExpr("label", f"explode({_TOKEN_SET}) AS token")
        counts = scratch.save(pairs.groupBy("label", "token").count())
        (vocab_size,) = counts.selectExpr("count(DISTINCT token)").first()
        if not vocab_size:
            return False
        label_totals = counts.groupBy("label").agg(
            *aliased_columns(size="max(count)", mass="sum(IF(token = '', 0, count))")
        )
        label_params = extend(
            label_totals,
            weight="100 / size" if balanced else "1D",
            prior="ln(weight * size)",
            unseen=f"-ln(weight * mass / {_SMOOTHING} + {vocab_size})",
        )
        labels_by_frequency = counts.filter("token = ''").sort(
            "count", "label", ascending=[False, True]
        )
        token_counts = counts.filter("token != ''").union(
            extend(labels_by_frequency.limit(1), count="0L")
        )
        model = salted_join(
            token_counts, label_params, ["label"], spread_by=["token"]
        ).selectExpr(
            "token",
            "label",
            "prior",
            "unseen",
            f"log1p(weight * count / {_SMOOTHING}) AS gain",
        )
        write_table(model, model_path)
    return True


def predict(df: DataFrame, model_path: str, scratch: ScratchSpace) -> DataFrame:
    """Add the ``predicted`` label for ``tokens`` and its ``confidence``, using the saved model.

    Each distinct token set is scored once, against the labels seen with any of its tokens.
    """
    df = extend(df, token_set=_TOKEN_SET)
    token_sets = scratch.save(df.groupBy("token_set").count())
    tokens = token_sets.selectExpr("*", "explode(token_set) AS token")
    # Round so that floating-point summation order cannot break ties between labels.
    score_expr = (
        "round(max(prior) + (size(token_set) - 1) * max(unseen) + sum(gain), 9)"
    )
    scores = (
        salted_join(
            tokens,
            read_table(df.sparkSession, model_path),
            ["token"],
            spread_by=["token_set"],
        )
        .groupBy("token_set", "count", "label")
        .agg(*aliased_columns(score=score_expr))
    )
    predictions = (
        extend(scores, odds="exp(score - max(score) OVER (PARTITION BY token_set))")
        .groupBy("token_set", "count")
        .agg(
            *aliased_columns(
                predicted="min(IF(odds = 1, label, NULL))", confidence="1 / sum(odds)"
            )
        )
    )
    joined = salted_join(
        df, scratch.save(predictions), ["token_set"], spread_by=["seq"], size="count"
    )
    return joined.drop("token_set", "count")
