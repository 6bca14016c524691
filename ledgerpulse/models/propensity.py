"""Propensity scores that rank customers by business deterioration risk and sales opportunity.

Each customer's history is aggregated into a few features for a logistic regression. Customers are
split into folds, and each fold is scored by a model trained on the others, so the scores and the
reported ROC AUC are out-of-sample. Labels, active patterns, and their dates and ids are never used
as features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, literal, aliased_columns, union_all
from ledgerpulse.models.storage import save_model
from ledgerpulse.operators.labels import get_customer_labels
from ledgerpulse.profile.app import screen_name_contains
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.tables import write_table
from ledgerpulse.sources.schemas import (
    APP_EVENTS,
    CUSTOMERS,
    LOANS,
    TRANSACTIONS,
    Feed,
    Feeds,
)
from ledgerpulse.vocabulary import INVESTMENT_SCREEN_KEYWORDS, MORTGAGE_SCREEN_KEYWORDS

FOLDS = 4

FeatureSpecs = Mapping[Feed, Mapping[str, str]]
"""Maps each feed to its feature names and their per-customer SQL aggregate expressions."""


def _sqrt_share(condition: str) -> str:
    """Return SQL for the fraction of matching rows, square-rooted to spread out small values."""
    return f"sqrt(count_if({condition}) / count(*))"


RISK_FEATURES: FeatureSpecs = {
    LOANS: {
        "mean_usage": "avg(credit_line_usage_pct)",
        "peak_usage": "max(credit_line_usage_pct)",
        "usage_range": "max(credit_line_usage_pct) - min(credit_line_usage_pct)",
        "worst_arrears": "log1p(greatest(max(days_past_due), 0))",
        "time_in_arrears": _sqrt_share("days_past_due > 0"),
        "mean_delay": "avg(avg_payment_delay_days)",
    },
    TRANSACTIONS: {
        "advances": _sqrt_share("merchant_category = 'salary_advance'"),
        "legal_costs": _sqrt_share("merchant_category = 'legal_services'"),
        "net_flow_ratio": "try_divide(double(sum(amount)), double(sum(abs(amount))))",
    },
}
OPPORTUNITY_FEATURES: FeatureSpecs = {
    APP_EVENTS: {
        "mortgage_views": _sqrt_share(screen_name_contains(MORTGAGE_SCREEN_KEYWORDS)),
        "investment_views": _sqrt_share(
            screen_name_contains(INVESTMENT_SCREEN_KEYWORDS)
        ),
        "commercial_use": _sqrt_share("feature_category = 'commercial'"),
        "app_use": "log1p(count(*))",
    },
    TRANSACTIONS: {
        "property_payments": _sqrt_share("merchant_category = 'real_estate'"),
        "investment_payments": _sqrt_share(
            "merchant_category IN ('investment', 'crypto_exchange')"
        ),
        "salaries": _sqrt_share("merchant_category = 'salary_income'"),
        "net_flow_ratio": "try_divide(double(sum(amount)), double(sum(abs(amount))))",
    },
}


def risk_scores(feeds: Feeds, output: str) -> DataFrame:
    """Rank the labelled small businesses by their likelihood of deteriorating."""
    labelled = (
        get_customer_labels(feeds[CUSTOMERS])
        .filter("segment = 'pmi'")
        .selectExpr("customer_id", "pattern_type = 'pmi_deterioration' AS label")
    )
    return _train_and_evaluate(
        with_model_features(labelled, feeds, RISK_FEATURES), "risk_score", output
    )


def opportunity_scores(feeds: Feeds, output: str) -> DataFrame:
    """Rank the labelled customers by their likelihood of buying a home or investing."""
    labelled = get_customer_labels(feeds[CUSTOMERS]).selectExpr(
        "customer_id",
        "pattern_type IN ('real_estate', 'investment_opportunity') AS label",
    )
    return _train_and_evaluate(
        with_model_features(labelled, feeds, OPPORTUNITY_FEATURES),
        "opportunity_score",
        output,
    )


def with_model_features(
    customers: DataFrame, feeds: Feeds, feature_specs: FeatureSpecs
) -> DataFrame:
    """Join the feature columns on ``customer_id``, defaulting to 0 where there is no history."""
    for feed, aggregates in feature_specs.items():
        features_df = (
            feeds[feed].groupBy("customer_id").agg(*aliased_columns(**aggregates))
        )
        customers = customers.join(features_df, "customer_id", "left")
    feature_cols = [
        name for aggregates in feature_specs.values() for name in aggregates
    ]
    return extend(
        customers, **{name: f"coalesce(double({name}), 0)" for name in feature_cols}
    )


def score(
    customers: DataFrame, model: PipelineModel | None, score_col: str
) -> DataFrame:
    """Add the predicted probability to ``with_model_features`` output, or 0.5 without a model."""
    if model is None:
        return extend(customers, **{score_col: "0.5D"})
    # ``transform`` would send a newly fitted model's training summary, which references the session,
    # to the tasks. A session that has ever observed a metric cannot be serialised.
    assembler, regression = model.stages
    weights = zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    terms = [f"{column} * {literal(weight)}" for column, weight in weights]
    margin = " + ".join([*terms, literal(regression.intercept)])
    return extend(customers, **{score_col: f"1 / (1 + exp(-({margin})))"})


def _fit(train_df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel | None:
    """Fit a logistic regression pipeline, or return None if either class has no examples."""
    if not train_df.selectExpr("bool_or(label) AND bool_or(NOT label)").first()[0]:
        return None
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(labelCol="target", regParam=0.03, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(extend(train_df, target="double(label)"))


def _train_and_evaluate(labelled: DataFrame, score_col: str, output: str) -> DataFrame:
    """Write out-of-fold ``scores``, ``quality`` metrics and a ``model`` fitted on all customers."""
    feature_cols = [
        column for column in labelled.columns if column not in ("customer_id", "label")
    ]
    with ScratchSpace(labelled.sparkSession) as scratch, ThreadPoolExecutor() as pool:
        customers = scratch.save(
            extend(labelled, fold=f"pmod(xxhash64(customer_id), {FOLDS})")
        )
        training_sets = [
            customers,
            *(customers.filter(f"fold != {fold}") for fold in range(FOLDS)),
        ]
        final_model, *fold_models = pool.map(
            lambda df: _fit(df, feature_cols), training_sets
        )
        out_of_fold = union_all(
            score(customers.filter(f"fold = {fold}"), model, score_col)
            for fold, model in enumerate(fold_models)
        )
        scores = write_table(
            out_of_fold.select("customer_id", "label", score_col), f"{output}/scores"
        )

    auc_expr = "double(NULL)"
    if final_model is not None:
        save_model(scores.sparkSession, final_model, f"{output}/model")
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol="target"
        )
        auc_expr = literal(evaluator.evaluate(extend(scores, target="double(label)")))
    metrics = scores.selectExpr("count(*) AS customers", f"{auc_expr} AS roc_auc")
    write_table(metrics, f"{output}/quality")
    return scores
