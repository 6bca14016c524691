"""Per-rule alert queries that return the matching events and the metrics that triggered the rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators import rules
from ledgerpulse.operators.rules import DEFAULT_THRESHOLDS, Rule
from ledgerpulse.profile.build import build_event_profiles
from ledgerpulse.queries import EVENT_KEY
from ledgerpulse.sources.landed import LandedFeeds

_EVENT_ALERT_COLUMNS = (*EVENT_KEY, "pattern")
_TRANSACTION_ALERT_COLUMNS = ("seq", "customer_id", "pattern")
_CATEGORY_ALERT_COLUMNS = (*_TRANSACTION_ALERT_COLUMNS, "cat_amount", "cat_avg90")
_COUNTERPART_ALERT_COLUMNS = (
    *_TRANSACTION_ALERT_COLUMNS,
    "amount",
    "payee.avg_amount_12m",
)


def _query_alerts(spark: SparkSession, sf_dir: str, *selected_rules: Rule) -> DataFrame:
    profiles = build_event_profiles(
        LandedFeeds(spark, sf_dir), *rules.get_required_features(selected_rules)
    )
    return rules.build_alerts(profiles, selected_rules)


def _query_card_alerts(
    spark: SparkSession, sf_dir: str, rule: Rule, metric_expr: str
) -> DataFrame:
    profiles = build_event_profiles(
        LandedFeeds(spark, sf_dir), *rules.get_required_features([rule])
    )
    return rules.build_card_alerts(profiles, rule).selectExpr(
        *_TRANSACTION_ALERT_COLUMNS, "card.card_id", metric_expr
    )


def real_estate_intent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag customers without a mortgage who view mortgage screens while their balance grows."""
    alerts = _query_alerts(spark, sf_dir, rules.REAL_ESTATE_INTENT)
    return alerts.select(*_EVENT_ALERT_COLUMNS, "mortgage_views", "balance_delta_pct")


def sme_credit_stress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag small businesses with high credit line utilization, before and after they enter arrears."""
    alerts = _query_alerts(spark, sf_dir, rules.SME_EARLY_STRESS, rules.SME_IN_ARREARS)
    return alerts.select(
        *_EVENT_ALERT_COLUMNS, "usage_pct", "days_past_due", "delay_days"
    )


def pre_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag customers with at least two churn signals."""
    signals_expr = f"{DEFAULT_THRESHOLDS.fill(rules.CHURN_SIGNALS)} AS signals"
    return _query_alerts(spark, sf_dir, rules.PRE_CHURN).selectExpr(
        *_EVENT_ALERT_COLUMNS, signals_expr
    )


def investment_opportunity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag customers without investments who view investment screens and have strong balance growth."""
    alerts = _query_alerts(spark, sf_dir, rules.INVESTMENT_OPPORTUNITY)
    return alerts.select(*_EVENT_ALERT_COLUMNS, "investment_views", "balance_delta_pct")


def anomalous_wire(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag wire transfers made outside the app by a customer who nearly always uses it."""
    metric_exprs = ("wire_count", "share_at_wire AS from_app_share", "gap_s")
    return _query_alerts(spark, sf_dir, rules.ANOMALOUS_WIRE).selectExpr(
        *_TRANSACTION_ALERT_COLUMNS, *metric_exprs
    )


def category_spend_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag categories in which spending has risen sharply, is above average or is below average."""
    increase_rules = (rules.CATEGORY_SPEND_INCREASE, rules.CATEGORY_ABOVE_AVERAGE)
    return _query_alerts(
        spark, sf_dir, *increase_rules, rules.CATEGORY_BELOW_AVERAGE
    ).select(*_CATEGORY_ALERT_COLUMNS)


def category_spend_increase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag categories in which spending is more than 20% above its monthly average."""
    return _query_alerts(spark, sf_dir, rules.CATEGORY_SPEND_INCREASE).select(
        *_CATEGORY_ALERT_COLUMNS
    )


def category_above_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag categories in which spending is more than 15% above its monthly average."""
    return _query_alerts(spark, sf_dir, rules.CATEGORY_ABOVE_AVERAGE).select(
        *_CATEGORY_ALERT_COLUMNS
    )


def category_below_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag categories in which spending is more than 15% below its monthly average."""
    return _query_alerts(spark, sf_dir, rules.CATEGORY_BELOW_AVERAGE).select(
        *_CATEGORY_ALERT_COLUMNS
    )


def category_income_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag categories in which spending is a large share of the customer's monthly income."""
    alerts = _query_alerts(spark, sf_dir, rules.CATEGORY_INCOME_SHARE)
    return alerts.selectExpr(
        *_TRANSACTION_ALERT_COLUMNS, f"{rules.INCOME_SHARE_PCT} AS share_pct"
    )


def card_limit_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag credit cards that are close to their limit when the cardholder makes a transaction."""
    usage_expr = f"{rules.CARD_USAGE_PCT} AS usage_pct"
    return _query_card_alerts(spark, sf_dir, rules.CARD_LIMIT_USAGE, usage_expr)


def card_block_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag credit cards that would reach their limit within four days at this week's spending rate."""
    days_left_expr = f"{rules.CARD_DAYS_LEFT} AS days_left"
    return _query_card_alerts(spark, sf_dir, rules.CARD_BLOCK_RISK, days_left_expr)


def large_outflow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag payments far above the customer's largest payment in the last 90 days."""
    alerts = _query_alerts(spark, sf_dir, rules.LARGE_OUTFLOW)
    return alerts.select(*_TRANSACTION_ALERT_COLUMNS, "amount", "w90_min_amt")


def counterpart_amount_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag payments and credits that deviate by more than 20% from the average for their counterpart."""
    payment_rules = (rules.PAYMENT_ABOVE_USUAL, rules.PAYMENT_BELOW_USUAL)
    credit_rules = (rules.CREDIT_ABOVE_USUAL, rules.CREDIT_BELOW_USUAL)
    return _query_alerts(spark, sf_dir, *payment_rules, *credit_rules).select(
        *_COUNTERPART_ALERT_COLUMNS
    )


def payment_above_usual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag payments more than 20% above the average amount for their payee."""
    return _query_alerts(spark, sf_dir, rules.PAYMENT_ABOVE_USUAL).select(
        *_COUNTERPART_ALERT_COLUMNS
    )


def payment_below_usual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag payments more than 20% below the average amount for their payee."""
    return _query_alerts(spark, sf_dir, rules.PAYMENT_BELOW_USUAL).select(
        *_COUNTERPART_ALERT_COLUMNS
    )


def credit_above_usual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag credits more than 20% above the average amount from their payer."""
    return _query_alerts(spark, sf_dir, rules.CREDIT_ABOVE_USUAL).select(
        *_COUNTERPART_ALERT_COLUMNS
    )


def credit_below_usual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag credits more than 20% below the average amount from their payer."""
    return _query_alerts(spark, sf_dir, rules.CREDIT_BELOW_USUAL).select(
        *_COUNTERPART_ALERT_COLUMNS
    )


def new_subscription(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag payments to a recurring counterpart first seen in the last 180 days."""
    alerts = _query_alerts(spark, sf_dir, rules.NEW_SUBSCRIPTION)
    return alerts.select(*_TRANSACTION_ALERT_COLUMNS, "payee.first_seen_date")


def subscription_price_increase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag subscription charges more than 15% above their average price."""
    return _query_alerts(spark, sf_dir, rules.SUBSCRIPTION_PRICE_INCREASE).select(
        *_COUNTERPART_ALERT_COLUMNS
    )
