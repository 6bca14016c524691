"""Backtests that evaluate the rules on historical data under current and alternative settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import array, extend, literal, aliased_columns, struct
from ledgerpulse.functions.times import DAY_MS, utc_date
from ledgerpulse.operators import rules
from ledgerpulse.operators.baselines import COLD_START_DAYS
from ledgerpulse.operators.enrichment import detect_events
from ledgerpulse.operators.joins import salted_join
from ledgerpulse.operators.labels import get_customer_labels
from ledgerpulse.operators.lookback import IS_BOOKED
from ledgerpulse.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from ledgerpulse.profile.build import IS_TRANSACTION, build_event_profiles
from ledgerpulse.session import meanwhile
from ledgerpulse.sources import schemas
from ledgerpulse.sources.schemas import Feeds

# Event-time column per feed. Customer records and baselines have none, so they use arrival time.
_EVENT_TIME_COLUMNS = {
    schemas.TRANSACTIONS: "transaction_date",
    schemas.APP_EVENTS: "event_timestamp",
    schemas.ACCOUNTS: "updated_at",
    schemas.CRM_PROFILES: "updated_at",
    schemas.LOANS: "updated_at",
    schemas.CARDS: "updated_at",
    schemas.CUSTOMERS: "record_ts",
    schemas.BASELINES: "record_ts",
}

# The rules expected to flag the customers with each training label.
_RULES_BY_LABEL = {
    "real_estate": (rules.REAL_ESTATE_INTENT,),
    "pmi_deterioration": (rules.SME_EARLY_STRESS, rules.SME_IN_ARREARS),
    "pre_churn": (rules.PRE_CHURN,),
    "investment_opportunity": (rules.INVESTMENT_OPPORTUNITY,),
}

# Rules that fire above a multiple of the usual amount, mapped to the threshold for that multiple.
_SWEPT_FACTORS = {
    rules.PAYMENT_ABOVE_USUAL: "payment_above_factor",
    rules.CATEGORY_SPEND_INCREASE: "category_increase_factor",
    rules.SUBSCRIPTION_PRICE_INCREASE: "subscription_increase_factor",
    rules.LARGE_OUTFLOW: "large_outflow_factor",
}


def large_outflow_backtest(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return large outflows, using point-in-time baselines as of the first of each month."""
    booked = extend(
        transactions.filter(IS_BOOKED),
        day=utc_date("unix_millis(transaction_date)"),
        as_of="trunc(day, 'month')",
    )
    # A booking contributes to each monthly baseline from the next month to the last within 90 days.
    partial_aggs = booked.groupBy(
        "customer_id", "as_of", *aliased_columns(until="trunc(day + 90, 'month')")
    ).agg(
        *aliased_columns(
            lowest="min(amount)", first_us="min(unix_micros(transaction_date))"
        )
    )
    month_offsets = "sequence(1, int(months_between(until, as_of)))"
    baselines = (
        extend(partial_aggs, first_us="min(first_us) OVER (PARTITION BY customer_id)")
        .selectExpr("*", f"explode({month_offsets}) AS months_later")
        .groupBy(
            "customer_id", *aliased_columns(as_of="add_months(as_of, months_later)")
        )
        .agg(*aliased_columns(w90_min_amt="min(lowest)", first_us="min(first_us)"))
    )
    cold_start = f"first_us > (unix_date(as_of) - {COLD_START_DAYS}) * {DAY_MS * 1000}"
    baselines = extend(baselines, is_cold_start=cold_start)
    joined = salted_join(booked, baselines, ["customer_id", "as_of"], spread_by=["seq"])
    return joined.filter(rules.LARGE_OUTFLOW.fires(thresholds))


def event_time_restatement(
    feeds: Feeds, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each event's live patterns with those from a replay with no late-arriving rows."""
    event_time_feeds = {
        feed: extend(feeds[feed], record_ts=f"coalesce({event_time_col}, record_ts)")
        for feed, event_time_col in _EVENT_TIME_COLUMNS.items()
    }
    spark = feeds[schemas.TRANSACTIONS].sparkSession
    # Run concurrently: slicing a skewed customer takes small serial jobs that leave most cores idle.
    with meanwhile(
        spark, lambda: detect_events(event_time_feeds, thresholds)
    ) as replay:
        live = detect_events(feeds, thresholds).selectExpr(
            "kind", "seq", "customer_id", "patterns AS live_patterns"
        )
    restated = replay.result().selectExpr(
        "kind", "seq", "patterns AS restated_patterns"
    )
    # Put seq first: the join's sort is fast only if the leading key has high cardinality.
    joined = live.join(restated, ["seq", "kind"]).select(
        *live.columns, "restated_patterns"
    )
    return extend(joined, changed="live_patterns != restated_patterns")


def rule_label_backtest(
    feeds: Feeds, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the precision and recall of the predictive rules against the customer labels."""
    predictive_rules = [
        rule for label_rules in _RULES_BY_LABEL.values() for rule in label_rules
    ]
    ever_fired = {
        label: f"bool_or({' OR '.join(rule.fires(thresholds) for rule in label_rules)})"
        for label, label_rules in _RULES_BY_LABEL.items()
    }
    profiles = build_event_profiles(
        feeds, *rules.get_required_features(predictive_rules)
    )
    flagged = profiles.groupBy("customer_id").agg(*aliased_columns(**ever_fired))
    confusion_counts = array(
        struct(
            {
                "pattern_type": literal(label),
                "true_positives": f"count_if({label} AND pattern_type = '{label}')",
                "false_positives": f"count_if({label} AND pattern_type != '{label}')",
                "false_negatives": f"count_if({label} IS NOT TRUE AND pattern_type = '{label}')",
            }
        )
        for label in _RULES_BY_LABEL
    )
    customers = get_customer_labels(feeds[schemas.CUSTOMERS]).join(
        flagged, "customer_id", "left"
    )
    return extend(
        customers.agg(*aliased_columns(tallies=confusion_counts)).selectExpr(
            "inline(tallies)"
        ),
        precision="try_divide(true_positives, true_positives + false_positives)",
        recall="try_divide(true_positives, true_positives + false_negatives)",
    )


def threshold_sweep(
    feeds: Feeds,
    excess_pcts: Sequence[int] = (10, 15, 20, 50, 100),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count alerts and customers per rule at each percentage above the usual amount, in one pass."""
    param_grid = [
        (rule, excess_pct) for rule in _SWEPT_FACTORS for excess_pct in excess_pcts
    ]
    alert_counts = array(
        f"count_if({rule.fires(replace(thresholds, **{_SWEPT_FACTORS[rule]: 1 + excess_pct / 100}))})"
        for rule, excess_pct in param_grid
    )
    totals = array(
        struct(
            {
                "code": literal(rule.code),
                "excess_pct": str(excess_pct),
                "alert_count": f"coalesce(sum(alerts[{index}]), 0)",
                "customer_count": f"count_if(alerts[{index}] > 0)",
            }
        )
        for index, (rule, excess_pct) in enumerate(param_grid)
    )
    return (
        build_event_profiles(feeds, *rules.get_required_features(list(_SWEPT_FACTORS)))
        .filter(IS_TRANSACTION)
        .groupBy("customer_id")
        .agg(*aliased_columns(alerts=alert_counts))
        .agg(*aliased_columns(totals=totals))
        .selectExpr("inline(totals)")
    )
