"""Detect recurring payments, subscriptions and missed payments per payee or payer over one year."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, aliased_columns, not_blank
from ledgerpulse.functions.times import DAY_MS, epoch_ms
from ledgerpulse.operators.lookback import (
    MONTH_DAYS,
    AS_OF_KEY,
    YEAR_DAYS,
    filter_lookback_window,
)
from ledgerpulse.operators.running import Feature, with_running_features, running_last
from ledgerpulse.operators.slicing import POSITION, plan_slices

MIN_RECURRING_PAYMENTS = 3
MAX_RECURRING_GAP_VARIATION = 0.30
MAX_SUBSCRIPTION_AMOUNT_VARIATION = 0.15
OVERDUE_DEVIATIONS = 1.5

_PAYMENT_GAPS = Feature(
    per={"seen_from": "as_of_ms", "payee": "counterpart"},
    running={"paid_ms": running_last("tick")},
    derived={"gap_ms": "paid_ms - lag(paid_ms) OVER ({window})"},
)

PAYMENT_TOTALS = {
    "payment_count": "count(*)",
    "sum_amount": "sum(amount)",
    "min_amount": "min(amount)",
    "max_amount": "max(amount)",
    "amount_std_dev": "stddev_pop(amount)",
}
"""Aggregates of the signed amounts of any group of transactions."""

PAYMENT_CADENCE_AGGS = {
    "last_amount": f"max_by(amount, {POSITION})",
    "first_ms": "min(tick)",
    "last_ms": "max(tick)",
    "gap_std_dev_ms": "coalesce(stddev_pop(gap_ms), 0)",
    "months_active": f"bit_count(bit_or(shiftleft(1, int(age_days div {MONTH_DAYS}))))",
    "merchant_category": "mode() WITHIN GROUP (ORDER BY merchant_category)",
}
"""Per-counterpart aggregates over the output of ``with_payment_gaps``."""


def with_payment_gaps(transactions: DataFrame, *, repeated: bool = False) -> DataFrame:
    """Add ``gap_ms``, the time since the previous payment with the same counterpart.

    Expects the output of ``filter_lookback_window``.
    """
    timestamped = transactions.selectExpr("*", "unix_millis(transaction_date) AS tick")
    return with_running_features(
        timestamped,
        [_PAYMENT_GAPS],
        plan_slices(timestamped, "customer_id", repeated=repeated),
    )


def build_counterpart_profiles(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per customer and counterpart with a payment in the last 365 days."""
    payments = filter_lookback_window(transactions, as_of, YEAR_DAYS).filter(
        not_blank("counterpart")
    )
    by_counterpart = with_payment_gaps(payments).groupBy(
        *AS_OF_KEY, *aliased_columns(counterpart="payee")
    )
    return with_recurrence_features(
        by_counterpart.agg(*aliased_columns(**PAYMENT_TOTALS, **PAYMENT_CADENCE_AGGS))
    )


def with_recurrence_features(totals: DataFrame) -> DataFrame:
    """Add features derived from a counterpart's ``PAYMENT_TOTALS`` and ``PAYMENT_CADENCE_AGGS``.

    Payments are *recurring* if there are enough and the gaps between them vary little, and a
    *subscription* if their amounts also vary little.
    """
    gap_count = "greatest(payment_count - 1, 1)"
    return extend(
        totals,
        direction="IF(sum_amount > 0, 'INBOUND', 'OUTBOUND')",
        avg_amount="double(sum_amount) / payment_count",
        avg_gap_ms=f"(last_ms - first_ms) / {gap_count}",
        avg_interval_days=f"avg_gap_ms / {DAY_MS}",
        expected_next_ms=f"last_ms + (last_ms - first_ms) div {gap_count}",
        is_recurring=f"""payment_count >= {MIN_RECURRING_PAYMENTS}
            AND gap_std_dev_ms < {MAX_RECURRING_GAP_VARIATION}D * avg_gap_ms""",
        is_subscription=f"""is_recurring
            AND amount_std_dev < {MAX_SUBSCRIPTION_AMOUNT_VARIATION}D * abs(avg_amount)""",
    )


def find_missed_payments(profiles: DataFrame, as_of: datetime) -> DataFrame:
    """Return recurring profiles late by more than ``OVERDUE_DEVIATIONS`` gap standard deviations."""
    as_of_ms = epoch_ms(as_of)
    overdue = profiles.filter(
        f"is_recurring AND {as_of_ms} > expected_next_ms + {OVERDUE_DEVIATIONS}D * gap_std_dev_ms"
    )
    return extend(
        overdue, days_overdue=f"int(({as_of_ms} - expected_next_ms) div {DAY_MS})"
    )
