"""Profile features derived from master data: CRM, the customer record, loans and cards.

The latest row of a feed fully replaces the previous one, so its nulls overwrite older values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend
from ledgerpulse.operators.cards import (
    CARD_COLUMNS,
    USABLE_CREDIT_CARD,
    get_first_updates,
    build_card_snapshots,
)
from ledgerpulse.operators.running import running_last, total
from ledgerpulse.operators.timeline import select_positions, select_profile_updates
from ledgerpulse.profile.build import ProfileFeature, RunContext, history_source
from ledgerpulse.sources.schemas import (
    ACTIVITY_FEEDS,
    CARDS,
    CRM_PROFILES,
    CUSTOMERS,
    LOANS,
    TRANSACTIONS,
)
from ledgerpulse.vocabulary import DEFAULT_PATTERN, DEFAULT_SEGMENT

_SEGMENT_AND_CLV_STRUCT = (
    "struct(segment, double(clv_score) AS clv_score) AS new_standing"
)
_CREDIT_CARD_COLUMNS = ("card_id", "plafond_limit", "plafond_used", "plafond_available")


@history_source(CRM_PROFILES)
def crm_rows(run: RunContext) -> DataFrame:
    crm_expr = """struct(
        seq, has_mortgage, has_investments, push_opt_in, avg_session_duration_30d,
        relationship_mgr IS NOT NULL AS has_manager) AS new_crm"""
    streak_expr = "coalesce(int(push_ignore_streak), 0) AS new_streak"
    return select_profile_updates(
        run.feeds[CRM_PROFILES],
        CRM_PROFILES,
        crm_expr,
        streak_expr,
        _SEGMENT_AND_CLV_STRUCT,
    )


@history_source(CUSTOMERS)
def customer_rows(run: RunContext) -> DataFrame:
    pattern_expr = f"coalesce(active_pattern, '{DEFAULT_PATTERN}') AS new_pattern"
    return select_profile_updates(
        run.feeds[CUSTOMERS], CUSTOMERS, pattern_expr, _SEGMENT_AND_CLV_STRUCT
    )


@history_source(LOANS)
def loan_rows(run: RunContext) -> DataFrame:
    loan_expr = "struct(seq, credit_line_usage_pct, days_past_due, avg_payment_delay_days) AS new_loan"
    return select_profile_updates(run.feeds[LOANS], LOANS, loan_expr)


@history_source(CARDS)
def new_card_rows(run: RunContext) -> DataFrame:
    return extend(get_first_updates(run.feeds[CARDS]), is_new_card="true")


@history_source(CARDS)
def credit_card_rows(run: RunContext) -> DataFrame:
    positions = select_positions(run.feeds, [TRANSACTIONS])
    snapshots = build_card_snapshots(
        run.feeds[CARDS],
        positions,
        run.slicing,
        USABLE_CREDIT_CARD,
        _CREDIT_CARD_COLUMNS,
    )
    return snapshots.withColumnRenamed("cards", "new_wallet")


@history_source(CARDS)
def all_card_rows(run: RunContext) -> DataFrame:
    positions = select_positions(run.feeds, ACTIVITY_FEEDS)
    snapshots = build_card_snapshots(
        run.feeds[CARDS], positions, run.slicing, "true", CARD_COLUMNS
    )
    return snapshots.withColumnRenamed("cards", "new_cards")


CRM = ProfileFeature(
    reads=(crm_rows,),
    running={"crm": running_last("new_crm")},
    derived={
        "crm_seq": "crm.seq",
        "has_mortgage": "coalesce(crm.has_mortgage, false)",
        "has_investments": "coalesce(crm.has_investments, false)",
        "push_opt_in": "coalesce(crm.push_opt_in, crm IS NULL)",
        "has_manager": "coalesce(crm.has_manager, false)",
        "avg_session_s": "coalesce(crm.avg_session_duration_30d, 0)",
    },
)
"""Products and engagement. ``push_opt_in`` defaults to true for customers with no CRM record."""

CUSTOMER_ATTRIBUTES = ProfileFeature(
    reads=(crm_rows, customer_rows),
    running={
        "standing": running_last("new_standing"),
        "pattern_on_record": running_last("new_pattern"),
    },
    derived={
        "segment": f"IF(standing IS NULL, '{DEFAULT_SEGMENT}', standing.segment)",
        "clv_score": "coalesce(standing.clv_score, 0)",
        "active_pattern": f"coalesce(pattern_on_record, '{DEFAULT_PATTERN}')",
    },
)
"""Segment and lifetime value from the CRM or the customer record, whichever was updated last."""

LOAN = ProfileFeature(
    reads=(loan_rows,),
    running={"loan": running_last("new_loan")},
    derived={
        "loan_seq": "loan.seq",
        "usage_pct": "coalesce(double(loan.credit_line_usage_pct), 0)",
        "days_past_due": "coalesce(loan.days_past_due, 0)",
        "delay_days": "coalesce(loan.avg_payment_delay_days, 0)",
    },
)
"""Credit utilization and arrears of the customer's most recently reported loan."""

CARD_COUNT = ProfileFeature(
    reads=(new_card_rows,),
    running={"card_count": total("int(is_new_card)", "int")},
)
"""The number of distinct cards the customer has had."""

CREDIT_CARDS = ProfileFeature(
    reads=(credit_card_rows,),
    running={"wallet": running_last("new_wallet")},
    derived={"credit_cards": "coalesce(wallet, array())"},
    bulky=True,
)
"""The customer's usable credit cards, sorted by ID. Only up to date on transaction rows."""

ALL_CARDS = ProfileFeature(
    reads=(all_card_rows,), running={"all_cards": running_last("new_cards")}, bulky=True
)
"""All of the customer's cards, regardless of type or status; null until the first card arrives."""
