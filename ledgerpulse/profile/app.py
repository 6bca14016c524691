"""Profile features that describe a customer's app usage."""

from __future__ import annotations

from ledgerpulse.functions.sql import is_in
from ledgerpulse.operators.running import count, running_last
from ledgerpulse.profile.build import IS_APP_EVENT, ProfileFeature
from ledgerpulse.profile.master import CRM, crm_rows
from ledgerpulse.profile.weeks import WEEK, WEEKLY
from ledgerpulse.vocabulary import (
    FEATURE_CATEGORIES,
    INVESTMENT_SCREEN_KEYWORDS,
    MORTGAGE_SCREEN_KEYWORDS,
)


def screen_name_contains(keywords: tuple[str, ...]) -> str:
    """Return a SQL predicate matching screen names that contain any of ``keywords``."""
    return (
        "("
        + " OR ".join(f"contains(screen_name, '{keyword}')" for keyword in keywords)
        + ")"
    )


LAST_APP_USE = ProfileFeature(
    running={"last_app_ms": running_last(f"IF({IS_APP_EVENT}, ts_ms, NULL)")}
)
"""The event time of the last app event in arrival order."""

FEATURE_USAGE = ProfileFeature(
    running={
        **{
            f"{name}_count": count(f"feature_category = '{name}'")
            for name in FEATURE_CATEGORIES
        },
        "other_count": count(f"NOT {is_in('feature_category', FEATURE_CATEGORIES)}"),
    },
    derived={
        "narrowing": "essential_count > 0 AND exploratory_count + commercial_count = 0"
    },
)
"""Lifetime usage counts by app feature category. Using only essential features is a churn signal."""

FEATURE_COUNTS = ProfileFeature(
    per={"feature": "feature_category"},
    running={"feature_count": count("feature_category IS NOT NULL")},
    keep="feature_count > 0",
)
"""Lifetime usage count for the current app event's feature category, including unknown ones."""

SESSION_DELTA = ProfileFeature(
    needs=(CRM,),
    running={
        "last_session_delta": running_last(
            """IF(session_duration_s > 0 AND avg_session_s > 0,
                  (session_duration_s - avg_session_s) / avg_session_s * 100, NULL)"""
        )
    },
    derived={"session_delta_pct": "coalesce(last_session_delta, 0)"},
)
"""Percentage deviation of the last measurable session duration from the customer's average."""

PUSH_STREAK = ProfileFeature(
    reads=(crm_rows,),
    running={"last_streak": running_last("IF(is_push_opened, 0, new_streak)")},
    derived={"streak": "coalesce(last_streak, 0)"},
)
"""Consecutive ignored push messages, as reported by the CRM. Opening a push resets the count."""

SCREEN_VIEWS = ProfileFeature(
    needs=(WEEK,),
    inputs={
        "views_mortgage": screen_name_contains(MORTGAGE_SCREEN_KEYWORDS),
        "views_investments": screen_name_contains(INVESTMENT_SCREEN_KEYWORDS),
    },
    restarts=WEEKLY,
    running={
        "mortgage_views": count("views_mortgage"),
        "investment_views": count("views_investments"),
    },
)
"""Mortgage and investment screen view counts for the current week."""
