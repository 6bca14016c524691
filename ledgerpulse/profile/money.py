"""Profile features derived from a customer's transactions: turnover, balance and wire transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import is_in
from ledgerpulse.operators.balances import effective_snapshots
from ledgerpulse.operators.running import (
    count,
    running_first,
    running_max,
    running_last_n,
    running_last,
    total,
)
from ledgerpulse.profile.app import LAST_APP_USE
from ledgerpulse.profile.baseline import ADOPTION
from ledgerpulse.profile.build import (
    IS_TRANSACTION,
    ProfileFeature,
    RunContext,
    history_source,
)
from ledgerpulse.profile.weeks import WEEK, WEEKLY
from ledgerpulse.sources.schemas import ACCOUNTS, MONEY_TOTAL, TRANSACTIONS
from ledgerpulse.vocabulary import WATCHED_CATEGORIES, WIRE_CHANNELS

WEEKS_PER_MONTH = 4.33
MAX_RECENT_EVENTS = 10
FROM_APP_WITHIN_S = 30

_MAGNITUDE = {"magnitude": f"IF({IS_TRANSACTION}, abs(coalesce(amount, 0)), NULL)"}
_IS_LARGE = "w90_avg_amt > 0 AND double(magnitude) > 2 * w90_avg_amt"

WEEKLY_TURNOVER = ProfileFeature(
    needs=(WEEK,),
    inputs=_MAGNITUDE,
    restarts=WEEKLY,
    running={
        "w7_count": count(IS_TRANSACTION),
        "w7_sum": total("magnitude", MONEY_TOTAL),
        "w7_first": running_first("magnitude"),
    },
)
"""This week's transaction count and sum of absolute amounts, including inflows."""

# Shift by the week's first amount when computing the variance. This avoids catastrophic
# cancellation in the sum-of-squares formula and gives exactly 0 when all amounts are equal.
WEEKLY_STATISTICS = ProfileFeature(
    needs=(WEEKLY_TURNOVER, ADOPTION),
    restarts=WEEKLY,
    running={
        "w7_sum_squared": total("double(magnitude) * double(magnitude)", "double"),
        "w7_spread": total("pow(double(magnitude - w7_first), 2)", "double"),
        "w7_largest": running_max("magnitude"),
        "w7_large_count": count(_IS_LARGE),
    },
    derived={
        "w7_max": "coalesce(w7_largest, 0)",
        "w7_avg": "IF(w7_count = 0, 0, double(w7_sum) / w7_count)",
        "w7_std_dev": """IF(w7_count < 2, 0, sqrt(greatest(0,
            w7_spread / w7_count - pow(double(w7_sum - w7_first * w7_count) / w7_count, 2))))""",
    },
)
"""Statistics of this week's absolute amounts, and the count above twice the customer's 90-day average."""

_WEEKLY_BASELINE = f"(w30_avg_amt / {WEEKS_PER_MONTH}D)"

WEEKLY_DELTA = ProfileFeature(
    needs=(WEEKLY_TURNOVER, ADOPTION),
    derived={
        "delta_pct": f"coalesce(try_divide(double(w7_sum) - {_WEEKLY_BASELINE}, {_WEEKLY_BASELINE}) * 100, 0)"
    },
)
"""Percentage change in this week's turnover relative to the weekly level implied by the baseline."""

COUNTERPART_FIRST_SEEN = ProfileFeature(
    needs=(WEEK,),
    per={"met_in_week": "week_epoch", "met_token": "IF(is_event, counterpart, NULL)"},
    running={"meetings": count("met_token IS NOT NULL")},
    derived={"is_new": "coalesce(is_event AND meetings = 1, false)"},
    keep="meetings > 0 AND met_in_week = week_epoch",
)
"""``is_new``: whether a transaction is the week's first with its counterpart."""

WEEKLY_COUNTERPARTS = ProfileFeature(
    needs=(COUNTERPART_FIRST_SEEN,),
    restarts=WEEKLY,
    running={"distinct_counterparts_7d": count("is_new")},
)
"""This week's exact distinct counterpart count, computed from first occurrences instead of a set."""


@history_source(TRANSACTIONS, ACCOUNTS)
def snapshot_rows(run: RunContext) -> DataFrame:
    opening_balances = None
    if run.carried is not None:
        opening_balances = run.carried.selectExpr(
            "customer_id", "tick", "seq", "carried.balance AS amount"
        )
    return effective_snapshots(
        run.feeds[TRANSACTIONS], run.feeds[ACCOUNTS], run.slicing, opening_balances
    )


BALANCE = ProfileFeature(
    reads=(snapshot_rows,),
    running={"balance": total("coalesce(amount, snapshot)", MONEY_TOTAL)},
)
"""Running total of all transactions plus the account snapshots that arrived while the balance was 0."""

_BALANCE_BEFORE = "(balance - coalesce(amount, 0))"

BALANCE_DELTA = ProfileFeature(
    needs=(BALANCE, ADOPTION),
    running={
        "earlier_balance": running_last(
            f"""IF(adopted_now AND {_BALANCE_BEFORE} > 0 AND w30_sum_amt != 0,
                   double({_BALANCE_BEFORE}) - w30_sum_amt, NULL)"""
        )
    },
    derived={
        "balance_30d_ago": "coalesce(earlier_balance, 0)",
        "balance_delta_pct": """coalesce(
            try_divide(double(balance) - earlier_balance, abs(earlier_balance)) * 100, 0)""",
    },
)
"""Percentage change from the balance 30 days ago, which is estimated from each baseline's net flow."""

_WIRE_GAP = ProfileFeature(
    needs=(WEEK, LAST_APP_USE),
    inputs={"is_wire": f"coalesce({is_in('channel', WIRE_CHANNELS)}, false)"},
    derived={
        "gap_s": "IF(is_wire AND last_app_ms > 0, (ts_ms - last_app_ms) div 1000, NULL)"
    },
)
_WIRES_THIS_WEEK = ProfileFeature(
    needs=(_WIRE_GAP,),
    restarts=WEEKLY,
    running={
        "wires_seen": count("is_wire"),
        "from_app_count": count(f"gap_s <= {FROM_APP_WITHIN_S}"),
    },
)
# Adopting a baseline raises the wire count to the baseline's count if that is higher. The total
# adjustment never exceeds the maximum shortfall against any baseline adopted that week.
WIRE_COUNT = ProfileFeature(
    needs=(_WIRES_THIS_WEEK, ADOPTION),
    restarts=WEEKLY,
    running={
        "wire_shortfall": running_max(
            "IF(adopted_now, adoption.baseline.wires - (wires_seen - int(is_wire)), NULL)"
        )
    },
    derived={
        "wire_count": "wires_seen + greatest(wire_shortfall, 0)",
        "share_at_wire": "IF(is_wire, from_app_count / wire_count, NULL)",
    },
)
"""This week's wire transfer count and, on transfer rows, the share made shortly after app use."""

WIRE_ORIGIN = ProfileFeature(
    needs=(WIRE_COUNT,),
    restarts=WEEKLY,
    running={"last_wire_share": running_last("share_at_wire")},
    derived={"from_app_share": "coalesce(last_wire_share, 0)"},
)
"""``WIRE_COUNT`` with the share forward-filled to the events between transfers."""

_IS_WATCHED = is_in("merchant_category", WATCHED_CATEGORIES)
_IS_SIGNIFICANT = f"{IS_TRANSACTION} AND ({_IS_WATCHED} OR {_IS_LARGE})"

RECENT_EVENTS = ProfileFeature(
    needs=(ADOPTION,),
    inputs=_MAGNITUDE,
    running={
        "last_significant": running_last_n(
            _IS_SIGNIFICANT,
            "struct(ts_ms, magnitude AS amount, merchant_category, channel)",
            MAX_RECENT_EVENTS,
        )
    },
    derived={"recent": "coalesce(last_significant, array())"},
)
"""The most recent transactions that were large for the customer or in a watched category."""

RECENT_COUNT = ProfileFeature(
    needs=(ADOPTION,),
    inputs=_MAGNITUDE,
    running={"significant_count": count(_IS_SIGNIFICANT)},
    derived={"recent_count": f"int(least(significant_count, {MAX_RECENT_EVENTS}))"},
)
"""The size of the ``RECENT_EVENTS`` array, which is much cheaper to maintain than the array itself."""
