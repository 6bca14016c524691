"""Profile features derived from baselines, the long-term statistics computed elsewhere.

A baseline's maps can be large, so they are never copied onto events. Each map entry is exploded
into its own row in the customer's history, in the same window partition as the events that need
it. Lookups therefore need no join or extra shuffle. Each map stays in one row until that window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import not_blank, struct
from ledgerpulse.operators.baseline_feed import counterpart_field, field
from ledgerpulse.operators.running import count, running_max, running_last, total
from ledgerpulse.operators.timeline import tag_arrivals
from ledgerpulse.profile.build import ProfileFeature, RunContext, history_source
from ledgerpulse.profile.weeks import EVENT_COUNT
from ledgerpulse.sources.schemas import BASELINES, MONEY_TOTAL
from ledgerpulse.vocabulary import WIRE_CHANNELS

_AMOUNT_COLUMNS = (
    "w30_sum_amt",
    "w30_avg_amt",
    "w90_avg_amt",
    "w90_min_amt",
    "estimated_monthly_income",
)
_CATEGORY_MAPS = {
    "amount": "merchant_cat_amounts_30d",
    "payments": "merchant_cat_counts_30d",
    "average": "merchant_cat_avg_amounts_90d",
}
_PAYEE_FIELDS = (
    "direction",
    "payment_count_12m",
    "avg_amount_12m",
    "first_seen_date",
    "is_recurring",
    "is_subscription",
)


@history_source(BASELINES)
def baseline_rows(run: RunContext) -> DataFrame:
    wire_count_exprs = (
        f"coalesce(channel_counts_30d['{channel}'], 0L)" for channel in WIRE_CHANNELS
    )
    baseline_fields = {
        "seq": "seq",
        "is_cold_start": f"{field('is_cold_start')} != 0",
        **{name: field(name) for name in ("computed_at", *_AMOUNT_COLUMNS)},
        "wires": " + ".join(wire_count_exprs),
        "counterpart_count": "coalesce(array_size(map_keys(counterparts)), 0)",
    }
    return tag_arrivals(
        run.feeds[BASELINES], BASELINES.kind, f"{struct(baseline_fields)} AS baseline"
    )


@history_source(BASELINES)
def category_entry_rows(run: RunContext) -> DataFrame:
    keys_sql = ", ".join(f"map_keys({field(name)})" for name in _CATEGORY_MAPS.values())
    metrics_expr = struct(
        {name: f"{map_column}[category]" for name, map_column in _CATEGORY_MAPS.items()}
    )
    entry_expr = struct({"name": "category", "figures": metrics_expr})
    entries_expr = (
        f"transform(array_distinct(concat({keys_sql})), category -> {entry_expr})"
    )
    return tag_arrivals(
        run.feeds[BASELINES], "BASELINE_ENTRY", f"{entries_expr} AS category_entries"
    )


@history_source(BASELINES)
def counterpart_entry_rows(run: RunContext) -> DataFrame:
    metrics_expr = struct(
        {name: counterpart_field("entry.value", name) for name in _PAYEE_FIELDS}
    )
    entry_expr = struct({"token": "entry.key", "figures": metrics_expr})
    valid_entries_expr = (
        f"filter(map_entries(counterparts), entry -> {not_blank('entry.key')})"
    )
    entries_expr = f"transform({valid_entries_expr}, entry -> {entry_expr})"
    return tag_arrivals(
        run.feeds[BASELINES], "BASELINE_ENTRY", f"{entries_expr} AS counterpart_entries"
    )


BASELINE_LOOKUP = ProfileFeature(
    reads=(baseline_rows,),
    running={"looked_up": running_last("baseline")},
    derived={"looked_up_seq": "looked_up.seq"},
)
"""The customer's most recently received baseline."""

_CANDIDATE_BASELINE = (
    "struct(looked_up.computed_at, -event_count AS seniority, looked_up AS baseline)"
)

ADOPTION = ProfileFeature(
    needs=(BASELINE_LOOKUP, EVENT_COUNT),
    running={
        "adoption": running_max(
            f"IF(is_event AND looked_up.computed_at > 0, {_CANDIDATE_BASELINE}, NULL)"
        )
    },
    derived={
        "adopted_now": "coalesce(is_event AND adoption.seniority = -event_count, false)",
        "adopted_seq": "adoption.baseline.seq",
        "computed_at": "coalesce(adoption.computed_at, 0)",
        "is_cold_start": "coalesce(adoption.baseline.is_cold_start, false)",
        **{name: f"coalesce(adoption.baseline.{name}, 0)" for name in _AMOUNT_COLUMNS},
    },
)
"""The active baseline. Before an event is applied, the baseline it looked up is adopted if its
``computed_at`` is later than the active one's. The active baseline is therefore the latest that
any event has looked up, with ties going to the first seen."""

_IS_CATEGORIZED_SPEND = "amount < 0 AND merchant_category != ''"

CATEGORY_SPEND = ProfileFeature(
    needs=(ADOPTION,),
    reads=(category_entry_rows,),
    unfolds={"category_entry": "category_entries"},
    per={
        "category_version": "IF(is_event, adopted_seq, seq)",
        "category": "coalesce(category_entry.name, merchant_category)",
    },
    running={
        "category_baseline": running_last("category_entry.figures"),
        "category_outflow": total(
            f"IF({_IS_CATEGORIZED_SPEND}, -amount, NULL)", MONEY_TOTAL
        ),
        "category_payments": count(_IS_CATEGORIZED_SPEND),
    },
    derived={
        "cat_amount": "coalesce(category_baseline.amount, 0) + double(category_outflow)",
        "cat_count": "coalesce(category_baseline.payments, 0) + category_payments",
        "cat_avg90": "coalesce(category_baseline.average, 0)",
    },
    keep="""category IS NOT NULL
            AND (category_version <=> adopted_seq OR category_version = looked_up_seq)""",
)
"""Spending in the transaction's category: the active baseline's 30-day totals plus all outflows since."""

KNOWN_COUNTERPARTS = ProfileFeature(
    needs=(ADOPTION,),
    running={
        "counterparts_from": running_last(
            """IF(adopted_now AND adoption.baseline.counterpart_count > 0,
                  struct(adopted_seq, adoption.baseline.counterpart_count), NULL)"""
        )
    },
    derived={
        "counterparts_seq": "counterparts_from.adopted_seq",
        "counterpart_count": "coalesce(counterparts_from.counterpart_count, 0)",
    },
)
"""The last adopted baseline with counterparts. A baseline without any does not overwrite them."""

COUNTERPART = ProfileFeature(
    needs=(KNOWN_COUNTERPARTS,),
    reads=(counterpart_entry_rows,),
    unfolds={"counterpart_entry": "counterpart_entries"},
    per={
        "payee_version": "IF(is_event, counterparts_seq, seq)",
        "payee_token": "coalesce(counterpart_entry.token, counterpart)",
    },
    running={"payee": running_last("counterpart_entry.figures")},
    keep="payee IS NOT NULL AND payee_version IN (counterparts_seq, looked_up_seq)",
)
"""``payee``: 12-month statistics for the transaction's payee or payer; null if unknown."""
