"""Rebuild card state from partial updates.

A null limit, usage or billing day is forward-filled from earlier updates. Token, type
and status always come from the latest update. Transactions never change card state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import array, extend, aliased_columns, is_in, union_all
from ledgerpulse.functions.times import utc_date
from ledgerpulse.operators.holdings import with_current_item_values
from ledgerpulse.operators.running import (
    Feature,
    with_running_features,
    running_last,
    total,
)
from ledgerpulse.operators.slicing import SlicePlan, plan_slices
from ledgerpulse.operators.timeline import tag_arrivals, select_profile_updates
from ledgerpulse.sources.schemas import CARDS, MONEY, MONEY_TOTAL, TRANSACTIONS
from ledgerpulse.vocabulary import CARD_CHANNELS

USABLE_CREDIT_CARD = "card_type = 'credit' AND status = 'active' AND plafond_limit > 0"
CARD_COLUMNS = (
    "card_id",
    "card_token",
    "card_type",
    "status",
    "plafond_limit",
    "plafond_used",
    "plafond_available",
    "billing_cycle_day",
)

_OVERWRITTEN_COLUMNS = ("card_number", "card_type", "status")
_FORWARD_FILLED_COLUMNS = {
    "plafond_limit": MONEY,
    "plafond_used": MONEY,
    "billing_cycle_day": "int",
}
_STATE_COLUMNS = ("card_id", *_OVERWRITTEN_COLUMNS, *_FORWARD_FILLED_COLUMNS)
_MIN_TIMESTAMP = "timestamp'0001-01-01T00:00:00Z'"

_LAST_KNOWN_VALUES = Feature(
    per={"card": "card_id"},
    running={f"known_{name}": running_last(name) for name in _FORWARD_FILLED_COLUMNS},
)


def _select_card_updates(cards: DataFrame) -> DataFrame:
    return select_profile_updates(cards, CARDS, *_STATE_COLUMNS)


def fill_card_defaults(cards: DataFrame) -> DataFrame:
    """Populate ``CARD_COLUMNS``, defaulting numeric values that were never reported to 0."""
    fill_exprs = {
        name: f"CAST(coalesce({name}, 0) AS {data_type})"
        for name, data_type in _FORWARD_FILLED_COLUMNS.items()
    }
    return extend(
        extend(cards, **fill_exprs),
        card_token="card_number",
        plafond_available="plafond_limit - plafond_used",
    )


def _build_card_states(updates: DataFrame, slice_plan: SlicePlan) -> DataFrame:
    last_known = {name: f"known_{name}" for name in _FORWARD_FILLED_COLUMNS}
    return fill_card_defaults(
        extend(
            with_running_features(updates, [_LAST_KNOWN_VALUES], slice_plan),
            **last_known,
        )
    )


def card_history(cards: DataFrame) -> DataFrame:
    """Return the full card state after each update."""
    updates = _select_card_updates(cards)
    return _build_card_states(updates, plan_slices(updates, "customer_id"))


def merge_updates(cards: DataFrame) -> DataFrame:
    """Merge each card's updates into one row with the position of the latest update.

    Values that were never reported stay null, so results can be merged again in any grouping.
    """
    sort_key = "struct(record_ts, seq)"
    latest_update = (
        f"max_by(struct(seq, record_ts, {', '.join(_OVERWRITTEN_COLUMNS)}), {sort_key})"
    )
    last_known = {
        name: f"max_by({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL)"
        for name in _FORWARD_FILLED_COLUMNS
    }
    merged = (
        _select_card_updates(cards)
        .groupBy("customer_id", "card_id")
        .agg(*aliased_columns(last=latest_update, **last_known))
    )
    return merged.select("customer_id", "card_id", "last.*", *last_known)


def with_known_cards(cards: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Union new updates with a previous run's ``merge_updates`` output, backdated to sort first."""
    return union_all([cards, extend(previous_state, record_ts=_MIN_TIMESTAMP)])


def get_first_updates(cards: DataFrame) -> DataFrame:
    """Return the position of each card's first update, excluding cards seen in a previous run."""
    return (
        _select_card_updates(cards)
        .groupBy("customer_id", "card_id")
        .agg(*aliased_columns(first="min(struct(tick, seq, record_ts))"))
        .filter(f"first.record_ts != {_MIN_TIMESTAMP}")
        .select("customer_id", "first.tick", "first.seq")
    )


def _flag_read_updates(
    updates: DataFrame, read_events: DataFrame, slice_plan: SlicePlan
) -> DataFrame:
    """Set ``is_read`` on the ``updates`` that are immediately followed by one of ``read_events``."""
    timeline = union_all([updates, read_events.select("customer_id", "tick", "seq")])
    window = f"PARTITION BY {', '.join(slice_plan.partition)} ORDER BY tick, seq"
    # A slice's last update may be read by the first row of the next slice.
    last_row_default = "slice IS NOT NULL" if slice_plan.is_cut else "false"
    is_read = f"coalesce(lead(card_id IS NULL) OVER ({window}), {last_row_default})"
    flagged = extend(
        slice_plan.distribute(slice_plan.assign(timeline)), is_read=is_read
    )
    return flagged.filter("card_id IS NOT NULL").select(*updates.columns, "is_read")


def build_card_snapshots(
    cards: DataFrame,
    read_events: DataFrame,
    slice_plan: SlicePlan,
    predicate: str,
    columns: Sequence[str],
) -> DataFrame:
    """Snapshot a customer's cards matching ``predicate`` at the last update before each read event.

    ``read_events`` holds the positions of the events that read card state. Consecutive updates
    with no read in between produce a single snapshot. The ``cards`` output column is an array of
    structs with the given columns, sorted by them. Read events are numerous, so they pass through
    only one window operation.
    """
    updates = _flag_read_updates(_select_card_updates(cards), read_events, slice_plan)
    if slice_plan.is_cut:
        updates = slice_plan.scratch.save(updates)
        slice_plan = slice_plan.narrowed_to(updates)
    card_expr = f"IF(card_id IS NOT NULL AND ({predicate}), struct({', '.join(columns)}), NULL) AS shown"
    position_columns = (*slice_plan.partition, "tick", "seq")
    states = _build_card_states(updates, slice_plan).selectExpr(
        *position_columns, "card_id", "is_read", card_expr
    )
    snapshots = with_current_item_values(
        states, slice_plan, "cards", item="card_id", value="shown", at="change.is_read"
    )
    return snapshots.select("customer_id", "tick", "seq", "cards")


_DAILY_SPEND_TOTAL = Feature(
    per={"card": "card_id", "spend_day": "day"},
    running={"spent": total("price", MONEY_TOTAL)},
)
# A seven-slot ring buffer holding each weekday's latest date and that date's total.
_SPENDING_DAYS = Feature(
    needs=(_DAILY_SPEND_TOTAL,),
    per={"card": "card_id"},
    running={
        **_LAST_KNOWN_VALUES.running,
        "standing": running_last("IF(price IS NULL, struct(card_type, status), NULL)"),
        **{
            f"ring_{n}": running_last(
                f"IF(pmod(day, 7) = {n}, struct(day, spent), NULL)"
            )
            for n in range(7)
        },
    },
    derived={"ring": array(f"ring_{n}" for n in range(7))},
)


def daily_card_spend(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the card's daily spend for the seven UTC dates up to each purchase, oldest first.

    ``days_until_exhaustion`` is how long the available credit would last at the average daily
    spend. It is null unless the card is a usable credit card.
    """
    is_purchase = (
        f"{is_in('channel', CARD_CHANNELS)} AND amount < 0 AND card_id IS NOT NULL"
    )
    day = f"unix_date({utc_date('unix_millis(record_ts)')}) AS day"
    purchases = tag_arrivals(
        transactions.filter(is_purchase),
        TRANSACTIONS.kind,
        "card_id",
        "-amount AS price",
        day,
    )
    timeline = union_all([purchases, _select_card_updates(cards)])
    history = with_running_features(
        timeline, [_SPENDING_DAYS], plan_slices(timeline, "customer_id")
    )
    last_known = {name: f"known_{name}" for name in _FORWARD_FILLED_COLUMNS}
    states = extend(
        history, card_type="standing.card_type", status="standing.status", **last_known
    )
    daily_spend = "IF(ring[pmod(past, 7)].day = past, ring[pmod(past, 7)].spent, 0)"
    weekly_spend = " + ".join(f"daily_spend_7d[{n}]" for n in range(7))
    return (
        fill_card_defaults(states.filter("price IS NOT NULL"))
        .selectExpr(
            "seq",
            "customer_id",
            "card_id",
            f"transform(sequence(day - 6, day), past -> {daily_spend}) AS daily_spend_7d",
            f"double({weekly_spend}) / 7 AS avg_daily_spend",
            f"IF({USABLE_CREDIT_CARD}, plafond_available, NULL) AS plafond_available",
        )
        .selectExpr(
            "*", "double(plafond_available) / avg_daily_spend AS days_until_exhaustion"
        )
    )
