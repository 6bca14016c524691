"""Define arrival order and union customer feeds into a single timeline.

A customer's rows are applied in arrival order: by ``record_ts``, then kind, then ``seq``. Event
time does not affect ordering, so late rows keep their arrival position and a replay reproduces the
live job's decisions. Rows without a customer ID, including deletes, are skipped. Rows are not
deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, literal, is_in, union_all
from ledgerpulse.operators.running import (
    Feature,
    with_running_features,
    count,
    running_max,
)
from ledgerpulse.operators.slicing import plan_slices
from ledgerpulse.sources.schemas import (
    ACCOUNTS,
    ACTIVITY_FEEDS,
    APP_EVENTS,
    CARDS,
    CRM_PROFILES,
    CUSTOMER_FEEDS,
    CUSTOMERS,
    LOANS,
    TRANSACTIONS,
    Feed,
    Feeds,
)

# On timestamp ties, state changes sort before the events that should see them. A baseline's map
# entries are separate rows that sort immediately before it.
KIND_ORDER = (
    "CUSTOMER",
    "CRM",
    "ACCOUNT",
    "LOAN",
    "CARD",
    "BASELINE_ENTRY",
    "BASELINE",
    "APP",
    "TRANSACTION",
)
_TICKS_PER_MICROSECOND = 16

# Per master feed: the entity ID column, and the filter for rows that can update a profile.
_ENTITY_ID_COLUMNS = {
    ACCOUNTS: "account_id",
    CRM_PROFILES: "profile_id",
    LOANS: "loan_id",
    CARDS: "card_id",
    CUSTOMERS: "customer_id",
}
_PROFILE_UPDATE_FILTERS = {
    ACCOUNTS: "status = 'active'",
    CARDS: "card_id IS NOT NULL",
    CUSTOMERS: "is_active",
}


def first_tick(micros: str) -> str:
    """Return SQL for the first ``tick`` of a timestamp given in epoch microseconds."""
    return f"({micros}) * {_TICKS_PER_MICROSECOND}"


def tag_arrivals(df: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Tag rows with ``kind`` and the arrival sort key ``tick``, keeping the given columns."""
    tick = f"{first_tick('unix_micros(record_ts)')} + {KIND_ORDER.index(kind)}"
    return df.filter("customer_id IS NOT NULL").selectExpr(
        f"{literal(kind)} AS kind",
        "seq",
        "customer_id",
        "record_ts",
        f"{tick} AS tick",
        *columns,
    )


def profile_update_condition(feed: Feed) -> str:
    """Return the SQL predicate for rows of a master feed that can update a profile."""
    return _PROFILE_UPDATE_FILTERS.get(feed, "true")


def select_profile_updates(df: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Filter a master feed to rows that can update a profile and apply ``tag_arrivals``."""
    return tag_arrivals(df.filter(profile_update_condition(feed)), feed.kind, *columns)


def _get_payload_columns(feed: Feed) -> list[str]:
    return [name for name in feed.fields if name != "customer_id"]


def union_activity(
    transactions: DataFrame, app_events: DataFrame, cards: DataFrame | None = None
) -> DataFrame:
    """Union events into one tagged feed with ``event_id`` and event time ``ts_ms`` (0 if null).

    Columns specific to other kinds are null. Card changes are included only if ``cards`` is given.
    """
    sources = [
        (
            TRANSACTIONS,
            transactions,
            ["transaction_id AS event_id"],
            "transaction_date",
        ),
        (APP_EVENTS, app_events, [], "event_timestamp"),
        (CARDS, cards, ["card_id AS event_id"], "updated_at"),
    ]
    return union_all(
        tag_arrivals(
            df,
            feed.kind,
            *id_exprs,
            f"coalesce(unix_millis({event_time_column}), 0) AS ts_ms",
            *_get_payload_columns(feed),
        )
        for feed, df, id_exprs, event_time_column in sources
        if df is not None
    )


def project_activity(activity: DataFrame) -> DataFrame:
    """Select the columns that all event consumers read, regardless of event kind."""
    booking_columns = ("amount", "merchant_category", "description")
    return activity.select(
        "kind", "seq", "customer_id", "event_id", "ts_ms", *booking_columns
    )


def union_profile_updates(feeds: Feeds) -> DataFrame:
    """Union the five master feeds into one tagged feed with a common ``entity_id`` column."""
    return union_all(
        tag_arrivals(
            feeds[feed],
            feed.kind,
            f"{id_column} AS entity_id",
            *_get_payload_columns(feed),
        )
        for feed, id_column in _ENTITY_ID_COLUMNS.items()
    )


def filter_profile_updates(updates: DataFrame) -> DataFrame:
    """Keep active accounts and customers, cards with an ID, and all CRM and loan rows."""
    cases = " ".join(
        f"WHEN '{feed.kind}' THEN {condition}"
        for feed, condition in _PROFILE_UPDATE_FILTERS.items()
    )
    return updates.filter(f"CASE kind {cases} ELSE true END")


def select_positions(feeds: Feeds, selected_feeds: Iterable[Feed]) -> DataFrame:
    """Union ``selected_feeds``, keeping only the customer ID and arrival ordering columns."""
    return union_all(tag_arrivals(feeds[feed], feed.kind) for feed in selected_feeds)


_NUMBERING = Feature(
    running={
        "position": count("true"),
        "events_so_far": count(is_in("kind", (feed.kind for feed in ACTIVITY_FEEDS))),
    }
)


def build_customer_timeline(feeds: Feeds) -> DataFrame:
    """Union the eight customer feeds and add per-customer ``position`` and ``events_so_far``."""
    df = select_positions(feeds, CUSTOMER_FEEDS)
    return with_running_features(df, [_NUMBERING], plan_slices(df, "customer_id"))


def assign_event_time(activity: DataFrame, watermark: str | None = None) -> DataFrame:
    """Add the ``event_time`` timestamp. Late rows are kept unless a ``watermark`` delay is given."""
    df = extend(activity, event_time="timestamp_millis(ts_ms)")
    return df.withWatermark("event_time", watermark) if watermark else df


_LATENESS = Feature(
    running={"highest_ms": running_max("ts_ms")},
    derived={"high_ms": "lag(highest_ms) OVER ({window})"},
)


def measure_lateness(activity: DataFrame) -> DataFrame:
    """Add each event's lateness relative to ``high_ms``, the maximum prior event time in its feed."""
    df = with_running_features(activity, [_LATENESS], plan_slices(activity, "kind"))
    return extend(df, late_ms="greatest(high_ms - ts_ms, 0)", is_late="late_ms > 0")
