"""The global market context: the latest value of each tracked metric.

All metrics share one high-water mark. A tick is accepted only if it was recorded later than every
tick that arrived before it, so duplicates, ties and late ticks are dropped, and an unknown metric
still advances the high-water mark. The context is used for reporting and does not affect decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerpulse.functions.sql import extend, literal, aliased_columns, union_all
from ledgerpulse.operators.joins import salted_join
from ledgerpulse.operators.running import (
    OutputSpec,
    Feature,
    with_running_features,
    running_max,
    running_last,
)
from ledgerpulse.operators.saved_state import (
    extract_final_state,
    final_state_exprs,
    summarize_state,
)
from ledgerpulse.operators.slicing import plan_slices
from ledgerpulse.sinks.folders import ScratchSpace

METRICS = ("ecb_rate", "btp_bund_spread", "irs_10y", "inflation_rate")
STRESSED_SPREAD_BPS = 200.0
MARKET_KEY = "market"
BROADCAST_CONTEXTS = 50_000
"""Maximum number of contexts to broadcast (at most 20 MB once exploded into buckets)."""

_IS_ACCEPTED = "recorded_ms > previous_ms"

_UPDATE_TIMES = Feature(
    running={"updated_ms": running_max("recorded_ms")},
    derived={"previous_ms": "greatest(lag(updated_ms) OVER ({window}), 0)"},
)
_LATEST_METRICS = Feature(
    needs=(_UPDATE_TIMES,),
    running={
        f"{name}_tick": running_last(
            f"IF({_IS_ACCEPTED} AND metric_name = '{name}', struct(value, previous_value), NULL)"
        )
        for name in METRICS
    },
    derived={
        **{name: f"coalesce(double({name}_tick.value), 0)" for name in METRICS},
        **{
            f"{name}_previous": f"coalesce(double({name}_tick.previous_value), 0)"
            for name in METRICS
        },
        "ecb_delta": "ecb_rate - ecb_rate_previous",
        "spread_delta": "btp_bund_spread - btp_bund_spread_previous",
        "ecb_direction": """CASE WHEN ecb_delta < 0 THEN 'falling' WHEN ecb_delta > 0 THEN 'rising'
                                 WHEN ecb_rate_tick IS NOT NULL THEN 'stable' END""",
    },
)


def _with_arrival_order(ticks: DataFrame) -> DataFrame:
    return extend(
        ticks.filter("metric_name IS NOT NULL"),
        **{MARKET_KEY: "'global'"},
        tick="unix_micros(record_ts)",
        recorded_ms="coalesce(unix_millis(recorded_at), 0)",
    )


def market_context(ticks: DataFrame) -> DataFrame:
    """Return one row per accepted tick with the resulting context. Numeric values start at 0."""
    updates = _with_arrival_order(ticks)
    accepted = with_running_features(
        updates, [_LATEST_METRICS], plan_slices(updates, MARKET_KEY)
    ).filter(_IS_ACCEPTED)
    return accepted.select(
        "seq", "record_ts", "updated_ms", "previous_ms", *_LATEST_METRICS.derived
    )


def update_context_state(
    state: DataFrame | None, ticks: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Apply new ``ticks`` to the stored ``state`` and return the updated state."""
    timeline = union_all([_with_arrival_order(ticks), state])
    slice_plan = plan_slices(timeline, MARKET_KEY, scratch)
    outputs = final_state_exprs([_LATEST_METRICS], _LATEST_METRICS.derived)
    history = with_running_features(
        timeline, [_LATEST_METRICS], slice_plan, OutputSpec(outputs)
    )
    state_rows = slice_plan.scratch.save(
        history.selectExpr(*slice_plan.partition, *outputs)
    )
    updated_state = extract_final_state(state_rows, [_LATEST_METRICS], slice_plan)
    return updated_state


def get_current_context(state: DataFrame) -> DataFrame:
    """Return the context from a stored state: one row, or none if no tick has been accepted."""
    context = summarize_state(state, MARKET_KEY).filter("updated_ms > 0")
    return context.select("updated_ms", *_LATEST_METRICS.derived)


def attach_market_context(events: DataFrame, context: DataFrame) -> DataFrame:
    """Join each event to the context valid at its arrival time, including its ``tick_seq``.

    Time is divided into about as many buckets as there are contexts, and each context is exploded
    into the buckets it overlaps. That turns the as-of join into an equi-join with one or two
    candidates per event. A small context table is broadcast to avoid shuffling the events. A large
    one uses a shuffle join, with skewed buckets salted.
    """
    context = ScratchSpace(context.sparkSession).save(
        context.selectExpr(
            "*", "seq AS tick_seq", "unix_micros(record_ts) AS valid_from"
        )
    )
    context_count, last_us, bucket_width_us = context.selectExpr(
        "count(*)",
        "coalesce(max(valid_from), 0)",
        "coalesce((max(valid_from) - min(valid_from)) div count(*), 0) + 1",
    ).first()

    def to_bucket(micros: str) -> str:
        return f"least({micros}, {last_us}) div {bucket_width_us}"

    successors = context.selectExpr(
        "previous_ms AS updated_ms", "valid_from AS valid_until"
    )
    bucketed_context = context.join(successors, "updated_ms", "left").selectExpr(
        "tick_seq",
        *_LATEST_METRICS.derived,
        "valid_from",
        "valid_until",
        f"explode(sequence({to_bucket('valid_from')}, {to_bucket('valid_until')})) AS bucket",
    )
    arrival_us = "unix_micros(record_ts)"
    bucketed_events = extend(events, bucket=to_bucket(arrival_us))
    range_condition = (
        f"{arrival_us} >= valid_from AND coalesce({arrival_us} < valid_until, true)"
    )
    if context_count <= BROADCAST_CONTEXTS:
        bucketed_context = broadcast(
            bucketed_context.withColumnRenamed("bucket", "listed_under")
        )
        joined = bucketed_events.join(
            bucketed_context,
            expr(f"bucket = listed_under AND {range_condition}"),
            "left",
        )
    else:
        joined = salted_join(
            bucketed_events,
            bucketed_context,
            ["bucket"],
            spread_by=["seq"],
            how="left",
            condition=range_condition,
        )
    return joined.drop("bucket", "listed_under", "valid_from", "valid_until")


def classify_market_regime(
    events: DataFrame,
    context: DataFrame,
    stressed_spread_bps: float = STRESSED_SPREAD_BPS,
) -> DataFrame:
    """Flag falling rates and stressed spreads per context, and count its events and customers."""
    activity_counts = (
        attach_market_context(events, context)
        .groupBy("tick_seq")
        .agg(
            *aliased_columns(events="count(*)", customers="count(DISTINCT customer_id)")
        )
    )
    return (
        context.withColumnRenamed("seq", "tick_seq")
        .join(activity_counts, "tick_seq", "left")
        .selectExpr(
            "tick_seq",
            "ecb_delta < 0 AS favourable",
            f"btp_bund_spread > {literal(stressed_spread_bps)} AS stressed",
            "coalesce(events, 0) AS event_count",
            "coalesce(customers, 0) AS customer_count",
        )
    )
