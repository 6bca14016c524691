"""Apply consent checks and throttling to push notification decisions.

An alert fires on every qualifying event, but a customer should be notified only if they opted in,
and at most once per code per quiet period. Only a sent message starts a quiet period, so sent
messages form a chain: each is the first opted-in candidate after the previous quiet period ends.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import (
    extend,
    aliased_columns,
    is_in,
    explode_once,
    union_all,
)
from ledgerpulse.operators.chains import find_reachable_links
from ledgerpulse.operators.decisions import ACTION, CODE, PATTERN_CODES
from ledgerpulse.operators.running import (
    FOLLOWS,
    Feature,
    with_running_features,
    count,
    running_last,
)
from ledgerpulse.operators.slicing import SlicePlan, plan_slices
from ledgerpulse.operators.timeline import first_tick
from ledgerpulse.sinks.folders import ScratchSpace

QUIET_PERIOD = timedelta(days=7)

_PUSH_ACTION = "SEND_PUSH_CLIENT"
_PUSH_CODES = [
    code for code, action in ACTION.by_code.items() if action == _PUSH_ACTION
]
_NUMBERING = Feature(per={"alert": "code"}, running={"number": count("arrives")})
_LAST_SENT = Feature(per={"alert": "code"}, running={"last_sent": running_last("sent")})


def build_push_candidates(decisions: DataFrame) -> DataFrame:
    """Return one row per push decision and ``code`` whose action is a push.

    ``patterns`` is filtered to the patterns with that code.
    """
    pushes = decisions.filter(f"next_action = '{_PUSH_ACTION}'")
    exploded = explode_once(pushes, PATTERN_CODES, "code").filter(
        is_in("code", _PUSH_CODES)
    )
    matching_patterns = f"filter(patterns, pattern -> {CODE} = code) AS patterns"
    event_cols = ("kind", "seq", "customer_id", "record_ts", "tick", "event_id")
    return exploded.selectExpr(*event_cols, "code", matching_patterns, "push_opt_in")


def _throttle_unskewed(opted_in: DataFrame, quiet_us: int) -> DataFrame:
    """Throttle candidates sequentially, for customers whose rows are known to fit in one task."""
    elapsed_us = (
        "unix_micros(next.record_ts) - unix_micros(try_element_at(chain, -1).record_ts)"
    )
    sent_chain = f"""aggregate(candidates, slice(candidates, 1, 0), (chain, next) ->
        IF({elapsed_us} < {quiet_us}L, chain, concat(chain, array(next))))"""
    return (
        opted_in.groupBy("customer_id", "code")
        .agg(*aliased_columns(candidates="sort_array(collect_list(sent))"))
        .selectExpr("customer_id", "code", f"explode_outer({sent_chain}) AS sent")
    )


def _throttle_skewed(
    opted_in: DataFrame, quiet_us: int, scratch: ScratchSpace
) -> DataFrame:
    """Throttle candidates for skewed customers by splitting their rows into slices.

    Candidates are numbered in order. Each also emits a marker row at the end of its quiet period,
    and the running count at that marker identifies the candidate that would be sent next.
    """
    period_end = first_tick(f"unix_micros(sent.record_ts) + {quiet_us}L")
    markers_expr = f"stack(2, true, sent.tick, false, {period_end}) AS (arrives, tick)"
    with_markers = opted_in.selectExpr("*", "sent.seq", markers_expr)
    links = scratch.save(
        with_running_features(
            with_markers,
            [_NUMBERING],
            plan_slices(with_markers, "customer_id", scratch, repeated=True),
        )
        .groupBy("customer_id", "code", "sent")
        .agg(
            *aliased_columns(
                link="struct(code, min(number) AS number)",
                target="struct(code, max(number) + 1 AS number)",
            )
        )
    )
    return find_reachable_links(links, "link.number = 1", scratch).select(
        "customer_id", "code", "sent"
    )


def _select_sent_candidates(
    candidates: DataFrame, quiet_us: int, plan: SlicePlan
) -> DataFrame:
    opted_in = candidates.filter("push_opt_in").selectExpr(
        "customer_id", "code", "struct(tick, seq, record_ts) AS sent"
    )
    if not plan.is_cut:
        return _throttle_unskewed(opted_in, quiet_us)
    unskewed = opted_in.join(plan.cuts.table, "customer_id", "left_anti")
    skewed = opted_in.join(plan.cuts.table, "customer_id", "left_semi")
    return _throttle_unskewed(unskewed, quiet_us).unionByName(
        _throttle_skewed(skewed, quiet_us, plan.scratch)
    )


def with_status(
    candidates: DataFrame, scratch: ScratchSpace, quiet_period: timedelta = QUIET_PERIOD
) -> DataFrame:
    """Add ``status`` and ``last_sent_at`` to the materialized output of ``build_push_candidates``.

    A candidate is ``opted_out`` without consent, ``suppressed`` if less than ``quiet_period`` has
    passed since its code was last sent to the customer, and otherwise ``sent``. Later rows never
    change an earlier status.
    """
    quiet_us = quiet_period // timedelta(microseconds=1)
    if quiet_us <= 0:
        raise ValueError("The quiet period must be positive")
    plan = plan_slices(candidates, "customer_id", scratch)
    sent = _select_sent_candidates(candidates, quiet_us, plan).selectExpr(
        "*", "sent.tick", "sent.seq"
    )
    history = union_all([extend(candidates, **{FOLLOWS: "true"}), sent])
    status_expr = """CASE WHEN NOT push_opt_in THEN 'opted_out'
                     WHEN last_sent.tick = tick AND last_sent.seq = seq THEN 'sent'
                     ELSE 'suppressed' END AS status"""
    with_last_sent = with_running_features(history, [_LAST_SENT], plan).filter(FOLLOWS)
    return with_last_sent.selectExpr(
        *candidates.columns, status_expr, "last_sent.record_ts AS last_sent_at"
    )
