"""Aggregate repeated alerts into episodes, daily pattern counts and banker worklists."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import with_column_once, extend, aliased_columns
from ledgerpulse.functions.times import timestamp, utc_date
from ledgerpulse.operators.decisions import ACTION, PATTERN_CODES, URGENCY
from ledgerpulse.vocabulary import DEFAULT_SEGMENT

EPISODE_GAP = timedelta(hours=168)
WORKLIST_LENGTH = 20


def build_alert_episodes(
    detections: DataFrame, gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionize hits per customer and code. Inactivity longer than ``gap`` ends an episode.

    Hits in the same time bucket of length ``gap`` always share an episode, so they are pre-aggregated
    to one row per bucket. This keeps window partitions small even for high-volume customers.
    """
    gap_us = gap // timedelta(microseconds=1)
    buckets = (
        detections.selectExpr(
            "customer_id", "record_ts", f"explode({PATTERN_CODES}) AS code"
        )
        .groupBy(
            "customer_id",
            "code",
            *aliased_columns(period=f"floor(unix_micros(record_ts) / {gap_us})"),
        )
        .agg(
            *aliased_columns(
                started_at="min(record_ts)", ended_at="max(record_ts)", hits="count(*)"
            )
        )
    )
    window_spec = "PARTITION BY customer_id, code ORDER BY period"
    gap_expr = (
        f"unix_micros(started_at) - unix_micros(lag(ended_at) OVER ({window_spec}))"
    )
    with_gaps = extend(buckets, pause_us=gap_expr)
    return (
        extend(with_gaps, episode=f"count_if(pause_us > {gap_us}) OVER ({window_spec})")
        .groupBy("customer_id", "code", "episode")
        .agg(
            *aliased_columns(
                started_at="min(started_at)", ended_at="max(ended_at)", hits="sum(hits)"
            )
        )
        .drop("episode")
    )


def build_pattern_daily_report(detections: DataFrame) -> DataFrame:
    """Return event count, distinct customers and event share per arrival date, segment and code."""
    # A null code is appended to every event, so the same pass also computes the share's denominator.
    counts = (
        detections.selectExpr(
            f"{utc_date('unix_millis(record_ts)')} AS arrival_date",
            f"coalesce(segment, '{DEFAULT_SEGMENT}') AS segment",
            "customer_id",
            f"explode(array_append({PATTERN_CODES}, NULL)) AS code",
        )
        .groupBy("arrival_date", "segment", "code")
        .agg(
            *aliased_columns(
                event_count="count(*)", customer_count="count(DISTINCT customer_id)"
            )
        )
    )
    total_events = "max(event_count) OVER (PARTITION BY arrival_date, segment)"
    return extend(counts, event_share=f"event_count / {total_events}").filter(
        "code IS NOT NULL"
    )


def build_banker_worklist(
    decisions: DataFrame,
    crm_profiles: DataFrame,
    start: datetime,
    end: datetime,
    top_n: int = WORKLIST_LENGTH,
) -> DataFrame:
    """Return each relationship manager's ``top_n`` customers, ranked by alerts in ``[start, end)``."""
    in_period = decisions.filter(
        f"record_ts >= {timestamp(start)} AND record_ts < {timestamp(end)}"
    )
    alert_summary = (
        with_column_once(in_period, "action", "next_action")
        .filter("action IN ('NOTIFY_BANKER', 'ESCALATE_RISK')")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                action_rank=f"max({ACTION.rank('action')})",
                urgency_rank=f"max({URGENCY.rank('urgency')})",
                alert_count="count(*)",
                last_alert_at="max(record_ts)",
            )
        )
    )
    managers = (
        crm_profiles.groupBy("customer_id")
        .agg(
            *aliased_columns(
                relationship_mgr="max_by(relationship_mgr, struct(record_ts, seq))"
            )
        )
        .filter("relationship_mgr IS NOT NULL")
    )
    position_expr = """row_number() OVER (PARTITION BY relationship_mgr ORDER BY
        action_rank DESC, urgency_rank DESC, alert_count DESC, last_alert_at DESC, customer_id)"""
    return (
        alert_summary.join(managers, "customer_id")
        .selectExpr(
            "relationship_mgr",
            f"{position_expr} AS position",
            "customer_id",
            f"{ACTION.level('action_rank')} AS next_action",
            f"{URGENCY.level('urgency_rank')} AS urgency",
            "alert_count",
            "last_alert_at",
        )
        .filter(f"position <= {top_n}")
    )
