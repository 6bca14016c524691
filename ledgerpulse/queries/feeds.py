"""Queries that combine landed feeds into activity, profile updates and customer timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators import timeline
from ledgerpulse.queries import EVENT_KEY
from ledgerpulse.sources.landed import LandedFeeds
from ledgerpulse.sources.schemas import APP_EVENTS, CARDS, TRANSACTIONS

_UPDATE_COLUMNS = (
    *EVENT_KEY,
    "record_ts",
    "entity_id",
    "segment",
    "current_balance",
    "credit_line_usage_pct",
    "plafond_used",
)


def landed_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transactions and app events with all their columns."""
    feeds = LandedFeeds(spark, sf_dir)
    return timeline.union_activity(feeds[TRANSACTIONS], feeds[APP_EVENTS])


def union_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union transactions and app events into one flat feed, tagged by kind."""
    return timeline.project_activity(landed_activity(spark, sf_dir))


def project_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the flat activity feed with card updates as a third event kind."""
    feeds = LandedFeeds(spark, sf_dir)
    activity = timeline.union_activity(
        feeds[TRANSACTIONS], feeds[APP_EVENTS], feeds[CARDS]
    )
    return timeline.project_activity(activity)


def union_profile_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union all master data updates, including inactive ones, into one feed tagged by kind."""
    return timeline.union_profile_updates(LandedFeeds(spark, sf_dir)).select(
        *_UPDATE_COLUMNS
    )


def filter_profile_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the master data updates that can affect a profile."""
    updates = timeline.union_profile_updates(LandedFeeds(spark, sf_dir))
    return timeline.filter_profile_updates(updates).select(*_UPDATE_COLUMNS)


def assign_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the event time of each event and its lateness relative to the feed's high-water mark."""
    with_event_time = timeline.assign_event_time(landed_activity(spark, sf_dir))
    with_lateness = timeline.measure_lateness(with_event_time)
    return with_lateness.select(*EVENT_KEY, "ts_ms", "high_ms", "late_ms", "is_late")


def customer_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's position in its customer's history."""
    history = timeline.build_customer_timeline(LandedFeeds(spark, sf_dir))
    return history.select(*EVENT_KEY, "record_ts", "position", "events_so_far")
