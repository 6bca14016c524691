"""Store customer profiles: one snapshot per event, or one current profile per customer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from ledgerpulse.functions.sql import aliased_columns
from ledgerpulse.functions.times import epoch_ms
from ledgerpulse.operators.timeline import select_positions
from ledgerpulse.profile.build import ProfileView
from ledgerpulse.profile.snapshot import SNAPSHOT, profile_snapshots
from ledgerpulse.profile.state import ProfileStore
from ledgerpulse.sinks.tables import (
    read_json_metadata,
    write_json_metadata,
    write_table,
)
from ledgerpulse.sources.landed import LandedFeeds
from ledgerpulse.sources.schemas import CUSTOMER_FEEDS, Feeds

_EARLIEST_US = epoch_ms(datetime.min) * 1000


def write_snapshots(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Write the profile after every event to ``output/snapshots`` and return that table."""
    return write_table(
        profile_snapshots(LandedFeeds(spark, input_dir)), f"{output}/snapshots"
    )


class LateArrivalError(ValueError):
    """Raised when newly landed rows have arrival times before the stored high-water mark."""


def _filter_by_arrival(feeds: Feeds, comparison: str, micros: int) -> Feeds:
    condition = f"record_ts {comparison} timestamp_micros({micros})"
    return {feed: feeds[feed].filter(condition) for feed in CUSTOMER_FEEDS}


def _collect_feed_stats(feeds: Feeds, start_us: int) -> list[Row]:
    """Collect each kind's row count and last position, split into before and from ``start_us``."""
    return (
        select_positions(feeds, CUSTOMER_FEEDS)
        .selectExpr("kind", "unix_micros(record_ts) AS micros", "seq")
        .groupBy("kind", *aliased_columns(is_new=f"micros >= {start_us}L"))
        .agg(*aliased_columns(rows="count(*)", last="max(array(micros, seq))"))
        .collect()
    )


def merge_profiles(
    spark: SparkSession,
    input_dir: str,
    table: str,
    until: datetime | None = None,
    view: ProfileView = SNAPSHOT,
) -> DataFrame:
    """Incrementally update the profiles at ``table`` and return each customer's current profile.

    Each run applies rows that arrived since the previous run, up to ``until`` (exclusive) if given.
    The table records each run's high-water mark, so no row is applied twice. Progress is also
    checkpointed per feed, so rows that land too late raise ``LateArrivalError`` instead of being
    skipped. While ingestion is in progress, pass an ``until`` up to which all feeds are complete.
    All runs on a table must use the same ``view``.
    """
    store = ProfileStore(spark, table, view.parts, view.columns)
    checkpoint_dir = f"{table}/applied"
    feeds: Feeds = LandedFeeds(spark, input_dir)
    if until is not None:
        feeds = _filter_by_arrival(feeds, "<", epoch_ms(until) * 1000)
    last_run = store.last_run_id()
    start_us = _EARLIEST_US if last_run is None else int(last_run)
    checkpoint = (
        {}
        if last_run is None
        else read_json_metadata(spark, f"{checkpoint_dir}/{last_run}")
    )

    feed_stats = _collect_feed_stats(feeds, start_us)
    for old in (stats for stats in feed_stats if not stats.is_new):
        applied_count, last_position = checkpoint.get(old.kind, (0, []))
        if old.rows > applied_count or old.last > last_position:
            raise LateArrivalError(
                f"{old.kind} rows landed after later ones were applied to {table}"
            )
    for new in (stats for stats in feed_stats if stats.is_new):
        checkpoint[new.kind] = (checkpoint.get(new.kind, (0,))[0] + new.rows, new.last)

    end_us = max(
        (position[0] + 1 for _, position in checkpoint.values()), default=_EARLIEST_US
    )
    if last_run is None or end_us > start_us:
        write_json_metadata(spark, f"{checkpoint_dir}/{end_us}", checkpoint)
        store.advance(_filter_by_arrival(feeds, ">=", start_us), run_id=str(end_us))
    return store.current_profiles()
