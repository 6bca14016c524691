"""Update customer profiles from landed feeds and emit a snapshot after each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerpulse.functions.sql import extract_identifiers
from ledgerpulse.operators.running import resolve_dependencies
from ledgerpulse.profile.snapshot import SNAPSHOT, SNAPSHOT_COLUMNS
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.messages import FolderSink
from ledgerpulse.sources.schemas import ACTIVITY_FEEDS, CUSTOMER_FEEDS, Feed
from ledgerpulse.streaming.batches import BatchFunction, FeedBatch, start_foreach_batch
from ledgerpulse.streaming.frontier import FileOffsetTracker
from ledgerpulse.streaming.live_profiles import LiveProfiles


def _unused_event_fields() -> dict[Feed, set[str]]:
    """Return the event fields no snapshot needs. Spark cannot prune a micro-batch's columns."""
    features = resolve_dependencies(SNAPSHOT.parts)
    used_fields = extract_identifiers(
        sql
        for feature in features
        for sql in (*feature.inputs.values(), *feature.expressions)
    )
    used_fields.update(SNAPSHOT_COLUMNS)
    return {
        feed: set(feed.fields) - used_fields - {feed.iso_time}
        for feed in ACTIVITY_FEEDS
    }


def start_profiles(
    spark: SparkSession,
    input_dir: str,
    output: str,
    checkpoint: str,
    *,
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a profile snapshot to the ``output`` directory after every new event.

    The eight tables are consumed together in arrival order, so the snapshots match the batch job
    regardless of file and batch boundaries. A row that lands after later rows have been applied
    is not dropped; it is applied when it lands.
    """
    offset_tracker = FileOffsetTracker(spark, input_dir, CUSTOMER_FEEDS, checkpoint)
    stream_df = offset_tracker.stream(max_files, _unused_event_fields())

    def prepare(scratch: ScratchSpace) -> BatchFunction:
        batch = FeedBatch(scratch, stream_df.schema, CUSTOMER_FEEDS)
        profiles = LiveProfiles(
            batch, f"{checkpoint}/profiles", SNAPSHOT.parts, SNAPSHOT_COLUMNS
        )

        def apply_batch(batch_df: DataFrame, run_id: str) -> None:
            last_run_id = profiles.state.last_run_id()
            if last_run_id != run_id:
                offset_tracker.release(batch_df, run_id, last_run_id, batch.table)
                profiles.advance(
                    run_id,
                    lambda events_df, _: FolderSink(output).write(events_df, run_id),
                )

        return apply_batch

    return start_foreach_batch(stream_df, prepare, checkpoint, interval)
