"""Incrementally update the bookings ledger from the transaction feed, handling out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerpulse.operators.ledger import (
    BOOKING_KEY,
    build_bookings,
    deliveries,
    deduplicate_versions,
)
from ledgerpulse.operators.slicing import has_skewed_key, get_max_unsliced_rows
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.keyed_table import KeyedTable
from ledgerpulse.sinks.standing import RefreshableTable
from ledgerpulse.sources.landed import stream_landed
from ledgerpulse.sources.schemas import TRANSACTIONS
from ledgerpulse.streaming.batches import BatchFunction, start_foreach_batch
from ledgerpulse.streaming.keyed_state import KeyedState


def ledger_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the ledger table: one row per booking, as built by ``operators.ledger.build_bookings``."""
    return KeyedTable(spark, path, BOOKING_KEY)


def start_ledger(
    spark: SparkSession,
    input_dir: str,
    table: str,
    checkpoint: str,
    *,
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts bookings into the ``ledger_table`` at ``table``.

    The state store retains a hash of every version, so duplicates are detected no matter how late
    they arrive. Each batch reads state only for the bookings it contains.
    """
    stream_df = deliveries(
        stream_landed(spark, input_dir, TRANSACTIONS, checkpoint, max_files)
    )

    def build_handler(scratch: ScratchSpace) -> BatchFunction:
        ledger = scratch.enter_context(ledger_table(spark, table))
        version_state = KeyedState(scratch, f"{checkpoint}/versions", BOOKING_KEY)
        incoming, versions = (
            RefreshableTable(scratch, stream_df.schema) for _ in range(2)
        )

        def process_batch(batch_df: DataFrame, run_id: str) -> None:
            last_run_id = version_state.last_run_id()
            if last_run_id == run_id:
                return
            if last_run_id is not None:
                incoming.fill(batch_df)
                batch_df = incoming.rows.unionByName(
                    version_state.lookup(incoming.rows)[0]
                )
            versions.fill(deduplicate_versions(batch_df))
            ledger.upsert(build_bookings(versions.rows), run_id)
            is_large = versions.size > get_max_unsliced_rows(spark)
            is_skewed = is_large and has_skewed_key(versions.rows, BOOKING_KEY)
            version_state.upsert(versions.rows, run_id, skewed=is_skewed)

        return process_batch

    return start_foreach_batch(stream_df, build_handler, checkpoint, interval)
