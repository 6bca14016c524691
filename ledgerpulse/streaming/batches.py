"""Helpers for ``foreachBatch`` jobs, with a stable run ID for detecting replayed micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager, nullcontext, suppress
from functools import partial
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgerpulse.functions.sql import union_all, unnest
from ledgerpulse.session import meanwhile, setting
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.messages import FolderSink
from ledgerpulse.sinks.standing import RefreshableTable
from ledgerpulse.sources import cdc
from ledgerpulse.sources.schemas import Feed

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

BatchFunction = Callable[[DataFrame, str], None]


class FeedBatch(dict[Feed, DataFrame]):
    """The current micro-batch's DataFrames by feed, backed by a ``table`` with a column per feed."""

    def __init__(
        self, scratch: ScratchSpace, schema: StructType, feeds: Sequence[Feed]
    ):
        self.scratch = scratch
        self.table = RefreshableTable(scratch, schema)
        super().__init__({feed: unnest(self.table.rows, feed.table) for feed in feeds})


class ManagedQuery(StreamingQuery):
    """A streaming query that releases its ``resources`` on termination, including on failure.

    ``awaitTermination`` and ``stop`` wait for the cleanup and propagate any error it raises.
    """

    def __init__(self, query: StreamingQuery, resources: ExitStack):
        super().__init__(query._jsq)
        self._released: Future[None] = Future()

        def release_resources() -> None:
            try:
                with resources, suppress(StreamingQueryException):
                    query.awaitTermination()
            except BaseException as error:
                self._released.set_exception(error)
            else:
                self._released.set_result(None)

        Thread(target=release_resources, name="job-release", daemon=True).start()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            return super().awaitTermination(timeout)
        finally:
            if not self.isActive:
                self._released.result()

    def stop(self) -> None:
        super().stop()
        self._released.result()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started here, unless a custom provider is configured.

    Spark's default provider holds all keys on the heap and copies them for every batch. Changelog
    checkpointing is enabled unless the session disables it, so each batch commits only its own
    changes. Snapshots, which grow with the total key count, are uploaded in the background.
    """
    provider = spark.conf.get(_STATE_STORE_PROVIDER_CONF).replace(
        ".HDFSBacked", ".RocksDB"
    )
    changelog_enabled = spark.conf.get(_CHANGELOG_CHECKPOINTING_CONF, "true")
    with setting(spark, _STATE_STORE_PROVIDER_CONF, provider), setting(
        spark, _CHANGELOG_CHECKPOINTING_CONF, changelog_enabled
    ):
        yield


def drain_batch(batch_df: DataFrame) -> None:
    """Write an unused batch to the noop sink, since Spark commits state only as it is consumed."""
    batch_df.write.format("noop").mode("append").save()


def create_stream_writer(
    stream_df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.trigger(**trigger)
    return writer.option("checkpointLocation", f"{checkpoint}/stream")


def start_foreach_batch(
    stream_df: DataFrame,
    handler_factory: Callable[[ScratchSpace], BatchFunction],
    checkpoint: str,
    interval: str | None,
) -> ManagedQuery:
    """Start a query that calls a handler with the DataFrame and ``run_id`` of each micro-batch.

    ``handler_factory`` builds the handler before the first batch. It receives scratch space that
    is bound to the query's own session and lasts as long as the query. For an aggregation, each
    batch contains the updated groups.

    A batch replayed after a restart has the same rows and ``run_id``. The ID includes the
    checkpoint's query ID, so a new job writing to an existing table is not mistaken for a replay.
    """
    resources, handler = ExitStack(), None

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal handler
        handler = handler or handler_factory(
            resources.enter_context(ScratchSpace(batch_df.sparkSession))
        )
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}_{batch_id:010d}")

    writer = (
        create_stream_writer(stream_df, checkpoint, interval)
        .outputMode("update")
        .foreachBatch(on_batch)
    )
    with state_on_disk(stream_df.sparkSession):
        return ManagedQuery(writer.start(), resources)


def start_decoding(
    raw_df: DataFrame,
    feeds: Sequence[Feed],
    handler_factory: Callable[[FeedBatch], Callable[[str], None]],
    quarantine_path: str,
    checkpoint: str,
    interval: str | None,
    *,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> ManagedQuery:
    """Run ``start_foreach_batch`` on the decoded ``feeds``, writing rejects to ``quarantine_path``.

    ``reduce`` is an optional streaming aggregation of each feed; the handler receives its updates.
    """

    def build_handler(scratch: ScratchSpace) -> BatchFunction:
        batch = FeedBatch(scratch, decoded_df.schema, feeds)
        process_feeds = handler_factory(batch)
        rejected_df = unnest(batch.table.rows, "reject")

        def process_batch(batch_df: DataFrame, run_id: str) -> None:
            rejected_count = batch.table.fill(batch_df, rejects="count(reject)")[
                "rejects"
            ]
            write_rejects = partial(
                FolderSink(quarantine_path).write, rejected_df, run_id
            )
            with (
                meanwhile(scratch.spark, write_rejects)
                if rejected_count
                else nullcontext()
            ):
                process_feeds(run_id)

        return process_batch

    with cdc.lenient_json(raw_df.sparkSession):
        # Repartition to avoid skew: the broker puts all records for a high-volume customer in one
        # of its few partitions, and parsing costs far more than a shuffle.
        decoded_df = cdc.by_feed(raw_df.repartition("seq"), feeds)
        if reduce:
            aggregated_dfs = (
                reduce(unnest(decoded_df, feed.table)).selectExpr(
                    f"struct(*) AS {feed.table}"
                )
                for feed in feeds
            )
            decoded_df = union_all(
                [*aggregated_dfs, decoded_df.select("reject").dropna()]
            )
        return start_foreach_batch(decoded_df, build_handler, checkpoint, interval)
