"""Streaming enrichment: read nine raw topics and emit a profile, score and decision per event."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerpulse.operators.enrichment import DECISION_COLUMNS, DECISION_FEATURES, Policy
from ledgerpulse.operators.full_messages import (
    FULL_PARTS,
    FULL_ROWS,
    full_inputs,
    full_messages,
)
from ledgerpulse.operators.messages import MESSAGE_INPUTS, decision_messages
from ledgerpulse.operators.rules import DEFAULT_THRESHOLDS, Thresholds, patterns_sql
from ledgerpulse.operators.slicing import SlicePlan
from ledgerpulse.profile.snapshot import SNAPSHOT
from ledgerpulse.scoring.events import Scorer
from ledgerpulse.sinks.messages import ARRIVAL, SinkPartitioning, Sink, as_sink
from ledgerpulse.sources.schemas import ALL_FEEDS, BASELINES
from ledgerpulse.sources.topics import TopicSource, as_source
from ledgerpulse.streaming.batches import FeedBatch, start_decoding
from ledgerpulse.streaming.keyed_state import KeyedState
from ledgerpulse.streaming.live_profiles import LiveProfiles

_SINK_COLUMNS = (*DECISION_COLUMNS, "msg_key", "message", ARRIVAL)


def _build_flat_batch_handler(
    batch: FeedBatch, state: str, policy: Policy, sink: Sink
) -> Callable[[str], None]:
    columns = (*MESSAGE_INPUTS, f"{patterns_sql(policy.thresholds)} AS patterns")
    parts = (*SNAPSHOT.parts, *DECISION_FEATURES)
    profiles = LiveProfiles(batch, f"{state}/profiles", parts, columns, wide=True)

    @lru_cache(maxsize=1)
    def build_messages(events_df: DataFrame) -> DataFrame:
        return decision_messages(
            sink.order.arrange(policy.respond(events_df))
        ).selectExpr(*_SINK_COLUMNS)

    def process_batch(run_id: str) -> None:
        profiles.advance(
            run_id, lambda events_df, _: sink.write(build_messages(events_df), run_id)
        )

    return process_batch


def _build_full_batch_handler(
    batch: FeedBatch, state: str, policy: Policy, sink: Sink
) -> Callable[[str], None]:
    columns = full_inputs(policy)
    profiles = LiveProfiles(
        batch, f"{state}/profiles", FULL_PARTS, columns, FULL_ROWS, wide=True
    )
    baseline_state = KeyedState(
        batch.scratch, f"{state}/baselines", ["customer_id", "seq"]
    )

    def process_batch(run_id: str) -> None:
        def publish(df: DataFrame, slice_plan: SlicePlan) -> None:
            keys_df = df.selectExpr(
                "customer_id", "explode(array(versions.*)) AS seq"
            ).dropna()
            messages_df = full_messages(
                df, baseline_state.lookup(keys_df)[0], slice_plan, policy, sink.order
            )
            sink.write(messages_df.selectExpr(*_SINK_COLUMNS), run_id)

        baseline_state.upsert(batch[BASELINES], run_id)
        profiles.advance(run_id, publish)

    return process_batch


def start_enrichment(
    spark: SparkSession,
    source: str | TopicSource,
    output_dir: str,
    checkpoint: str,
    scorer: Scorer | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    decide_on_scorer_failure: bool = False,
    sink: str | Sink | None = None,
    full: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes decisions to ``sink`` (default: ``output_dir/decisions``).

    Messages contain the flat profile or, with ``full``, the complete nested one, which requires
    storing every received baseline in full. Rejected records go to ``output_dir/quarantine``, and
    all state is stored under ``checkpoint``. Market records are decoded but do not affect decisions.
    """
    policy = Policy(thresholds, scorer, decide_on_scorer_failure)
    output_sink = as_sink(sink or f"{output_dir}/decisions")
    if output_sink.order is SinkPartitioning.BY_RANGE:
        raise ValueError(
            "Live alerts must arrive in order; parallel delivery is for backfills"
        )

    def build_handler(batch: FeedBatch) -> Callable[[str], None]:
        return (_build_full_batch_handler if full else _build_flat_batch_handler)(
            batch, checkpoint, policy, output_sink
        )

    raw_df = as_source(source).subscribe(spark, ALL_FEEDS, checkpoint)
    return start_decoding(
        raw_df,
        ALL_FEEDS,
        build_handler,
        f"{output_dir}/quarantine",
        checkpoint,
        interval,
    )
