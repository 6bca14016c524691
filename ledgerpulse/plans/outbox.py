"""Replay landed feeds to generate customer push messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators.enrichment import Policy, enrich_events
from ledgerpulse.operators.messages import push_messages
from ledgerpulse.operators.outbox import (
    QUIET_PERIOD,
    build_push_candidates,
    with_status,
)
from ledgerpulse.profile import master
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.messages import ARRIVAL, Sink, as_sink
from ledgerpulse.sinks.tables import write_table
from ledgerpulse.sources.landed import LandedFeeds


def run_outbox(
    spark: SparkSession,
    input_dir: str,
    output: str,
    quiet_period: timedelta = QUIET_PERIOD,
    policy: Policy = Policy(),
    *,
    sink: str | Sink | None = None,
) -> DataFrame:
    """Write every push candidate with its status to ``output/candidates`` and return that table.

    One message per sent candidate is written to ``sink``, which defaults to the directory
    ``output/messages``. A rerun overwrites both outputs.
    """
    decisions = enrich_events(LandedFeeds(spark, input_dir), policy, master.CRM)
    with ScratchSpace(spark) as scratch:
        candidates = with_status(
            scratch.save(build_push_candidates(decisions)), scratch, quiet_period
        )
        table = write_table(candidates, f"{output}/candidates")
    destination = as_sink(sink or f"{output}/messages")
    messages = push_messages(destination.order.arrange(table.filter("status = 'sent'")))
    columns = ("kind", "seq", "code", "msg_key", "message", ARRIVAL)
    destination.write(messages.selectExpr(*columns), "pushes")
    return table.drop("tick")
