"""Publish baselines and maintain a lookup table of received baselines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.functions.times import epoch_ms
from ledgerpulse.operators.baseline_feed import fill_defaults, latest_baselines
from ledgerpulse.operators.baselines import build_baselines
from ledgerpulse.operators.messages import baseline_messages
from ledgerpulse.sinks.keyed_table import KeyedTable
from ledgerpulse.sinks.messages import Sink, as_sink
from ledgerpulse.sources.landed import read_landed_table
from ledgerpulse.sources.schemas import TRANSACTIONS


def publish_baselines(
    spark: SparkSession, input_dir: str, output: str | Sink, as_of: datetime
) -> None:
    """Write each customer's baseline at ``as_of`` as a message that the live job can consume.

    A directory sink stores summary columns alongside each message, and a rerun overwrites only
    the messages for the same ``as_of``.
    """
    baselines = build_baselines(
        read_landed_table(spark, input_dir, TRANSACTIONS), as_of
    )
    messages = baseline_messages(baselines).selectExpr(
        "customer_id",
        "computed_at",
        "is_cold_start",
        "estimated_monthly_income",
        "double(w30_sum_amt) AS w30_sum_amt",
        "w90_avg_amt",
        "double(w90_min_amt) AS w90_min_amt",
        "w365_count",
        "w180_monthly_slope",
        "bigint(size(counterparts)) AS counterpart_count",
        "msg_key",
        "message",
    )
    as_sink(output).write(messages, f"as_of_{epoch_ms(as_of)}")


def get_baseline_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores each customer's most recently received baseline in full."""
    return KeyedTable(spark, path, ["customer_id"], combine=latest_baselines)


def merge_baselines(table: KeyedTable, new_baselines: DataFrame, run_id: str) -> None:
    """Upsert new baselines, keeping the latest arrival per customer regardless of run order."""
    table.upsert(fill_defaults(new_baselines), run_id)
