"""Streaming queries that maintain lookup tables for other jobs to read.

Baselines, cards and daily totals are streaming aggregations in update mode. Spark partially
aggregates each batch before the shuffle, merges the results into its state store, and emits the
changed keys, which are upserted as full rows. State never expires, so late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerpulse.operators.baseline_feed import latest_baselines
from ledgerpulse.operators.cards import CARD_COLUMNS, fill_card_defaults, merge_updates
from ledgerpulse.operators.market import MARKET_KEY, update_context_state
from ledgerpulse.operators.spending import DAILY_SPEND_KEYS, daily_category_spend
from ledgerpulse.plans.baselines import get_baseline_table, merge_baselines
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.keyed_table import KeyedTable
from ledgerpulse.sources.landed import stream_landed
from ledgerpulse.sources.schemas import BASELINES, CARDS, MARKET_DATA, TRANSACTIONS
from ledgerpulse.sources.topics import TopicSource, as_source
from ledgerpulse.streaming.batches import (
    BatchFunction,
    FeedBatch,
    drain_batch,
    start_foreach_batch,
    start_decoding,
)


def _start_upserts(
    aggregated_df: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    def apply_batch(updates_df: DataFrame, run_id: str) -> None:
        if table.has_applied(run_id):
            drain_batch(updates_df)
        else:
            table.upsert(updates_df, run_id)

    def prepare(scratch: ScratchSpace) -> BatchFunction:
        scratch.enter_context(table)
        return apply_batch

    return start_foreach_batch(aggregated_df, prepare, checkpoint, interval)


def start_baseline_cache(
    spark: SparkSession,
    source: str | TopicSource,
    table: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the baseline table at ``table``. Rejected records go to ``table/quarantine``."""

    def prepare(batch: FeedBatch) -> Callable[[str], None]:
        baselines = batch.scratch.enter_context(get_baseline_table(spark, table))
        return lambda run_id: merge_baselines(baselines, batch[BASELINES], run_id)

    raw_df = as_source(source).subscribe(spark, [BASELINES], checkpoint)
    quarantine_path = f"{table}/quarantine"
    return start_decoding(
        raw_df,
        [BASELINES],
        prepare,
        quarantine_path,
        checkpoint,
        interval,
        reduce=latest_baselines,
    )


def market_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the market state table; ``market.get_current_context`` derives the context from it."""
    return KeyedTable(spark, path, [MARKET_KEY])


def start_market_context(
    spark: SparkSession,
    source: str | TopicSource,
    table: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``market_table`` at ``table``. Rejected records go to ``table/quarantine``."""

    def prepare(batch: FeedBatch) -> Callable[[str], None]:
        market = batch.scratch.enter_context(market_table(spark, table))

        def apply_batch(run_id: str) -> None:
            state_df = market.read() if market.last_run_id() else None
            with ScratchSpace(spark) as scratch:
                market.upsert(
                    update_context_state(state_df, batch[MARKET_DATA], scratch), run_id
                )

        return apply_batch

    raw_df = as_source(source).subscribe(spark, [MARKET_DATA], checkpoint)
    return start_decoding(
        raw_df, [MARKET_DATA], prepare, f"{table}/quarantine", checkpoint, interval
    )


def card_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of merged updates for each card."""
    return KeyedTable(spark, path, ["customer_id", "card_id"])


def current_cards(spark: SparkSession, path: str) -> DataFrame:
    """Read the current state of every card from the ``card_table`` at ``path``."""
    cards_df = fill_card_defaults(card_table(spark, path).read())
    card_id_col, *state_cols = CARD_COLUMNS
    return cards_df.selectExpr(
        "customer_id", card_id_col, "seq AS last_seq", *state_cols
    )


def start_card_state(
    spark: SparkSession,
    input_dir: str,
    table: str,
    checkpoint: str,
    *,
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``card_table`` at ``table`` from the landed card feed."""
    updates_df = stream_landed(spark, input_dir, CARDS, checkpoint, max_files)
    return _start_upserts(
        merge_updates(updates_df), card_table(spark, table), checkpoint, interval
    )


def daily_spend_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of outflow totals by customer, booking date and category."""
    return KeyedTable(spark, path, DAILY_SPEND_KEYS)


def start_daily_spend(
    spark: SparkSession,
    input_dir: str,
    table: str,
    checkpoint: str,
    *,
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``daily_spend_table`` at ``table``. Late rows count toward their booking day."""
    transactions_df = stream_landed(
        spark, input_dir, TRANSACTIONS, checkpoint, max_files
    )
    totals_df = daily_category_spend(transactions_df)
    return _start_upserts(
        totals_df, daily_spend_table(spark, table), checkpoint, interval
    )
