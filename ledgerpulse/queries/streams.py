"""Queries that run each streaming job over all available input and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators.enrichment import DECISION_COLUMNS
from ledgerpulse.operators.market import get_current_context
from ledgerpulse.plans.baselines import get_baseline_table
from ledgerpulse.scoring.scorers import STAND_IN_SCORER
from ledgerpulse.sinks.folders import create_scratch_folder
from ledgerpulse.sinks.messages import FolderSink
from ledgerpulse.sources.landed import table_path
from ledgerpulse.sources.schemas import RAW_TABLE
from ledgerpulse.streaming import ledger, lookups
from ledgerpulse.streaming.enrich import start_enrichment
from ledgerpulse.streaming.profiles import start_profiles


def _make_stream_paths(spark: SparkSession, prefix: str) -> tuple[str, str]:
    work_dir = create_scratch_folder(spark, prefix).path
    return f"{work_dir}/output", f"{work_dir}/checkpoint"


def enrich_events_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the enrichment stream on the raw topics and return the published decisions."""
    output_dir, checkpoint_dir = _make_stream_paths(spark, "enrich_events")
    source_path = table_path(sf_dir, RAW_TABLE)
    start_enrichment(
        spark, source_path, output_dir, checkpoint_dir, STAND_IN_SCORER
    ).awaitTermination()
    return FolderSink(f"{output_dir}/decisions").read(spark).select(*DECISION_COLUMNS)


def stream_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the profile stream on the landed feeds and return the emitted snapshots."""
    output_dir, checkpoint_dir = _make_stream_paths(spark, "stream_profiles")
    start_profiles(spark, sf_dir, output_dir, checkpoint_dir).awaitTermination()
    return FolderSink(output_dir).read(spark)


def baseline_cache_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the raw baselines topic into a lookup table and return one baseline per customer."""
    table_dir, checkpoint_dir = _make_stream_paths(spark, "baseline_cache")
    source_path = table_path(sf_dir, RAW_TABLE)
    lookups.start_baseline_cache(
        spark, source_path, table_dir, checkpoint_dir
    ).awaitTermination()
    baselines = get_baseline_table(spark, table_dir).read()
    return baselines.selectExpr(
        "customer_id",
        "seq",
        "computed_at",
        "is_cold_start != 0 AS is_cold_start",
        "w30_sum_amt",
        "w90_avg_amt",
        "w90_min_amt",
        "estimated_monthly_income",
        "size(counterparts) AS counterpart_count",
    )


def market_context_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the raw market topic and return the current market context."""
    table_dir, checkpoint_dir = _make_stream_paths(spark, "market_context")
    source_path = table_path(sf_dir, RAW_TABLE)
    lookups.start_market_context(
        spark, source_path, table_dir, checkpoint_dir
    ).awaitTermination()
    return get_current_context(lookups.market_table(spark, table_dir).read()).select(
        "updated_ms",
        "ecb_rate",
        "ecb_delta",
        "ecb_direction",
        "btp_bund_spread",
        "spread_delta",
        "irs_10y",
        "inflation_rate",
    )


def card_state_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the card feed and return the current card state."""
    table_dir, checkpoint_dir = _make_stream_paths(spark, "card_state")
    lookups.start_card_state(
        spark, sf_dir, table_dir, checkpoint_dir
    ).awaitTermination()
    return lookups.current_cards(spark, table_dir)


def daily_category_spend_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the transaction feed and return daily spend per customer and category."""
    table_dir, checkpoint_dir = _make_stream_paths(spark, "daily_spend")
    lookups.start_daily_spend(
        spark, sf_dir, table_dir, checkpoint_dir
    ).awaitTermination()
    return lookups.daily_spend_table(spark, table_dir).read()


def booking_ledger_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each booking's latest version and how much its other deliveries add to the profiles."""
    table_dir, checkpoint_dir = _make_stream_paths(spark, "booking_ledger")
    ledger.start_ledger(spark, sf_dir, table_dir, checkpoint_dir).awaitTermination()
    return (
        ledger.ledger_table(spark, table_dir)
        .read()
        .selectExpr("seq", "* EXCEPT (seq, booking)")
    )
