"""Queries for the market context and the customer activity associated with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators import market
from ledgerpulse.queries import EVENT_KEY
from ledgerpulse.queries.feeds import landed_activity
from ledgerpulse.sources.landed import read_landed_table
from ledgerpulse.sources.schemas import MARKET_DATA


def _load_market_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    return market.market_context(read_landed_table(spark, sf_dir, MARKET_DATA))


def market_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the market context after each accepted tick."""
    return _load_market_context(spark, sf_dir).select(
        "seq",
        "updated_ms",
        "ecb_rate",
        "ecb_rate_previous",
        "ecb_delta",
        "ecb_direction",
        "btp_bund_spread",
        "btp_bund_spread_previous",
        "spread_delta",
        "irs_10y",
        "irs_10y_previous",
        "inflation_rate",
        "inflation_rate_previous",
    )


def attach_market_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event with the market context as of its arrival."""
    events = market.attach_market_context(
        landed_activity(spark, sf_dir), _load_market_context(spark, sf_dir)
    )
    market_columns = (
        "ecb_rate",
        "ecb_direction",
        "btp_bund_spread",
        "irs_10y",
        "inflation_rate",
    )
    return events.select(*EVENT_KEY, "tick_seq", *market_columns)


def market_regime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag favourable and stressed market contexts and summarise the activity in each context."""
    return market.classify_market_regime(
        landed_activity(spark, sf_dir), _load_market_context(spark, sf_dir)
    )
