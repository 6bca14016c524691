"""Queries for rule backtests and alert follow-up reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators import backtests, reports
from ledgerpulse.operators.enrichment import detect_events, enrich_events
from ledgerpulse.queries import REPORTING_DATE
from ledgerpulse.queries.decisions import STUB_POLICY
from ledgerpulse.sources.landed import LandedFeeds, read_landed_table
from ledgerpulse.sources.schemas import CRM_PROFILES, TRANSACTIONS


def large_outflow_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unusually large payments in the full history, using each payment's monthly baseline."""
    large_outflows = backtests.large_outflow_backtest(
        read_landed_table(spark, sf_dir, TRANSACTIONS)
    )
    return large_outflows.select("seq", "customer_id", "as_of", "amount", "w90_min_amt")


def event_time_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify events whose alerts would have differed if no data had arrived late."""
    return backtests.event_time_restatement(LandedFeeds(spark, sf_dir))


def rule_label_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the four predictive rules against the customers' pattern labels."""
    return backtests.rule_label_backtest(LandedFeeds(spark, sf_dir))


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count alerts and affected customers at alternative thresholds."""
    return backtests.threshold_sweep(LandedFeeds(spark, sf_dir))


def alert_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group repeated alerts into episodes."""
    return reports.build_alert_episodes(detect_events(LandedFeeds(spark, sf_dir)))


def pattern_daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily alert volumes by customer segment and pattern code."""
    return reports.build_pattern_daily_report(detect_events(LandedFeeds(spark, sf_dir)))


def banker_worklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each manager's 20 highest-priority customers for the reporting month."""
    feeds = LandedFeeds(spark, sf_dir)
    decisions = enrich_events(feeds, STUB_POLICY)
    next_month = (REPORTING_DATE + timedelta(days=31)).replace(day=1)
    return reports.build_banker_worklist(
        decisions, feeds[CRM_PROFILES], REPORTING_DATE, next_month
    )
