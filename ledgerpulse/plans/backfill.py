"""Replay landed feeds to reproduce the decisions the live job would have made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.functions.sql import literal, union_all
from ledgerpulse.functions.times import utc_date
from ledgerpulse.operators.enrichment import DECISION_COLUMNS, Policy, enrich_events
from ledgerpulse.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from ledgerpulse.scoring.events import Scorer
from ledgerpulse.sinks.tables import write_table
from ledgerpulse.sources.landed import LandedFeeds, check_schemas
from ledgerpulse.sources.schemas import CUSTOMER_FEEDS, Feed


def select_rows_without_customer(df: DataFrame, feed: Feed) -> DataFrame:
    """Return rows with a null customer ID as JSON. Deletes (all fields null) are valid and excluded."""
    invalid_df = df.filter("customer_id IS NULL")
    if feed.enveloped:
        invalid_df = invalid_df.filter(
            " OR ".join(f"{name} IS NOT NULL" for name in feed.fields)
        )
    return invalid_df.selectExpr(
        f"{literal(feed.table)} AS source_table",
        "seq",
        "record_ts",
        "'no_key' AS reason",
        f"to_json(struct({', '.join(feed.fields)})) AS image",
    )


def run_backfill(
    spark: SparkSession,
    input_dir: str,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    scorer: Scorer | None = None,
    *,
    decide_on_scorer_failure: bool = False,
) -> DataFrame:
    """Write one decision per event to ``output/decisions`` and return that table.

    Decisions are partitioned by arrival date. Rows without a customer ID are written to
    ``output/quarantine``. A rerun overwrites both tables.
    """
    check_schemas(spark, input_dir, CUSTOMER_FEEDS)
    feeds = LandedFeeds(spark, input_dir)
    invalid_df = union_all(
        select_rows_without_customer(feeds[feed], feed) for feed in CUSTOMER_FEEDS
    )
    write_table(invalid_df, f"{output}/quarantine")

    policy = Policy(thresholds, scorer, decide_on_scorer_failure)
    decisions = enrich_events(feeds, policy).selectExpr(
        *DECISION_COLUMNS, f"{utc_date('unix_millis(record_ts)')} AS arrival_date"
    )
    # Rebalance to avoid writing one small file per task and date. Skewed dates are split.
    rebalanced_df = decisions.hint("rebalance", "arrival_date")
    return write_table(rebalanced_df, f"{output}/decisions", "arrival_date")
