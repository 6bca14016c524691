"""Run the full pipeline without an external baseline producer.

For every month in which a customer has an event, a baseline is built from the transactions that
arrived before the month began, with the month start as its arrival time. This prevents look-ahead
bias: no decision depends on a later row. All months are built in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.functions.sql import aliased_columns, union_all
from ledgerpulse.functions.times import DAY_MS, utc_date
from ledgerpulse.operators.baselines import build_baselines
from ledgerpulse.operators.enrichment import DECISION_COLUMNS, Policy, enrich_events
from ledgerpulse.operators.joins import salted_join
from ledgerpulse.operators.lookback import IS_BOOKED, YEAR_DAYS
from ledgerpulse.operators.timeline import select_positions
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.tables import write_table
from ledgerpulse.sources.landed import LandedFeeds
from ledgerpulse.sources.schemas import ACTIVITY_FEEDS, BASELINES, TRANSACTIONS, Feeds

BASELINE_SUMMARY_COLUMNS = (
    "computed_at",
    "is_cold_start",
    "w90_avg_amt",
    "estimated_monthly_income",
    "counterpart_count",
)

_ARRIVAL_MONTH = (
    f"unix_date(trunc({utc_date('unix_millis(record_ts)')}, 'month')) * {DAY_MS}L"
)
_ARRIVAL_COLUMNS = ("seq", "record_ts", "customer_id")
_BOOKING_COLUMNS = (
    "amount",
    "merchant_category",
    "channel",
    "counterpart",
    "transaction_date",
)


def _expand_transactions_by_month(feeds: Feeds, scratch: ScratchSpace) -> DataFrame:
    """Explode transactions into one row per baseline month (``as_of_ms``) they contribute to."""
    months = (
        select_positions(feeds, ACTIVITY_FEEDS)
        .groupBy("customer_id")
        .agg(
            *aliased_columns(months=f"collect_set({_ARRIVAL_MONTH})", events="count(*)")
        )
    )
    bookings = (
        feeds[TRANSACTIONS]
        .filter(IS_BOOKED)
        .select(*_ARRIVAL_COLUMNS, *_BOOKING_COLUMNS)
    )
    bookings = salted_join(
        bookings, months, ["customer_id"], spread_by=["seq"], size="events"
    )
    bookings = scratch.save(bookings)

    def explode_months(df: DataFrame, age_comparison: str) -> DataFrame:
        months_sql = f"""filter(months, start -> record_ts < timestamp_millis(start)
                       AND start - unix_millis(transaction_date) {age_comparison} {YEAR_DAYS * DAY_MS})"""
        return df.selectExpr("*", f"explode({months_sql}) AS as_of_ms").drop("months")

    # Bookings older than a year only determine customer tenure, so the oldest is sufficient.
    oldest = bookings.groupBy(
        "customer_id", "months", *aliased_columns(month=_ARRIVAL_MONTH)
    ).agg(
        *aliased_columns(
            **{
                name: f"min({name})"
                for name in ("record_ts", "transaction_date", "amount")
            }
        )
    )
    return union_all([explode_months(bookings, "<="), explode_months(oldest, ">")])


def build_monthly_baselines(feeds: Feeds, scratch: ScratchSpace) -> DataFrame:
    """Build one baseline per customer and active month, using the baselines feed schema."""
    baselines = build_baselines(
        _expand_transactions_by_month(feeds, scratch), as_of=None
    )
    field_exprs = {
        name: f"CAST({name if name in baselines.columns else 'NULL'} AS {data_type})"
        for name, data_type in BASELINES.fields.items()
    }
    arrival_exprs = {
        "seq": "xxhash64(customer_id, computed_at)",
        "record_ts": "timestamp_millis(computed_at)",
    }
    return baselines.select(*aliased_columns(**arrival_exprs, **field_exprs))


def run_walk_forward(
    spark: SparkSession, input_dir: str, output: str, policy: Policy
) -> DataFrame:
    """Write ``baselines`` and ``decisions`` under ``output`` and return the decisions.

    Baselines are partitioned by month. A rerun overwrites both tables.
    """
    feeds = LandedFeeds(spark, input_dir)
    with ScratchSpace(spark) as scratch:
        baselines = build_monthly_baselines(feeds, scratch).hint(
            "rebalance", "computed_at"
        )
        feeds[BASELINES] = write_table(baselines, f"{output}/baselines", "computed_at")
    decisions = enrich_events(feeds, policy).select(
        *DECISION_COLUMNS, *BASELINE_SUMMARY_COLUMNS
    )
    return write_table(decisions, f"{output}/decisions")
