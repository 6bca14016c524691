"""Queries for individual profile features and the full customer profile after each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators import cards, rules
from ledgerpulse.plans import profiles
from ledgerpulse.profile import app, baseline, master, money, screens, snapshot, weeks
from ledgerpulse.profile.build import (
    IS_TRANSACTION,
    ProfileFeature,
    ProfileView,
    build_event_profiles,
)
from ledgerpulse.queries import EVENT_KEY, REPORTING_DATE
from ledgerpulse.sinks.folders import create_scratch_folder
from ledgerpulse.sources.landed import LandedFeeds, read_landed_table
from ledgerpulse.sources.schemas import CARDS, TRANSACTIONS

CURRENT_PROFILE = ProfileView(
    {
        weeks.EVENT_COUNT: ("event_count",),
        money.BALANCE: ("balance",),
        master.CUSTOMER_ATTRIBUTES: ("segment",),
        app.PUSH_STREAK: ("streak",),
        master.LOAN: ("usage_pct",),
        baseline.ADOPTION: ("adopted_seq",),
        money.WEEKLY_TURNOVER: ("w7_sum",),
        money.WIRE_COUNT: ("wire_count",),
    }
)


def _query_event_profiles(
    spark: SparkSession, sf_dir: str, feature: ProfileFeature, *columns: str
) -> DataFrame:
    return build_event_profiles(LandedFeeds(spark, sf_dir), feature).selectExpr(
        *EVENT_KEY, *columns
    )


def _query_transaction_profiles(
    spark: SparkSession, sf_dir: str, feature: ProfileFeature, *columns: str
) -> DataFrame:
    return (
        _query_event_profiles(spark, sf_dir, feature, *columns)
        .filter(IS_TRANSACTION)
        .drop("kind")
    )


def lookup_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest baseline received as of each event's arrival, or nulls if there is none."""
    baseline_fields = (
        "computed_at",
        "is_cold_start",
        "w90_avg_amt",
        "estimated_monthly_income",
    )
    columns = ("looked_up_seq", *(f"looked_up.{name}" for name in baseline_fields))
    return _query_event_profiles(spark, sf_dir, baseline.BASELINE_LOOKUP, *columns)


def adopt_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the baseline looked up for each event and the baseline in effect after it."""
    version_columns = (
        "looked_up_seq",
        "adopted_now",
        "adopted_seq",
        "counterparts_seq",
    )
    baseline_fields = (
        "computed_at",
        "is_cold_start",
        "w90_avg_amt",
        "estimated_monthly_income",
    )
    return _query_event_profiles(
        spark, sf_dir, baseline.KNOWN_COUNTERPARTS, *version_columns, *baseline_fields
    )


def lookup_counterpart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each transaction's payee or payer in the adopted baseline."""
    columns = ("counterpart", "payee IS NOT NULL AS found", "payee.*")
    return _query_transaction_profiles(spark, sf_dir, baseline.COUNTERPART, *columns)


def category_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 30-day spend in each transaction's category, updated between baselines."""
    columns = ("merchant_category", "cat_amount", "cat_count", "cat_avg90")
    df = _query_transaction_profiles(spark, sf_dir, baseline.CATEGORY_SPEND, *columns)
    return df.filter("merchant_category IS NOT NULL")


def card_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full card state after each partial update."""
    history = cards.card_history(read_landed_table(spark, sf_dir, CARDS))
    return history.select("seq", "customer_id", *cards.CARD_COLUMNS)


def active_credit_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer's active credit cards as of each transaction."""
    events = build_event_profiles(LandedFeeds(spark, sf_dir), master.CREDIT_CARDS)
    return rules.explode_credit_cards(events).select("seq", "customer_id", "card.*")


def card_daily_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the card's trailing seven-day spend and estimated time to limit at each purchase."""
    feeds = LandedFeeds(spark, sf_dir)
    return cards.daily_card_spend(feeds[TRANSACTIONS], feeds[CARDS])


def weekly_epochs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-customer weekly epoch each event arrived in and its next reset time."""
    return _query_event_profiles(spark, sf_dir, weeks.WEEK, "week_epoch", "next_reset")


def weekly_spend_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return running statistics of the week's transaction amounts."""
    stat_names = ("count", "sum", "sum_squared", "max", "avg", "std_dev", "large_count")
    return _query_event_profiles(
        spark, sf_dir, money.WEEKLY_STATISTICS, *(f"w7_{name}" for name in stat_names)
    )


def weekly_counterparts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact week-to-date count of distinct counterparts and flag new ones."""
    columns = ("distinct_counterparts_7d", "is_new")
    return _query_event_profiles(spark, sf_dir, money.WEEKLY_COUNTERPARTS, *columns)


def weekly_counterpart_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first transaction with each counterpart per customer and week."""
    events = build_event_profiles(
        LandedFeeds(spark, sf_dir), money.COUNTERPART_FIRST_SEEN
    )
    return events.filter("is_new").selectExpr(
        "customer_id",
        "week_epoch",
        "counterpart",
        "seq AS first_seq",
        "record_ts AS first_seen_at",
    )


def weekly_spend_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the week's turnover with the weekly level implied by the adopted baseline."""
    return _query_event_profiles(
        spark, sf_dir, money.WEEKLY_DELTA, "w7_sum", "w30_avg_amt", "delta_pct"
    )


def running_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the running balance from an opening account snapshot and later transactions."""
    return _query_event_profiles(spark, sf_dir, money.BALANCE, "balance")


def balance_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the balance with its estimated value 30 days earlier."""
    columns = ("balance", "balance_30d_ago", "balance_delta_pct")
    return _query_event_profiles(spark, sf_dir, money.BALANCE_DELTA, *columns)


def wire_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of the week's wire transfers made shortly after app activity."""
    columns = ("wire_count", "from_app_count", "from_app_share", "gap_s")
    return _query_event_profiles(spark, sf_dir, money.WIRE_ORIGIN, *columns)


def recent_significant_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer's last ten significant transactions, oldest first."""
    return _query_event_profiles(spark, sf_dir, money.RECENT_EVENTS, "recent")


def feature_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return lifetime app usage by feature category and flag narrowing to essential features."""
    return _query_event_profiles(
        spark, sf_dir, app.FEATURE_USAGE, *app.FEATURE_USAGE.running, "narrowing"
    )


def session_duration_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the latest app session's duration with the customer's typical duration."""
    return _query_event_profiles(spark, sf_dir, app.SESSION_DELTA, "session_delta_pct")


def screens_ewma(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the week's exponentially weighted moving average of screens visited."""
    return _query_event_profiles(spark, sf_dir, screens.SCREENS_AVERAGE, "screens_avg")


def push_ignore_streak(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the consecutive push notifications the customer has ignored."""
    return _query_event_profiles(spark, sf_dir, app.PUSH_STREAK, "streak")


def intent_screen_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the week's mortgage and investment screen views."""
    return _query_event_profiles(
        spark, sf_dir, app.SCREEN_VIEWS, "mortgage_views", "investment_views"
    )


def crm_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the CRM attributes as of each event's arrival."""
    return _query_event_profiles(spark, sf_dir, master.CRM, *master.CRM.derived)


def customer_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the segment, lifetime value and active pattern as of each event's arrival."""
    return _query_event_profiles(
        spark, sf_dir, master.CUSTOMER_ATTRIBUTES, *master.CUSTOMER_ATTRIBUTES.derived
    )


def loan_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest reported credit usage and arrears as of each event's arrival."""
    return _query_event_profiles(spark, sf_dir, master.LOAN, *master.LOAN.derived)


def activity_recency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's latest activity, app usage, baseline and profile update times."""
    return snapshot.activity_recency(LandedFeeds(spark, sf_dir))


def profile_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full flattened profile after each event, as written to the snapshot table."""
    return profiles.write_snapshots(
        spark, sf_dir, create_scratch_folder(spark, "profile_snapshots").path
    )


def current_profiles_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store profiles as of the reporting date, merge the remaining rows and return the result."""
    table_path = create_scratch_folder(spark, "current_profiles").path
    profiles.merge_profiles(
        spark, sf_dir, table_path, until=REPORTING_DATE, view=CURRENT_PROFILE
    )
    return profiles.merge_profiles(spark, sf_dir, table_path, view=CURRENT_PROFILE)
