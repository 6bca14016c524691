"""Schema definitions for the nine feeds.

Feeds are serialized as JSON. Once decoded or landed, a feed is a table with ``seq`` (the record's
unique position in its source), ``record_ts`` (its arrival time) and then one column per field. The
first two are never null; all fields are nullable. Every operator expects feeds in this form.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

MONEY = "decimal(18,2)"
RATE = "decimal(18,6)"
MONEY_TOTAL = "decimal(28,2)"
DEFAULT_CURRENCY = "EUR"

RAW_TABLE = "feed_records"
RAW_SCHEMA = (
    "seq bigint, topic string, partition_no int, msg_key string, record_ts timestamp, "
    "payload string"
)


def camel_case(name: str) -> str:
    """Convert a name to camelCase for JSON, e.g. ``balance_30d_ago`` to ``balance30dAgo``."""
    return re.sub(r"_(.)", lambda match: match[1].upper(), name)


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed definition: its topic, table, record type and fields."""

    topic: str
    table: str
    kind: str
    fields: Mapping[str, str] = field(repr=False)
    """Field name to Spark type."""
    renamed: Mapping[str, str] = field(default_factory=dict, repr=False)
    """Export aliases for token and timestamp fields."""
    key: str = "customer_id"
    """The required key field. A record without it is unusable."""
    iso_time: str | None = None
    """The timestamp field, if it is serialized as an ISO string rather than epoch milliseconds."""
    enveloped: bool = True
    """True for CDC feeds, whose row is the ``after`` image; false for plain camelCase JSON."""

    @property
    def column_types(self) -> dict[str, str]:
        return {"seq": "bigint", "record_ts": "timestamp", **self.fields}

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.column_types.items())

    @property
    def exported(self) -> dict[str, str]:
        """SQL expressions keyed by exported field name, with timestamps as epoch milliseconds."""

        def export_expr(name: str, dtype: str) -> str:
            if name == "currency":
                return f"coalesce(currency, '{DEFAULT_CURRENCY}')"
            return f"unix_millis({name})" if dtype == "timestamp" else name

        fields = self.fields.items()
        return {
            self.renamed.get(name, name): export_expr(name, dtype)
            for name, dtype in fields
        }

    def json_name(self, name: str) -> str:
        return name if self.enveloped else camel_case(name)


Feeds = Mapping[Feed, DataFrame]
"""Mapping from each feed to its DataFrame."""

TRANSACTIONS = Feed(
    topic="transactions",
    table="bank_transactions",
    kind="TRANSACTION",
    fields=dict(
        transaction_id="string",
        account_id="string",
        customer_id="string",
        amount=MONEY,
        currency="string",
        merchant_category="string",
        channel="string",
        counterpart="string",
        description="string",
        card_id="string",
        transaction_date="timestamp",
        value_date="date",
        is_recurring="boolean",
        pattern_phase="string",
    ),
    renamed={"counterpart": "counterpart_token", "transaction_date": "transaction_ms"},
    iso_time="transaction_date",
)

APP_EVENTS = Feed(
    topic="app_events",
    table="app_events",
    kind="APP",
    fields=dict(
        event_id="string",
        customer_id="string",
        event_type="string",
        screen_name="string",
        session_id="string",
        session_duration_s="int",
        event_timestamp="timestamp",
        device_type="string",
        is_push_opened="boolean",
        feature_category="string",
        screens_visited_n="smallint",
        is_return_visit="boolean",
    ),
    renamed={"event_timestamp": "event_ms"},
    iso_time="event_timestamp",
)

MARKET_DATA = Feed(
    topic="market_data",
    table="market_ticks",
    kind="MARKET",
    fields=dict(
        record_id="string",
        data_type="string",
        metric_name="string",
        value=RATE,
        previous_value=RATE,
        recorded_at="timestamp",
        source="string",
    ),
    renamed={"recorded_at": "recorded_ms"},
    key="metric_name",
)

ACCOUNTS = Feed(
    topic="accounts",
    table="account_changes",
    kind="ACCOUNT",
    fields=dict(
        account_id="string",
        customer_id="string",
        account_type="string",
        iban="string",
        currency="string",
        current_balance=MONEY,
        opened_date="date",
        status="string",
        overdraft_limit=MONEY,
        updated_at="timestamp",
    ),
    renamed={"iban": "iban_token", "updated_at": "updated_ms"},
)

CRM_PROFILES = Feed(
    topic="crm_profiles",
    table="crm_changes",
    kind="CRM",
    fields=dict(
        profile_id="string",
        customer_id="string",
        segment="string",
        products_held="string",
        has_mortgage="boolean",
        has_investments="boolean",
        clv_score=RATE,
        churn_risk_score=RATE,
        relationship_mgr="string",
        last_contact_date="date",
        preferred_channel="string",
        push_opt_in="boolean",
        avg_session_duration_30d="int",
        push_ignore_streak="smallint",
        days_since_last_contact="int",
        product_usage_score=RATE,
        updated_at="timestamp",
    ),
    renamed={"updated_at": "updated_ms"},
    iso_time="updated_at",
)

LOANS = Feed(
    topic="loans",
    table="loan_changes",
    kind="LOAN",
    fields=dict(
        loan_id="string",
        customer_id="string",
        loan_type="string",
        principal_amount=MONEY,
        outstanding_balance=MONEY,
        interest_rate=RATE,
        start_date="date",
        maturity_date="date",
        next_due_date="date",
        days_past_due="int",
        credit_line_usage_pct=RATE,
        avg_payment_delay_days="int",
        status="string",
        collateral_type="string",
        updated_at="timestamp",
    ),
    renamed={"updated_at": "updated_ms"},
)

CARDS = Feed(
    topic="cards",
    table="card_changes",
    kind="CARD",
    fields=dict(
        card_id="string",
        customer_id="string",
        account_id="string",
        card_type="string",
        card_number="string",
        plafond_limit=MONEY,
        plafond_used=MONEY,
        billing_cycle_day="smallint",
        status="string",
        issued_date="date",
        expiry_date="date",
        updated_at="timestamp",
    ),
    renamed={"card_number": "card_token", "updated_at": "updated_ms"},
    iso_time="updated_at",
)

CUSTOMERS = Feed(
    topic="customers",
    table="customer_changes",
    kind="CUSTOMER",
    fields=dict(
        customer_id="string",
        segment="string",
        pattern_type="string",
        pattern_trigger_date="date",
        active_pattern="string",
        risk_class="string",
        clv_score=RATE,
        relationship_mgr="string",
        onboarding_date="date",
        is_active="boolean",
        created_at="timestamp",
    ),
    renamed={"created_at": "created_ms"},
)

COUNTERPART_FIELDS = dict(
    counterpart_token="string",
    direction="string",
    is_recurring="boolean",
    is_subscription="boolean",
    payment_count_12m="int",
    sum_amount_12m="double",
    avg_amount_12m="double",
    last_amount="double",
    min_amount_12m="double",
    max_amount_12m="double",
    avg_interval_days="double",
    expected_next_date="bigint",
    last_date="bigint",
    first_seen_date="bigint",
    months_active="int",
    merchant_category="string",
    last_update_ts="bigint",
)
_COUNTERPART_DDL = ",".join(
    f"{name}:{dtype}" for name, dtype in COUNTERPART_FIELDS.items()
)

BASELINES = Feed(
    topic="baselines",
    table="customer_baselines",
    kind="BASELINE",
    fields=dict(
        customer_id="string",
        computed_at="bigint",
        is_cold_start="int",
        w30_sum_amt="double",
        w30_count="int",
        w30_avg_amt="double",
        w30_max_amt="double",
        w30_min_amt="double",
        w30_std_dev="double",
        w30_weekly_slope="double",
        w30_weekly_sums="array<double>",
        w90_sum_amt="double",
        w90_count="int",
        w90_avg_amt="double",
        w90_max_amt="double",
        w90_min_amt="double",
        w90_std_dev="double",
        w90_monthly_slope="double",
        w90_monthly_sums="array<double>",
        w180_sum_amt="double",
        w180_count="int",
        w180_monthly_slope="double",
        w180_monthly_sums="array<double>",
        w365_sum_amt="double",
        w365_count="int",
        w365_avg_amt="double",
        w365_max_amt="double",
        w365_min_amt="double",
        w365_std_dev="double",
        merchant_cat_amounts_30d="map<string,double>",
        merchant_cat_counts_30d="map<string,int>",
        merchant_cat_avg_amounts_90d="map<string,double>",
        channel_counts_30d="map<string,int>",
        distinct_counterparts_30d="int",
        estimated_monthly_income="double",
        balance_30d_ago="double",
        counterparts=f"map<string,struct<{_COUNTERPART_DDL}>>",
    ),
    enveloped=False,
)

ACTIVITY_FEEDS = (TRANSACTIONS, APP_EVENTS)
MASTER_FEEDS = (CUSTOMERS, CRM_PROFILES, ACCOUNTS, LOANS, CARDS)
CUSTOMER_FEEDS = (*MASTER_FEEDS, BASELINES, *ACTIVITY_FEEDS)
ALL_FEEDS = (*CUSTOMER_FEEDS, MARKET_DATA)
