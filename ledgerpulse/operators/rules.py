"""Pattern detection rules.

A rule is a predicate on one event and the customer's profile immediately after it. Rules are
stateless, so they need no shuffle, work in both batch and streaming, and fire on every qualifying
event. All rules are suppressed while the adopted baseline flags the customer as a cold start;
a missing baseline does not suppress them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, literal, is_in, explode_once
from ledgerpulse.functions.times import DAY_MS
from ledgerpulse.profile import app, baseline, master, money
from ledgerpulse.profile.build import IS_TRANSACTION, ProfileFeature
from ledgerpulse.vocabulary import NON_SPENDING_CATEGORIES


@dataclass(frozen=True)
class Thresholds:
    """Configurable rule thresholds. ``*_factor`` fields multiply the customer's baseline amount."""

    mortgage_views: int = 2
    home_balance_growth_pct: float = 20.0
    credit_line_usage_pct: float = 70.0
    days_past_due: int = 1
    payment_delay_days: int = 10
    churn_signals: int = 2
    ignored_pushes: int = 3
    session_drop_pct: float = 30.0
    investment_views: int = 2
    investment_balance_growth_pct: float = 40.0
    wires: int = 3
    wires_from_app_share: float = 0.80
    category_payments: int = 3
    category_increase_factor: float = 1.2
    category_above_factor: float = 1.15
    category_below_factor: float = 0.85
    income_share_pct: float = 30.0
    card_usage_pct: float = 80.0
    card_days_left: float = 4.0
    large_outflow_factor: float = 1.5
    counterpart_payments: int = 6
    payment_above_factor: float = 1.2
    payment_below_factor: float = 0.8
    credit_above_factor: float = 1.2
    credit_below_factor: float = 0.8
    subscription_payments: int = 3
    new_subscription_days: int = 180
    subscription_increase_factor: float = 1.15

    def fill(self, template: str) -> str:
        """Substitute threshold values for the ``{name}`` placeholders in a SQL expression."""
        return template.format(
            **{name: literal(value) for name, value in asdict(self).items()}
        )


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Rule:
    """A pattern ``code`` and the SQL ``condition`` under which it fires."""

    code: str
    parts: tuple[ProfileFeature, ...]
    """The profile features that the condition depends on."""
    condition: str
    details: tuple[str, ...] = ()
    """Expressions appended to the code in the pattern string, separated by colons."""
    per_card: bool = False
    """Whether to evaluate the rule for each usable credit ``card``, regardless of which was used."""

    @property
    def pattern(self) -> str:
        return f"concat_ws(':', {', '.join([literal(self.code), *self.details])})"

    def fires(self, thresholds: Thresholds) -> str:
        return f"(NOT is_cold_start AND ({thresholds.fill(self.condition)}))"

    def patterns(self, thresholds: Thresholds) -> str:
        """Return SQL for the array of pattern strings that this rule emits for an event."""
        if self.per_card:
            matching_cards = f"filter(credit_cards, card -> {self.fires(thresholds)})"
            return f"transform({matching_cards}, card -> {self.pattern})"
        return f"IF({self.fires(thresholds)}, array({self.pattern}), array())"


CHURN_SIGNALS = """(int(narrowing) + int(streak >= {ignored_pushes})
                    + int(session_delta_pct <= -({session_drop_pct})))"""
INCOME_SHARE_PCT = "try_divide(cat_amount, estimated_monthly_income) * 100"
CARD_USAGE_PCT = "double(card.plafond_used) / double(card.plafond_limit) * 100"
CARD_DAYS_LEFT = "try_divide(double(card.plafond_available), double(w7_sum) / 7)"

_ABS_AMOUNT = "abs(double(amount))"
_ABS_AVG_AMOUNT = "abs(payee.avg_amount_12m)"
_IS_SPENDING = f"NOT {is_in('merchant_category', NON_SPENDING_CATEGORIES)}"
_IS_COMPARABLE_CATEGORY = (
    f"{_IS_SPENDING} AND cat_count >= {{category_payments}} AND cat_avg90 > 0"
)
_IS_KNOWN_PAYEE = """amount < 0 AND payee.direction = 'OUTBOUND' AND payee.avg_amount_12m != 0
                     AND payee.payment_count_12m >= {counterpart_payments}"""
_IS_KNOWN_PAYER = """amount > 0 AND payee.direction = 'INBOUND' AND payee.avg_amount_12m > 0
                     AND payee.payment_count_12m >= {counterpart_payments}"""
_IS_REPEATED_CHARGE = (
    "amount < 0 AND payee.payment_count_12m >= {subscription_payments}"
)
_IS_HIGH_UTILIZATION_SME = "segment = 'pmi' AND usage_pct >= {credit_line_usage_pct}"


def _format_rounded(expr: str, unit: str) -> str:
    """Return SQL that rounds ``expr`` to an integer and appends ``unit``. Ties round up (-2.5 to -2)."""
    return f"concat(floor({expr} + 0.5D), '{unit}')"


REAL_ESTATE_INTENT = Rule(
    "P-01",
    (master.CRM, master.CUSTOMER_ATTRIBUTES, app.SCREEN_VIEWS, money.BALANCE_DELTA),
    """NOT has_mortgage AND active_pattern IN ('ordinary', 'real_estate')
       AND mortgage_views >= {mortgage_views} AND balance_delta_pct >= {home_balance_growth_pct}""",
)
SME_EARLY_STRESS = Rule(
    "P-02-PHASE1",
    (master.CUSTOMER_ATTRIBUTES, master.LOAN),
    _IS_HIGH_UTILIZATION_SME + " AND days_past_due < {days_past_due}",
)
SME_IN_ARREARS = Rule(
    "P-02-PHASE2",
    (master.CUSTOMER_ATTRIBUTES, master.LOAN),
    _IS_HIGH_UTILIZATION_SME
    + " AND (days_past_due >= {days_past_due} OR delay_days > {payment_delay_days})",
)
PRE_CHURN = Rule(
    "P-03-PHASE1",
    (app.FEATURE_USAGE, app.PUSH_STREAK, app.SESSION_DELTA),
    CHURN_SIGNALS + " >= {churn_signals}",
)
INVESTMENT_OPPORTUNITY = Rule(
    "P-04",
    (master.CRM, master.CUSTOMER_ATTRIBUTES, app.SCREEN_VIEWS, money.BALANCE_DELTA),
    """NOT has_investments AND active_pattern IN ('ordinary', 'investment_opportunity')
       AND investment_views >= {investment_views}
       AND balance_delta_pct >= {investment_balance_growth_pct}""",
)
ANOMALOUS_WIRE = Rule(
    "P-05",
    (money.WIRE_COUNT,),
    f"""wire_count >= {{wires}} AND share_at_wire >= {{wires_from_app_share}}
        AND coalesce(gap_s > {money.FROM_APP_WITHIN_S}, true)""",
)
CATEGORY_SPEND_INCREASE = Rule(
    "I-07",
    (baseline.CATEGORY_SPEND,),
    _IS_COMPARABLE_CATEGORY
    + " AND cat_amount > cat_avg90 * {category_increase_factor}",
    ("merchant_category",),
)
CATEGORY_ABOVE_AVERAGE = Rule(
    "I-09",
    (baseline.CATEGORY_SPEND,),
    _IS_COMPARABLE_CATEGORY + " AND cat_amount > cat_avg90 * {category_above_factor}",
    ("merchant_category",),
)
CATEGORY_BELOW_AVERAGE = Rule(
    "I-10",
    (baseline.CATEGORY_SPEND,),
    _IS_COMPARABLE_CATEGORY + " AND cat_amount < cat_avg90 * {category_below_factor}",
    ("merchant_category",),
)
CATEGORY_INCOME_SHARE = Rule(
    "I-12",
    (baseline.CATEGORY_SPEND,),
    f"""{_IS_SPENDING} AND estimated_monthly_income > 0
        AND {INCOME_SHARE_PCT} >= {{income_share_pct}}""",
    ("merchant_category", _format_rounded(INCOME_SHARE_PCT, "pct")),
)
CARD_LIMIT_USAGE = Rule(
    "I-16",
    (master.CREDIT_CARDS,),
    f"{IS_TRANSACTION} AND {CARD_USAGE_PCT} >= {{card_usage_pct}}",
    ("card.card_id",),
    per_card=True,
)
CARD_BLOCK_RISK = Rule(
    "I-17",
    (master.CREDIT_CARDS, money.WEEKLY_TURNOVER),
    f"{IS_TRANSACTION} AND {CARD_DAYS_LEFT} <= {{card_days_left}}",
    ("card.card_id", _format_rounded(CARD_DAYS_LEFT, "d")),
    per_card=True,
)
LARGE_OUTFLOW = Rule(
    "I-18",
    (baseline.ADOPTION,),
    f"amount < 0 AND w90_min_amt != 0 AND {_ABS_AMOUNT} > abs(w90_min_amt) * {{large_outflow_factor}}",
)
PAYMENT_ABOVE_USUAL = Rule(
    "I-01",
    (baseline.COUNTERPART,),
    f"{_IS_KNOWN_PAYEE} AND {_ABS_AMOUNT} > {_ABS_AVG_AMOUNT} * {{payment_above_factor}}",
    ("counterpart",),
)
PAYMENT_BELOW_USUAL = Rule(
    "I-02",
    (baseline.COUNTERPART,),
    f"{_IS_KNOWN_PAYEE} AND {_ABS_AMOUNT} < {_ABS_AVG_AMOUNT} * {{payment_below_factor}}",
    ("counterpart",),
)
CREDIT_ABOVE_USUAL = Rule(
    "I-03",
    (baseline.COUNTERPART,),
    f"{_IS_KNOWN_PAYER} AND {_ABS_AMOUNT} > {_ABS_AVG_AMOUNT} * {{credit_above_factor}}",
    ("counterpart",),
)
CREDIT_BELOW_USUAL = Rule(
    "I-04",
    (baseline.COUNTERPART,),
    f"{_IS_KNOWN_PAYER} AND {_ABS_AMOUNT} < {_ABS_AVG_AMOUNT} * {{credit_below_factor}}",
    ("counterpart",),
)
NEW_SUBSCRIPTION = Rule(
    "I-13",
    (baseline.COUNTERPART,),
    f"""{_IS_REPEATED_CHARGE} AND payee.is_recurring
        AND payee.first_seen_date
            >= unix_millis(record_ts) - {{new_subscription_days}} * {DAY_MS}""",
    ("counterpart",),
)
SUBSCRIPTION_PRICE_INCREASE = Rule(
    "I-14",
    (baseline.COUNTERPART,),
    f"""{_IS_REPEATED_CHARGE} AND payee.is_subscription AND payee.avg_amount_12m != 0
        AND {_ABS_AMOUNT} > {_ABS_AVG_AMOUNT} * {{subscription_increase_factor}}""",
    ("counterpart",),
)

ALL_RULES = (
    REAL_ESTATE_INTENT,
    SME_EARLY_STRESS,
    SME_IN_ARREARS,
    PRE_CHURN,
    INVESTMENT_OPPORTUNITY,
    ANOMALOUS_WIRE,
    CATEGORY_SPEND_INCREASE,
    CATEGORY_ABOVE_AVERAGE,
    CATEGORY_BELOW_AVERAGE,
    CATEGORY_INCOME_SHARE,
    CARD_LIMIT_USAGE,
    CARD_BLOCK_RISK,
    LARGE_OUTFLOW,
    PAYMENT_ABOVE_USUAL,
    PAYMENT_BELOW_USUAL,
    CREDIT_ABOVE_USUAL,
    CREDIT_BELOW_USUAL,
    NEW_SUBSCRIPTION,
    SUBSCRIPTION_PRICE_INCREASE,
)
"""All rules, in the order their patterns appear in the output."""


def get_required_features(
    rules: Sequence[Rule] = ALL_RULES,
) -> tuple[ProfileFeature, ...]:
    """Return the profile features required to evaluate ``rules``."""
    return (baseline.ADOPTION, *(feature for rule in rules for feature in rule.parts))


def patterns_sql(thresholds: Thresholds, rules: Sequence[Rule] = ALL_RULES) -> str:
    """Return SQL for an event's array of pattern strings, which is empty (not null) if no rule fires."""
    return f"concat({', '.join(rule.patterns(thresholds) for rule in rules)})"


def detect_patterns(
    profiles: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: Sequence[Rule] = ALL_RULES,
) -> DataFrame:
    """Add the ``patterns`` array to events enriched with ``get_required_features(rules)``."""
    return extend(profiles, patterns=patterns_sql(thresholds, rules))


def build_alerts(
    profiles: DataFrame,
    rules: Sequence[Rule],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per event and ``pattern``, with the profile columns that explain it."""
    return explode_once(
        detect_patterns(profiles, thresholds, rules), "patterns", "pattern"
    )


def explode_credit_cards(profiles: DataFrame) -> DataFrame:
    """Return one row per transaction and usable credit ``card`` held by the customer."""
    return profiles.filter(IS_TRANSACTION).selectExpr(
        "*", "explode(credit_cards) AS card"
    )


def build_card_alerts(
    profiles: DataFrame, rule: Rule, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per transaction and ``card`` that triggers a card rule, with its ``pattern``."""
    return extend(
        explode_credit_cards(profiles).filter(rule.fires(thresholds)),
        pattern=rule.pattern,
    )
