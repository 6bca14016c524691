"""Boundary cases for each rule and state field, with manually calculated expected values.

Each case is a separate customer in a shared synthetic bank dataset. Expected values apply to
that customer's last event.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from ledgerpulse.functions.times import epoch_ms
from ledgerpulse.operators import rules
from ledgerpulse.profile.build import build_event_profiles
from ledgerpulse.sources.landed import LandedFeeds
from tests.support.bank import START, BankDataBuilder

BANK = BankDataBuilder()
CASES: dict[str, dict] = {}
NOON = START + timedelta(hours=12)
MILLISECOND = timedelta(milliseconds=1)


def step(method):
    return lambda *args, **fields: lambda customer_id: method(
        customer_id, *args, **fields
    )


pay, use_app, account, card, crm, loan, baseline = map(
    step,
    (
        BANK.pay,
        BANK.use_app,
        BANK.account,
        BANK.card,
        BANK.crm,
        BANK.loan,
        BANK.baseline,
    ),
)


def register_case(name, *history, **expected):
    BANK.now = START
    for add_row in history:
        add_row(name)
    CASES[name] = expected


def build_browsing_history(screen, growth):
    return (
        account(1000 + growth),
        baseline(w30_sum_amt=growth),
        *[use_app(screen_name=screen)] * 2,
    )


def build_business_credit_history(
    usage_pct, days_past_due, avg_delay_days, segment="pmi"
):
    arrears = {"days_past_due": days_past_due, "avg_payment_delay_days": avg_delay_days}
    return crm(segment=segment), loan(credit_line_usage_pct=usage_pct, **arrears)


def build_wire_transfer_history(prior_count, last_gap_ms):
    last_transfer = pay(-1, channel="instant", at=NOON + last_gap_ms * MILLISECOND)
    return (
        *(use_app(), pay(-1, channel="wire")) * prior_count,
        use_app(at=NOON),
        last_transfer,
    )


def dining(total_spend, earlier_payments=2, average=100.0, income=None):
    dining_baseline = baseline(
        merchant_cat_counts_30d={"dining": earlier_payments},
        merchant_cat_avg_amounts_90d={"dining": average},
        estimated_monthly_income=income,
    )
    return dining_baseline, pay(-total_spend, merchant_category="dining")


def build_counterpart_history(amount, **counterpart_fields):
    return baseline(counterparts={"x": counterpart_fields}), pay(
        amount, counterpart="x", at=NOON
    )


def limit(used_amount):
    return card("k1", plafond_limit=1000, plafond_used=used_amount)


DISENGAGED_CRM_PROFILE = crm(push_ignore_streak=3, avg_session_duration_30d=100)
PAYEE = {"payment_count_12m": 6, "avg_amount_12m": -100.0}
PAYER = {"payment_count_12m": 6, "avg_amount_12m": 100.0, "direction": "INBOUND"}
SUBSCRIPTION = {
    "payment_count_12m": 3,
    "avg_amount_12m": -100.0,
    "is_subscription": True,
}
RECURRING = {"payment_count_12m": 3, "is_recurring": True}
HALF_YEAR_AGO_MS = epoch_ms(NOON - timedelta(days=180))

register_case(
    "home: grown by a fifth",
    *build_browsing_history("mutui", 200),
    patterns=["P-01"],
    urgency="HIGH",
)
register_case("home: grown by less", *build_browsing_history("mutui", 199), patterns=[])
register_case("home: one view", *build_browsing_history("mutui", 200)[:-1], patterns=[])
register_case(
    "home: has a mortgage",
    crm(has_mortgage=True),
    *build_browsing_history("mutui", 200),
    patterns=[],
)
register_case(
    "funds: grown by 40%", *build_browsing_history("fondi", 400), patterns=["P-04"]
)
register_case(
    "funds: grown by less", *build_browsing_history("fondi", 399), patterns=[]
)
register_case(
    "one screen counts twice",
    *build_browsing_history("simulazione_fondi", 400),
    patterns=["P-01", "P-04"],
)

register_case(
    "credit: stretched",
    *build_business_credit_history(70, 0, 10),
    use_app(),
    patterns=["P-02-PHASE1"],
)
register_case(
    "credit: slow",
    *build_business_credit_history(70, 0, 11),
    use_app(),
    patterns=["P-02-PHASE1", "P-02-PHASE2"],
)
register_case(
    "credit: behind",
    *build_business_credit_history(70, 1, 0),
    use_app(),
    next_action="ESCALATE_RISK",
)
register_case(
    "credit: room left",
    *build_business_credit_history(69.99, 1, 0),
    use_app(),
    patterns=[],
)
register_case(
    "credit: not a business",
    *build_business_credit_history(70, 1, 0, "retail"),
    use_app(),
    patterns=[],
)
register_case(
    "cold start",
    *build_business_credit_history(70, 1, 0),
    baseline(is_cold_start=1),
    use_app(),
    patterns=[],
)
register_case(
    "a scorer failure silences",
    *build_business_credit_history(70, 1, 0),
    pay(-1, description="x" * 1001),
    patterns=["P-02-PHASE2"],
    intent_class="UNKNOWN",
    urgency="SILENT",
    next_action="SILENT",
)

register_case(
    "churn: two signs",
    DISENGAGED_CRM_PROFILE,
    use_app(session_duration_s=70),
    patterns=["P-03-PHASE1"],
)
register_case(
    "churn: one sign",
    DISENGAGED_CRM_PROFILE,
    use_app(session_duration_s=71),
    patterns=[],
)
register_case(
    "churn: opened",
    DISENGAGED_CRM_PROFILE,
    use_app(session_duration_s=70, is_push_opened=True),
    streak=0,
)

register_case(
    "wire: 31 seconds", *build_wire_transfer_history(4, 31_000), patterns=["P-05"]
)
register_case(
    "wire: just under",
    *build_wire_transfer_history(4, 30_999),
    patterns=[],
    from_app_share=1.0,
)
register_case(
    "wire: too few",
    *build_wire_transfer_history(3, 31_000),
    patterns=[],
    from_app_share=0.75,
)

register_case("dining 120.01", *dining(120.01), patterns=["I-07:dining", "I-09:dining"])
register_case("dining 120", *dining(120), patterns=["I-09:dining"])
register_case("dining 115", *dining(115), patterns=["I-09:dining"])
register_case("dining 114.99", *dining(114.99), patterns=[])
register_case("dining 85", *dining(85), patterns=[])
register_case("dining 84.99", *dining(84.99), patterns=["I-10:dining"])
register_case("dining seldom", *dining(500, earlier_payments=1), patterns=[])
register_case(
    "income 30%",
    *dining(300, average=0.0, income=1000.0),
    patterns=["I-12:dining:30pct"],
)
register_case("income under 30%", *dining(299, average=0.0, income=1000.0), patterns=[])

register_case("card 80%", limit(800), pay(-1), patterns=["I-16:k1"])
register_case("card under 80%", limit(799), pay(-1), patterns=[])
register_case("card at an app event", limit(800), use_app(), patterns=[])
register_case(
    "card blocked",
    limit(800),
    card("k1", status="blocked"),
    pay(-1),
    patterns=[],
    card_count=1,
)
register_case(
    "card keeps its limit",
    limit(1),
    card("k1", plafond_used=900),
    pay(-1),
    patterns=["I-16:k1"],
)
register_case("card: four days", limit(600), pay(700), patterns=["I-17:k1:4d"])
register_case("card: a little longer", limit(599), pay(700), patterns=[])
register_case(
    "card: overdrawn", limit(1250), pay(-700), patterns=["I-16:k1", "I-17:k1:-2d"]
)

register_case(
    "large",
    baseline(w90_min_amt=-200.0),
    pay(-300.01),
    patterns=["I-18"],
    urgency="LOW",
)
register_case("not large", baseline(w90_min_amt=-200.0), pay(-300), patterns=[])
register_case("large inflow", baseline(w90_min_amt=-200.0), pay(500), patterns=[])

register_case(
    "paid more", *build_counterpart_history(-120.01, **PAYEE), patterns=["I-01:x"]
)
register_case(
    "paid a fifth more", *build_counterpart_history(-120, **PAYEE), patterns=[]
)
register_case(
    "paid a fifth less", *build_counterpart_history(-80, **PAYEE), patterns=[]
)
register_case(
    "paid less", *build_counterpart_history(-79.99, **PAYEE), patterns=["I-02:x"]
)
register_case(
    "received more", *build_counterpart_history(120.01, **PAYER), patterns=["I-03:x"]
)
register_case(
    "received less", *build_counterpart_history(79.99, **PAYER), patterns=["I-04:x"]
)
register_case(
    "dearer", *build_counterpart_history(-115, **SUBSCRIPTION), patterns=["I-14:x"]
)
register_case(
    "hardly dearer", *build_counterpart_history(-114.99, **SUBSCRIPTION), patterns=[]
)
register_case(
    "new",
    *build_counterpart_history(-1, **RECURRING, first_seen_date=HALF_YEAR_AGO_MS),
    patterns=["I-13:x"],
)
register_case(
    "not new",
    *build_counterpart_history(-1, **RECURRING, first_seen_date=HALF_YEAR_AGO_MS - 1),
    patterns=[],
)
register_case(
    "urgency and action are chosen apart",
    limit(600),
    *build_counterpart_history(-700, **PAYEE),
    patterns=["I-17:k1:4d", "I-01:x"],
    urgency="HIGH",
    next_action="NOTIFY_BANKER",
)

register_case(
    "older baseline ignored",
    baseline(20),
    use_app(),
    baseline(10),
    use_app(),
    computed_at=20,
)
register_case(
    "overtaken baseline lost", baseline(20), baseline(10), use_app(), computed_at=10
)
register_case(
    "a bare baseline wipes categories but not counterparts",
    baseline(1, merchant_cat_amounts_30d={"dining": 100.0}, counterparts={"x": PAYEE}),
    use_app(),
    baseline(2),
    pay(-30, merchant_category="dining"),
    cat_amount=30.0,
    counterpart_count=1,
)
register_case(
    "refunds do not count as spending",
    baseline(
        merchant_cat_amounts_30d={"dining": 100.0},
        merchant_cat_counts_30d={"dining": 2},
    ),
    pay(-30, merchant_category="dining"),
    pay(50, merchant_category="dining"),
    cat_amount=130.0,
    cat_count=3,
)

ONE_WEEK_LATER = NOON + timedelta(weeks=1)
register_case(
    "end of week",
    pay(-1, at=NOON),
    pay(-2, at=ONE_WEEK_LATER - MILLISECOND),
    week_epoch=0,
    w7_sum=3,
)
register_case(
    "new week", pay(-1, at=NOON), pay(-2, at=ONE_WEEK_LATER), week_epoch=1, w7_sum=2
)
register_case(
    "weekly statistics",
    *(baseline(w90_avg_amt=10.0), pay(-10), pay(30)),
    **dict(w7_sum=40, w7_max=30, w7_std_dev=10.0, w7_large_count=1),
)
register_case("equal amounts", *[pay(-987654321.07)] * 3, w7_std_dev=0.0)

register_case(
    "second account ignored",
    account(1000),
    pay(-100),
    account(5000),
    use_app(),
    balance=900,
)
register_case("opening blocked", pay(-100), account(1000), use_app(), balance=-100)
register_case(
    "reopened at zero", account(100), pay(-100), account(500), use_app(), balance=500
)
register_case(
    "cents are exact",
    account(0.3),
    pay(-0.1),
    pay(-0.2),
    account(7),
    use_app(),
    balance=7,
)
register_case(
    "same instant", pay(-0.01, at=NOON), account(10, at=NOON), balance=Decimal("9.99")
)
register_case(
    "growth",
    account(1200),
    baseline(w30_sum_amt=200.0),
    pay(200),
    balance_delta_pct=40.0,
)

NINE_WIRES_HISTORY = (
    use_app(),
    pay(-1, channel="wire"),
    baseline(channel_counts_30d={"wire": 9}),
    use_app(),
)
register_case(
    "baseline lifts the count", *NINE_WIRES_HISTORY, wire_count=9, from_app_share=1.0
)
register_case(
    "diluted share",
    *NINE_WIRES_HISTORY,
    pay(1, channel="wire"),
    wire_count=10,
    from_app_share=0.2,
)
register_case(
    "screens average",
    *(use_app(screens_visited_n=screen_count) for screen_count in (0, 4, 2, 10)),
    screens_avg=pytest.approx(4.42),
)
register_case(
    "null segment",
    crm(segment="pmi"),
    crm(),
    use_app(),
    segment=None,
    push_opt_in=False,
)
register_case(
    "starting values",
    use_app(),
    segment="retail",
    push_opt_in=True,
    adopted_seq=None,
    balance=0,
)
register_case(
    "ten recent", *[pay(-1, merchant_category="real_estate")] * 11, recent_count=10
)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return LandedFeeds(spark, BANK.land(tmp_path_factory.mktemp("examples")))


def test_build_alerts_applies_custom_thresholds(feeds):
    selected_rules = [rules.LARGE_OUTFLOW]
    profiles_df = build_event_profiles(
        feeds, *rules.get_required_features(selected_rules)
    )
    alerts_df = rules.build_alerts(
        profiles_df, selected_rules, rules.Thresholds(large_outflow_factor=1.4)
    )
    alert_rows = alerts_df.select("customer_id").collect()
    assert {row.customer_id for row in alert_rows} == {"large", "not large"}
