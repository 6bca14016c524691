"""Generate random synthetic bank data covering the edge cases the schemas allow.

Values are drawn from small sets, so that arrival times tie, balances return to zero, baselines are
republished and thresholds are hit exactly. Any field may be null, ``seq`` order differs from
arrival order, and the data is skewed: one customer has half the rows of every feed.
"""

from __future__ import annotations

import random
from datetime import timedelta

from ledgerpulse.functions.times import epoch_ms
from ledgerpulse.sources import schemas
from tests.support.bank import START, BankDataBuilder

_CUSTOMERS = ["heavy"] * 7 + ["busy"] * 3 + ["a", "A", "a ", ""]
_CATEGORIES = [
    "dining",
    "dining",
    "rent",
    "real_estate",
    "salary_income",
    "investment",
    "",
    "a:b",
]
_COUNTERPARTS = ["shop", "shop", "employer", "gym", "é😀", "", " \t", "\u00a0"]
_AMOUNTS = [-200, -115, -100, -100, -100, -50, 0, 50, 100, 100, 100, 115, 200]


def generate_edge_case_bank(seed: int, num_rows: int = 2500) -> BankDataBuilder:
    """Generate about ``num_rows`` rows that arrive over a six-week period spanning July 1."""
    rng = random.Random(seed)
    bank = BankDataBuilder()

    def nullable_choice(*values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def random_map(keys, value_factory):
        return nullable_choice(
            {}, *[{key: value_factory() for key in keys if rng.random() < 0.8}] * 4
        )

    def random_series(length):
        return nullable_choice(
            [],
            [nullable_choice(1.0)],
            *[[nullable_choice(0.0, 130.0, 410.0, 970.0) for _ in range(length)]] * 4,
        )

    def random_counterpart():
        return nullable_choice(
            {
                "direction": nullable_choice("INBOUND", "OUTBOUND"),
                "is_recurring": nullable_choice(True, True, False),
                "is_subscription": nullable_choice(True, True, False),
                "payment_count_12m": nullable_choice(2, 3, 6, 6, 9),
                "avg_amount_12m": nullable_choice(-100.0, 100.0, 100.0, 0.0),
                "first_seen_date": nullable_choice(
                    epoch_ms(START - timedelta(days=160))
                ),
            }
        )

    def random_fields(feed, event_time):
        match feed:
            case schemas.TRANSACTIONS:
                return {
                    "transaction_id": nullable_choice("t1", "t2"),
                    "amount": nullable_choice(*_AMOUNTS),
                    "merchant_category": nullable_choice(*_CATEGORIES),
                    "channel": nullable_choice("wire", "instant", "pos", "WIRE"),
                    "counterpart": nullable_choice(*_COUNTERPARTS),
                    "description": nullable_choice(
                        *['say "hi"\n\\ 谢谢 😀'] * 9, "😀" * 1000, "x" * 1001
                    ),
                    "card_id": ("k1", "k1", "k2", None, "unknown")[
                        len(bank.rows[feed]) % 5
                    ],
                    "transaction_date": event_time,
                    "value_date": nullable_choice(START.date()),
                }
            case schemas.APP_EVENTS:
                return {
                    "event_id": nullable_choice("e1", "e2"),
                    "screen_name": nullable_choice(
                        "home", "mutui", "simulazione_fondi", "FONDI"
                    ),
                    "session_duration_s": nullable_choice(0, -5, 70, 71, 200),
                    "event_timestamp": event_time
                    and event_time + timedelta(hours=nullable_choice(0, 30) or 30),
                    "is_push_opened": nullable_choice(True, *[False] * 5),
                    "feature_category": nullable_choice(
                        *["essential"] * 40, "commercial", "", "ESSENTIAL"
                    ),
                    "screens_visited_n": nullable_choice(0, 0, 1, 4, 10),
                }
            case schemas.ACCOUNTS:
                return {
                    "current_balance": nullable_choice(0, 100, -100, 50),
                    "status": nullable_choice("active", "closed"),
                }
            case schemas.CRM_PROFILES:
                return {
                    "segment": nullable_choice("pmi", "retail"),
                    "has_mortgage": nullable_choice(True, False),
                    "has_investments": nullable_choice(True, False),
                    "clv_score": nullable_choice(1.5),
                    "relationship_mgr": nullable_choice("m1", ""),
                    "push_opt_in": nullable_choice(True, False),
                    "avg_session_duration_30d": nullable_choice(0, 100, 100),
                    "push_ignore_streak": nullable_choice(2, 3, 4),
                    "updated_at": event_time,
                }
            case schemas.LOANS:
                return {
                    "credit_line_usage_pct": nullable_choice(69.99, 70, 120),
                    "days_past_due": nullable_choice(0, 1),
                    "avg_payment_delay_days": nullable_choice(10, 11),
                }
            case schemas.CARDS:
                return {
                    "card_id": nullable_choice(
                        "k1", "k1", "k1", "k2", "K", "😀", "\uffff"
                    ),
                    "card_type": nullable_choice("credit", "credit", "debit"),
                    "card_number": nullable_choice("token1", "token2"),
                    "plafond_limit": nullable_choice(None, 0, 1000, 1000),
                    "plafond_used": nullable_choice(None, 799, 800, 1250),
                    "billing_cycle_day": nullable_choice(None, 5, 20),
                    "status": nullable_choice("active", "active", "blocked"),
                    "updated_at": event_time,
                }
            case schemas.CUSTOMERS:
                return {
                    "segment": nullable_choice("pmi", "affluent"),
                    "pattern_type": nullable_choice(
                        "ordinary", "real_estate", "pre_churn"
                    ),
                    "active_pattern": nullable_choice(
                        "ordinary", "real_estate", "investment_opportunity"
                    ),
                    "clv_score": nullable_choice(7),
                    "is_active": nullable_choice(True, True, False),
                }
            case schemas.BASELINES:
                return {
                    "computed_at": nullable_choice(
                        0, -1, *[(bank.now - START).days // 3] * 5, 4
                    ),
                    "is_cold_start": nullable_choice(*[0] * 7, 2),
                    "w30_sum_amt": nullable_choice(0.0, 50.0, 100.0),
                    "w30_avg_amt": nullable_choice(0.0, -40.0, 25.0),
                    "w90_avg_amt": nullable_choice(-10.0, 0.0, 50.0),
                    "w90_min_amt": nullable_choice(0.0, -100.0, 60.0),
                    "estimated_monthly_income": nullable_choice(0.0, 1000.0),
                    "w30_weekly_sums": random_series(4),
                    "w90_monthly_sums": random_series(3),
                    "w180_monthly_sums": random_series(6),
                    "merchant_cat_amounts_30d": random_map(
                        _CATEGORIES, lambda: nullable_choice(0.0, 15.0)
                    ),
                    "merchant_cat_counts_30d": random_map(
                        _CATEGORIES, lambda: nullable_choice(1, 3)
                    ),
                    "merchant_cat_avg_amounts_90d": random_map(
                        _CATEGORIES, lambda: nullable_choice(100.0, 900.0)
                    ),
                    "channel_counts_30d": random_map(
                        ["wire", "instant"], lambda: nullable_choice(0, 1, 9)
                    ),
                    "counterparts": random_map(_COUNTERPARTS, random_counterpart),
                }
        return {
            "metric_name": nullable_choice(
                "ecb_rate", "btp_bund_spread", "irs_10y", "inflation_rate", "gold"
            ),
            "value": nullable_choice(1, 2, 200, 201),
            "previous_value": nullable_choice(1, 2),
            "recorded_at": event_time and event_time.replace(microsecond=0),
        }

    weights = {"transactions": 14, "app_events": 8, "accounts": 8, "cards": 3}
    for feed in rng.choices(
        schemas.ALL_FEEDS,
        [weights.get(feed.topic, 1.5) for feed in schemas.ALL_FEEDS],
        k=num_rows,
    ):
        bank.now = START + timedelta(
            hours=6 * rng.randrange(168), microseconds=nullable_choice(0) is None
        )
        delay = nullable_choice(
            0, 0, 0, 0.0005, -31, 30.999, 86400 * 30, 86400 * 90, 86400 * 340
        )
        row = random_fields(
            feed, None if delay is None else bank.now - timedelta(seconds=delay)
        )
        if feed is not schemas.MARKET_DATA:
            row["customer_id"] = nullable_choice(*_CUSTOMERS)
        is_delete = rng.random() < 0.01
        is_duplicate = rng.random() < 0.05
        for _ in range(1 + is_duplicate):
            bank.add(feed, bank.now, **({} if is_delete else row))

    bank.baseline("only a baseline")
    bank.card("only a card", None)
    bank.account("only a closed account", 5, status="closed")
    bank.account("only an account", 5)
    return bank
