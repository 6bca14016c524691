"""Point-in-time lookback windows over transaction history, ending at ``as_of``.

A window of N days is ``[as_of - N days, as_of)`` in event time, and a month is 30 days.
Transactions at or after ``as_of`` are excluded, so results do not depend on when the job runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, literal
from ledgerpulse.functions.times import DAY_MS, epoch_ms

MONTH_DAYS = 30
YEAR_DAYS = 365
WINDOW_DAYS = (30, 90, 180, YEAR_DAYS)

IS_BOOKED = (
    "customer_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL"
)

AS_OF_KEY = ("customer_id", "as_of_ms")
"""Grouping key for aggregates, which lets one job cover multiple as-of times."""


def filter_lookback_window(
    transactions: DataFrame, as_of: datetime | None, days: int | None = None
) -> DataFrame:
    """Return booked transactions before ``as_of``, optionally limited to the last ``days`` days.

    Adds ``age_days``, which is 0 on the last day, so a transaction is in window N if
    ``age_days < N``. If ``as_of`` is None, each row's ``as_of_ms`` column is used as its cutoff.
    """
    if as_of is not None:
        transactions = extend(transactions, as_of_ms=literal(epoch_ms(as_of)))
    filtered = transactions.filter(
        f"{IS_BOOKED} AND transaction_date < timestamp_millis(as_of_ms)"
    )
    if days is not None:
        filtered = filtered.filter(
            f"transaction_date >= timestamp_millis(as_of_ms - {days * DAY_MS})"
        )
    return extend(
        filtered,
        age_days=f"(as_of_ms - 1 - unix_millis(transaction_date)) div {DAY_MS}",
    )
