"""A deduplicated ledger that holds the latest version of each booking.

Profiles count every delivered row, as the live system does. The ledger measures that overcount.
A *booking* is identified by customer and transaction id; a row without an id is its own booking. A
row that duplicates an earlier row of its booking in every field is a *redelivery*, and any other
row is a *version*. So redelivering an old version never reverts a correction.

All steps are grouped aggregates, so rows can be processed in any order and in any batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import aliased_columns, struct
from ledgerpulse.sources.schemas import MONEY_TOTAL, TRANSACTIONS

BOOKING_KEY = ("customer_id", "booking")
"""Composite key of a booking. Neither column is ever null."""

_OUTPUT_COLUMNS = ("transaction_id", "amount", "merchant_category", "transaction_date")
_FIELD_EXPRS = {
    name: f"unix_micros({name})" if data_type == "timestamp" else name
    for name, data_type in TRANSACTIONS.fields.items()
}


def deliveries(transactions: DataFrame) -> DataFrame:
    """Map each row with a ``customer_id`` to a version with a delivery count of 1."""
    return transactions.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "coalesce(concat('id ', transaction_id), concat('row ', seq)) AS booking",
        f"unhex(sha2(to_json({struct(_FIELD_EXPRS)}), 256)) AS content",
        *_OUTPUT_COLUMNS,
        "struct(record_ts, seq) AS first_arrival",
        "1L AS deliveries",
    )


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Return one row per version, with its ``first_arrival`` and total ``deliveries``."""
    return versions.groupBy(*BOOKING_KEY, "content", *_OUTPUT_COLUMNS).agg(
        *aliased_columns(
            first_arrival="min(first_arrival)", deliveries="sum(deliveries)"
        )
    )


def build_bookings(versions: DataFrame) -> DataFrame:
    """Aggregate deduplicated versions into the latest version per booking, with audit columns.

    ``overcounted`` is the sum of all delivered amounts minus the latest version's amount.
    """
    delivered_amount = "coalesce(sum(amount * CAST(deliveries AS decimal(18,0))), 0)"
    totals = versions.groupBy(*BOOKING_KEY).agg(
        *aliased_columns(
            last=f"max_by(struct(first_arrival.seq, {', '.join(_OUTPUT_COLUMNS)}), first_arrival)",
            first_seen_at="min(first_arrival.record_ts)",
            version_count="count(*)",
            delivery_count="sum(deliveries)",
            delivered=f"CAST({delivered_amount} AS {MONEY_TOTAL})",
        )
    )
    overcounted = (
        f"CAST(delivered - coalesce(last.amount, 0) AS {MONEY_TOTAL}) AS overcounted"
    )
    audit_columns = ("first_seen_at", "version_count", "delivery_count")
    return totals.selectExpr(*BOOKING_KEY, "last.*", *audit_columns, overcounted)
