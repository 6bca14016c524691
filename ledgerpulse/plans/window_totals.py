"""Incrementally update each customer's window totals without reprocessing a year of transactions.

A run at time T covers the transactions that arrived before T. A refresh reads only those whose
contribution may have changed: new arrivals, however late, and bookings that enter or leave a window.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.functions.sql import array, aliased_columns
from ledgerpulse.functions.times import DAY_MS, epoch_ms
from ledgerpulse.operators.lookback import IS_BOOKED, WINDOW_DAYS
from ledgerpulse.sinks.keyed_table import KeyedTable
from ledgerpulse.sources.schemas import MONEY_TOTAL

_KEYS = ["customer_id", "window_days"]


def get_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of ``txn_count`` and ``sum_amt`` per customer and non-empty window."""
    return KeyedTable(
        spark, path, _KEYS, combine=_aggregate_totals, live="txn_count > 0"
    )


def refresh_totals(table: KeyedTable, transactions: DataFrame, as_of: datetime) -> None:
    """Refresh ``table`` from its last run up to ``as_of``. The refresh is idempotent."""
    as_of_ms = epoch_ms(as_of)
    last_run = table.last_run_id()
    previous_ms = None if last_run is None else int(last_run)
    if previous_ms is not None and previous_ms > as_of_ms:
        raise ValueError("The table has already been refreshed to a later time")
    table.upsert(
        _compute_deltas(transactions, previous_ms, as_of_ms), run_id=str(as_of_ms)
    )


def diff_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the totals in ``after`` with their ``change`` type. Removed totals appear as zeros."""
    old, new = (
        df.selectExpr(*_KEYS, f"struct(txn_count, sum_amt) AS {name}")
        for name, df in (("old", before), ("new", after))
    )
    return old.join(new, _KEYS, "full").selectExpr(
        *_KEYS,
        "coalesce(new.txn_count, 0) AS txn_count",
        "coalesce(new.sum_amt, 0) AS sum_amt",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'removed'
                WHEN old != new THEN 'updated' ELSE 'unchanged' END AS change""",
    )


def _in_range_sql(column: str, start_ms: int | str, end_ms: int) -> str:
    return f"({column} >= timestamp_millis({start_ms}) AND {column} < timestamp_millis({end_ms}))"


def _window_indicator_sql(time_ms: int) -> str:
    in_window = _in_range_sql(
        "transaction_date", f"{time_ms} - window_days * {DAY_MS}L", time_ms
    )
    return f"int(record_ts < timestamp_millis({time_ms}) AND {in_window})"


def _compute_deltas(
    transactions: DataFrame, previous_ms: int | None, as_of_ms: int
) -> DataFrame:
    """Compute each transaction's count and amount deltas per window between the two timestamps."""
    if previous_ms is None:
        filters = [
            _in_range_sql(
                "transaction_date", as_of_ms - max(WINDOW_DAYS) * DAY_MS, as_of_ms
            )
        ]
        count_delta = _window_indicator_sql(as_of_ms)
    else:
        offsets = (days * DAY_MS for days in (0, *WINDOW_DAYS))
        filters = [
            _in_range_sql("transaction_date", previous_ms - offset, as_of_ms - offset)
            for offset in offsets
        ]
        filters.append(_in_range_sql("record_ts", previous_ms, as_of_ms))
        count_delta = (
            f"{_window_indicator_sql(as_of_ms)} - {_window_indicator_sql(previous_ms)}"
        )
    return (
        transactions.filter(f"{IS_BOOKED} AND ({' OR '.join(filters)})")
        .selectExpr("*", f"explode({array(map(str, WINDOW_DAYS))}) AS window_days")
        .selectExpr(*_KEYS, f"bigint({count_delta}) AS txn_count", "amount")
        .filter("txn_count != 0")
        .selectExpr(
            *_KEYS, "txn_count", "IF(txn_count > 0, amount, -amount) AS sum_amt"
        )
    )


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(_KEYS).agg(
        *aliased_columns(
            txn_count="sum(txn_count)", sum_amt=f"CAST(sum(sum_amt) AS {MONEY_TOTAL})"
        )
    )
