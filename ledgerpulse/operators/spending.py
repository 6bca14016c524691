"""Compact spending aggregates that can be stored, merged and updated incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import array, extend, aliased_columns, not_blank
from ledgerpulse.functions.times import DAY_MS, epoch_ms, utc_date
from ledgerpulse.operators.lookback import IS_BOOKED

DAILY_SPEND_KEYS = ("customer_id", "spend_date", "merchant_category")

_BOOKING_DATE = utc_date("unix_millis(transaction_date)")
# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches take only a few bytes.
_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def daily_category_spend(transactions: DataFrame) -> DataFrame:
    """Aggregate ``outflow`` and ``txn_count`` by customer, booking date and category."""
    outflows = transactions.filter(
        f"{IS_BOOKED} AND amount < 0 AND merchant_category != ''"
    )
    return (
        extend(outflows, spend_date=_BOOKING_DATE)
        .groupBy(*DAILY_SPEND_KEYS)
        .agg(*aliased_columns(outflow="sum(-amount)", txn_count="count(*)"))
    )


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of absolute amounts for each customer."""
    percentiles_sql = f"percentile_approx(abs(amount), array(0.50, 0.95, 0.99), {_PERCENTILE_ACCURACY})"
    return (
        transactions.filter("customer_id IS NOT NULL AND amount IS NOT NULL")
        .groupBy("customer_id")
        .agg(*aliased_columns(txn_count="count(*)", sizes=percentiles_sql))
        .select(
            "customer_id",
            "txn_count",
            *aliased_columns(p50="sizes[0]", p95="sizes[1]", p99="sizes[2]"),
        )
    )


def build_counterpart_sketches(transactions: DataFrame) -> DataFrame:
    """Compute ``txn_count`` and a HyperLogLog counterpart sketch per customer and booking date."""
    return (
        transactions.filter(f"{IS_BOOKED} AND {not_blank('counterpart')}")
        .groupBy("customer_id", *aliased_columns(booking_date=_BOOKING_DATE))
        .agg(
            *aliased_columns(
                txn_count="count(*)",
                sketch=f"hll_sketch_agg(counterpart, {_SKETCH_BITS})",
            )
        )
    )


def estimate_distinct_counterparts(
    sketches: DataFrame, as_of: datetime, windows: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Estimate distinct counterparts per customer and window using only the daily sketches."""
    epoch_day, time_of_day = divmod(epoch_ms(as_of), DAY_MS)
    if time_of_day:
        raise ValueError(
            "Daily sketches can only answer windows that end at midnight UTC"
        )
    end_date = f"date_from_unix_date({epoch_day})"
    # Merge each day once, into the shortest window containing it, then roll up to longer windows.
    window_cases = " ".join(
        f"WHEN booking_date >= {end_date} - {n} THEN {n}" for n in sorted(windows)
    )
    aggregations = aliased_columns(
        txn_count="sum(txn_count)", sketch="hll_union_agg(sketch)"
    )
    return (
        sketches.filter(
            f"booking_date < {end_date} AND booking_date >= {end_date} - {max(windows)}"
        )
        .groupBy("customer_id", *aliased_columns(shortest=f"CASE {window_cases} END"))
        .agg(*aggregations)
        .selectExpr("*", f"explode({array(map(str, windows))}) AS window_days")
        .filter("window_days >= shortest")
        .groupBy("customer_id", "window_days")
        .agg(*aggregations)
        .selectExpr("* EXCEPT (sketch)", "hll_sketch_estimate(sketch) AS counterparts")
    )
