"""Trends in the net-flow series of received baselines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgerpulse.functions.series import slope
from ledgerpulse.functions.sql import array, extend, literal, struct
from ledgerpulse.operators.baseline_feed import field, latest_baselines
from ledgerpulse.operators.baselines import SERIES

MONTHLY_SERIES = ("w90_monthly", "w180_monthly")


def fit_trend_slopes(
    baselines: DataFrame, series_names: Iterable[str] = SERIES
) -> DataFrame:
    """Return one row per baseline and ``series`` with its ``sums``, ``points`` and fitted ``slope``.

    The upstream slope columns are rough approximations and are ignored.
    """
    series = array(
        struct(
            {
                "series": literal(name),
                "sums": f"transform({field(f'{name}_sums')}, flow -> coalesce(flow, 0))",
            }
        )
        for name in series_names
    )
    df = baselines.filter("customer_id IS NOT NULL").selectExpr(
        "*", f"inline({series})"
    )
    return extend(df, points="size(sums)", slope=slope("sums"))


def evaluate_accumulation_trend(
    baselines: DataFrame, min_income_ratio: float = 0.10, tolerance: float = 0.70
) -> DataFrame:
    """Check each customer's latest baseline for a steady accumulation of funds.

    A trend is ``valid`` if it rises by at least ``min_income_ratio`` of monthly income per month.
    A month with net flow below ``tolerance`` times the fitted slope is a deviation. At most half
    of the months may deviate, and no two consecutively.
    """
    input_columns = (
        "estimated_monthly_income",
        *(f"{name}_sums" for name in MONTHLY_SERIES),
    )
    latest = latest_baselines(
        baselines.select("customer_id", "record_ts", "seq", *input_columns)
    )
    return extend(
        fit_trend_slopes(latest, MONTHLY_SERIES),
        income=field("estimated_monthly_income"),
        deviates=f"transform(sums, flow -> flow < slope * {literal(tolerance)})",
        deviations="size(filter(deviates, low -> low))",
        valid=f"""points >= 2 AND income > 0 AND slope >= income * {literal(min_income_ratio)}
                  AND deviations <= points div 2
                  AND size(filter(deviates, (low, i) -> low AND get(deviates, i + 1))) = 0""",
    )
