"""Customer labels, used to evaluate rules and train models but never as input features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import aliased_columns


def get_customer_labels(customers: DataFrame) -> DataFrame:
    """Return each labelled customer's latest non-null ``pattern_type`` and ``segment``.

    Inactive customers are included.
    """
    last_known = {
        name: f"max_by({name}, struct(record_ts, seq)) FILTER (WHERE {name} IS NOT NULL)"
        for name in ("pattern_type", "segment")
    }
    return (
        customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*aliased_columns(**last_known))
        .filter("pattern_type IS NOT NULL")
    )
