"""Fill nulls in the baseline feed and select each customer's latest baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, aliased_columns, struct
from ledgerpulse.sources.schemas import BASELINES, COUNTERPART_FIELDS

# Defaults for missing or null values, by data type.
_DEFAULTS_BY_TYPE = {
    "int": "0",
    "bigint": "0",
    "double": "0",
    "boolean": "false",
    "string": "''",
    "array": "array()",
    "map": "map()",
}


def default_value(name: str) -> str:
    """Return SQL for the default value of a baseline field."""
    data_type = BASELINES.fields[name]
    return f"CAST({_DEFAULTS_BY_TYPE[data_type.partition('<')[0]]} AS {data_type})"


def field(name: str) -> str:
    """Return SQL that coalesces a baseline field with its default. Nested nulls are preserved."""
    return f"coalesce({name}, {default_value(name)})"


def counterpart_field(entry: str, name: str) -> str:
    """Return SQL that coalesces a field of a ``counterparts`` entry with its default."""
    default = (
        "'OUTBOUND'"
        if name == "direction"
        else _DEFAULTS_BY_TYPE[COUNTERPART_FIELDS[name]]
    )
    return f"coalesce({entry}.{name}, {default})"


def fill_defaults(baselines: DataFrame) -> DataFrame:
    """Replace nulls with their defaults, including in nested fields."""

    def build_fill_expr(name: str, data_type: str) -> str:
        if name == "counterparts":
            entry = struct(
                {
                    subfield: counterpart_field("entry", subfield)
                    for subfield in COUNTERPART_FIELDS
                }
            )
            return f"transform_values({field(name)}, (token, entry) -> {entry})"
        if data_type.startswith("map"):
            return f"transform_values({field(name)}, (code, number) -> coalesce(number, 0))"
        if data_type.startswith("array"):
            return f"transform({field(name)}, number -> coalesce(number, 0))"
        return field(name)

    fields = {
        name: data_type
        for name, data_type in BASELINES.fields.items()
        if name != "customer_id"
    }
    return extend(
        baselines,
        **{
            name: build_fill_expr(name, data_type) for name, data_type in fields.items()
        },
    )


def latest_baselines(baselines: DataFrame) -> DataFrame:
    """Return each customer's latest baseline by arrival order, regardless of computation time."""
    value_columns = ", ".join(
        name for name in baselines.columns if name != "customer_id"
    )
    return (
        baselines.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                last=f"max_by(struct({value_columns}), struct(record_ts, seq))"
            )
        )
        .select("customer_id", "last.*")
    )
