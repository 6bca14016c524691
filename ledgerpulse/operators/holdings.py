"""Build point-in-time snapshots of a collection, such as cards, from item-level changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, aliased_columns, union_all
from ledgerpulse.operators.slicing import POSITION, SlicePlan


def with_current_item_values(
    changes: DataFrame,
    slice_plan: SlicePlan,
    output_column: str,
    *,
    item: str,
    value: str,
    reset_columns: Sequence[str] = (),
    at: str = "true",
) -> DataFrame:
    """Return the rows matching ``at``, with an array of the current ``value`` of each ``item``.

    The array is added as ``output_column``. ``changes`` comes from ``with_running_features``, whose
    partitioning is reused, and ``{window}`` in ``at`` expands to the ordered per-key window spec.
    A null value removes its item, and a new value in ``reset_columns`` clears the collection. Each
    value is copied only to the output rows for which it is current, so the cost is linear in the
    input and output sizes.
    """
    group_keys = [*slice_plan.partition, *reset_columns]
    payload_columns = ", ".join(
        column for column in changes.columns if column not in group_keys
    )
    df = changes.selectExpr(
        *group_keys,
        "tick",
        "seq",
        f"{item} AS item",
        f"{value} AS value",
        f"struct({payload_columns}) AS change",
    )
    if slice_plan.is_cut:
        df = slice_plan.scratch.save(df)
        forward_filled = _forward_fill_across_slices(
            df, [slice_plan.key, *reset_columns]
        )
        df = slice_plan.distribute(union_all([df, forward_filled]))

    # A row's step is the 1-based index of the first output row at or after it.
    partition = f"PARTITION BY {', '.join(group_keys)}"
    window = f"{partition} ORDER BY tick, seq"
    output_count_prefix = (
        f"count_if(is_returned) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    df = extend(
        df, is_returned=f"tick IS NOT NULL AND ({at.format(window=window)}) IS TRUE"
    )
    df = extend(
        df,
        step=f"{output_count_prefix} CURRENT ROW) + int(NOT is_returned)",
        steps=f"{output_count_prefix} UNBOUNDED FOLLOWING)",
    )
    next_change_step = f"lead(step) OVER ({partition}, item ORDER BY tick, seq)"
    last_valid_step = f"coalesce({next_change_step} - 1, steps)"
    last_step = f"IF(value IS NULL, step - int(NOT is_returned), {last_valid_step})"
    output_change = "IF(is_returned AND shown_at = step, change, NULL) AS change"
    return (
        extend(df, last_step=last_step)
        .filter("last_step >= step")
        .selectExpr("*", "explode(sequence(step, last_step)) AS shown_at")
        .selectExpr(*group_keys, "shown_at", "value", output_change)
        .groupBy(*group_keys, "shown_at")
        .agg(
            *aliased_columns(
                change="any_value(change, true)",
                **{output_column: "sort_array(collect_list(value))"},
            )
        )
        .select(*group_keys, "change.*", output_column)
    )


def _forward_fill_across_slices(df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Forward-fill each item's last value in a slice into later slices, up to its next change."""
    last_values = (
        df.filter("slice IS NOT NULL")
        .groupBy(*group_keys, "item", "slice")
        .agg(*aliased_columns(value=f"max_by(value, {POSITION})"))
    )
    last_slices = last_values.groupBy(*group_keys).agg(
        *aliased_columns(last_slice="max(slice)")
    )
    next_change = (
        f"lead(slice) OVER (PARTITION BY {', '.join(group_keys)}, item ORDER BY slice)"
    )
    return (
        extend(
            last_values.join(last_slices, group_keys),
            until=f"coalesce({next_change}, last_slice)",
        )
        .filter("value IS NOT NULL AND until > slice")
        .selectExpr(
            *group_keys, "item", "value", "explode(sequence(slice + 1, until)) AS slice"
        )
    )
