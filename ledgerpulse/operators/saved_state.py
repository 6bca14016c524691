"""Extract the final state of running aggregates so that the next run can resume from it.

The state consists of seed rows that replace all rows processed so far: one *summary* per key, and
one row per retained ``per`` group. Union it with the new rows and pass the result to
``with_running_features``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import aliased_columns, extract_identifiers, union_all
from ledgerpulse.operators.running import (
    SAVED_STATE_TICK,
    Feature,
    final_state_column,
    group_end_column,
    resolve_dependencies,
)
from ledgerpulse.operators.slicing import SlicePlan


def final_state_exprs(
    features: Iterable[Feature], output_cols: Iterable[str] = ()
) -> list[str]:
    """Return SQL for each key's and group's final state, for the ``OutputSpec`` of ``with_running_features``.

    Summaries include the running columns and any derived columns listed in ``output_cols``.
    """
    features = resolve_dependencies(features)
    ungrouped = [feature for feature in features if not feature.per]
    grouped = [feature for feature in features if feature.per]
    required_cols = {
        *output_cols,
        *extract_identifiers(feature.keep for feature in grouped),
    }
    summary_fields = [
        f"{final_state_column(feature)}.{name}"
        for feature in ungrouped
        for name in feature.running
    ]
    summary_fields += [
        name
        for feature in ungrouped
        for name in feature.derived
        if name in required_cols
    ]
    return [
        f"IF({group_end_column()}, struct({', '.join(summary_fields)}), NULL) AS {group_end_column()}",
        *(
            f"{final_state_column(feature)} AS {group_end_column(feature.per)}"
            for feature in grouped
        ),
    ]


def extract_final_state(
    df: DataFrame, features: Iterable[Feature], plan: SlicePlan
) -> DataFrame:
    """Extract the state from rows materialized with their partition columns and ``final_state_exprs``."""
    grouped = [feature for feature in resolve_dependencies(features) if feature.per]
    key = plan.key
    summaries = _select_final_rows(df, (), plan)
    if plan.is_cut and grouped:
        # Spark splits a skewed join only between two plain shuffles, not next to an aggregate.
        summaries = plan.scratch.save(summaries)
    state_dfs = [
        summaries.selectExpr(
            key, f"{SAVED_STATE_TICK}L AS tick", "0L AS seq", "carried"
        )
    ]
    for offset, feature in enumerate(grouped, start=1):
        group_states = _select_final_rows(df, feature.per, plan).join(
            summaries.drop("carried"), key
        )
        tick_expr = f"{SAVED_STATE_TICK + offset}L AS tick"
        # Distinct sort keys allow the many groups of a skewed key to be split into slices.
        seq_expr = f"xxhash64({', '.join(feature.per)}) AS seq"
        state_dfs.append(
            group_states.filter(feature.keep).selectExpr(
                key, tick_expr, seq_expr, "carried"
            )
        )
    return union_all(state_dfs)


def summarize_state(state: DataFrame, key: str) -> DataFrame:
    """Return one flattened row per key, with the column values as of its last row."""
    return state.filter(f"tick = {SAVED_STATE_TICK}").select(key, "carried.*")


def _select_final_rows(
    df: DataFrame, group_cols: Iterable[str], plan: SlicePlan
) -> DataFrame:
    """Return the final values of each key or group, from its last slice if it has several."""
    final_rows = df.selectExpr(
        *plan.partition, f"{group_end_column(group_cols)} AS carried"
    )
    final_rows = final_rows.filter("carried IS NOT NULL")
    if plan.is_cut:
        grouped = final_rows.groupBy(
            plan.key, *(f"carried.{name}" for name in group_cols)
        )
        final_rows = grouped.agg(
            *aliased_columns(carried="max_by(carried, coalesce(slice, 0))")
        )
    return final_rows.select(plan.key, "carried", "carried.*")
