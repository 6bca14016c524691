"""Running aggregates over ordered histories, safe under skew and resumable from saved state.

State is declared as ``Feature``s: window aggregates such as "the latest CRM row" or "this week's
total", plus columns derived from them. All features share one shuffle.

Every aggregate here is associative, so a partial aggregate can replace the rows it covers. A history
may therefore start with a *seed* row holding partial aggregates in its ``carried`` struct. This enables

* skew handling: each slice of a skewed key is seeded with the state of the preceding slices;
* incremental runs: ``saved_state`` produces the seed rows for the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import (
    array,
    extract_column_names,
    extend,
    extract_identifiers,
    struct,
    union_all,
)
from ledgerpulse.operators.slicing import SlicePlan

# Seed rows sort before all data rows: slice seeds first, then saved state.
_SLICE_SEED_TICK = -(2**62) - 2_000
SAVED_STATE_TICK = -(2**62) - 1_000

FOLLOWS = "follows"
"""An optional tie-breaker column. True sorts a row right after the one with the same tick and seq."""

_CUMULATIVE_WINDOW = "({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of the SQL expression ``value``, up to and including the current row.

    Null values leave the aggregate unchanged.
    """

    template: str
    value: str

    def over(
        self, expr: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> str:
        return self.template.format(
            value=expr, window=_window_spec_sql(partition_cols, order_cols)
        )


def total(expr: str, data_type: str) -> RunningAggregate:
    """Return a running sum cast to ``data_type``, starting at 0."""
    return RunningAggregate(
        f"CAST(coalesce(sum({{value}}) OVER {_CUMULATIVE_WINDOW}, 0) AS {data_type})",
        expr,
    )


def count(condition: str) -> RunningAggregate:
    """Return a running count of the rows that match ``condition``."""
    return total(f"IF({condition}, 1L, NULL)", "bigint")


def running_max(expr: str) -> RunningAggregate:
    return RunningAggregate(f"max({{value}}) OVER {_CUMULATIVE_WINDOW}", expr)


def running_first(expr: str) -> RunningAggregate:
    return RunningAggregate(f"first({{value}}, true) OVER {_CUMULATIVE_WINDOW}", expr)


def running_last(expr: str) -> RunningAggregate:
    """Forward-fill the last non-null value. Wrap a field in a struct if its nulls should overwrite."""
    return RunningAggregate(f"last({{value}}, true) OVER {_CUMULATIVE_WINDOW}", expr)


def listed(condition: str, item: str) -> RunningAggregate:
    """Collect ``item`` from matching rows into a running list. ``condition`` must bound its size."""
    template = f"flatten(collect_list({{value}}) OVER {_CUMULATIVE_WINDOW})"
    return RunningAggregate(template, f"IF({condition}, array({item}), NULL)")


def running_last_n(condition: str, item: str, n: int) -> RunningAggregate:
    """Collect ``item`` from the last ``n`` rows that match ``condition``, oldest first."""
    lag_exprs = (
        f"lag({{value}}, {offset}) IGNORE NULLS OVER ({{window}})"
        for offset in range(n, 0, -1)
    )
    items = f"flatten(array_compact({array([*lag_exprs, '{value}'])}))"
    last_n = f"IF(size(kept) = 0, NULL, slice(kept, -least(size(kept), {n}), {n}))"
    template = f"transform(array({items}), kept -> {last_n})[0]"
    return RunningAggregate(template, f"IF({condition}, array({item}), NULL)")


@dataclass(frozen=True, eq=False, kw_only=True)
class Feature:
    """A group of related running-state columns. All expressions are Spark SQL."""

    needs: tuple[Feature, ...] = ()
    """Features whose columns this one depends on."""
    inputs: Mapping[str, str] = field(default_factory=dict)
    """Row-level columns computed before the shuffle."""
    unfolds: Mapping[str, str] = field(default_factory=dict)
    """Array columns to explode, keyed by output column. The explode is deferred to this feature's
    step so earlier windows process fewer rows. An exploded row must not be last in its history."""
    running: Mapping[str, RunningAggregate] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    """Columns computed from the running aggregates. ``{window}`` expands to the feature's window."""
    restarts: tuple[str, ...] = ()
    """Period counters, outermost first, such as a week number. Aggregates reset each period."""
    per: Mapping[str, str] = field(default_factory=dict)
    """Columns that divide a key's rows into interleaved groups with separate state."""
    keep: str = "true"
    """Retention predicate for the ``per`` groups whose state must be saved at the end of a run."""
    bulky: bool = False
    """Whether a running value is an arbitrarily long list, too large to include in every sorted row."""

    @cached_property
    def depth(self) -> int:
        """The number of sequential windows required to compute this feature."""
        return max((dep.depth + bool(self.running) for dep in self.needs), default=1)

    @property
    def expressions(self) -> list[str]:
        """The SQL expressions evaluated after the shuffle."""
        values = (aggregate.value for aggregate in self.running.values())
        return [*self.per.values(), *values, *self.derived.values()]


@dataclass(frozen=True)
class OutputSpec:
    """The columns and rows a caller needs. Used to reduce copying between windows, the main cost."""

    expressions: Sequence[str] = ()
    """The SQL expressions the caller evaluates. Once no window needs a column they reference, it is
    packed into a struct, which is copied as one block. All other columns remain available."""
    rows_for: Callable[[list[Feature]], str] | None = None
    """Optional callback returning a predicate for the rows needed by the caller or the given features.
    Other rows are filtered out early, and the result loses the slice plan's partitioning."""
    slices_apart: bool = False
    """Whether to drop that partitioning even without a filter, so that slices are not assigned to
    tasks already full with other keys."""


_FULL_OUTPUT = OutputSpec()


def resolve_dependencies(features: Iterable[Feature]) -> list[Feature]:
    """Return ``features`` and their transitive dependencies, deduplicated and topologically sorted."""
    ordered: dict[Feature, None] = {}
    for feature in features:
        ordered.update(dict.fromkeys([*resolve_dependencies(feature.needs), feature]))
    return list(ordered)


def group_end_column(group_cols: Iterable[str] = ()) -> str:
    """Return the name of the last-row flag for a key or slice, or for each group within it."""
    return "_".join(["ends", *group_cols, "group"])


def final_state_column(feature: Feature) -> str:
    """Return the name of the final-state struct, which is added only if ``OutputSpec`` requests it.

    It holds the ``per`` and running columns. To keep rows small, it is null unless ``group_end_column`` is true.
    """
    prefix = "closing_bulky" if feature.bulky else "closing"
    return "_".join([prefix, *feature.per, str(feature.depth)])


def with_running_features(
    df: DataFrame,
    features: Iterable[Feature],
    plan: SlicePlan,
    output_spec: OutputSpec = _FULL_OUTPUT,
) -> DataFrame:
    """Add the columns of ``features`` to every row, aggregated up to and including that row.

    Skewed keys need one extra column-pruned stage per step, over their own rows only, to compute
    their slice seeds. Other keys do not incur this cost.
    """
    features = resolve_dependencies(features)
    steps = _plan_steps(features)
    df = extend(df, **{name: sql for f in features for name, sql in f.inputs.items()})
    if not plan.is_cut:
        return _run_seeded_steps(df, [], steps, plan, output_spec)

    skewed = plan.assign(df, heavy_only=True)
    skewed_plan = plan.for_heavy_rows()
    seeds = _compute_seeds_by_step(
        _explode_feature_inputs(skewed, features), steps, skewed_plan
    )
    if output_spec.rows_for is None and not output_spec.slices_apart:
        return _run_seeded_steps(plan.assign(df), seeds, steps, plan, output_spec)
    # Seed columns make rows too wide for whole-stage codegen of the operators between windows.
    unskewed_result = _run_seeded_steps(
        plan.light_rows(df), [], steps, replace(plan, cuts=None), output_spec
    )
    return union_all(
        [
            _run_seeded_steps(skewed, seeds, steps, skewed_plan, output_spec),
            unskewed_result,
        ]
    )


def _explode_feature_inputs(df: DataFrame, features: list[Feature]) -> DataFrame:
    for feature in features:
        for element_col, array_col in feature.unfolds.items():
            if array_col in df.columns:
                df = df.selectExpr(
                    "*", f"explode_outer({array_col}) AS {element_col}"
                ).drop(array_col)
    return df


def _run_seeded_steps(
    df: DataFrame,
    seeds: list[DataFrame],
    steps: list[list[Feature]],
    plan: SlicePlan,
    output_spec: OutputSpec = _FULL_OUTPUT,
) -> DataFrame:
    """Shuffle ``df`` once and run ``steps``, initializing each slice from ``seeds``."""
    result = _run_steps(
        plan.distribute(union_all([df, *seeds])), steps, plan, output_spec
    )
    return result.filter(f"tick >= {SAVED_STATE_TICK}") if seeds else result


def _compute_seeds_by_step(
    df: DataFrame, steps: list[list[Feature]], plan: SlicePlan
) -> list[DataFrame]:
    """Return the seed rows for the slices of ``df``, as one DataFrame per step.

    This is a prefix scan, run one step at a time. Each stage completes the previous step, whose seeds
    are now known, then runs its own step within each slice to get the slice's final values. It
    materializes only the columns that are still needed, as input to the next stage.
    """
    seeds, df = [], plan.distribute(df)
    for index, step in enumerate(steps):
        period_cols = list(
            dict.fromkeys(name for feature in step for name in feature.restarts)
        )
        state_cols = [
            *step[0].per,
            *period_cols,
            *(name for f in step for name in f.running),
        ]
        end_expr = f"IF({group_end_column(step[0].per)}, struct({', '.join(state_cols)}), NULL) AS slice_end"
        input_cols = _get_required_columns(
            df, [feature for later_step in steps[index:] for feature in later_step]
        )
        packed = extend(df, stage_input=f"struct({', '.join(input_cols)})")
        stage = _run_steps(packed, [step], plan)
        stage = stage.selectExpr(*plan.partition, "stage_input", end_expr)
        if step is not steps[-1]:
            stage = plan.scratch.save(stage)
        slice_states = stage.filter("slice_end IS NOT NULL").select(
            *plan.partition, "slice_end.*"
        )
        step_seeds = plan.scratch.save(
            _compute_slice_seeds(slice_states, step, index, plan.key, period_cols)
        )
        seeds.append(step_seeds.drop(*period_cols))
        if step is not steps[-1]:
            stage_input = stage.select(*plan.partition, "stage_input.*")
            df = _run_seeded_steps(stage_input, [step_seeds], [step], plan)
    return seeds


def _get_required_columns(df: DataFrame, features: list[Feature]) -> list[str]:
    referenced = extract_identifiers(
        sql for f in features for sql in (*f.expressions, *f.restarts)
    )
    return [
        name
        for name in df.columns
        if name in {*_get_order_columns(df), "carried", *referenced}
    ]


def _get_order_columns(df: DataFrame) -> list[str]:
    return [name for name in ("tick", "seq", FOLLOWS) if name in df.columns]


def _window_spec_sql(partition_cols: Sequence[str], order_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)}"


def _plan_steps(features: list[Feature]) -> list[list[Feature]]:
    """Group features that can share a window operator.

    A ``per`` feature needs its own sort, so it runs last unless another feature depends on it.
    ``bulky`` features with no dependents run after those, so their values are never sorted.
    """
    dependencies = {dep for feature in features for dep in feature.needs}
    steps, deferred_steps = [], []
    for depth in sorted({feature.depth for feature in features}):
        level = [feature for feature in features if feature.depth == depth]
        steps += [
            [feature] for feature in level if feature.per and feature in dependencies
        ]
        large_features = [
            feature for feature in level if feature.bulky and not feature.per
        ]
        (deferred_steps if dependencies.isdisjoint(large_features) else steps).append(
            large_features
        )
        steps.append(
            [feature for feature in level if not feature.bulky and not feature.per]
        )
    steps += [
        [feature] for feature in features if feature.per and feature not in dependencies
    ]
    return [step for step in (*steps, *deferred_steps) if step]


class _PackedColumns:
    """Packs output columns that no remaining window needs into a single nested struct, ``parcel``.

    The original columns stay in the plan. Spark prunes them, as they are overwritten before being read.
    """

    def __init__(self, output_cols: set[str]):
        self._wanted = output_cols
        self._paths: dict[str, str] = {}

    def pack(self, df: DataFrame, remaining: list[Feature]) -> DataFrame:
        written_cols = (
            n for f in remaining for n in (*f.unfolds, *f.per, *f.running, *f.derived)
        )
        packable_cols = self._wanted - {
            *self._paths,
            *written_cols,
            *_get_required_columns(df, remaining),
        }
        names = [name for name in df.columns if name in packable_cols]
        if not names:
            return df
        fields = ["parcel", *names] if self._paths else names
        paths = self._paths | {name: name for name in names}
        self._paths = {name: f"parcel.{path}" for name, path in paths.items()}
        return extend(df, parcel=f"struct({', '.join(fields)})")

    def unpack(self, df: DataFrame) -> DataFrame:
        return extend(df, **self._paths).drop("parcel") if self._paths else df


def _run_steps(
    df: DataFrame,
    steps: list[list[Feature]],
    plan: SlicePlan,
    output_spec: OutputSpec = _FULL_OUTPUT,
) -> DataFrame:
    """Apply the windows of ``steps`` in order, per key or slice, to an already partitioned ``df``."""
    seed_fields = (
        df.schema["carried"].dataType.names if "carried" in df.columns else None
    )

    def seeded_expr(name: str, sql: str) -> str:
        if seed_fields is None:
            return sql
        seed_value = f"carried.{name}" if name in seed_fields else "NULL"
        return f"IF(carried IS NULL, {sql}, {seed_value})"

    # Period counters never decrease, so ordering by them first preserves row order and lets
    # resetting and non-resetting windows share one sort.
    period_cols = dict.fromkeys(
        name for step in steps for f in step for name in f.restarts
    )
    computed_period_cols: list[str] = []
    first_ungrouped_step = next((step for step in steps if not step[0].per), None)
    row_order = _get_order_columns(df)
    output_cols = extract_column_names(output_spec.expressions)
    packer = _PackedColumns(output_cols - {*plan.partition})
    for index, step in enumerate(steps):
        remaining = [feature for later_step in steps[index:] for feature in later_step]
        if index and output_spec.rows_for:
            df = df.filter(output_spec.rows_for(remaining))
        group_cols, df = step[0].per, _explode_feature_inputs(
            packer.pack(df, remaining), step
        )
        df = extend(
            df, **{name: seeded_expr(name, sql) for name, sql in group_cols.items()}
        )
        step_keys = [*plan.partition, *group_cols]
        step_order = [*([] if group_cols else computed_period_cols), *row_order]
        if step[0].bulky and index and (prev_group_cols := steps[index - 1][0].per):
            # Depend on the previous window's output, or Spark would move this window ahead of it.
            step_order = [*row_order, group_end_column(prev_group_cols)]
        running, derived = {}, {}
        if group_cols or step is first_ungrouped_step:
            running[group_end_column(group_cols)] = (
                f"lead(tick) OVER ({_window_spec_sql(step_keys, step_order)}) IS NULL"
            )
        for feature in step:
            partition_cols = [*step_keys, *feature.restarts]
            order_cols = [name for name in step_order if name not in partition_cols]
            for name, aggregate in feature.running.items():
                expr = seeded_expr(name, aggregate.value)
                running[name] = aggregate.over(expr, partition_cols, order_cols)
            for name, sql in feature.derived.items():
                derived[name] = sql.replace(
                    "{window}", _window_spec_sql(partition_cols, order_cols)
                )
        if final_state_column(step[0]) in output_cols:
            state_fields = ", ".join(
                [*group_cols, *(name for feature in step for name in feature.running)]
            )
            derived[final_state_column(step[0])] = (
                f"IF({group_end_column(group_cols)}, struct({state_fields}), NULL)"
            )
        df = extend(extend(df, **running), **derived)
        computed_period_cols += [name for name in period_cols if name in derived]
    return packer.unpack(df)


def _compute_slice_seeds(
    slice_states: DataFrame,
    step: list[Feature],
    step_index: int,
    key: str,
    period_cols: list[str],
) -> DataFrame:
    """Accumulate one step's per-slice partial aggregates, using each result to seed the next slice."""
    group_cols = list(step[0].per)
    seed_exprs = {name: name for name in group_cols}
    for feature in step:
        for name, aggregate in feature.running.items():
            seed_exprs[name] = aggregate.over(
                name, [key, *group_cols, *feature.restarts], ["slice"]
            )
    seeds = slice_states.selectExpr(
        key,
        *period_cols,
        f"lead(slice) OVER ({_window_spec_sql([key, *group_cols], ['slice'])}) AS slice",
        f"{_SLICE_SEED_TICK + step_index}L AS tick",
        "0L AS seq",
        f"{struct(seed_exprs)} AS carried",
    )
    return seeds.filter("slice IS NOT NULL")
