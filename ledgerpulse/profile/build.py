"""Compute selected customer profile features as of each event."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerpulse.functions.sql import extend, union_all
from ledgerpulse.operators.running import (
    OutputSpec,
    Feature,
    with_running_features,
    resolve_dependencies,
)
from ledgerpulse.operators.slicing import SlicePlan, plan_slices
from ledgerpulse.operators.timeline import select_positions, union_activity
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sources.schemas import APP_EVENTS, TRANSACTIONS, Feed, Feeds

IS_TRANSACTION = f"kind = '{TRANSACTIONS.kind}'"
IS_APP_EVENT = f"kind = '{APP_EVENTS.kind}'"


@dataclass(frozen=True)
class RunContext:
    """Inputs to a single profile computation."""

    feeds: Feeds
    slicing: SlicePlan
    carried: DataFrame | None
    """The final state of a previous run."""


RowBuilder = Callable[[RunContext], DataFrame]


@dataclass(frozen=True)
class HistorySource:
    """A builder for one row type in a customer's history, with its input feeds."""

    feeds: tuple[Feed, ...]
    build: RowBuilder


def history_source(*feeds: Feed) -> Callable[[RowBuilder], HistorySource]:
    """Decorate a function that builds rows with a customer ID, ``tick`` and ``seq`` from ``feeds``."""
    return lambda builder: HistorySource(feeds, builder)


@dataclass(frozen=True, eq=False, kw_only=True)
class ProfileFeature(Feature):
    """A feature of the customer profile."""

    reads: tuple[HistorySource, ...] = ()
    """History sources required in addition to transactions and app events."""


@dataclass(frozen=True)
class ProfileView:
    """A selection of profile columns, grouped by the feature that provides them."""

    columns_by_part: Mapping[ProfileFeature, tuple[str, ...]]

    @property
    def parts(self) -> tuple[ProfileFeature, ...]:
        return tuple(self.columns_by_part)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(name for names in self.columns_by_part.values() for name in names)


@history_source(TRANSACTIONS, APP_EVENTS)
def event_rows(run: RunContext) -> DataFrame:
    return extend(
        union_activity(run.feeds[TRANSACTIONS], run.feeds[APP_EVENTS]), is_event="true"
    )


def _get_sources(features: Iterable[ProfileFeature]) -> list[HistorySource]:
    return list(
        dict.fromkeys(
            [event_rows, *(source for feature in features for source in feature.reads)]
        )
    )


def build_profile_history(
    feeds: Feeds,
    features: Iterable[ProfileFeature],
    previous_state: DataFrame | None = None,
    scratch: ScratchSpace | None = None,
    slice_plan: SlicePlan | None = None,
    *,
    wide: bool = False,
    read: Sequence[str] = (),
    events_only: bool = False,
) -> tuple[DataFrame, SlicePlan]:
    """Return the input rows of ``features`` with the feature columns added, and their slice plan.

    ``previous_state`` is the final state of a previous run, from which the histories resume.
    If ``slice_plan`` is omitted, one is computed from the data; see ``plan_slices`` for ``wide``.
    Slices of wide rows also run in separate tasks, as with ``OutputSpec.slices_apart``.
    ``read`` lists the SQL expressions to be evaluated on the result; it is only an optimization.
    With ``events_only``, non-event rows are dropped after the last feature that reads them.
    """
    features = resolve_dependencies(features)
    sources = _get_sources(features)
    if slice_plan is None:
        positions = select_positions(
            feeds, dict.fromkeys(feed for source in sources for feed in source.feeds)
        )
        slice_plan = plan_slices(
            union_all([positions, previous_state]), "customer_id", scratch, wide=wide
        )
    run = RunContext(feeds, slice_plan, previous_state)
    if not events_only:
        history = union_all(
            [*(source.build(run) for source in sources), previous_state]
        )
        return (
            with_running_features(
                history, features, slice_plan, OutputSpec(read, slices_apart=wide)
            ),
            slice_plan,
        )

    source_ids = {source: str(index) for index, source in enumerate(sources)}

    def build_filter(remaining_features: list[ProfileFeature]) -> str:
        return f"(origin IN ({', '.join(map(source_ids.get, _get_sources(remaining_features)))})) IS NOT FALSE"

    tagged = (
        extend(source.build(run), origin=source_id)
        for source, source_id in source_ids.items()
    )
    history = with_running_features(
        union_all([*tagged, previous_state]),
        features,
        slice_plan,
        OutputSpec(read, build_filter),
    )
    return history.filter("is_event").drop("origin"), slice_plan


def build_event_profiles(
    feeds: Feeds, *features: ProfileFeature, read: Sequence[str] = ()
) -> DataFrame:
    """Return each transaction and app event with the values of ``features`` after applying it."""
    events, _ = build_profile_history(feeds, features, read=read, events_only=True)
    return events
