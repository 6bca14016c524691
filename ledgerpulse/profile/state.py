"""Incrementally update stored profiles with new rows.

Streaming and incremental runs use the same window functions as the backfill: for each customer
with new rows, the saved state is prepended to their history. The profile therefore has a single
definition, skewed customers are also split within a micro-batch, and no row passes through Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.functions.sql import extend, union_all, unnest
from ledgerpulse.operators.cards import merge_updates, with_known_cards
from ledgerpulse.operators.running import SAVED_STATE_TICK, resolve_dependencies
from ledgerpulse.operators.saved_state import (
    extract_final_state,
    final_state_exprs,
    summarize_state,
)
from ledgerpulse.operators.slicing import SlicePlan
from ledgerpulse.operators.timeline import tag_arrivals, select_positions
from ledgerpulse.profile.build import (
    ProfileFeature,
    RunContext,
    history_source,
    build_profile_history,
)
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.keyed_table import KeyedTable
from ledgerpulse.sinks.standing import RefreshableTable
from ledgerpulse.sources.schemas import ACTIVITY_FEEDS, CARDS, CUSTOMER_FEEDS, Feeds

# Sorts after all saved state and before all new rows.
_PRESENCE_TICK = SAVED_STATE_TICK + 500


@history_source(*CUSTOMER_FEEDS)
def _build_presence_rows(run: RunContext) -> DataFrame:
    """Build a placeholder for each non-event row so that customers from any feed get a profile."""
    non_event_feeds = (feed for feed in CUSTOMER_FEEDS if feed not in ACTIVITY_FEEDS)
    return union_all(
        extend(
            tag_arrivals(run.feeds[feed], feed.kind), tick=f"{_PRESENCE_TICK + index}L"
        )
        for index, feed in enumerate(non_event_feeds)
    )


class ProfileRun:
    """Query plans that apply ``feeds`` to their customers' ``saved_state``, if any.

    A customer's state is several narrow rows (a summary, their cards, this week's counterparts and
    the baseline entries in use), so no single row or task grows with the customer's history.

    With ``few_rows``, slicing is skipped, so the plans are built without scanning any data. If the
    inputs are refreshable tables, such a run can be recomputed after each refresh.
    """

    def __init__(
        self,
        feeds: Feeds,
        saved_state: DataFrame | None,
        features: Sequence[ProfileFeature],
        scratch: ScratchSpace,
        *,
        shown: Sequence[str] = (),
        columns: Sequence[str] = (),
        emitted: str = "is_event",
        few_rows: bool = False,
        wide: bool = False,
    ):
        presence_features = (
            [ProfileFeature(reads=(_build_presence_rows,))] if shown else []
        )
        self.saved = saved_state
        self._parts = resolve_dependencies([*features, *presence_features])
        self._feeds = {feed: feeds[feed] for feed in CUSTOMER_FEEDS}
        previous_state = None
        if saved_state is not None:
            stored_fields = saved_state.schema["carried"].dataType.names
            missing_fields = [
                name
                for feature in self._parts
                for name in feature.running
                if name not in stored_fields
            ]
            if missing_fields:
                raise ValueError(
                    f"The stored profiles lack {missing_fields}; replay into a new store"
                )
            previous_state = saved_state.filter("carried IS NOT NULL").drop("card")
            self._feeds[CARDS] = with_known_cards(
                feeds[CARDS], unnest(saved_state, "card")
            )
        slice_plan = SlicePlan("customer_id", scratch) if few_rows else None
        event_exprs = (
            [f"IF({emitted}, struct({', '.join(columns)}), NULL) AS event"]
            if columns
            else []
        )
        output_exprs = [*event_exprs, *final_state_exprs(self._parts, shown)]
        history, self.slicing = build_profile_history(
            self._feeds,
            self._parts,
            previous_state,
            scratch,
            slice_plan,
            wide=wide,
            read=output_exprs,
        )
        self._history = history.selectExpr(*self.slicing.partition, *output_exprs)
        self._stored = RefreshableTable(scratch, self._history.schema)

    def compute(self) -> None:
        """Materialize the window results once for both ``events`` and ``state``."""
        self._stored.fill(self._history)

    @cached_property
    def events(self) -> DataFrame:
        """Profile rows matching the ``emitted`` predicate, projected to the ``columns`` expressions."""
        return unnest(self._stored.rows, "event")

    @cached_property
    def state(self) -> DataFrame:
        """The updated state of every customer in the run."""
        cards = merge_updates(self._feeds[CARDS]).selectExpr(
            "customer_id", "struct(*) AS card"
        )
        return union_all(
            [extract_final_state(self._stored.rows, self._parts, self.slicing), cards]
        )


class ProfileStore:
    """A table with the saved state of ``features`` for every customer seen. State never expires.

    Used by batch runs, whose result is the whole table. Streaming jobs use ``LiveProfiles``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        features: Sequence[ProfileFeature],
        shown: Sequence[str] = (),
    ):
        self._spark = spark
        self._parts = features
        self._shown = shown
        self._table = KeyedTable(spark, path, ["customer_id"])

    def advance(
        self,
        feeds: Feeds,
        run_id: str,
        columns: Sequence[str] = (),
        emit: Callable[[DataFrame, SlicePlan], None] | None = None,
        emitted: str = "is_event",
    ) -> None:
        """Apply new rows after all previously applied rows, unless ``run_id`` was already applied.

        Before the state is committed, ``emit`` is called with the profile rows matching ``emitted``,
        projected to the ``columns`` expressions, and their slice plan. If the run fails between that
        call and the commit, a retry emits the rows again, so ``emit`` must be idempotent.
        """
        if self._table.has_applied(run_id):
            return
        with self._table, ScratchSpace(self._spark) as scratch:
            saved_state = (
                self._state_of_customers_in(feeds, scratch)
                if self.last_run_id()
                else None
            )
            output_options = {
                "shown": self._shown,
                "columns": columns,
                "emitted": emitted,
            }
            run = ProfileRun(feeds, saved_state, self._parts, scratch, **output_options)
            run.compute()
            if emit:
                emit(run.events, run.slicing)
            self._table.upsert(run.state.hint("rebalance"), run_id)

    def last_run_id(self) -> str | None:
        """Return the ``run_id`` of the last completed ``advance`` call."""
        return self._table.last_run_id()

    def current_profiles(self) -> DataFrame:
        """Return one row per customer with the ``shown`` columns as of their latest row of any kind."""
        return summarize_state(self._table.read(), "customer_id").select(
            "customer_id", *self._shown
        )

    def _state_of_customers_in(self, feeds: Feeds, scratch: ScratchSpace) -> DataFrame:
        # Materialize the IDs so Spark has size statistics. If they are small enough to broadcast,
        # the large state table is filtered without a shuffle.
        customer_ids = scratch.save(
            select_positions(feeds, CUSTOMER_FEEDS).select("customer_id").distinct()
        )
        return scratch.save(self._table.read(only=customer_ids))
