"""Customer profiles updated incrementally from a stream, backed by Spark's state store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerpulse.operators.slicing import SlicePlan, get_max_unsliced_rows
from ledgerpulse.profile.build import ProfileFeature
from ledgerpulse.profile.state import ProfileRun
from ledgerpulse.session import meanwhile, setting
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sources.schemas import CUSTOMER_FEEDS
from ledgerpulse.streaming.batches import FeedBatch
from ledgerpulse.streaming.keyed_state import KeyedState

_MIN_ROWS_PER_TASK = 5_000
_PARALLELISM_CONFS = ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum")


class LiveProfiles:
    """Maintain ``features`` for every customer seen in a job's ``batch``. State never expires.

    Each micro-batch looks up its customers' state, resumes the backfill's window computations
    from it and upserts the new state. Its cost is independent of the number of other customers.
    Set ``wide`` to use smaller tasks for wide ``columns``, such as full events with their profile.
    """

    def __init__(
        self,
        batch: FeedBatch,
        path: str,
        features: Sequence[ProfileFeature],
        columns: Sequence[str],
        emitted: str = "is_event",
        *,
        wide: bool = False,
    ):
        self._batch, self._parts = batch, features
        self._output = {"columns": columns, "emitted": emitted, "wide": wide}
        self.state = KeyedState(batch.scratch, path, ["customer_id"])
        id_cols = ", ".join(f"{feed.table}.customer_id" for feed in CUSTOMER_FEEDS)
        self._customers = batch.table.rows.selectExpr(
            f"coalesce({id_cols}) AS customer_id"
        ).dropna()
        self._standing_run: ProfileRun | None = None

    def advance(
        self, run_id: str, emit: Callable[[DataFrame, SlicePlan], None]
    ) -> None:
        """Apply the batch unless it was already applied; see ``ProfileStore.advance``."""
        last_run_id = self.state.last_run_id()
        spark = self._batch.scratch.spark
        if run_id == last_run_id:
            return
        state_df, state_row_count = (
            self.state.lookup(self._customers) if last_run_id else (None, 0)
        )
        row_count = self._batch.table.size + state_row_count
        with ScratchSpace(spark) as scratch:
            if row_count <= get_max_unsliced_rows(spark):
                run = self._unsliced_run(state_df)
                # Disable AQE: replanning after every stage costs more than processing so few rows.
                num_tasks = min(
                    row_count // _MIN_ROWS_PER_TASK + 1,
                    spark.sparkContext.defaultParallelism,
                )
                scratch.enter_context(
                    setting(spark, "spark.sql.adaptive.enabled", "false")
                )
                for conf_key in _PARALLELISM_CONFS:
                    scratch.enter_context(setting(spark, conf_key, str(num_tasks)))
            else:
                run = ProfileRun(
                    self._batch, state_df, self._parts, scratch, **self._output
                )
            run.compute()
            with meanwhile(
                spark, lambda: emit(run.events, run.slicing)
            ) as pending_emit:
                self.state.upsert(
                    run.state, run_id, skewed=run.slicing.is_cut, after=pending_emit
                )

    def _unsliced_run(self, state_df: DataFrame | None) -> ProfileRun:
        """Return a run that is reused across batches, as unsliced plans are data-independent."""
        if self._standing_run is None or self._standing_run.saved is not state_df:
            self._standing_run = ProfileRun(
                self._batch,
                state_df,
                self._parts,
                self._batch.scratch,
                few_rows=True,
                **self._output,
            )
        return self._standing_run
