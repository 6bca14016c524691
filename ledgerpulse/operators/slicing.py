"""Mitigate key skew by splitting long ordered histories into slices processed in parallel.

A window over ``customer_id`` sends a customer's whole history to one task, and one business
customer can account for a third of all rows. Salting would break the ordering. Instead, a skewed
key's history is range-partitioned at sampled boundaries into slices of roughly equal size, and work
is partitioned by key *and* slice. Boundaries affect only load balancing, never the results.

Rows are ordered by two bigint columns, ``tick`` and ``seq``, so even rows with the same timestamp
can be split across slices.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from ledgerpulse.functions.sql import extend, aliased_columns, is_in
from ledgerpulse.sinks.folders import ScratchSpace

SLICE_ROWS_SETTING = "spark.ledgerpulse.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
POSITION = "struct(tick, seq)"

# Slicing costs extra passes, so a key is split only if it would cause a straggler task, i.e. it has
# more than one core's share of all rows. That threshold, in slices, is clamped to these bounds.
_NEVER_CUT_BELOW, _ALWAYS_CUT_ABOVE = 4, 10
# Assumed bytes per row. Input large enough to contain a skewed key is sampled without a count.
_STORED_ROW_BYTES = 60
# Matches Parquet paths that contain no glob characters.
_PLAIN_PARQUET_PATH = re.compile(r"[^*?\[\]{}\\]+\.parquet")
# Above this many paths, Spark launches a job just to list the files.
_FEW_FILES_THRESHOLD = 32
_SAMPLES_PER_SLICE = 32
_SLICES_PER_TASK = 1.5
# Slices are hash-partitioned, so extra tasks are needed to limit collisions.
_TASKS_PER_SKEWED_SLICE = 2
# Approximate cap on the total slice count. Slices grow beyond the configured size to respect it.
_MAX_SLICES = 250_000
# Boundaries take 16 bytes each. Above this count, use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_BOUNDARIES = 500_000
# Maximum number of skewed keys to list in a filter that is pushed down to the file scans.
_MAX_LISTED_KEYS = 100

_SEARCH_FAN_OUT = 64
# Binary search over up to 63 sorted boundaries, counting those at or before the row.
# Returns null for keys without boundaries.
_BOUNDARY_SEARCH_SQL = """IF(cut_ticks IS NULL, NULL, aggregate(array(32, 16, 8, 4, 2, 1), 0, (n, step) ->
    IF(get(cut_ticks, n + step - 1) < tick
       OR (get(cut_ticks, n + step - 1) = tick AND get(cut_seqs, n + step - 1) <= seq),
       n + step, n)))"""


@dataclass(frozen=True)
class SliceBoundaries:
    """The ``start`` position of each slice ``number`` per skewed key. Slice 0 has no lower bound."""

    table: DataFrame
    count: int
    most_per_key: int
    few_keys: tuple[str, ...] | None
    """The skewed keys, or None if there are too many to list in a filter."""


@dataclass(frozen=True)
class SlicePlan:
    """A partitioning plan that keeps each history or slice in one task and in order."""

    key: str
    scratch: ScratchSpace
    tasks: int | None = None
    """The number of shuffle partitions, or None to let Spark decide for small input."""
    cuts: SliceBoundaries | None = None

    @property
    def is_cut(self) -> bool:
        return self.cuts is not None

    @property
    def partition(self) -> list[str]:
        """Partition columns that keep each group small enough for one task."""
        return [self.key, "slice"] if self.is_cut else [self.key]

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the ``partition`` columns.

        Spark would size tasks by compressed bytes, but rows grow severalfold as windows add state
        to them. Sizing by row count keeps a task's chained sorts and windows in memory.
        """
        return df.repartition(*([self.tasks] if self.tasks else []), *self.partition)

    def assign(self, df: DataFrame, *, heavy_only: bool = False) -> DataFrame:
        """Add the ``slice`` column, which is null for unsliced keys.

        Boundaries are searched as a shallow tree, with one join per level, so each row is joined
        to at most a few dozen at a time regardless of the total.
        """
        if self.cuts is None:
            return df
        if heavy_only and self.cuts.few_keys:
            df = df.filter(is_in(self.key, self.cuts.few_keys))
        stride = 1
        while stride * _SEARCH_FAN_OUT < self.cuts.most_per_key:
            stride *= _SEARCH_FAN_OUT
        df = extend(df, slice="0")
        join_type = "inner" if heavy_only else "left"
        while stride:
            df = df.join(self._branches(stride), self.partition, join_type)
            df = extend(df, slice=f"slice + {stride} * {_BOUNDARY_SEARCH_SQL}")
            df = df.drop("cut_ticks", "cut_seqs")
            stride //= _SEARCH_FAN_OUT
        return df

    def light_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of non-skewed keys, which ``assign(heavy_only=True)`` excludes."""
        if self.cuts.few_keys:
            return df.filter(f"{is_in(self.key, self.cuts.few_keys)} IS NOT TRUE")
        skewed_keys = self.cuts.table.filter("number = 0").select(self.key)
        return df.join(self._broadcast_if_few(skewed_keys), self.key, "left_anti")

    def for_heavy_rows(self) -> SlicePlan:
        """Return a plan for skewed keys only, capping the task count to avoid mostly empty tasks."""
        return replace(
            self, tasks=min(self.tasks, self.cuts.count * _TASKS_PER_SKEWED_SLICE)
        )

    def narrowed_to(self, df: DataFrame) -> SlicePlan:
        """Return a plan for a subset of the rows, in which a key may no longer be skewed."""
        return plan_slices(df, self.key, self.scratch) if self.is_cut else self

    def _branches(self, stride: int) -> DataFrame:
        """Build one search tree level: every ``stride``-th boundary, keyed by its node's first slice."""
        offset = f"number % {stride * _SEARCH_FAN_OUT}"
        branches = (
            self.cuts.table.filter(f"number % {stride} = 0")
            .groupBy(self.key, *aliased_columns(slice=f"number - {offset}"))
            .agg(
                *aliased_columns(
                    starts=f"sort_array(collect_list(IF({offset} > 0, start, NULL)))"
                )
            )
            .selectExpr(
                *self.partition, "starts.tick AS cut_ticks", "starts.seq AS cut_seqs"
            )
        )
        return self._broadcast_if_few(branches)

    def _broadcast_if_few(self, df: DataFrame) -> DataFrame:
        return broadcast(df) if self.cuts.count <= _MAX_BROADCAST_BOUNDARIES else df


def _get_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_max_unsliced_rows(spark: SparkSession) -> int:
    """Return the row count at or below which no key is sliced."""
    return _get_slice_rows(spark) * _NEVER_CUT_BELOW


def has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Sample a materialized ``df`` to estimate whether any key exceeds ``get_max_unsliced_rows``."""
    spark = df.sparkSession
    fraction = min(_SAMPLES_PER_SLICE / _get_slice_rows(spark), 1.0)
    key_counts = df.select(*keys).sample(fraction, seed=1).groupBy(*keys).count()
    return not key_counts.filter(
        col("count") > get_max_unsliced_rows(spark) * fraction
    ).isEmpty()


def plan_slices(
    df: DataFrame,
    key: str,
    scratch: ScratchSpace | None = None,
    *,
    repeated: bool = False,
    wide: bool = False,
) -> SlicePlan:
    """Sample ``df`` to choose a task count and slice skewed values of the string column ``key``.

    Without skew, this costs a count of small input or one scan of the key column. Set ``repeated``
    if source rows appear more than once in ``df``, since file sizes then do not bound its size.

    Set ``wide`` for rows that will grow wide enough to exhaust task memory before they cause a
    straggler. This halves the task size, quarters the slice size, and slices any key too large
    for such a task, regardless of the total row count.
    """
    spark = df.sparkSession
    scratch = scratch or ScratchSpace(spark)
    slice_rows = _get_slice_rows(spark)
    if _has_few_rows(df, get_max_unsliced_rows(spark), repeated):
        return SlicePlan(key, scratch)

    slices_per_task = _SLICES_PER_TASK
    if wide:
        slice_rows = (slice_rows + 3) // 4
        slices_per_task = 2 * _SLICES_PER_TASK
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    fraction = samples_per_slice / slice_rows
    total_slices, max_key_slices = (
        df.select(key)
        .sample(fraction, seed=1)
        .groupBy(key)
        .agg(*aliased_columns(slices=f"count(*) / {samples_per_slice}"))
        .selectExpr("coalesce(sum(slices), 0)", "coalesce(max(slices), 0)")
        .first()
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * (
        int(min(total_slices, _MAX_SLICES) / slices_per_task / num_cores) + 1
    )
    max_threshold = _NEVER_CUT_BELOW if wide else _ALWAYS_CUT_ABOVE
    skew_threshold = min(max(total_slices / num_cores, _NEVER_CUT_BELOW), max_threshold)
    if max_key_slices <= skew_threshold:
        return SlicePlan(key, scratch, num_tasks)

    scale = min(1.0, _MAX_SLICES / total_slices)
    sample = df.selectExpr(key, f"{POSITION} AS start").sample(fraction * scale, seed=1)
    boundaries = _choose_boundaries(
        sample, key, samples_per_slice, max(skew_threshold * scale, 2), scratch
    )
    return SlicePlan(key, scratch, num_tasks, boundaries)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source tables of ``df``. Spark reports a huge value if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(table.stats().sizeInBytes()) for table in tables.values())


def _has_few_rows(df: DataFrame, max_rows: int, repeated: bool) -> bool:
    """Return whether a cheap check shows that the input of ``df`` has at most ``max_rows`` rows.

    Small files can still be skewed, because rows with the same key compress best. They are
    therefore counted, using footer metadata when there are only a few Parquet files. Any other
    input read alongside those files is checked by size only.
    """
    if estimate_input_bytes(df) > max_rows * _STORED_ROW_BYTES:
        return False
    files = [] if repeated else [unquote(uri) for uri in df.inputFiles()]
    if 0 < len(files) <= _FEW_FILES_THRESHOLD and all(
        map(_PLAIN_PARQUET_PATH.fullmatch, files)
    ):
        df = df.sparkSession.read.schema(StructType()).parquet(*files)
    return df.coalesce(1).count() <= max_rows


def _choose_boundaries(
    sample: DataFrame,
    key: str,
    samples_per_slice: int,
    skew_threshold: float,
    scratch: ScratchSpace,
) -> SliceBoundaries | None:
    """Pick evenly spaced samples as boundaries for keys larger than ``skew_threshold`` slices."""
    table = scratch.save(
        sample.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {key} ORDER BY start) - 1 AS place",
            f"count(*) OVER (PARTITION BY {key}) / {samples_per_slice} AS slices",
        )
        .filter(f"slices > {skew_threshold} AND place % {samples_per_slice} = 0")
        .selectExpr(key, f"int(place div {samples_per_slice}) AS number", "start")
    )
    keys_sql = (
        f"slice(collect_list(IF(number = 0, {key}, NULL)), 1, {_MAX_LISTED_KEYS + 1})"
    )
    count, max_per_key, skewed_keys = table.selectExpr(
        "count(*)", "max(number) + 1", keys_sql
    ).first()
    listed_keys = tuple(skewed_keys) if len(skewed_keys) <= _MAX_LISTED_KEYS else None
    return SliceBoundaries(table, count, max_per_key, listed_keys) if count else None
