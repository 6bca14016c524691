"""A merge-on-read Parquet table whose upsert and lookup costs scale with the keys involved.

Each upsert writes a new numbered subfolder that is visible only once its commit marker exists, so
an interrupted write leaves the table unchanged. Readers apply these changes to the latest snapshot.
All files are sorted by a hash of the key, so lookups can skip unrelated row groups. Changes are
compacted in the background, and merged into the snapshot only once they are comparable in size.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.functions.sql import extend, aliased_columns, union_all
from ledgerpulse.sinks.folders import COMMIT_MARKER, Folder

_RUN_ID_PATTERN = r"[A-Za-z0-9_.-]+"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d{{12}})-(change|snapshot|since\d+)-({_RUN_ID_PATTERN})-[0-9a-f]+"
)
_NUM_BUCKETS = 16_384
_SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "10000"}


class _Version(NamedTuple):
    """A version covering changes ``first`` through ``number``, with the last change's run ID."""

    number: int
    first: int
    run_id: str
    folder: Folder

    def is_committed(self) -> bool:
        return (self.folder / COMMIT_MARKER).exists()

    def is_part_of(self, versions: Sequence[_Version]) -> bool:
        candidates = (other for other in versions if other[:2] != self[:2])
        return any(
            other.first <= self.first and self.number <= other.number
            for other in candidates
        )


class KeyedTable:
    """A Parquet table keyed by the columns in ``keys``.

    By default, an upsert replaces all rows with matching keys. If ``combine`` is given (an
    associative function that reduces rows to one per key), new and existing rows are merged
    instead. Rows that fail the SQL predicate ``live`` are treated as deleted. Exiting a ``with``
    block calls ``await_compaction``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        live: str = "true",
        snapshot_every: int = 32,
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._keys = list(keys)
        self._bucket = f"int(pmod(xxhash64({', '.join(keys)}), {_NUM_BUCKETS}))"
        self._combine = combine
        self._live = live
        self._snapshot_every = snapshot_every
        self._written: list[_Version] = []
        self._compactor = ThreadPoolExecutor(1, "compaction")
        self._compaction: Future[None] | None = None

    def __enter__(self) -> KeyedTable:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.await_compaction()

    def has_applied(self, run_id: str) -> bool:
        """Return whether an upsert with this ``run_id`` has been committed."""
        return any(v.run_id == run_id and v.is_committed() for v in self._versions())

    def last_run_id(self) -> str | None:
        """Return the ``run_id`` of the latest committed upsert, or None if there is none."""
        versions = self._current_versions()
        return versions[-1].run_id if versions else None

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``only``."""
        return self._read(self._current_versions(), only)

    def upsert(self, rows: DataFrame, run_id: str) -> None:
        """Upsert ``rows`` by key. Idempotent for a given ``run_id``.

        If a compaction has failed since the last call, its error is raised and nothing is written.
        """
        if self._compaction and self._compaction.done():
            self.await_compaction()
        if not re.fullmatch(_RUN_ID_PATTERN, run_id):
            raise ValueError(
                f"A run id becomes part of a folder name and must match {_RUN_ID_PATTERN}"
            )
        if self.has_applied(run_id):
            return
        versions = self._current_versions()
        number = versions[-1].number + 1 if versions else 0
        changes_df = self._combine(rows) if self._combine else rows
        self._commit(extend(changes_df, _bucket=self._bucket), number, number, run_id)
        if len(versions) >= self._snapshot_every and not self._compaction:
            self._compaction = self._compactor.submit(self.compact, whole=False)

    def compact(self, *, whole: bool = True) -> None:
        """Compact the committed changes into a snapshot. Upserts may run concurrently.

        If ``whole`` is false, skip leading versions over twice the size of all later ones combined.
        The cost then scales with the upserted data rather than the table size.
        """
        current_versions = self._current_versions()
        sizes = [version.folder.size() for version in current_versions]
        while not whole and len(sizes) > 2 and sizes[0] > 2 * sum(sizes[1:]):
            del sizes[0]
        if len(sizes) > 1:
            to_compact = current_versions[-len(sizes) :]
            compacted_df = extend(
                self._read(to_compact), _bucket=self._bucket
            ).repartitionByRange("_bucket")
            self._commit(
                compacted_df,
                to_compact[-1].number,
                to_compact[0].first,
                to_compact[-1].run_id,
            )
            self._discard_own_parts_of(current_versions)

    def await_compaction(self) -> None:
        """Wait for any background compaction to finish, and raise its error if it failed."""
        compaction, self._compaction = self._compaction, None
        if compaction:
            compaction.result()

    def superseded(self) -> list[str]:
        """Return paths that new readers no longer need, for cleanup by an external retention job."""
        current_versions = self._current_versions()
        return [
            version.folder.path
            for version in self._versions()
            if version.is_part_of(current_versions)
        ]

    def _versions(self) -> list[_Version]:
        """List all versions sorted by number. On ties, the one covering the most changes is last."""
        versions = []
        for match in filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, self._root.names())
        ):
            number, kind, run_id = match.groups()
            first_number = {"change": number, "snapshot": 0}.get(
                kind, kind.removeprefix("since")
            )
            versions.append(
                _Version(int(number), int(first_number), run_id, self._root / match[0])
            )
        return sorted(versions, key=lambda version: (version.number, -version.first))

    def _current_versions(self) -> list[_Version]:
        """Return the fewest committed versions covering every change exactly once, oldest first."""
        selected: list[_Version] = []
        for version in reversed(self._versions()):
            if (
                not selected or version.number < selected[0].first
            ) and version.is_committed():
                selected.insert(0, version)
        return selected

    def _read(
        self, versions: list[_Version], only: DataFrame | None = None
    ) -> DataFrame:
        if not versions:
            raise LookupError(f"Nothing has been written to {self._root.path} yet")
        base_df = self._spark.read.parquet(versions[0].folder.path)
        filter_by_keys = self._narrowing_to(only)
        current_df = filter_by_keys(base_df)
        if versions[1:]:
            reader = self._spark.read.schema(base_df.schema)
            changes_df = union_all(
                extend(
                    reader.parquet(version.folder.path), _version=str(version.number)
                )
                for version in versions[1:]
            )
            current_df = self._apply(filter_by_keys(changes_df), current_df)
        live_predicate = self._live if versions[0].first == 0 else "true"
        return current_df.filter(live_predicate).select(base_df.drop("_bucket").columns)

    def _narrowing_to(self, only: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
        """Return a function that filters rows to the keys in ``only``, using predicate pushdown."""
        if only is None:
            return lambda rows: rows.drop("_bucket")
        (buckets,) = only.selectExpr(f"collect_set({self._bucket})").first()
        is_selective = len(buckets) <= _NUM_BUCKETS // 4
        bucket_predicate = (
            f"_bucket IN ({', '.join(map(str, buckets or [-1]))})"
            if is_selective
            else "true"
        )
        return (
            lambda rows: rows.filter(bucket_predicate)
            .drop("_bucket")
            .join(only, self._keys, "semi")
        )

    def _apply(self, changes_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        latest_versions_df = changes_df.groupBy(self._keys).agg(
            *aliased_columns(_version="max(_version)")
        )
        if self._combine:
            existing_df = snapshot_df.join(latest_versions_df, self._keys, "left_semi")
            updated_df = self._combine(
                existing_df.unionByName(changes_df.drop("_version"))
            )
        else:
            updated_df = changes_df.join(
                latest_versions_df, [*self._keys, "_version"], "left_semi"
            ).drop("_version")
        return snapshot_df.join(
            latest_versions_df, self._keys, "left_anti"
        ).unionByName(updated_df)

    def _commit(
        self, rows: DataFrame, number: int, first_number: int, run_id: str
    ) -> None:
        kind = (
            "change"
            if first_number == number
            else f"since{first_number}" if first_number else "snapshot"
        )
        folder = self._root.create_unique(f"{number:012d}-{kind}-{run_id}")
        writer = rows.sortWithinPartitions("_bucket").write.options(**_SMALL_ROW_GROUPS)
        writer.mode("append").parquet(folder.path)
        folder.touch(COMMIT_MARKER)
        self._written.append(_Version(number, first_number, run_id, folder))

    def _discard_own_parts_of(self, active_versions: list[_Version]) -> None:
        """Delete this writer's superseded versions that readers of ``active_versions`` do not need."""
        for stale_version in [
            version for version in self._written if version.is_part_of(active_versions)
        ]:
            self._written.remove(stale_version)
            stale_version.folder.discard()
