"""Keyed state backed by Spark's state store, for jobs that update state with batch operators.

A stateful function processes all rows for a key in one task, and streaming plans do not support
window functions. Jobs that must split a hot key therefore run in ``foreachBatch``, where Spark
provides no state. Their state lives in a companion query instead: a streaming aggregation in update
mode that keeps the latest value for each key in RocksDB. The job writes two kinds of rows to that
query's inbox folder. *Upserts* carry new values. *Lookup requests* carry no value, but touch their
keys so that update mode emits the stored values. The cost of both depends only on the keys
involved, not on the total state size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import Future
from functools import lru_cache

from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from ledgerpulse.functions.sql import extend, aliased_columns, union_all
from ledgerpulse.operators.joins import salted_join
from ledgerpulse.session import setting
from ledgerpulse.sinks.folders import COMMIT_MARKER, Folder, ScratchSpace
from ledgerpulse.sinks.standing import RefreshableTable, write_observed
from ledgerpulse.sinks.tables import read_json_metadata, write_json_metadata
from ledgerpulse.streaming.batches import drain_batch, state_on_disk

PAGE_ROWS = 1000
"""Target rows per page. A key's rows are split into pages, each with its own state store key."""

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_POLLING_DELAY_SETTING = ("spark.sql.streaming.pollingDelay", "50ms")
_APPLIED_RUN_PATTERN = re.compile(r"(\d{12})-(.+)-[0-9a-f]+")
_MANAGED_FOLDERS = {"applied", "inbox", "schema", "store"}


class KeyedState:
    """State stored at ``path``, keyed by the non-null ``keys``. Open until ``scratch`` is closed.

    Supports one writer at a time. The number of state stores is fixed by the shuffle partition
    count at the first write. If an executor is lost, its stores are reloaded from ``path``.
    """

    def __init__(self, scratch: ScratchSpace, path: str, keys: Sequence[str]):
        self._scratch = scratch
        self._spark = scratch.spark
        self._keys = list(keys)
        self._root = Folder(self._spark, path)
        if not _MANAGED_FOLDERS.issuperset(self._root.names()):
            raise ValueError(
                f"{path} holds state in another layout; replay into a new checkpoint"
            )
        self._partitions = self._spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        markers = self._root.glob(f"applied/*/{COMMIT_MARKER}")
        self._applied = (
            self._root / "applied" / markers[-1].split("/")[-2] if markers else None
        )
        self._own_applied: Folder | None = None
        self._posted: list[Folder] = []
        self._answers: list[dict] | None = None
        self._found_large_keys = False
        # Jobs pass the same DataFrames for every batch, so cache the plans derived from them.
        self._as_requests = lru_cache(1)(self._first_pages)
        self._as_pages = lru_cache(1)(self._pages_by_position)
        self.query: StreamingQuery | None = None
        """The companion query. Its progress reports the total and updated key counts."""
        if self._applied is not None:
            # A previous run may have left a partially submitted upsert or a pending lookup request.
            self._post_applied()
            self._open()
            self._catch_up()

    def last_run_id(self) -> str | None:
        """Return the ``run_id`` of the last committed upsert, or None if there is none."""
        return self._last_run()[1]

    def upsert(
        self,
        rows: DataFrame,
        run_id: str,
        *,
        skewed: bool = False,
        after: Future | None = None,
    ) -> None:
        """Replace the stored rows for each key in ``rows``. No-op if ``run_id`` was applied last.

        The upsert takes effect once committed here; the state store ingests it asynchronously.
        Set ``skewed`` if a key may have too many rows for one task. Rows are computed immediately,
        but committed only once the ``after`` future succeeds; if it fails, its error is raised.
        """
        run_number, last_run_id = self._last_run()
        if run_id == last_run_id:
            return
        if last_run_id is None:
            write_json_metadata(
                self._spark, (self._root / "schema").path, rows.schema.jsonValue()
            )
            self._open()
        self._catch_up()
        staged = (self._root / "applied").create_unique(
            f"{run_number + 1:012d}-{run_id}"
        )
        try:
            self._stage(rows, staged, f"{2 * (run_number + 1)}L", skewed)
            if after:
                after.result()
        except Exception:
            staged.discard()
            raise
        staged.touch(COMMIT_MARKER)
        superseded, self._applied, self._own_applied = self._own_applied, staged, staged
        self._post_applied()
        if superseded:
            superseded.discard()

    def lookup(self, keys_df: DataFrame) -> tuple[DataFrame, int]:
        """Return the stored rows for ``keys_df``, valid until the next lookup, and their count."""
        if self._applied is None:
            raise LookupError(f"Nothing has been written to {self._root.path} yet")
        self._found.clear()
        self._found_large_keys = self._ask(self._as_requests(keys_df)) > 1
        if self._found_large_keys:
            remaining_pages_expr = "explode(sequence(1, _pages - 1)) AS page"
            self._ask(
                self._found.rows.filter("_pages > 1").selectExpr(
                    *self._keys, remaining_pages_expr
                )
            )
        return self._found_rows, self._found.size

    def _open(self) -> None:
        schema = StructType.fromJson(
            read_json_metadata(self._spark, (self._root / "schema").path)
        )
        self._found = RefreshableTable(
            self._scratch, StructType([*schema]).add("_pages", "integer")
        )
        self._found_rows = self._found.rows.drop("_pages")
        inbox_schema = StructType([schema[key] for key in self._keys])
        inbox_schema.add("page", "integer").add("pages", "integer").add(
            "rows", ArrayType(schema)
        )
        latest_value_expr = "max_by(struct(pages, rows), IF(pages IS NULL, NULL, step))"
        writer = (
            self._spark.readStream.schema(inbox_schema.add("step", "long"))
            .parquet(f"{(self._root / 'inbox').create().path}/*")
            .groupBy(*self._keys, "page")
            .agg(*aliased_columns(held=latest_value_expr, last_step="max(step)"))
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self._root / "store").path)
            .foreachBatch(lambda updates_df, _: self._answer(updates_df))
        )
        partitions_conf = setting(
            self._spark, _SHUFFLE_PARTITIONS_CONF, self._partitions
        )
        with state_on_disk(self._spark), partitions_conf, setting(
            self._spark, *_POLLING_DELAY_SETTING
        ):
            self.query = writer.start()
        self._scratch.callback(self.query.stop)
        self._scratch.callback(self._catch_up)

    def _last_run(self) -> tuple[int, str | None]:
        if self._applied is None:
            return 0, None
        run_number, run_id = _APPLIED_RUN_PATTERN.fullmatch(
            self._applied.path.rpartition("/")[2]
        ).groups()
        return int(run_number), run_id

    @property
    def _request_step(self) -> str:
        """SQL literal for the current lookup step. Upserts use even steps and lookups odd ones."""
        return f"{2 * self._last_run()[0] + 1}L"

    def _first_pages(self, keys_df: DataFrame) -> DataFrame:
        return extend(keys_df.select(self._keys).distinct(), page="0")

    def _stage(self, rows: DataFrame, folder: Folder, step: str, skewed: bool) -> None:
        with ScratchSpace(self._spark) as scratch:
            pages = (
                self._pages_by_hash(rows, scratch) if skewed else self._as_pages(rows)
            )
            # Use zstd because pages are mostly IDs and hashes, which Snappy compresses poorly.
            extend(pages, step=step).write.parquet(
                folder.path, "append", compression="zstd"
            )
        if self._found_large_keys:
            tombstones_df = self._vacated(
                self._spark.read.schema(pages.schema).parquet(folder.path)
            )
            extend(tombstones_df, step=step).write.mode("append").parquet(folder.path)

    def _vacated(self, pages: DataFrame) -> DataFrame:
        """Return empty pages (tombstones) to clear pages no longer used since the last lookup."""
        previous_df = self._found.rows.filter("_pages > 1").select(
            *self._keys, "_pages"
        )
        shrunk_keys_df = (
            pages.filter("page = 0")
            .join(previous_df, self._keys)
            .filter("pages < _pages")
        )
        stale_pages_expr = "explode(sequence(pages, _pages - 1)) AS page"
        return shrunk_keys_df.selectExpr(*self._keys, "pages", stale_pages_expr)

    def _packed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._keys, "page", "pages").agg(
            *aliased_columns(rows="collect_list(row)")
        )

    def _pages_by_position(self, rows: DataFrame) -> DataFrame:
        keys = ", ".join(self._keys)
        return self._packed(
            extend(
                rows.selectExpr(*self._keys, "struct(*) AS row"),
                page=f"int((row_number() OVER (PARTITION BY {keys} ORDER BY 0) - 1) / {PAGE_ROWS})",
                pages=f"int(ceil(count(*) OVER (PARTITION BY {keys}) / {PAGE_ROWS}))",
            )
        )

    def _pages_by_hash(self, rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Assign rows to pages by hash, spreading hot keys across tasks.

        Empty pages are also emitted so that they overwrite their previous contents.
        """
        hash_expr = "xxhash64(to_json(struct(*))) AS content"
        rows = scratch.save(rows.selectExpr(*self._keys, "struct(*) AS row", hash_expr))
        size_aggs = aliased_columns(
            size="count(*)", pages=f"int(ceil(count(*) / {PAGE_ROWS}))"
        )
        large_keys_df = scratch.save(
            rows.groupBy(self._keys).agg(*size_aggs).filter("pages > 1")
        )
        joined_df = salted_join(
            rows,
            large_keys_df,
            self._keys,
            spread_by=["content"],
            how="left",
            size="size",
        )
        paged_df = extend(
            joined_df.fillna({"pages": 1}), page="int(pmod(content, pages))"
        )
        empty_pages_df = large_keys_df.selectExpr(
            "*", "explode(sequence(0, pages - 1)) AS page"
        )
        return self._packed(union_all([paged_df, empty_pages_df]))

    def _new_message(self) -> Folder:
        self._posted.append((self._root / "inbox").create_unique("message"))
        return self._posted[-1]

    def _post_applied(self) -> None:
        message_dir = self._new_message()
        for name in self._applied.names():
            if name.startswith("part-"):
                self._applied.hand_over(name, message_dir)

    def _catch_up(self) -> None:
        """Block until the state store has committed all pending inbox messages."""
        if self._posted:
            self.query.processAllAvailable()
        if not self.query.isActive:
            raise RuntimeError(
                f"The query that holds {self._root.path} has been stopped"
            )
        while self._posted:
            self._posted.pop().discard()

    def _ask(self, pages: DataFrame) -> int:
        """Fetch ``pages`` into the lookup results and return the largest page count of their keys."""
        self._answers = responses = []
        try:
            request_metrics = write_observed(
                extend(pages, step=self._request_step), self._new_message()
            )
            self._catch_up()
        finally:
            self._answers = None
        if (
            sum(response["requests"] for response in responses)
            != request_metrics["size"]
        ):
            raise RuntimeError(
                f"Not every request to {self._root.path} was answered exactly once"
            )
        return max((response["most_pages"] or 0 for response in responses), default=0)

    def _answer(self, updates_df: DataFrame) -> None:
        responses = self._answers
        if responses is None:
            drain_batch(updates_df)
            return
        results_df = (
            updates_df.filter(f"last_step = {self._request_step}")
            .selectExpr(
                "page", "held.pages", "posexplode_outer(held.rows) AS (place, row)"
            )
            .selectExpr(
                "row", "IF(page = 0 AND place = 0, pages, NULL) AS _pages", "place"
            )
        )
        observation = Observation()
        results_df = results_df.observe(
            observation, *aliased_columns(requests="count_if(coalesce(place, 0) = 0)")
        )
        rows = results_df.filter("row IS NOT NULL").select("row.*", "_pages")
        responses.append(
            self._found.add(rows, most_pages="max(_pages)") | observation.get
        )
