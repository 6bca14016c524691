"""Align several landed tables by arrival time, although Spark batches their files independently.

A micro-batch may contain one table's rows from noon while another table's morning rows are still
in unread files. Each batch therefore emits only rows that arrived before the *frontier*, the
minimum ``record_ts`` across all unread files, and buffers the rest for a later batch.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.functions.sql import literal, is_in, struct, union_all
from ledgerpulse.sinks.folders import ScratchSpace
from ledgerpulse.sinks.standing import RefreshableTable
from ledgerpulse.sinks.tables import (
    read_json_metadata,
    read_table,
    write_json_metadata,
    write_table,
)
from ledgerpulse.sources.landed import read_landed_table, stream_landed
from ledgerpulse.sources.schemas import Feed

_FILE_MTIME_COLUMN = "_metadata.file_modification_time"
_FILE_PATH_COLUMN = "_metadata.file_path"

FileOffsets = dict[str, list]
"""Per table, the latest modification time among files read, and the paths read with that time."""


def _file_metadata_expr(feed: Feed) -> str:
    file_struct = f"""named_struct('feed', {literal(feed.table)}, 'name', {_FILE_PATH_COLUMN},
                            'written', unix_micros({_FILE_MTIME_COLUMN}))"""
    return f"IF(_metadata.row_index = 0, {file_struct}, NULL) AS file"


def _feed_struct_expr(feed: Feed, unused_fields: Collection[str]) -> str:
    fields = {
        name: f"CAST(NULL AS {dtype})" if name in unused_fields else name
        for name, dtype in feed.column_types.items()
    }
    return f"{struct(fields)} AS {feed.table}"


class FileOffsetTracker:
    """Tracks file offsets for the ``feeds`` in ``input_dir``, storing them under ``checkpoint``."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        feeds: Sequence[Feed],
        checkpoint: str,
    ):
        self._spark = spark
        self._input_dir = input_dir
        self._feeds = feeds
        self._checkpoint = checkpoint

    def stream(
        self, max_files: int | None, unused_fields: Mapping[Feed, Collection[str]]
    ) -> DataFrame:
        """Union all tables into one stream with a struct column per feed.

        The first row of each file carries its metadata in the ``file`` column. ``unused_fields``
        are set to null to avoid decoding and storing them.
        """
        read_stream = partial(stream_landed, self._spark, self._input_dir)
        return union_all(
            read_stream(feed, self._checkpoint, max_files).selectExpr(
                "record_ts",
                _file_metadata_expr(feed),
                _feed_struct_expr(feed, unused_fields.get(feed, ())),
            )
            for feed in self._feeds
        )

    def release(
        self,
        batch_df: DataFrame,
        run_id: str,
        last_run_id: str | None,
        ready_table: RefreshableTable,
    ) -> None:
        """Fill ``ready_table`` with the rows that arrived before the frontier.

        Rows come from ``batch_df`` and from those buffered by ``last_run_id``. Each run persists
        its own buffered rows and the updated file offsets.
        """
        spark, offsets = batch_df.sparkSession, {}
        if last_run_id is not None:
            offsets, has_buffer = read_json_metadata(
                spark, f"{self._checkpoint}/marks/{last_run_id}"
            )
            if has_buffer:
                batch_df = union_all(
                    [
                        batch_df,
                        read_table(spark, f"{self._checkpoint}/held/{last_run_id}"),
                    ]
                )
        for file in json.loads(
            ready_table.fill(batch_df, files="to_json(collect_set(file))")["files"]
        ):
            latest_mtime, paths = offsets.get(file["feed"], (0, []))
            if file["written"] >= latest_mtime:
                same_mtime_paths = paths if file["written"] == latest_mtime else []
                offsets[file["feed"]] = [
                    file["written"],
                    [*same_mtime_paths, file["name"]],
                ]

        frontier = self._earliest_unread(offsets)
        if frontier is not None:
            is_ready = f"record_ts < timestamp_micros({frontier})"
            buffered_df = ready_table.rows.filter(f"NOT {is_ready}").drop("file")
            write_table(buffered_df, f"{self._checkpoint}/held/{run_id}")
            with ScratchSpace(spark) as scratch:
                ready_table.fill(scratch.save(ready_table.rows.filter(is_ready)))
        write_json_metadata(
            spark, f"{self._checkpoint}/marks/{run_id}", [offsets, frontier is not None]
        )

    def _earliest_unread(self, offsets: FileOffsets) -> int | None:
        """Return the minimum unread ``record_ts`` in epoch microseconds, or None if there is none.

        Files are read oldest first, so any file past its table's offset is unread.
        """

        def get_unread_timestamps(feed: Feed) -> DataFrame:
            latest_mtime, paths = offsets.get(feed.table, (0, [""]))
            is_unread = f"{_FILE_MTIME_COLUMN} >= timestamp_micros({latest_mtime}) AND NOT {is_in(_FILE_PATH_COLUMN, paths)}"
            df = read_landed_table(self._spark, self._input_dir, feed)
            return df.filter(is_unread).select("record_ts")

        min_ts_df = union_all(map(get_unread_timestamps, self._feeds)).selectExpr(
            "unix_micros(min(record_ts))"
        )
        return min_ts_df.first()[0]
