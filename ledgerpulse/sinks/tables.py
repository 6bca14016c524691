"""Versioned result tables that are replaced atomically, without deleting existing data.

Each write goes to a new numbered Parquet subfolder and ends by creating a commit marker. Readers
use the latest committed version, so an interrupted run leaves the previous result readable and a
wrong output path cannot destroy data. Old versions are left for a retention job to clean up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.sinks.folders import COMMIT_MARKER, Folder

_VERSION_GLOB = "version-*"
_METADATA_FILE = "note.json"


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty version folder under ``path`` and commit it if the block succeeds."""
    table = Folder(spark, path)
    version_numbers = (
        int(existing.rsplit("-", 2)[1]) for existing in table.glob(_VERSION_GLOB)
    )
    version = table.create_unique(f"version-{max(version_numbers, default=0) + 1:06d}")
    yield version.path
    version.touch(COMMIT_MARKER)


def write_table(
    df: DataFrame,
    path: str,
    *partition_by: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return the stored table."""
    writer = (
        df.write.mode("append").partitionBy(*partition_by).options(**(options or {}))
    )
    with new_version(df.sparkSession, path) as version_path:
        writer.parquet(version_path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(version_path)
    return stored_df.selectExpr(*df.columns) if partition_by else stored_df


def append_once(df: DataFrame, table: Folder, staging: Folder) -> None:
    """Append ``df`` to a plain Parquet folder. Idempotent for a given ``staging`` folder.

    Files are fully written to ``staging`` first, and a retry moves only those still there.
    """
    spark = df.sparkSession
    if not get_current_version_paths(spark, staging.path):
        write_table(df, staging.path)
    staged_version = Folder(spark, locate_table(spark, staging.path))
    for name in staged_version.names():
        if name.startswith("part-"):
            staged_version.hand_over(name, table)


def get_current_version_paths(spark: SparkSession, path_glob: str) -> list[str]:
    """Return the latest committed version path of each table matching a path or glob."""
    markers = Folder(spark, path_glob).glob(f"{_VERSION_GLOB}/{COMMIT_MARKER}")
    latest_versions = dict(marker.rsplit("/", 2)[:2] for marker in markers)
    return [f"{table}/{version}" for table, version in latest_versions.items()]


def locate_table(spark: SparkSession, path: str) -> str:
    """Return the table's current version path, or ``path`` itself if it has no committed version."""
    return next(iter(get_current_version_paths(spark, path)), path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at ``path``."""
    return spark.read.parquet(locate_table(spark, path))


def write_json_metadata(spark: SparkSession, path: str, metadata: Any) -> None:
    """Write a small amount of job metadata, such as progress, as versioned JSON."""
    with new_version(spark, path) as version_path:
        Folder(spark, version_path).write(_METADATA_FILE, json.dumps(metadata).encode())


def read_json_metadata(spark: SparkSession, path: str) -> Any:
    """Read the latest metadata written to ``path`` by ``write_json_metadata``."""
    return json.loads(Folder(spark, locate_table(spark, path)).read(_METADATA_FILE))
