"""Readers for a landing folder with one Parquet table per feed, named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.sinks.folders import Folder
from ledgerpulse.sinks.tables import locate_table, read_table
from ledgerpulse.sources.schemas import Feed


class SchemaMismatchError(ValueError):
    """Raised when a landed table is missing a declared column or stores it with the wrong type."""


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_landed_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's landed table using its declared schema."""
    data_path = locate_table(spark, table_path(folder, feed.table))
    return spark.read.schema(feed.schema).parquet(data_path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, oldest files first.

    Spark's file source accepts a folder or a glob but not a single file, so the last path segment
    is wrapped in a single-name glob, which matches either. The output of another stream is read by
    its literal path, because only then does Spark restrict the read to committed files.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if (Folder(spark, path) / "_spark_metadata").exists():
        return reader.parquet(path)
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_landed(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream a feed's landed table, recording its location in ``checkpoint``.

    Raises ``ValueError`` if the table was moved or rewritten, since every row would be counted twice.
    """
    data_dir = Folder(spark, locate_table(spark, table_path(folder, feed.table)))
    if not (Folder(spark, checkpoint) / "tables" / feed.table).pin(data_dir.uri()):
        raise ValueError(
            f"{data_dir.path} is not the table that {checkpoint} has been following"
        )
    return stream_parquet(spark, data_dir.path, feed.schema, max_files)


class LandedFeeds(dict[Feed, DataFrame]):
    """DataFrames by feed for a landing folder. Each table is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark = spark
        self._folder = folder

    def __missing__(self, feed: Feed) -> DataFrame:
        self[feed] = read_landed_table(self._spark, self._folder, feed)
        return self[feed]


def check_schemas(spark: SparkSession, folder: str, feeds: Iterable[Feed]) -> None:
    """Raise ``SchemaMismatchError`` listing any missing or mistyped columns. Extras are allowed.

    Without this check, a missing column would be read as nulls and silently stop rules from firing.
    """
    mismatches = []
    for feed in feeds:
        actual_types = dict(read_table(spark, table_path(folder, feed.table)).dtypes)
        mismatches += [
            f"{feed.table}.{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
            for name, expected_type in feed.column_types.items()
            if actual_types.get(name) != expected_type
        ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
