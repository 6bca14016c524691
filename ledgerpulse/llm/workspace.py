"""Helpers that make intermediate tables and Python code available to every executor."""

from __future__ import annotations

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.session import SHUFFLE_CLEANUP_SETTING, setting, with_setting
from ledgerpulse.sinks.folders import ScratchSpace, create_scratch_folder

SMALL_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
"""Caps Arrow batch size: text rows are large, and each task holds several off-heap batch copies."""

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


class Workspace(ScratchSpace):
    """Scratch tables whose shuffle files are released as soon as each table is written.

    Peak disk usage of a multi-step operator is then that of its largest step, not the sum of all.
    """

    def save(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        with setting(spark, *SHUFFLE_CLEANUP_SETTING), setting(
            spark, *SMALL_BATCH_CONF
        ):
            return super().save(df)


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table that is kept for the lifetime of the application."""
    return Workspace(df.sparkSession).save(df)


def with_small_batches(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a cloned session with ``SMALL_BATCH_CONF``, so it applies to any consumer."""
    return with_setting(df, *SMALL_BATCH_CONF)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    # If the library was imported from an archive, it was already submitted with the application.
    if sc in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = create_scratch_folder(spark, "code")
    sc.addPyFile(folder.write(f"{_PACKAGE_DIR.name}.zip", buffer.getvalue()))
    _contexts_with_library.add(sc)
