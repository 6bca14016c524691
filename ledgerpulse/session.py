"""Spark session helpers and recommended settings. Results do not depend on these settings."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A single profile plan generates more classes than fit in the default 100-entry codegen cache,
    # so a stream would recompile them all for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # A sort that is still consuming input does not release memory to upstream window operators.
    # These limits make oversized tasks spill rather than fail, given about 4 GB of heap per core.
    "spark.shuffle.spill.maxSizeInBytesForSpillThreshold": "512m",
    "spark.sql.windowExec.buffer.spill.size.threshold": "128m",
}

SHUFFLE_CLEANUP_SETTING = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
"""Delete shuffle files when a job ends instead of waiting for driver garbage collection."""


def build_session(
    app_name: str = "ledgerpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark setting within a ``with`` block and restore the previous value on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def with_setting(df: DataFrame, key: str, value: str) -> DataFrame:
    """Bind ``df`` to a copy of its session with the setting applied, so later actions use it."""
    spark = df.sparkSession
    view_name = f"with_setting_{uuid.uuid4().hex}"
    session = spark.newSession()
    for conf_key, conf_value in {**spark.conf.getAll, key: value}.items():
        if session.conf.isModifiable(conf_key):
            session.conf.set(conf_key, conf_value)
    df.createGlobalTempView(view_name)
    rebound_df = session.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    spark.catalog.dropGlobalTempView(view_name)
    return rebound_df


@contextmanager
def meanwhile[T](spark: SparkSession, action: Callable[[], T]) -> Iterator[Future[T]]:
    """Run ``action`` in a background thread during a ``with`` block and wait for it on exit.

    Exceptions from the action or the block propagate to the caller. Background jobs inherit the
    caller's job group, so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(1, "meanwhile") as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
        future.result()
