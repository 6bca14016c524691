"""Document keys that let operators shuffle keep/drop decisions without the document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, struct, xxhash64

from ledgerpulse.llm.workspace import materialise
from ledgerpulse.operators.joins import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a run of characters other than ASCII whitespace."""

DOC_KEY = ["key_id", "key_hash"]
"""Non-null composite key that identifies documents even when ids are null or duplicated."""

_KEY_BYTES = 32
_COPIES_PER_TASK = 100_000


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> list[Column]:
    """Return the ``DOC_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [
        coalesce(doc_id(), lit(0)).alias("key_id"),
        xxhash64(doc_id(), text()).alias("key_hash"),
    ]


def explode_copies(decisions: DataFrame) -> DataFrame:
    """Explode each document's decision into ``copies`` rows. Only the first can be ``kept``."""
    step = _COPIES_PER_TASK
    exploded = (
        decisions.selectExpr("*", f"explode(sequence(1L, copies, {step}L)) AS copy")
        .repartition(*DOC_KEY, "copy")
        .withColumn(
            "copy", expr(f"explode(sequence(copy, least(copy + {step - 1}, copies)))")
        )
    )
    return exploded.withColumn("kept", expr("kept AND copy = 1")).drop(
        "copy", "copies", *DOC_KEY
    )


def keep_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document marked ``kept`` in ``decisions``.

    ``decisions`` has the ``DOC_KEY`` columns, ``kept`` and ``copies``. Text is shuffled at most
    once, and not at all if the keys of the rows to drop are small enough to broadcast. When
    duplicates differ in other columns, the row that sorts first as a string is kept.
    """
    excluded_keys = materialise(
        decisions.filter("NOT kept OR copies > 1").select(*DOC_KEY, "kept")
    )
    keyed = docs.select(*doc_key(), struct("*").alias("row"))
    result = keyed.join(
        broadcast_if_small(excluded_keys, _KEY_BYTES), DOC_KEY, "left_anti"
    )
    duplicate_keys = excluded_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicates = keyed.join(
            broadcast_if_small(duplicate_keys, _KEY_BYTES), DOC_KEY, "left_semi"
        )
        first_row = min_by("row", col("row").cast("string")).alias("row")
        result = result.union(duplicates.groupBy(DOC_KEY).agg(first_row))
    return result.select("row.*")
