"""Broadcast and salted join helpers for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

BROADCAST_BYTES = 16 << 20
ROWS_PER_SALT = 64
MAX_SALTS = 4096
MAX_SKEWED_KEYS = 4096


def is_broadcastable(table: DataFrame, row_bytes: int) -> bool:
    """Return whether a materialized table of at most ``row_bytes`` per row can be broadcast."""
    return table.count() * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if the table ``is_broadcastable``; otherwise return it unchanged."""
    return broadcast(table) if is_broadcastable(table, row_bytes) else table


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    size: str | None = None,
    condition: str = "true",
    may_broadcast: bool = True,
) -> DataFrame:
    """Inner or left join ``rows`` to a ``table`` with few rows per key, salting skewed keys.

    Rows with the ``MAX_SKEWED_KEYS`` most frequent keys are salted by hashing the ``spread_by``
    columns, and the matching ``table`` rows are replicated per salt. Any other key holds at most
    1 / ``MAX_SKEWED_KEYS`` of the rows. ``size`` names a column of ``table`` with each key's row
    count in ``rows``; without it the counts are computed, which scans ``rows`` twice. Matches must
    have equal ``join_keys`` and satisfy the SQL ``condition``.

    Spark auto-broadcasts a ``table`` whose files are small, however many rows they decompress or
    explode into. Set ``may_broadcast=False`` to keep such a table out of driver memory.
    """
    key_hash = xxhash64(*join_keys)
    if size:
        key_counts = table.select(key_hash.alias("_key"), col(size).alias("count"))
    else:
        key_counts = rows.groupBy(key_hash.alias("_key")).count()
    skewed_keys = broadcast(
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_key")
        .limit(MAX_SKEWED_KEYS)
        .groupBy("_key")
        .agg(
            least(ceil(F.max("count") / ROWS_PER_SALT), lit(MAX_SALTS)).alias("_salts")
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            skewed_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    salt_count = coalesce("_salts", lit(1))
    left = add_salt(rows, pmod(xxhash64(*spread_by), salt_count))
    right = add_salt(table, explode(sequence(lit(0).cast("long"), salt_count - 1)))
    if not may_broadcast:
        right = right.hint("merge")
    right_aliases = {name: f"_their_{name}" for name in [*join_keys, "_salt"]}
    join_condition = " AND ".join(
        [*map(" = ".join, right_aliases.items()), f"({condition})"]
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    )
    return joined.drop("_salt", *right_aliases.values())
