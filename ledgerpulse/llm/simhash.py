"""Near-duplicate detection with SimHash fingerprints and a range join on segment bit counts.

Each fingerprint is split into segments, whose popcounts define a point on an integer grid.
Flipping one bit moves that point by one step, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. Candidate pairs are found by joining
on the grid cells halfway between them, then verified by exact Hamming distance.

Fingerprints are deduplicated before the join, so duplicates add no join cost, and the number of
edges per fingerprint is bounded by the size of its Hamming ball regardless of corpus size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct
from xxhash import xxh64_intdigest

from ledgerpulse.llm.batches import make_text_udf
from ledgerpulse.llm.components import connected_components
from ledgerpulse.llm.documents import (
    DOC_KEY,
    doc_id,
    doc_key,
    keep_documents,
    explode_copies,
    text,
)
from ledgerpulse.llm.workspace import Workspace, materialise
from ledgerpulse.operators.joins import salted_join

_BLOCK_BYTES = 1 << 20
_FINGERPRINTS_PER_TASK = 50_000
_WHITE_SPACE = re.compile(rb"\s")


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash fingerprinting and matching parameters.

    Each shingle has ``shingle_words`` words, and fingerprints match if their Hamming distance is at
    most ``max_distance``. ``segments`` affects only performance: more segments mean more cells to
    probe but fewer candidates per cell. With the defaults, each point probes about 49 cells, and
    fewer than one in ten billion unrelated pairs is a candidate.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        if self.segments not in (2, 4, 8, 16, 32):
            raise ValueError("segments must be 2, 4, 8, 16 or 32")


def _iter_word_blocks(content: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(content):
        separator = _WHITE_SPACE.search(content, start + _BLOCK_BYTES)
        stop = separator.end() if separator else len(content)
        yield content[start:stop].lower().split()
        start = stop


def fingerprint(content: bytes, config: SimHashConfig = SimHashConfig()) -> int:
    """Compute the unsigned SimHash: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle, and a
    text with no words returns 0.
    """
    shingle_size = config.shingle_words
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for block in _iter_word_blocks(content):
        words = words[max(len(words) - shingle_size + 1, 0) :] + block
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_size))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(config.seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    if not num_shingles:
        return xxh64_intdigest(b" ".join(words), config.seed) if words else 0
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def _compute_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return one row per document with its ``fingerprint`` as a long and its number of ``copies``."""

    def fingerprint_batch(texts: pa.Array) -> np.ndarray:
        values = [fingerprint(content, config) for content in texts.to_pylist()]
        return np.array(values, np.uint64).view(np.int64)

    fingerprint_col = make_text_udf(docs.sparkSession, fingerprint_batch, "long")(
        text().cast("binary")
    )
    fingerprints = docs.select(
        *doc_key(), doc_id(), fingerprint_col.alias("fingerprint")
    )
    return fingerprints.groupBy(fingerprints.columns).agg(count("*").alias("copies"))


def _explode_neighbour_cells(
    fingerprints: DataFrame, steps: int, segments: int
) -> DataFrame:
    """Return one row per grid ``cell`` within Manhattan distance ``steps`` of each fingerprint.

    A cell id packs the segment bit counts as the digits of a single long.
    """
    segment_bits = 64 // segments
    base, mask = segment_bits + 1, 2**segment_bits - 1
    strides = [base**i for i in range(segments)]
    cell_sql = " + ".join(
        f"bit_count(shiftrightunsigned(fingerprint, {i * segment_bits}) & {mask}L) * {stride}L"
        for i, stride in enumerate(strides)
    )
    neighbour_exprs = [
        f"IF(cell div {stride}L % {base} > 0, cell - {stride}L, NULL)"
        for stride in strides
    ]
    neighbour_exprs += [
        f"IF(cell div {stride}L % {base} < {segment_bits}, cell + {stride}L, NULL)"
        for stride in strides
    ]
    neighbours = expr(f"explode(array(cell, {', '.join(neighbour_exprs)}))")
    cells = fingerprints.select("fingerprint", expr(cell_sql).alias("cell"))
    for step in range(steps):
        cells = cells.withColumn("cell", neighbours).filter("cell IS NOT NULL")
        if step:
            cells = cells.distinct()
    return cells


def find_similar_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return all matching pairs ``low`` < ``high`` from a materialised ``fingerprint`` column.

    A pair may appear more than once. Two points share a cell if and only if their Manhattan
    distance is within range. Cells skewed by large groups of near duplicates are salted across
    tasks.
    """
    # Spark would size these partitions by input bytes, ignoring the fan-out from exploding cells.
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(fingerprints.count() // _FINGERPRINTS_PER_TASK, parallelism)
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, "fingerprint")
    )
    half_distance = config.max_distance // 2
    low_cells = _explode_neighbour_cells(distinct, half_distance, config.segments).toDF(
        "low", "cell"
    )
    high_cells = _explode_neighbour_cells(
        distinct, config.max_distance - half_distance, config.segments
    )
    join_condition = f"low < high AND bit_count(low ^ high) <= {config.max_distance}"
    return salted_join(
        low_cells,
        high_cells.toDF("high", "cell"),
        ["cell"],
        spread_by=["low"],
        condition=join_condition,
        may_broadcast=False,
    ).drop("cell")


def _mark_duplicates(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = workspace.save(_compute_fingerprints(docs, config))
        roots = connected_components(
            find_similar_pairs(fingerprints, config), workspace
        )
        docs_with_roots = salted_join(
            fingerprints,
            roots.toDF("fingerprint", "root"),
            ["fingerprint"],
            spread_by=DOC_KEY,
            how="left",
            may_broadcast=False,
        )
        docs_with_roots = materialise(
            docs_with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key_hash")
    component_stats = materialise(
        docs_with_roots.groupBy("root").agg(
            F.min(sort_key).alias("first"), F.sum("copies").alias("group_size")
        )
    )
    docs_with_stats = salted_join(
        docs_with_roots,
        component_stats,
        ["root"],
        spread_by=DOC_KEY,
        size="group_size",
        may_broadcast=False,
    )
    return docs_with_stats.withColumns(
        {"component_id": col("first.doc_id"), "kept": sort_key == col("first")}
    )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` per row.

    The fingerprint is a signed long. Each connected component of matching rows is identified by its
    smallest id, which is null only if all its ids are null. Exactly one row per component is kept,
    even among identical rows. Null, empty and blank texts have fingerprint 0 and are matched like
    any other text. Other columns are ignored. Empty input returns no rows.
    """
    return explode_copies(_mark_duplicates(docs, config)).select(
        "doc_id", "fingerprint", "component_id", "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_near_duplicates``, with all columns unchanged."""
    return keep_documents(docs, _mark_duplicates(docs, config))
