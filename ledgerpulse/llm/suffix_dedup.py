"""Exact substring deduplication using generalised suffix arrays.

Removes every long byte string that occurs more than once. A corpus is too large for one suffix
array, so its *windows* (byte strings of the shortest target length) are partitioned such that
identical windows are co-located:

1. Each window selects an *anchor*, a content-defined substring (a minimiser). Adjacent windows with
   the same anchor form a *piece*, extended by enough bytes to cover the longest target length.
   Identical windows have identical anchors, so a piece can only contain a repeat if its anchor
   occurs more than once. Identical pieces are deduplicated and carry an occurrence count.
2. Pieces are shuffled by anchor and aligned on it; a piece with duplicates is included twice. Tasks
   build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for thousands of
   pieces at once, column by column (``collection_bwt``). The LCP values alone identify the repeats.
3. A skewed anchor, with too many distinct pieces for one task, is split by processing its pieces
   recursively with longer anchors, one target length at a time. An anchor of the full target length
   has only one piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from hashlib import sha256
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline_outer,
    min_by,
    octet_length,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_digest

from ledgerpulse.llm.batches import (
    sizes_to_offsets,
    get_text_buffer,
    split_at_offsets,
    map_batches,
    sliding_uint64,
    sliding_argmin,
)
from ledgerpulse.llm.collection_bwt import sorted_suffixes
from ledgerpulse.llm.documents import DOC_KEY, doc_key, text
from ledgerpulse.llm.spans import remove_spans, bind_once
from ledgerpulse.llm.workspace import Workspace
from ledgerpulse.operators.joins import broadcast_if_small, salted_join
from ledgerpulse.sinks.folders import create_scratch_folder

_WINDOWS_PER_BLOCK = 1 << 16
_ANCHOR_ROW_BYTES = 24
_PIECE_KEY = ["piece_id", "piece_hash"]
_PIECE_SCHEMA = (
    "key_id long, key_hash long, start int, length int, lead int, windows int, stretch int, "
    "copies long, anchor long, piece_id long, piece_hash long, is_shared boolean, is_first boolean"
)
_REPEAT_SCHEMA = "piece_id long, piece_hash long, repeat_bytes int, low int, high int"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeated substring search.

    Repeats of at least ``min_bytes`` are removed, and those of at least ``noted_bytes`` are
    reported. ``noted_bytes`` defaults to half of ``min_bytes`` and is capped at ``min_bytes``.

    The other settings only affect performance. Longer anchors send fewer texts to the suffix arrays
    but split them into more pieces. A collection has about ``collection_pieces`` pieces, of which
    at most ``anchor_pieces`` share an anchor.
    """

    min_bytes: int = 400
    anchor_bytes: int = 56
    collection_pieces: int = 8192
    anchor_pieces: int = 128
    phases: int = 256
    noted_bytes: int | None = None

    @property
    def window(self) -> int:
        return min(self.noted_bytes or -(-self.min_bytes // 2), self.min_bytes)

    @property
    def lengths(self) -> list[int]:
        return sorted({self.window, self.min_bytes})

    @property
    def slack(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return max(self.window - self.anchor_bytes, 0)

    def with_longer_anchors(self, length: int) -> RepeatSearchConfig:
        anchor_bytes = length - self.slack // 13
        return replace(
            self, min_bytes=length, noted_bytes=length, anchor_bytes=anchor_bytes
        )


def _find_anchors(block: bytes, config: RepeatSearchConfig) -> np.ndarray:
    """Return the anchor's start offset for each window of ``block``."""
    anchor_bytes = config.window - config.slack
    n_positions = len(block) - anchor_bytes + 1
    tail_offset = max(anchor_bytes - 8, 0)
    values = sliding_uint64(block) << np.uint64(8 * max(8 - anchor_bytes, 0))
    hashes = (
        values[:n_positions] * np.uint64(0x9E3779B97F4A7C15)
        + values[tail_offset : tail_offset + n_positions]
    )
    return sliding_argmin(hashes * np.uint64(0xBF58476D1CE4E5B9), config.slack + 1)


def _compute_digests(
    hash_fn: Callable, content: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    digests = [
        hash_fn(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(digests), np.int64).reshape(len(digests), -1).T


def _extract_pieces(batch: pa.RecordBatch, config: RepeatSearchConfig) -> list:
    """Split a batch of texts into pieces and return their metadata, without the bytes.

    Every window belongs to exactly one piece. Periodic text produces runs of identical pieces. Each
    run is collapsed into one row that counts as an extra copy and extends ``stretch`` bytes past its
    first piece. The last two columns flag whether a piece's anchor occurs more than once in the
    batch, and whether it is the batch's first piece with that anchor.
    """
    data, offsets = get_text_buffer(batch["bytes"])
    content = data.tobytes()
    metadata = [np.empty((9, 0), np.int64)]
    limits = np.minimum(
        offsets[:-1] + batch["windows"].to_numpy(), offsets[1:] - config.window + 1
    )
    for base in range(0, len(content) - config.window + 1, _WINDOWS_PER_BLOCK):
        anchors = _find_anchors(
            content[base : base + _WINDOWS_PER_BLOCK + config.window - 1], config
        )
        anchor_changes = base + 1 + np.flatnonzero(anchors[1:] != anchors[:-1])
        boundaries = np.union1d(
            anchor_changes,
            np.clip(np.append(offsets, limits), base, base + len(anchors)),
        )
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = np.flatnonzero(boundaries[:-1] < limits[rows])
        if not len(in_bounds):
            continue
        rows, starts, n_windows = (
            rows[in_bounds],
            boundaries[in_bounds],
            np.diff(boundaries)[in_bounds],
        )
        ends = np.minimum(starts + n_windows + config.min_bytes - 1, offsets[rows + 1])
        anchor_pos = base + anchors[starts - base]
        (anchor,) = _compute_digests(
            xxh3_64_digest,
            content,
            anchor_pos,
            anchor_pos + config.window - config.slack,
        )
        piece_keys = (
            _compute_digests(
                lambda piece: sha256(piece).digest(), content, starts, ends
            )[:2]
            ^ n_windows
        )
        is_new_run = (np.diff(piece_keys) != 0).any(axis=0) | (np.diff(rows) != 0)
        first, last = (
            np.flatnonzero(np.insert(is_new_run, i, True)) for i in (0, len(is_new_run))
        )
        locations = np.stack(
            [
                rows,
                starts - offsets[rows],
                ends - starts,
                anchor_pos - starts,
                n_windows,
            ]
        )
        run_extent = starts[last] - starts[first]
        metadata.append(
            np.vstack(
                [locations[:, first], run_extent, anchor[first], piece_keys[:, first]]
            )
        )
    rows, *locations, run_extent, anchor, piece_id, piece_hash = np.concatenate(
        metadata, axis=1
    )
    copies = batch["copies"].to_numpy()[rows] + (run_extent > 0)
    doc_keys = (batch[name].take(rows) for name in DOC_KEY)
    anchor_codes, _ = pd.factorize(anchor)
    is_shared = np.bincount(anchor_codes, copies)[anchor_codes] > 1
    is_first = np.diff(np.maximum.accumulate(anchor_codes), prepend=-1) > 0
    return [
        *doc_keys,
        *locations,
        run_extent,
        copies,
        anchor,
        piece_id,
        piece_hash,
        is_shared,
        is_first,
    ]


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted pieces into batches of about ``size`` rows without splitting an anchor."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.num_rows > size:
            anchors = buffer["anchor"].to_numpy()
            end = np.searchsorted(anchors, anchors[size - 1], "right")
            if end == buffer.num_rows:
                break
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer


def _select_bwt_inputs(
    strings: np.ndarray, copies: np.ndarray, config: RepeatSearchConfig
) -> np.ndarray:
    """Return the indices of the aligned pieces to include in the BWT.

    Pieces with duplicates are included twice, and those that cannot contain a repeat are pruned.
    Every window extends at least half the slack to the left or right of its anchor, so a piece whose
    left and right contexts are both unique shares no window with any other.
    """
    half_slack = config.slack // 2
    may_repeat = copies > 1
    for start, end in (
        (half_slack, config.window),
        (config.slack, config.window + half_slack),
    ):
        contexts = split_at_offsets(
            strings[:, start:end].ravel(),
            sizes_to_offsets([end - start] * len(strings)),
        )
        codes = contexts.dictionary_encode().indices.to_numpy()
        may_repeat |= np.bincount(codes)[codes] > 1
    return np.repeat(np.arange(len(strings)), np.minimum(copies, 2) * may_repeat)


def _find_repeat_ranges(
    pieces: pa.RecordBatch, config: RepeatSearchConfig, folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield the byte range covered by each piece's repeats, for each target length.

    All repeats in a piece overlap at its anchor, so they form a single range.
    """
    width = config.min_bytes + config.slack
    contents = pieces["bytes"].to_pylist()
    first_window = config.slack - pieces["lead"].to_numpy()
    ends = first_window + np.fromiter(map(len, contents), np.int32)
    last_window = first_window + pieces["windows"].to_numpy() - 1
    aligned = b"".join(
        (bytes(left_pad) + content).ljust(width, b"\0")
        for left_pad, content in zip(first_window.tolist(), contents)
    )
    strings = np.frombuffer(aligned, np.uint8).reshape(-1, width)
    selected = _select_bwt_inputs(strings, pieces["copies"].to_numpy(), config)
    if not len(selected):
        return
    lows = np.full((len(config.lengths), len(contents)), width, np.int32)
    highs = np.full_like(lows, -1)
    n_windowless_phases = max(min(config.phases, width + 1) - config.slack - 1, 0)
    phases = sorted_suffixes(strings[selected], config.phases, folder_uri)
    for suffixes in islice(phases, n_windowless_phases, None):
        ranks = np.flatnonzero(suffixes["column"] <= config.slack)
        piece = selected.take(suffixes["string"].take(ranks))
        column = suffixes["column"].take(ranks)
        is_window = (first_window.take(piece) <= column) & (
            column <= last_window.take(piece)
        )
        windows = np.flatnonzero(is_window)
        ranks = ranks[windows]
        piece = piece[windows]
        column = column[windows].astype(np.int32)
        if len(ranks) < 2:
            continue
        # The LCP of two windows is the minimum of the LCP values between them in suffix order.
        lcp = np.minimum.reduceat(suffixes["lcp"][: ranks[-1] + 1], ranks[:-1] + 1)
        for length, low, high in zip(config.lengths, lows, highs):
            group_ids = sizes_to_offsets(lcp < length)
            in_bounds = column + length <= ends.take(piece)
            repeated = np.flatnonzero(
                in_bounds & (np.bincount(group_ids, in_bounds).take(group_ids) > 1)
            )
            np.minimum.at(low, piece[repeated], column[repeated])
            np.maximum.at(high, piece[repeated], column[repeated])
    for length, low, high in zip(config.lengths, lows, highs):
        columns = {name: pieces[name] for name in _PIECE_KEY}
        columns["repeat_bytes"] = np.full_like(low, length)
        ranges = {"low": low - first_window, "high": high - first_window + length}
        yield pa.record_batch(columns | ranges).filter(high >= 0)


def _drop_singleton_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop pieces whose anchor occurs only once. The input must be sorted by anchor.

    The first and last rows of each batch are kept, as they may match a row in an adjacent batch.
    """
    for batch in filter(len, batches):
        matches_next = np.diff(batch["anchor"].to_numpy()) == 0
        matches_neighbour = np.append(matches_next, True) | np.append(
            True, matches_next
        )
        yield batch.filter(
            matches_neighbour | batch["is_shared"].to_numpy(zero_copy_only=False)
        )


def _find_shared_pieces(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return all pieces whose anchor occurs more than once, plus a few false positives.

    Only the first piece per anchor in each batch is partitioned by anchor. The rest are already
    known to be shared and are spread across partitions, so a hot anchor does not cause skew.
    """
    pieces = map_batches(
        texts,
        lambda batch: _extract_pieces(batch, config),
        _PIECE_SCHEMA,
        sized_by="bytes",
    )
    partition_key = when(col("is_first"), col("anchor")).otherwise(
        xxhash64(*DOC_KEY, "start")
    )
    by_anchor = pieces.repartition(partition_key).sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(_drop_singleton_anchors, _PIECE_SCHEMA).drop(
        "is_shared", "is_first"
    )


def _deduplicate_pieces(shared_pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct piece, with its total ``copies`` and the bytes of one occurrence."""
    group_cols = [*_PIECE_KEY, "anchor", "lead", "windows", "length"]
    # Three min_by aggregates with the same ordering pick the same row, without the sort a struct needs.
    location_cols = [*DOC_KEY, "start"]
    ordering = xxhash64(*location_cols)
    pieces_by_doc = (
        shared_pieces.groupBy(group_cols)
        .agg(
            F.sum("copies").alias("copies"),
            *(min_by(name, ordering).alias(name) for name in location_cols),
        )
        .groupBy(DOC_KEY)
        .agg(collect_list(struct(*group_cols, "copies", "start")).alias("pieces"))
    )

    def with_bytes(content: Column) -> Column:
        return transform(
            "pieces",
            lambda piece: piece.withField(
                "bytes", substring(content, piece["start"] + 1, piece["length"])
            ),
        )

    sources = (
        texts.select(*DOC_KEY, "bytes")
        .dropDuplicates(DOC_KEY)
        .join(pieces_by_doc, DOC_KEY)
    )
    return sources.select(inline_outer(bind_once(col("bytes"), with_bytes)))


def _find_repeated_spans(
    texts: DataFrame, config: RepeatSearchConfig, workspace: Workspace, folder_uri: str
) -> DataFrame:
    """Return possibly overlapping spans that cover the repeats of each length ``repeat_bytes``.

    ``texts`` has the key columns, ``bytes``, the number of ``windows`` to search, and ``copies``.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection in _rebatch_by_anchor(batches, config.collection_pieces):
            yield from _find_repeat_ranges(collection, config, folder_uri)

    shared_pieces = workspace.save(_find_shared_pieces(texts, config))
    with Workspace(texts.sparkSession) as sort_workspace:
        distinct, skewed_repeats = (
            sort_workspace.save(_deduplicate_pieces(shared_pieces, texts)),
            [],
        )
        is_skewed = col("count") > max(config.anchor_pieces, 1)
        skewed_anchors = sort_workspace.save(
            distinct.groupBy("anchor").count().where(is_skewed)
        )
        if (
            config.window - config.slack < config.min_bytes
            and not skewed_anchors.isEmpty()
        ):
            skewed_anchors = broadcast_if_small(skewed_anchors, _ANCHOR_ROW_BYTES)
            skewed_pieces = distinct.join(skewed_anchors, "anchor", "left_semi")
            piece_texts = skewed_pieces.select(
                *_PIECE_KEY, "bytes", "windows", "copies"
            ).toDF(*texts.columns)
            piece_texts, distinct = sort_workspace.save(piece_texts), distinct.join(
                skewed_anchors, "anchor", "anti"
            )
            for refined_config in map(config.with_longer_anchors, config.lengths):
                piece_spans = _find_repeated_spans(
                    piece_texts, refined_config, sort_workspace, folder_uri
                )
                skewed_repeats.append(
                    piece_spans.groupBy(*DOC_KEY, "repeat_bytes").agg(
                        F.min("start"), F.max("end")
                    )
                )
        by_anchor = distinct.repartition("anchor").sortWithinPartitions("anchor")
        repeats = by_anchor.mapInArrow(search_partition, _REPEAT_SCHEMA)
        repeats = workspace.save(reduce(DataFrame.union, skewed_repeats, repeats))
    return salted_join(
        shared_pieces, repeats, _PIECE_KEY, spread_by=[*DOC_KEY, "start"]
    ).selectExpr(
        *DOC_KEY,
        "repeat_bytes",
        "start + low AS start",
        "start + high + stretch AS end",
    )


def remove_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    work_uri: str | None = None,
) -> DataFrame:
    """Remove all occurrences of every long repeat, adding ``spans.REMOVAL_COLUMNS`` to each row.

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts elsewhere in the
    input, including occurrences that overlap it or are in the same text. Matches never span texts.
    Removal works on bytes, not characters, so the remaining content is binary. Also adds
    ``repeated_spans``: the spans that would be removed with ``noted_bytes`` as the threshold.

    Nothing is removed from null, empty or short texts. Ids do not affect matching and may be null,
    and duplicate rows count as repeats of each other. Other columns pass through unless their names
    collide with the added ones. Empty input returns no rows.

    Tasks write temporary files under ``work_uri``, by default in ``spark.checkpoint.dir``. The URI
    must be writable by both PyArrow and Spark.
    """
    spark = docs.sparkSession
    n_windows = (octet_length(text()) - config.window + 1).alias("windows")
    content = text().cast("binary").alias("bytes")
    texts = docs.select(*doc_key(), content, n_windows, expr("1L AS copies"))
    folder_uri = work_uri or create_scratch_folder(spark, "suffixes").uri()
    with Workspace(spark) as workspace:
        spans = workspace.save(
            _find_repeated_spans(texts, config, workspace, folder_uri)
        )
        spans_by_length = {
            n: spans.where(col("repeat_bytes") == n) for n in config.lengths
        }
        return remove_spans(
            docs,
            spans_by_length[config.min_bytes],
            repeated_spans=spans_by_length[config.window],
        )
