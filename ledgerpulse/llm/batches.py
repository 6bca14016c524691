"""Process Arrow batches of texts as numpy arrays, in slices that bound per-task memory usage."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.udf import UserDefinedFunction

from ledgerpulse.llm.documents import text
from ledgerpulse.llm.workspace import ship_library

BATCH_BYTES = 2 << 20
PIECE_BYTES = 256 << 10
"""Longer texts are split into segments of about this size."""

# Matches ASCII whitespace not preceded by any whitespace, in UTF-8. No token spans this boundary.
_TOKEN_BOUNDARY = re.compile(
    rb"[\t-\r ](?<![\x00-\x20].)(?<!\xc2[\x85\xa0].)"
    rb"(?<!(?:\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80).)",
    re.DOTALL,
)

# The second-to-last byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)


class ByteRanges(NamedTuple):
    """Byte ranges in a text buffer. The ranges of text ``n`` are at ``first[n]:first[n + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return owners(self.first)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, given the list ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, items) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets`` into one list."""
    return to_list_array(lists.offsets.to_numpy()[offsets], lists.values)


def get_text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts`` and the offsets of each text within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_ranges(data: np.ndarray, ranges: ByteRanges) -> pa.Array:
    """Return the bytes of each range."""
    offsets = np.append(np.column_stack([ranges.starts, ranges.ends]), len(data))
    return split_at_offsets(data, offsets).take(np.arange(0, len(offsets) - 1, 2))


def find_class_ranges(classes: np.ndarray, offsets: np.ndarray) -> ByteRanges:
    """Find maximal runs of bytes with the same nonzero class, without crossing text boundaries."""
    is_boundary = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[nonzero_runs]
    return ByteRanges(
        starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, offsets)
    )


def find_word_ranges(data: np.ndarray, offsets: np.ndarray) -> ByteRanges:
    """Find the byte ranges of words delimited by ASCII whitespace."""
    return find_class_ranges((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find boundaries that no token spans: ``offsets`` and spaces not preceded by whitespace."""
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    prev_bytes = data[spaces - 1]
    after_whitespace = (prev_bytes <= 0x20) | (
        (prev_bytes >= 0x80) & np.isin(data[spaces - 2], _UNICODE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[spaces[~after_whitespace]] = True
    return np.flatnonzero(is_boundary)


def sliding_uint64(data: np.ndarray | bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = b"".join([data, bytes(8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing the upper 32 bits."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima.astype(np.uint32).astype(np.int64)


class MemoizedFunction:
    """Applies ``func`` to distinct values only and caches the first ``budget`` bytes of results.

    Frequent words appear early, so once a worker's cache is warm, most misses are rare words.
    """

    def __init__(self, func: Callable[[pa.Array], pa.Array], budget: int = 32 << 20):
        self._compute, self._budget = func, budget
        self._values = pa.array([], pa.large_binary())
        self._results = func(self._values)

    def __call__(self, values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        cache_indices = (
            pc.index_in(encoded.dictionary, self._values)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._values) + np.arange(len(misses))
        results = pa.concat_arrays([self._results, self._compute(misses)])
        if results.nbytes <= self._budget:
            self._values, self._results = (
                pa.concat_arrays([self._values, misses]),
                results,
            )
        return results.take(cache_indices[encoded.indices.to_numpy()])


def slices(column: pa.Array, budget: int = BATCH_BYTES) -> Iterator[slice]:
    """Return row slices of about ``budget`` bytes or list elements, plus at most one long row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    row_offsets = sizes_to_offsets(length_fn(column).fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(row_offsets // budget, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def blocks(
    texts: pa.Array, budget: int = BATCH_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Split ``texts`` into ``(row_indices, segments)`` blocks of about ``budget`` bytes.

    A short text is a single segment. A long text is split at token boundaries, so intermediate
    arrays scale with its longest token rather than its total length.
    """
    data, offsets = get_text_buffer(texts)
    split_points = []
    for row in np.flatnonzero(np.diff(offsets) > PIECE_BYTES):
        start, end = offsets[row : row + 2]
        while match := _TOKEN_BOUNDARY.search(data, start + PIECE_BYTES, end):
            split_points.append(start := match.start())
    insert_indices = np.searchsorted(offsets, split_points)
    row_indices = np.insert(np.arange(len(texts)), insert_indices, insert_indices - 1)
    segments = split_at_offsets(data, np.insert(offsets, insert_indices, split_points))
    return (
        (row_indices[block], segments[block])
        for block in [*slices(segments, budget)] or [slice(0)]
    )


def split_batch(
    batch: pa.RecordBatch, budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into slices averaging ``budget`` bytes. Executors buffer each off-heap."""
    rows_per_slice = max(batch.num_rows * budget // max(batch.nbytes, 1), 1)
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, batch.num_rows, rows_per_slice)
    )


def _release_memory() -> None:
    """Release unused memory to the OS, because Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    *,
    sized_by: str = "text",
    budget: int = BATCH_BYTES,
) -> DataFrame:
    """Map each slice of ``rows`` to any number of rows; ``func`` returns the output columns."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch[sized_by], budget):
                yield from split_batch(
                    pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)
                )
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], result_type: str
) -> UserDefinedFunction:
    """Create an Arrow UDF that computes one number per text, one slice at a time."""
    ship_library(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([func(texts[row_slice]) for row_slice in slices(texts)])
        )

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(process_batch, batches)
        _release_memory()

    return arrow_udf(process_partition, result_type)


def with_score(
    docs: DataFrame, score_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add or replace ``score`` with each text's score. Malformed UTF-8 is read as U+FFFD."""
    # Mark as nondeterministic so Catalyst does not evaluate it in both a filter and the projection.
    score_udf = make_text_udf(
        docs.sparkSession, score_fn, "double"
    ).asNondeterministic()
    return docs.drop("score").withColumn("score", score_udf(make_valid_utf8(text())))
