"""Column-wise construction of the Burrows-Wheeler transform (BWT) of a string collection.

Implements the Bauer-Cox-Rosone (BCR) algorithm with its longest common prefix (LCP) extension. The
strings are the rows of a byte matrix. Going from the last column to the first, each step inserts
one more suffix of every string into the partial BWT, at the position given by the LF mapping, and
updates the LCP values on both sides. The columns and the BWT are stored in files that are only
read and written sequentially.

The BWT is partitioned into *phases* by a suffix's start column modulo the number of phases. This
is equivalent to a BWT over the alphabet of (phase, byte) pairs, and each step rewrites only one
phase of the file. A single phase gives the ordinary suffix array. With more, suffixes are compared
only within their phase, which loses no matches if the strings are aligned so that matches start
in the same column.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs

SUFFIX_DTYPE = np.dtype(
    [("symbol", "<u2"), ("lcp", "<u2"), ("string", "<u2"), ("column", "<u2")]
)
"""One BWT row: the byte preceding the suffix (0 for a whole string), its LCP length with the
previous suffix, and the string index and column where it starts."""

MAX_DIMENSION = 2**16 - 1
"""Maximum number of strings, and of columns, in one collection."""


@contextmanager
def _task_temp_dir(parent_uri: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory for one task attempt and delete it on exit."""
    filesystem, parent = fs.FileSystem.from_uri(
        parent_uri.replace("s3a://", "s3://", 1)
    )
    path = f"{parent}/{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, filesystem)
    finally:
        filesystem.delete_dir(path)


def _write(stream: pa.NativeFile, values: np.ndarray) -> None:
    stream.write(values.ravel().view(np.uint8))


@lru_cache(maxsize=8)
def _table_offsets(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse table offsets, indexed by range size.

    Adding them to a range's start and end gives the two table entries that cover it.
    """
    levels = np.maximum(np.frexp(np.arange(length + 1))[1] - 1, 0).astype(np.intp)
    return levels * length, levels * length - (1 << levels)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each ``min(values[start:end])`` using a sparse table; undefined for empty ranges."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    sizes = ends - starts
    for level in range(1, int(sizes.max(initial=0)).bit_length()):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    left, right = (
        offsets.take(sizes, mode="clip") for offsets in _table_offsets(len(values))
    )
    left += starts
    right += ends
    return np.minimum(table.take(left, mode="clip"), table.take(right, mode="clip"))


def _empty_suffixes(column: int, preceding: np.ndarray) -> np.ndarray:
    rows = np.zeros(len(preceding), SUFFIX_DTYPE)
    rows["symbol"], rows["string"], rows["column"] = (
        preceding,
        np.arange(len(rows)),
        column,
    )
    return rows


def _insert_suffixes(
    source: np.ndarray, target: np.ndarray, column: int, preceding: np.ndarray
) -> np.ndarray:
    """Return ``target`` with the suffixes starting at ``column`` inserted.

    ``source`` is the phase containing the suffixes that start at ``column + 1``.
    """
    symbols = source["symbol"].astype(np.uint8)
    sort_order = np.argsort(symbols, kind="stable")
    # The LF mapping gives the sorted position of each ``source`` suffix extended by one symbol.
    # Suffixes from previously processed columns are already in ``target``, in the same order.
    merged = source.view(np.uint64).take(sort_order, mode="clip").view(SUFFIX_DTYPE)
    num_empty = len(target) + len(preceding) - len(source)
    existing_idx = np.flatnonzero(merged["column"] != column + 1) if len(target) else []
    merged["symbol"], merged["column"] = (
        preceding.take(merged["string"], mode="clip"),
        column,
    )
    merged.view(np.uint64)[existing_idx] = target[num_empty:].view(np.uint64)

    # For adjacent suffixes with the same first symbol, LCP = 1 + the LCP of their source suffixes.
    first_symbols = symbols.take(sort_order, mode="clip")
    range_bounds = sort_order + 1
    source_lcp = _range_minima(source["lcp"], range_bounds[:-1], range_bounds[1:])
    merged["lcp"][1:] = (source_lcp + 1) * (first_symbols[1:] == first_symbols[:-1])
    merged["lcp"][:1] = 0
    # The LF mapping never produces empty suffixes; they sort first in the one phase that has them.
    return np.concatenate([target[:num_empty], merged]) if num_empty else merged


def sorted_suffixes(
    strings: np.ndarray, num_phases: int, temp_dir_uri: str
) -> Iterator[np.ndarray]:
    """Build the BWT of the rows of ``strings`` and yield each phase once it is complete.

    Phases are ``SUFFIX_DTYPE`` arrays, yielded from the highest down to 0. Equal suffixes are
    ordered by string index. Temporary files go to a unique directory under ``temp_dir_uri``, and
    only the phases needed for the current step are held in memory.
    """
    num_strings, width = strings.shape
    if max(num_strings, width) > MAX_DIMENSION:
        raise ValueError(
            f"A collection has at most {MAX_DIMENSION} strings and columns"
        )
    with _task_temp_dir(temp_dir_uri) as temp_fs:
        with temp_fs.open_output_stream("columns") as stream:
            _write(
                stream, np.vstack([strings.T[::-1], np.zeros(num_strings, np.uint8)])
            )
        temp_fs.open_output_stream("transform-0").close()
        with temp_fs.open_input_stream("columns") as columns_in:
            for sweep, first_column in enumerate(range(width, -1, -num_phases)):
                with (
                    temp_fs.open_input_stream(f"transform-{sweep}") as bwt_in,
                    temp_fs.open_output_stream(f"transform-{sweep + 1}") as bwt_out,
                ):
                    for column in range(
                        first_column, max(first_column - num_phases, -1), -1
                    ):
                        preceding = np.frombuffer(
                            columns_in.read(num_strings), np.uint8
                        )
                        target = np.frombuffer(
                            bwt_in.read(sweep * num_strings * SUFFIX_DTYPE.itemsize),
                            SUFFIX_DTYPE,
                        )
                        if column == width:
                            phase = _empty_suffixes(column, preceding)
                        else:
                            phase = _insert_suffixes(phase, target, column, preceding)
                        if column < num_phases:
                            yield phase
                        else:
                            _write(bwt_out, phase)
                temp_fs.delete_file(f"transform-{sweep}")
