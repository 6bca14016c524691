"""Detection and collapsing of consecutively repeated word sequences.

A *run* is a maximal word sequence that contains its smallest period several times. Some rotation of
every run's period is a Lyndon word that extends from its start to the next smaller suffix, under
either the symbol order or its reverse (Bannai et al.). Each word position therefore yields two
candidate roots. Suffix trees of the text and the reversed text extend each candidate forwards and
backwards in constant time, which finds all runs of all periods exactly.

Texts are processed independently, so there is no shuffle and a failed task can simply be retried.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from ledgerpulse.llm.batches import (
    sizes_to_offsets,
    get_text_buffer,
    extract_ranges,
    to_list_array,
    map_batches,
    owners,
    find_word_ranges,
)
from ledgerpulse.llm.documents import doc_id, text
from ledgerpulse.llm.suffix_trees import RangeMinimumTable, SuffixForest

_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = (
    "doc_id long, n_words long, n_dropped long, "
    "runs array<struct<start long, length long, period long>>, collapsed binary"
)


@dataclass(frozen=True)
class RepetitionConfig:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` repetitions of the period.

    ``tree_words`` is the approximate word count per suffix tree batch; it does not affect results.
    """

    min_words: int = 6
    min_repeats: int = 4
    tree_words: int = 1 << 15

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run repeats its period at least twice")


def _find_lyndon_roots(forest: SuffixForest) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each position's longest Lyndon word, under both orders."""
    is_rising = np.diff(forest.ranks) > 0
    starts = [np.arange(len(is_rising), dtype=np.int32)]
    lengths = [np.ones(len(is_rising), np.int32)]
    # Under one of the two orders the adjacent suffix is smaller, which gives the one-word roots.
    for ranks, is_longer in ((forest.ranks, is_rising), (-forest.ranks, ~is_rising)):
        starts.append(starts[0][is_longer])
        lengths.append(
            RangeMinimumTable(ranks, forest.longest).next_smaller(starts[-1])
            - starts[-1]
        )
    return np.concatenate(starts), np.concatenate(lengths)


def _extend_roots_forward(
    symbols: np.ndarray, offsets: np.ndarray, config: RepetitionConfig
) -> list:
    """Return the text index, distance to text end, period and forward length of each viable root.

    A root is viable if it extends far enough forwards. Each run is reported by its first root, so
    less than one period of the run precedes that root.
    """
    forest = SuffixForest(symbols, offsets)
    root, period = _find_lyndon_roots(forest)
    text_end = np.repeat(forest.starts[1:].astype(np.int32) - 1, np.diff(forest.starts))
    fits_in_text = period <= (text_end[root] - root) // (config.min_repeats - 1)
    root = root[fits_in_text]
    period = period[fits_in_text]
    forward_len = period + forest.common_extension(root, root + period)
    is_viable = period <= forward_len // (config.min_repeats - 1)
    root = root[is_viable]
    period = period[is_viable]
    forward_len = forward_len[is_viable]
    return [
        np.searchsorted(forest.starts, root, "right") - 1,
        text_end[root] - root,
        period,
        forward_len,
    ]


def _find_segment_runs(
    symbols: np.ndarray, offsets: np.ndarray, config: RepetitionConfig
) -> np.ndarray:
    """Return (start in ``symbols``, length, period) rows for the texts delimited by ``offsets``."""
    text_idx, dist_to_end, period, forward_len = _extend_roots_forward(
        symbols, offsets, config
    )

    # Build reversed suffix trees only for texts that still have candidate roots.
    sizes = np.diff(offsets)
    has_roots = np.bincount(text_idx, minlength=len(sizes)) > 0
    rev_symbols = symbols[np.repeat(has_roots, sizes)][::-1]
    rev_forest = SuffixForest(rev_symbols, sizes_to_offsets(sizes[has_roots][::-1]))
    rev_root = (
        rev_forest.starts[has_roots.sum() - np.cumsum(has_roots)[text_idx]]
        + dist_to_end
    )
    backward_len = rev_forest.common_extension(rev_root, rev_root - period)

    length = backward_len + forward_len
    is_long_enough = (length >= config.min_words) & (
        length // period >= config.min_repeats
    )
    runs = np.column_stack(
        [offsets[text_idx + 1] - dist_to_end - backward_len, length, period]
    )
    return runs[is_long_enough & (backward_len < period)]


def _split_independent_segments(
    symbols: np.ndarray, offsets: np.ndarray, config: RepetitionConfig
) -> np.ndarray:
    """Return the text offsets, with extra split points in long texts where no run crosses.

    In a run of three or more periods every bigram recurs, so it is safe to split at unique bigrams.
    """
    splits = [offsets]
    for i in np.flatnonzero(
        (np.diff(offsets) > config.tree_words) & (config.min_repeats > 2)
    ):
        words = symbols[offsets[i] : offsets[i + 1]].astype(np.int64)
        _, first_idx, counts = np.unique(
            words[:-1] << 32 | words[1:], True, return_counts=True
        )
        positions = np.sort(first_idx[counts == 1]) + 1
        splits.append(
            offsets[i]
            + positions[np.diff(positions // config.tree_words, prepend=0) > 0]
        )
    return np.unique(np.concatenate(splits))


def find_all_runs(
    symbols: np.ndarray, offsets: np.ndarray, config: RepetitionConfig
) -> np.ndarray:
    """Find all runs in the texts delimited by ``offsets``.

    Returns (start in ``symbols``, length, period) rows, sorted by start and then by period.
    """
    segment_offsets = _split_independent_segments(symbols, offsets, config)
    batch_starts = np.flatnonzero(
        np.diff(segment_offsets[:-1] // config.tree_words, prepend=-1)
    )
    results = [np.empty((0, 3), np.int64)]
    for start, end in pairwise([*batch_starts.tolist(), len(segment_offsets) - 1]):
        batch_offsets = segment_offsets[start : end + 1]
        base = segment_offsets[start]
        results.append(
            _find_segment_runs(
                symbols[base : batch_offsets[-1]], batch_offsets - base, config
            )
            + [base, 0, 0]
        )
    runs = np.concatenate(results)
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _summarise_runs(batch: pa.RecordBatch, config: RepetitionConfig) -> list:
    data, offsets = get_text_buffer(batch["text"])
    word_ranges = find_word_ranges(data, offsets)
    words = extract_ranges(data, word_ranges)
    word_offsets = word_ranges.first
    symbols = words.dictionary_encode().indices.to_numpy()
    start, length, period = find_all_runs(symbols, word_offsets, config).T

    drop_starts, drop_ends = (
        np.bincount(start + n, minlength=len(words) + 1) for n in (period, length)
    )
    is_kept = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    kept_offsets = sizes_to_offsets(is_kept)[word_offsets]
    run_offsets = np.searchsorted(start, word_offsets)
    runs = [start - word_offsets[owners(run_offsets)], length, period]
    return [
        batch["doc_id"],
        np.diff(word_offsets),
        np.diff(word_offsets - kept_offsets),
        to_list_array(run_offsets, pa.StructArray.from_arrays(runs, _RUN_FIELDS)),
        pc.binary_join(
            to_list_array(kept_offsets, words.filter(is_kept).cast(pa.binary())), b" "
        ),
    ]


def find_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and ``collapsed`` text for each row.

    Words are split on ASCII whitespace and compared byte by byte. Each run has a ``start`` (the
    index of its first word), a ``length`` and a ``period``. Runs may overlap and are sorted by
    start and then by period. ``collapsed`` drops every word after the first period of any run that
    contains it, and joins the remaining words with single spaces.

    Null and empty texts have no runs and collapse to an empty string. Very long texts are searched
    in full, in segments that no run crosses; a segment's suffix trees use 200 to 400 bytes per
    word. Rows are processed independently, so ids may be null or duplicated. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = docs.select(doc_id(), text().cast("binary").alias("text"))
    summaries = map_batches(
        texts, lambda batch: _summarise_runs(batch, config), _SCHEMA
    )
    return summaries.withColumn("collapsed", col("collapsed").cast("string"))


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if there are none."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_higher_ratio, run).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_ratio)
