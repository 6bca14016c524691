"""Deduplication of lines, paragraphs and passages by hashing normalised units.

Texts are split into units, each unit's words are normalised and hashed, and the digests are grouped
across the corpus. The first occurrence of each digest by rank is kept and the rest are removed.
Only digests and offsets are grouped; a final join matches the removal spans to their texts.

A passage pasted into the middle of a line changes that line's digest. To detect such duplicates,
units of about half the passage length are also hashed, starting at content-defined positions
(winnowing, Schleimer et al.). Every duplicate passage contains at least one of them.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerpulse.llm.batches import (
    ByteRanges,
    blocks,
    get_text_buffer,
    extract_ranges,
    map_batches,
    owners,
    sliding_argmin,
    find_word_ranges,
)
from ledgerpulse.llm.documents import DOC_KEY, doc_id, doc_key, text
from ledgerpulse.llm.spans import remove_spans
from ledgerpulse.llm.workspace import Workspace
from ledgerpulse.operators.joins import salted_join

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_UNIT_SCHEMA = "key_id long, key_hash long, rank long, start int, end int, digest_high long, digest_low long"
_MAX_RANK = 2**63 - 1
_PASSAGES_PER_BLOCK = 1 << 18


@dataclass(frozen=True)
class DedupUnitConfig:
    """Settings that define the units of deduplication.

    Units are lines, or paragraphs separated by blank lines if ``paragraphs`` is set, with at least
    ``min_words`` words. A duplicate passage of ``passage_words`` or more words is removed wherever
    it occurs, leaving less than half that length at either end. Short and blank lines are removed
    only inside such a passage. Set ``passage_words`` to None to match only lines or paragraphs.
    """

    paragraphs: bool = False
    min_words: int = 1
    passage_words: int | None = 50


def _normalise_word(word: bytes) -> bytes:
    if word.isascii():
        return word.lower()
    normalised = unicodedata.normalize(
        "NFKC", word.decode(errors="surrogateescape")
    ).casefold()
    return normalised.encode(errors="surrogateescape")


def _hash_words(texts: pa.Array) -> tuple[ByteRanges, np.ndarray]:
    """Return each word's byte range in the text buffer and the hash of its normalised form."""
    parts, base = [], 0
    for _, pieces in blocks(texts):
        data, offsets = get_text_buffer(pieces)
        words = find_word_ranges(data, offsets)
        encoded = extract_ranges(data, words).dictionary_encode()
        normalised = map(
            _normalise_word, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, normalised), np.uint64)
        ranges = ((positions + base).astype(np.uint32) for positions in words[:2])
        parts.append((*ranges, hashes[encoded.indices.to_numpy()]))
        base += len(data)
    starts, ends, hashes = map(np.concatenate, zip(*parts))
    word_offsets = np.searchsorted(starts, get_text_buffer(texts)[1].astype(np.uint32))
    return ByteRanges(starts, ends, word_offsets), hashes


def _get_text_indices(words: ByteRanges, word_idx: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, word_idx, "right") - 1


def _find_line_spans(
    data: np.ndarray, offsets: np.ndarray, words: ByteRanges, config: DedupUnitConfig
) -> np.ndarray:
    """Return (start word, end word, start byte, end byte) rows. Bytes include the line break."""
    min_newlines = 2 if config.paragraphs else 1
    newlines = np.flatnonzero(data == 0x0A)
    next_words = np.searchsorted(words.starts, newlines.astype(np.uint32))
    next_words, newline_counts = np.unique(next_words, return_counts=True)
    boundaries = np.union1d(next_words[newline_counts >= min_newlines], words.first)
    start, end = boundaries[:-1], boundaries[1:]
    line_starts = np.concatenate([[0], newlines + 1, [len(data)] * min_newlines])
    first_line, last_line = np.searchsorted(newlines, words.starts[[start, end - 1]])
    text_idx = _get_text_indices(words, start)
    start_byte = np.maximum(line_starts[first_line], offsets[text_idx])
    end_byte = np.minimum(line_starts[last_line + min_newlines], offsets[text_idx + 1])
    return np.column_stack([start, end, start_byte, end_byte])[
        end - start >= config.min_words
    ]


def _find_passage_spans(
    words: ByteRanges, hashes: np.ndarray, passage_words: int
) -> np.ndarray:
    """Winnow each passage window to one half-length span, in the ``_find_line_spans`` format."""
    length = passage_words // 2 + 1
    span_starts = [np.empty(0, np.int64)]
    for base in range(0, len(hashes) - passage_words + 1, _PASSAGES_PER_BLOCK):
        block = hashes[base : base + _PASSAGES_PER_BLOCK + passage_words - 1]
        n_passages = len(block) - passage_words + 1
        span_hashes = block + np.roll(block, 1 - length) * np.uint64(0x9E3779B97F4A7C15)
        selected = sliding_argmin(span_hashes, passage_words - length + 1)[:n_passages]
        text_idx = owners(np.clip(words.first, base, base + len(block)))
        selected = selected[text_idx[:n_passages] == text_idx[passage_words - 1 :]]
        span_starts.append(base + selected[np.diff(selected, prepend=-1) > 0])
    start = np.unique(np.concatenate(span_starts))
    end = start + length
    return np.column_stack([start, end, words.starts[start], words.ends[end - 1]])


def _hash_units(batch: pa.RecordBatch, config: DedupUnitConfig) -> list:
    data, offsets = get_text_buffer(batch["text"])
    words, hashes = _hash_words(batch["text"])
    spans = _find_line_spans(data, offsets, words, config)
    if config.passage_words:
        spans = np.concatenate(
            [spans, _find_passage_spans(words, hashes, config.passage_words)]
        )
    start_word, end_word, start_byte, end_byte = spans.T
    hash_buffer, digests = hashes.data, bytearray()
    for start, stop in zip(start_word.data, end_word.data):
        digests += xxh3_128_digest(hash_buffer[start:stop])
    digests = np.frombuffer(digests, np.int64)
    text_idx = _get_text_indices(words, start_word)
    return [
        *(batch[name].take(text_idx) for name in (*DOC_KEY, "rank")),
        start_byte - offsets[text_idx],
        end_byte - offsets[text_idx],
        digests[0::2],
        digests[1::2],
    ]


def remove_repeated_units(
    docs: DataFrame,
    config: DedupUnitConfig = DedupUnitConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Return every row of ``docs`` with duplicate units removed from its ``text``.

    Adds ``removed_spans``, as half-open offsets into the original UTF-8 bytes, and their total as
    ``n_removed``. Matching ignores case, spacing and Unicode compatibility forms. The occurrence
    with the smallest integer ``rank`` is kept (defaults to the id; nulls last). Ties are broken by
    smallest id, then by position in the text.

    A null text is returned as empty, and very long texts are hashed in blocks. Rows with the same
    id and text count as one document and get the same removals; different texts with the same id
    are ranked in an arbitrary but deterministic order. Other columns pass through, except those in
    ``spans.REMOVAL_COLUMNS``, which are overwritten. Empty input returns no rows.
    """
    rank = coalesce((doc_id() if rank is None else rank).cast("long"), lit(_MAX_RANK))
    texts = docs.select(
        *doc_key(), rank.alias("rank"), text().cast("binary").alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        units = workspace.save(
            map_batches(texts, lambda batch: _hash_units(batch, config), _UNIT_SCHEMA)
        )
        first_occurrence = F.min(struct("rank", *DOC_KEY, "start", "end")).alias(
            "first"
        )
        duplicates = workspace.save(
            units.groupBy(_DIGEST_COLUMNS)
            .agg(first_occurrence, count("*").alias("n"))
            .filter("n > 1")
        )
        # In periodic text a duplicate can overlap the first occurrence, which must stay intact.
        is_same_doc = expr("key_id = first.key_id AND key_hash = first.key_hash")
        spans = (
            salted_join(
                units,
                duplicates,
                _DIGEST_COLUMNS,
                spread_by=[*DOC_KEY, "start"],
                size="n",
            )
            .withColumn("start", greatest("start", when(is_same_doc, col("first.end"))))
            .filter("start < end")
        )
        deduplicated = remove_spans(docs, spans)
    return deduplicated.withColumn("text", col("kept_bytes").cast("string")).drop(
        "kept_bytes"
    )
