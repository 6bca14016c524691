"""Byte-pair encoding and decoding of a corpus using a memory-mapped lexicon of frequent words.

The most frequent words in the corpus are compiled with their token ids into a minimal transducer
that Spark distributes to every executor. Tasks look up each distinct word of a slice and fall back
to exact BPE merges on a miss, so the ids match the ``tokenizers`` library for any lexicon.

Null texts are treated as empty, malformed UTF-8 is read as U+FFFD, and special tokens in a text are
recognised but never added. Rows are processed independently, so document ids may be null or
duplicated. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from ledgerpulse.llm.batches import (
    blocks,
    get_text_buffer,
    find_chunk_boundaries,
    concat_lists,
    split_at_offsets,
    to_list_array,
    map_batches,
)
from ledgerpulse.llm.bpe_rules import BpeRules
from ledgerpulse.llm.documents import doc_id, text
from ledgerpulse.llm.frequent import get_top_words
from ledgerpulse.llm.transducer import Transducer, compile_transducer
from ledgerpulse.llm.workspace import Workspace
from ledgerpulse.sinks.folders import create_scratch_folder

_COUNTING_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Codec:
    """Broadcast tokenizer rules and the ``SparkFiles`` name of the compiled lexicon."""

    rules: Broadcast[BpeRules]
    lexicon_file: str


def _distribute_lexicon(spark: SparkSession, lexicon: bytes) -> str:
    """Distribute the lexicon to all current and future executors and return its file name."""
    filename = f"{uuid.uuid4().hex}.fst"
    spark.sparkContext.addFile(
        create_scratch_folder(spark, "lexicon").write(filename, lexicon)
    )
    return filename


def _select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(doc_id(), make_valid_utf8(text()).alias("text"), *extra_cols)


def _expand_indices(table: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each list of ``indices``, look up and concatenate the matching lists in ``table``."""
    return concat_lists(table.take(indices.values), indices.offsets.to_numpy())


def _words(texts: pa.Array, rules: BpeRules) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words in ``texts`` and each text as a list of indices into them.

    Texts are chunked first, so that only distinct chunks are normalised and pre-tokenized.
    """
    data, offsets = get_text_buffer(texts)
    boundaries = find_chunk_boundaries(data, offsets)
    chunks = split_at_offsets(data, boundaries).dictionary_encode()
    chunk_words = rules.split(chunks.dictionary.cast(pa.large_string()))
    words = chunk_words.values.dictionary_encode()
    word_indices_by_chunk = to_list_array(chunk_words.offsets, words.indices)
    chunk_indices_by_text = to_list_array(
        np.searchsorted(boundaries, offsets), chunks.indices
    )
    return words.dictionary, _expand_indices(
        word_indices_by_chunk, chunk_indices_by_text
    )


def _encode_pieces(texts: pa.Array, codec: Codec) -> pa.ListArray:
    rules = codec.rules.value
    words, word_indices = _words(texts, rules)
    in_lexicon, lexicon_ids = Transducer(SparkFiles.get(codec.lexicon_file)).translate(
        words
    )
    token_ids = pa.concat_arrays([lexicon_ids, rules.merge(words.filter(~in_lexicon))])
    positions = (
        np.where(
            in_lexicon, np.cumsum(in_lexicon), len(lexicon_ids) + np.cumsum(~in_lexicon)
        )
        - 1
    )
    return _expand_indices(token_ids.take(positions), word_indices)


def _encode_texts(texts: pa.Array, codec: Codec) -> pa.ListArray:
    row_indices, token_ids = zip(
        *(
            (indices, _encode_pieces(segments, codec))
            for indices, segments in blocks(texts)
        )
    )
    segment_offsets = np.searchsorted(
        np.concatenate(row_indices), np.arange(len(texts) + 1)
    )
    return concat_lists(pa.concat_arrays(token_ids), segment_offsets)


def build_codec(
    docs: DataFrame, tokenizer_path: str, lexicon_size: int = 1 << 17
) -> Codec:
    """Build a codec whose lexicon holds the ``lexicon_size`` most frequent words in ``docs``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file for a byte-level BPE and must be readable from
    the driver. The codec encodes any text exactly, but is fastest on texts similar to ``docs``.
    """
    spark = docs.sparkSession
    rules = BpeRules(Path(tokenizer_path).read_text(encoding="utf-8"))
    broadcast_rules = spark.sparkContext.broadcast(rules)

    def count_block_words(segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words, word_indices = _words(segments, broadcast_rules.value)
        return words, np.bincount(word_indices.values.to_numpy(), minlength=len(words))

    def count_batch_words(batch: pa.RecordBatch) -> list:
        text_blocks = blocks(batch["text"], _COUNTING_BATCH_BYTES)
        words, counts = zip(
            *(count_block_words(segments) for _, segments in text_blocks)
        )
        return [pa.concat_arrays(words), np.concatenate(counts)]

    partial_counts = map_batches(
        _select_texts(docs),
        count_batch_words,
        "word binary, n long",
        budget=_COUNTING_BATCH_BYTES,
    )
    word_counts = (
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("count"))
        .filter("count > 1")
    )
    with Workspace(spark) as workspace:
        top_words = get_top_words(workspace.save(word_counts), lexicon_size)[
            "word"
        ].combine_chunks()
    entries = dict(
        zip(top_words.to_pylist(), map(tuple, rules.merge(top_words).to_pylist()))
    )
    entries |= {word: (token_id,) for word, token_id in rules.special_words.items()}
    return Codec(
        broadcast_rules, _distribute_lexicon(spark, compile_transducer(entries))
    )


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode the full text of every row, returning ``doc_id`` and the token ``ids``."""

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], _encode_texts(batch["text"], codec)]

    return map_batches(_select_texts(docs), encode_batch, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode the token ``ids`` of every row, returning ``doc_id`` and ``text``.

    Null and unknown ids are skipped. If the tokenizer has no decoder, tokens are joined by spaces.
    """

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], codec.rules.value.decode(batch["ids"])]

    ids_df = encoded_df.select(doc_id(), "ids")
    return map_batches(ids_df, decode_batch, "doc_id long, text string", sized_by="ids")


def round_trip(
    docs: DataFrame, codec: Codec, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Encode and decode in one pass: ``doc_id``, ``n_tokens``, ``packed_ids`` and ``decoded``.

    Token ids are packed as little-endian unsigned 32-bit integers, the format training jobs read.
    The columns in ``passthrough_cols`` are appended unchanged.
    """

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        token_ids = _encode_texts(batch["text"], codec)
        packed_ids = token_ids.values.to_numpy().astype("<u4").view(np.uint8)
        return [
            batch["doc_id"],
            token_ids.value_lengths(),
            split_at_offsets(packed_ids, token_ids.offsets.to_numpy() * np.int64(4)),
            codec.rules.value.decode(token_ids),
            *(batch[name] for name in passthrough_cols),
        ]

    schema = "doc_id long, n_tokens long, packed_ids binary, decoded string"
    schema += "".join(
        f", `{name}` {dtype}" for name, dtype in docs.select(*passthrough_cols).dtypes
    )
    return map_batches(_select_texts(docs, *passthrough_cols), round_trip_batch, schema)
