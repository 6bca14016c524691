"""Exact token counts for every prefix of every text, for truncation and token budgeting.

``compute_prefix_counts`` tokenises once. With its result stored, a text's token count, its
truncation point for a context window and the cap that fits a corpus into a token budget are all
lookups in plain Spark SQL.

A longer prefix can have fewer tokens than a shorter one, because a whole word often encodes to fewer
tokens than a partial one. Truncating token ids is therefore not the same as truncating text, and
these counts reflect what the truncated text actually encodes to.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    least,
    left,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    reverse,
    size,
    transform,
    when,
)

from ledgerpulse.llm.batches import map_batches
from ledgerpulse.llm.documents import doc_id, text
from ledgerpulse.llm.prefix_counts import PrefixCounter
from ledgerpulse.llm.workspace import Workspace

_BATCH_BYTES = 4 << 20
_CAPS_PER_PASS = 256
_SCHEMA = "doc_id long, n_bytes long, text string, prefix_tokens array<int>"


@lru_cache(maxsize=1)
def _get_prefix_counter(tokenizer_json: str) -> PrefixCounter:
    """Return one counter per worker, so that the worker's tasks share its word cache."""
    return PrefixCounter(tokenizer_json)


def compute_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``text``, ``prefix_tokens`` and ``n_tokens`` for each row.

    Entry ``k`` (1-based) of ``prefix_tokens`` is the token count of the first ``k`` characters of
    ``text``. If the tokenizer applies NFC normalisation, ``text`` is normalised too, which does not
    change its tokens; ``n_bytes`` is the size before normalisation. ``tokenizer_path`` is the
    ``tokenizers`` JSON file of a byte-level BPE and must be readable by the driver. Special tokens
    in a text count as one token each, and none are added.

    Null and empty texts have no tokens, malformed UTF-8 is replaced with U+FFFD, and very long texts
    are counted in full, block by block. Rows are processed independently, so ids may be null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _get_prefix_counter(tokenizer_json)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["n_bytes"],
            *_get_prefix_counter(tokenizer_bc.value).tables(batch["text"]),
        ]

    n_bytes = octet_length(text()).cast("long").alias("n_bytes")
    texts = docs.select(doc_id(), n_bytes, make_valid_utf8(text()).alias("text"))
    prefix_counts = map_batches(texts, count_batch, _SCHEMA, budget=_BATCH_BYTES)
    return prefix_counts.withColumn("n_tokens", tokens_in_prefix(size("prefix_tokens")))


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if shorter.

    Applies to the output of ``compute_prefix_counts``.
    """
    last_index = least(lit(n_chars), size("prefix_tokens")).cast("int") - 1
    return coalesce(get("prefix_tokens", last_index), lit(0)).cast("long")


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``max_tokens`` tokens.

    Applies to the output of ``compute_prefix_counts``.
    """
    limit = lit(max_tokens)
    text_length = size("prefix_tokens")
    pos_from_end = array_position(
        reverse(transform("prefix_tokens", lambda n: n <= limit)), True
    )
    prefix_length = coalesce(text_length + 1 - nullif(pos_from_end, lit(0)), lit(0))
    return (
        when(col("n_tokens") <= limit, text_length).otherwise(prefix_length).cast("int")
    )


def truncate(prefix_counts: DataFrame, max_tokens: Column | int) -> DataFrame:
    """Truncate each ``compute_prefix_counts`` row to its longest prefix within ``max_tokens``."""
    prefix_length = col("kept_characters")
    truncated = prefix_counts.withColumn(
        "kept_characters", max_prefix_length(max_tokens)
    ).withColumns(
        {
            "text": left("text", prefix_length),
            "prefix_tokens": F.slice("prefix_tokens", 1, prefix_length),
            "n_tokens": tokens_in_prefix(prefix_length),
        }
    )
    return truncated.withColumn("n_bytes", octet_length("text").cast("long")).drop(
        "kept_characters"
    )


def find_token_cap(prefix_counts: DataFrame, budget_tokens: int) -> int:
    """Find the largest per-text token cap that keeps the corpus within ``budget_tokens``.

    If the corpus already fits, returns the token count of its longest text. Only ``n_tokens`` is
    read, in a single scan; the search runs on a histogram of token counts.
    """
    with Workspace(prefix_counts.sparkSession) as workspace:
        histogram = workspace.save(prefix_counts.groupBy("n_tokens").count())
        low, high = 0, histogram.agg(F.max("n_tokens")).first()[0] or 0
        while low < high:
            stride = -(-(high - low) // _CAPS_PER_PASS)
            caps = expr(
                f"explode(sequence({low + stride}L, {high}L, {stride}L)) AS cap"
            )
            total_tokens = F.sum(least("n_tokens", "cap") * col("count")).alias("used")
            totals_by_cap = histogram.select("*", caps).groupBy("cap").agg(total_tokens)
            low += stride * totals_by_cap.filter(col("used") <= budget_tokens).count()
            high = min(high, low + stride - 1)
        return low
