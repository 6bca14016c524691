"""Top-k most frequent words of a vocabulary too large to sort on a single machine."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, length, log2

MAX_WORD_BYTES = 64


def get_top_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words with their counts, most frequent first.

    ``word_counts`` is a materialised table of ``word`` and ``count``. Only words of 1 to
    ``MAX_WORD_BYTES`` bytes qualify, which bounds the result size. Rare words are first pruned
    using a histogram; otherwise every partition would contribute ``limit`` candidates.
    """
    words = word_counts.filter(length("word").between(1, MAX_WORD_BYTES))
    histogram = (
        words.groupBy(floor(4 * log2("count")))
        .agg(F.min("count"), count("*"))
        .collect()
    )
    min_count, num_candidates = 0, 0
    for _, min_count, bucket_size in sorted(histogram, reverse=True):
        num_candidates += bucket_size
        if num_candidates >= limit:
            break
    candidates = words.filter(col("count") >= min_count)
    return candidates.orderBy(desc("count"), "word").limit(limit).toArrow()
