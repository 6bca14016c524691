"""Predefined corpus queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``source``),
``labels`` (``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from ledgerpulse.llm import (
    bpe,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    periodic_runs,
    quality,
    simhash,
    suffix_dedup,
    token_counts,
    top_k,
    toxicity,
)
from ledgerpulse.llm.documents import text
from ledgerpulse.operators.slicing import estimate_input_bytes

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 256 << 10
_TASKS_PER_ROW_GROUP = 8

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id,
       score
FROM scored
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file so it is not processed by one task.

    Query results do not depend on file layout or partitioning.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_bytes = estimate_input_bytes(docs)
    if input_bytes < _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1:
        return docs.repartition(
            min(input_bytes // _MIN_TASK_BYTES + 1, _TASKS_PER_ROW_GROUP)
        )
    return docs


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mixture with rebalanced sources."""
    return mixing.build_mixture_schedule(read_documents(spark, sf_dir))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(7, 2)
    model = language_model.fit(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def texts_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines and passages seen in earlier documents, and report the removed spans."""
    deduplicated = line_dedup.remove_repeated_units(read_documents(spark, sf_dir))
    longest_span_sql = "coalesce(array_max(transform(removed_spans, span -> span.end - span.start)), 0)"
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "n_removed",
        f"{longest_span_sql} AS longest_removed",
        "removed_spans",
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(read_documents(spark, sf_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the end-of-word tokenizer in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Run ``bpe.round_trip`` with the end-of-word tokenizer and hash the ids and decoded texts."""
    codec = bpe.build_codec(docs, tokenizer_path(tokenizer_dir))
    return bpe.round_trip(docs, codec, carried).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
        *carried,
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_documents(read_documents(spark, sf_dir)).drop("packed_ids")


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on three quarters of the labelled documents."""
    labels = _read_training_labels(spark, sf_dir, "toxic", _in_fold(4, 2))
    return toxicity.fit(read_documents(spark, sf_dir), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out."""
    scored = toxicity.score(
        read_documents(spark, sf_dir), toxicity_model(spark, sf_dir)
    )
    return _select_predictions(scored, _in_fold(4, 2), toxicity.THRESHOLD)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is a multiple of 50.

    Neighbours are ranked by quantised dot product and exclude the query itself.
    """
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", top_k.quantise(col("embedding")).alias("vector")
    )
    return top_k.top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the id retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, sf_dir))


def long_repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining bytes.

    The last two columns also cover repeats too short to be removed: the number of bytes in
    repeated 200-byte substrings, and the longest span of such bytes.
    """
    span_lengths_sql = (
        "transform(repeated_spans, span -> bigint(span.end - span.start))"
    )
    return suffix_dedup.remove_repeats(read_documents(spark, sf_dir)).select(
        "doc_id",
        octet_length(text()).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        expr(
            f"aggregate({span_lengths_sql}, 0L, (total, size) -> total + size) AS n_repeated"
        ),
        expr(f"coalesce(array_max({span_lengths_sql}), 0) AS longest_repeated"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of high quality and whether its label was held out."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(5, 0)
    model = quality.fit(docs, _read_training_labels(spark, sf_dir, "quality", held_out))
    return _select_predictions(quality.score(docs, model), held_out, quality.THRESHOLD)


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, strongest run, and digests of its runs and collapsed text."""
    docs_with_runs = periodic_runs.find_runs(docs)
    run_lines_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return docs_with_runs.withColumn(
        "best", periodic_runs.strongest_run(col("runs"))
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and how many characters fit the context window."""
    return token_counts.compute_prefix_counts(
        read_documents(spark, sf_dir), tokenizer_path()
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length(CONTEXT_TOKENS).alias("chars_within_limit"),
    )
