"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return rows of ``docs`` with every column preserved, regardless of name; mixing adds
or replaces ``epoch`` and ``position``. Null texts are treated as empty, texts are never truncated,
and empty input produces empty output.

A trainer reads the result ordered by ``position``, so that every contiguous range follows the
mixture weights. The command line entry point writes it in that order.

Run it with ``spark-submit corpus_pipeline.py <folder of tables> <output folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.llm import exact_dedup, mixing, queries, simhash, toxicity
from ledgerpulse.llm.workspace import Workspace, with_small_batches
from ledgerpulse.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in ``sf_dir``.

    Scores depend only on the text, so null ids and duplicate rows have no effect. Empty texts
    score lowest.
    """
    return with_small_batches(
        toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicates.

    Texts without words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources by downsampling and upsampling, preserving the total size.

    Null is treated as a separate source, and texts without words are dropped.
    """
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids and their digests for every row, including duplicates and null ids.

    The ``source``, ``epoch`` and ``position`` columns are passed through when present.
    """
    passthrough_cols = [
        name for name in ("source", "epoch", "position") if name in docs.columns
    ]
    return with_small_batches(queries.encode_documents(docs, carried=passthrough_cols))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and deleted once the
    next stage has consumed it. The final output is kept for the lifetime of the application.
    """
    docs = queries.read_documents(spark, sf_dir)
    previous_workspace = Workspace(spark)
    for _, stage in STAGES:
        workspace = Workspace(spark)
        with previous_workspace:
            docs = workspace.save(stage(spark, docs, sf_dir))
        previous_workspace = workspace
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    encoded = run(build_session("corpus-pipeline"), arguments.tables)
    encoded.orderBy("position").write.parquet(arguments.output)
