"""Size-limited training sets for the text classifiers.

Spark samples the documents and converts their text to lists of feature indices. Only those lists
are collected to the driver, within the configured limits, for a sequential solver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    make_valid_utf8,
    size,
    xxhash64,
)

from ledgerpulse.llm.batches import to_list_array, map_batches
from ledgerpulse.llm.documents import doc_id, text
from ledgerpulse.llm.features import FeatureSet, HashedFeatures
from ledgerpulse.llm.workspace import Workspace


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for a training set whose rows are sampled by a seeded hash.

    The set has at most ``max_rows`` labelled documents. Fewer are used if their total number of
    nonzero features would exceed ``max_entries``.
    """

    max_rows: int = 30_000
    max_entries: int = 8_000_000
    seed: int = 0


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, config: SamplingConfig
) -> DataFrame:
    """Return sampled ``text`` and ``label`` rows with a pseudorandom sort key, ``draw``.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels other than 0 and 1 are ignored.
    If an id has several labels, the maximum is used. No text is shuffled.
    """
    seed = lit(config.seed)
    sampled_labels = (
        labels.select(doc_id(), col("label").try_cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64(seed, "doc_id"))
        .limit(config.max_rows)
    )
    texts = docs.select(doc_id(), make_valid_utf8(text()).alias("text"))
    joined = texts.join(broadcast(sampled_labels), "doc_id")
    return joined.select(
        xxhash64(seed, "doc_id", "text").alias("draw"), "label", "text"
    )


def get_feature_indices(
    features: FeatureSet | HashedFeatures, texts: pa.Array
) -> pa.ListArray:
    """Return the sorted column indices of the features present in each text."""
    rows, columns = features.indicators(texts)
    return to_list_array(
        np.searchsorted(rows, np.arange(len(texts) + 1)), columns.astype(np.int32)
    )


def collect_examples(
    texts: DataFrame,
    extract_features: Callable[[pa.Array], Sequence[pa.ListArray]],
    feature_cols: Sequence[str],
    config: SamplingConfig,
) -> pa.Table:
    """Collect ``label`` and the index lists from ``extract_features``, within ``config`` limits."""
    schema = ", ".join(
        ["draw long", "label int", *(f"{name} array<int>" for name in feature_cols)]
    )

    def featurise_batch(batch: pa.RecordBatch) -> list:
        return [batch["draw"], batch["label"], *extract_features(batch["text"])]

    with Workspace(texts.sparkSession) as workspace:
        examples = workspace.save(
            map_batches(texts, featurise_batch, schema).distinct()
        )
        num_entries = sum(greatest(size(name), lit(0)) for name in feature_cols).alias(
            "entries"
        )
        sizes = (
            examples.select("draw", num_entries)
            .orderBy("draw")
            .limit(config.max_rows)
            .toArrow()
        )
        selected_keys = sizes["draw"].filter(
            np.cumsum(sizes["entries"]) <= config.max_entries
        )
        within_limit = (
            col("draw") <= selected_keys[-1].as_py()
            if len(selected_keys)
            else lit(False)
        )
        return examples.filter(within_limit).toArrow().sort_by("draw")
