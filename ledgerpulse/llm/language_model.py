"""Document scoring with a log-bilinear neural language model trained on the whole corpus.

A text is tokenised into its ASCII-lowercased words followed by one end token. The number of
distinct words is unbounded, so the network predicts *units*: the end token, an individual common
word, or a class of all other words with the same suffix. A class distributes its probability over
its words and one unknown word using add-one smoothed counts. The result is a normalised
distribution over every word in the corpus.

Word counts stay in a DataFrame. Only the most frequent words are broadcast; the rest are joined.

For training, texts are encoded as units once and hash-partitioned into fixed-size *shards*. Each
shard trains a copy of the network in a fixed order with its own seed, and the copies are averaged.
Results therefore do not depend on file layout, partitioning or core count, and a larger corpus
produces more shards rather than smaller ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    substring,
    xxhash64,
)

from ledgerpulse.llm.batches import (
    ByteRanges,
    blocks,
    sizes_to_offsets,
    get_text_buffer,
    extract_ranges,
    split_at_offsets,
    to_list_array,
    map_batches,
    owners,
    find_word_ranges,
)
from ledgerpulse.llm.documents import doc_id, text
from ledgerpulse.llm.frequent import get_top_words
from ledgerpulse.llm.log_bilinear import LogBilinear
from ledgerpulse.llm.workspace import Workspace, materialise
from ledgerpulse.operators.joins import salted_join

END = 0
"""The end-of-text unit, also used to pad the context at the start. Maps to the empty word."""

_SUFFIX_BYTES = 3
_STATE_CHUNK_SIZE = 1024
_MAX_TRAINING_TASKS = 1 << 15
_PASSAGE_TOKENS = 1 << 12
_BLOCK_TOKENS = 1 << 18
_COUNTING_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Up to ``common_words`` words and ``endings`` suffixes get their own unit, provided they occur at
    least ``min_count`` times. Each epoch splits the corpus into ``shares`` training rounds. Within
    a round, shards of about ``shard_tokens`` tokens are trained in parallel and then averaged.
    ``listed_words`` caps the number of broadcast word counts and does not affect results.
    """

    common_words: int = 1023
    endings: int = 1023
    min_count: int = 8
    dimensions: int = 16
    noise_samples: int = 16
    learning_rate: float = 0.1
    steps_per_block: int = 100
    epochs: int = 1
    shares: int = 3
    shard_tokens: int = 1 << 20
    listed_words: int = 1 << 17
    seed: int = 0


class Tokens(NamedTuple):
    """A tokenised batch of texts, including end tokens. Text ``n`` spans ``first[n]:first[n + 1]``.

    ``listed`` holds each token's vocabulary index, or -1 for unlisted words and -2 for end tokens.
    """

    first: np.ndarray
    units: np.ndarray
    listed: np.ndarray
    unlisted_words: pa.Array

    @property
    def trigrams(self) -> np.ndarray:
        return _trigrams(np.pad(self.units, (2, 0), constant_values=END))


def _trigrams(units: np.ndarray) -> np.ndarray:
    """Return one trigram column per unit after the first two, resetting context between texts."""
    previous = units[1:-1]
    return np.stack(
        [np.where(previous == END, previous, units[:-2]), previous, units[2:]]
    )


def _words(pieces: pa.Array) -> tuple[ByteRanges, pa.Array]:
    data, offsets = get_text_buffer(pc.ascii_lower(pieces.view(pa.large_string())))
    word_ranges = find_word_ranges(data, offsets)
    return word_ranges, extract_ranges(data, word_ranges)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``words`` and their ``counts``. The first ``common`` have their own unit.

    ``mass`` holds, for each unit, the total add-one smoothed count of the words it represents.
    """

    words: pa.Array
    counts: np.ndarray
    common: int
    endings: pa.Array
    mass: np.ndarray

    @property
    def unit_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.mass))

    def _look_up(self, rows: np.ndarray, pieces: pa.Array) -> tuple:
        ranges, words = _words(pieces)
        word_ids = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        rare_idx = np.flatnonzero((word_ids < 0) | (word_ids >= self.common))
        suffix_ids = pc.index_in(
            pc.binary_slice(words.take(rare_idx), -_SUFFIX_BYTES), self.endings
        )
        units = word_ids + 1
        units[rare_idx] = (
            1 + self.common + suffix_ids.fill_null(len(self.endings)).to_numpy()
        )
        unlisted_words = words.filter(word_ids < 0).cast(pa.binary())
        return (
            rows,
            np.diff(ranges.first),
            units.astype(self.unit_type),
            word_ids,
            unlisted_words,
        )

    def tokenise(self, texts: pa.Array) -> Tokens:
        *parts, unlisted_words = zip(
            *(self._look_up(*block) for block in blocks(texts))
        )
        rows, sizes, units, word_ids = map(np.concatenate, parts)
        end_offsets = sizes_to_offsets(sizes)[
            np.searchsorted(rows, np.arange(len(texts)), "right")
        ]
        return Tokens(
            np.append(0, end_offsets) + np.arange(len(texts) + 1),
            np.insert(units, end_offsets, END),
            np.insert(word_ids, end_offsets, -2),
            pa.concat_arrays(unlisted_words),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the (``word``, ``count``) table of its training tokens."""

    word_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    network: LogBilinear


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list:
        parts = (
            _words(pieces)[1]
            for _, pieces in blocks(batch["text"], _COUNTING_BATCH_BYTES)
        )
        words, counts = pa.concat_arrays(
            [words.value_counts() for words in parts]
        ).flatten()
        words_with_end = pa.concat_arrays([words, pa.array([b""], words.type)])
        return [words_with_end, np.append(counts.to_numpy(), batch.num_rows)]

    partial_counts = map_batches(
        texts, count_batch, "word binary, count long", budget=_COUNTING_BATCH_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    counts: DataFrame, end_count: int, word_mass: int, config: TrainingConfig
) -> Vocabulary:
    words = counts.filter(length("word") > 0)
    top_words = get_top_words(words, max(config.listed_words, config.common_words))
    common = top_words[: config.common_words].filter(
        pc.field("count") >= config.min_count
    )
    common_words = broadcast(counts.sparkSession.createDataFrame(common, counts.schema))
    suffixes = (
        words.join(common_words, "word", "left_anti")
        .groupBy(substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES).alias("ending"))
        .agg(F.sum(col("count") + 1).alias("mass"))
        .filter(col("mass") >= config.min_count)
        .orderBy(desc("mass"), "ending")
        .limit(config.endings)
        .toArrow()
    )
    common_mass = common["count"].to_numpy() + 1
    suffix_mass = suffixes["mass"].to_numpy()
    suffix_mass = np.append(
        suffix_mass, word_mass - common_mass.sum() - suffix_mass.sum()
    )
    return Vocabulary(
        top_words["word"].combine_chunks().cast(pa.large_binary()),
        top_words["count"].to_numpy(),
        common.num_rows,
        suffixes["ending"].combine_chunks().cast(pa.large_binary()),
        np.concatenate([[end_count + 1], common_mass, suffix_mass + 1]),
    )


def _split_passages(batch: pa.RecordBatch, vocabulary: Vocabulary) -> list:
    """Encode each text as one or more passages of units, each prefixed with two context units."""
    tokens = vocabulary.tokenise(batch["text"])
    passage_offsets = sizes_to_offsets(-(-np.diff(tokens.first) // _PASSAGE_TOKENS))
    rows = owners(passage_offsets)
    passage_idx = np.arange(len(rows)) - passage_offsets[rows]
    starts = tokens.first[rows] + passage_idx * _PASSAGE_TOKENS
    context = np.pad(tokens.units, (2, 0))[starts[:, None] + [0, 1]]
    context[passage_idx == 0] = END
    units = np.insert(tokens.units, np.repeat(starts, 2), context.ravel())
    offsets = np.append(starts + 2 * np.arange(len(rows)), len(units)) * units.itemsize
    return [
        batch["draw"].take(rows),
        passage_idx,
        split_at_offsets(units.view(np.uint8), offsets),
    ]


def _iter_trigram_blocks(
    passages: Iterator[bytes], unit_type: np.dtype
) -> Iterator[np.ndarray]:
    buffer, n_tokens = [], 0
    for passage in passages:
        buffer.append(_trigrams(np.frombuffer(passage, unit_type)))
        n_tokens += buffer[-1].shape[1]
        if n_tokens >= _BLOCK_TOKENS:
            yield np.concatenate(buffer, axis=1, dtype=np.intp)
            buffer, n_tokens = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1, dtype=np.intp)


def _train_and_average(
    shards: DataFrame,
    unit_type: np.dtype,
    network: LogBilinear,
    config: TrainingConfig,
    round_idx: int,
) -> LogBilinear:
    """Train a copy of ``network`` on each sorted shard and return the token-weighted average."""
    network_bc = shards.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard_id, shard_rows in groupby(rows, lambda row: row[0]):
            rng = np.random.default_rng([config.seed, round_idx, shard_id])
            replica = network_bc.value.with_state(network_bc.value.state)
            n_tokens = 0
            for trigrams in _iter_trigram_blocks(
                (units for _, units in shard_rows), unit_type
            ):
                # Scale the step count so a shard's trailing block keeps the same minibatch size.
                step_scale = trigrams.shape[1] / _BLOCK_TOKENS if n_tokens else 1
                n_tokens += trigrams.shape[1]
                replica.learn(
                    trigrams,
                    rng,
                    steps=math.ceil(step_scale * config.steps_per_block),
                    noise_samples=config.noise_samples,
                    rate=config.learning_rate,
                )
            starts = np.arange(0, replica.state.size, _STATE_CHUNK_SIZE)
            values = to_list_array(
                np.append(starts, replica.state.size), replica.state.ravel()
            )
            weights = np.full(len(starts), float(n_tokens))
            yield pa.record_batch(
                {"start": starts, "tokens": weights, "values": values}
            )

    state_chunks = (
        shards.select("shard", "units")
        .mapInArrow(train_partition, "start long, tokens double, values array<float>")
        .groupBy("start")
        .agg(Summarizer.mean(array_to_vector(col("values")), col("tokens")))
        .collect()
    )
    network_bc.destroy()
    if not state_chunks:
        return network
    return network.with_state(
        np.concatenate([mean.toArray() for _, mean in sorted(state_chunks)])
    )


def _train_network(
    docs: DataFrame, vocabulary: Vocabulary, tokens: int, config: TrainingConfig
) -> LogBilinear:
    noise = vocabulary.mass / vocabulary.mass.sum()
    network = LogBilinear.untrained(noise, config.dimensions, config.seed)
    common_ids = np.arange(vocabulary.common)
    common_vocabulary = replace(
        vocabulary,
        words=vocabulary.words.take(common_ids),
        counts=vocabulary.counts[common_ids],
    )
    texts = docs.select(
        xxhash64(lit(config.seed), doc_id(), text()).alias("draw"), text()
    )
    schema = "draw long, number long, units binary"
    passages = map_batches(
        texts, lambda batch: _split_passages(batch, common_vocabulary), schema
    )
    # Store each share in its own column so column pruning limits each round to its own data.
    share_expr = f"pmod(draw, {config.shares})"
    by_share = passages.selectExpr(
        "xxhash64(draw, number) AS draw", "units"
    ).selectExpr(
        "draw",
        *(
            f"IF({share_expr} = {n}, units, NULL) AS share_{n}"
            for n in range(config.shares)
        ),
    )
    n_shards = tokens // (config.shares * config.shard_tokens) + 1
    shard_expr = f"int(pmod(draw >> 16, {n_shards})) AS shard"
    with Workspace(docs.sparkSession) as workspace:
        by_share = workspace.save(by_share)
        for round_idx in range(config.epochs * config.shares):
            round_df = by_share.selectExpr(
                shard_expr, "draw", f"share_{round_idx % config.shares} AS units"
            )
            shards = round_df.dropna().repartitionById(
                min(n_shards, _MAX_TRAINING_TASKS), "shard"
            )
            shards = shards.sortWithinPartitions("shard", "draw")
            network = _train_and_average(
                shards, vocabulary.unit_type, network, config, round_idx
            )
    return network


def fit(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Count words and train a model on every token in ``docs``, including duplicate rows.

    A null or empty text counts as one end token. If ``docs`` is empty, the end token and an unknown
    word are equally likely.
    """
    counts = materialise(_count_words(docs.select(text())))
    n_tokens, n_distinct, end_count, word_mass = counts.selectExpr(
        "coalesce(sum(count), 0)",
        "count(*)",
        "coalesce(sum(count) FILTER (WHERE length(word) = 0), 0)",
        "coalesce(sum(count + 1) FILTER (WHERE length(word) > 0), 0)",
    ).first()
    vocabulary = _build_vocabulary(counts, end_count, word_mass, config)
    network = _train_network(docs, vocabulary, n_tokens, config)
    return LanguageModel(counts, n_tokens, n_distinct, vocabulary, network)


def _compute_partial_scores(
    batch: pa.RecordBatch, vocabulary: Vocabulary, network: LogBilinear
) -> list:
    """Return each text's partial scores from the broadcast model, along with its unlisted words."""
    tokens = vocabulary.tokenise(batch["text"])
    known_counts = np.append(vocabulary.counts, [vocabulary.mass[END] - 1, 0])
    units = np.pad(tokens.units, (2, 0), constant_values=END)
    sums = np.zeros((3, batch.num_rows))
    for start in range(0, len(tokens.units), _BLOCK_TOKENS):
        counts = known_counts[tokens.listed[start : start + _BLOCK_TOKENS]]
        trigrams = _trigrams(units[start : start + len(counts) + 2].astype(np.intp))
        log_per_count = network.log_probabilities(trigrams) / math.log(10)
        log_per_count -= np.log10(vocabulary.mass)[trigrams[2]]
        rows = owners(np.clip(tokens.first, start, start + len(counts)))
        for total, values in zip(
            sums, (counts > 0, np.log10(counts + 1), log_per_count)
        ):
            total += np.bincount(rows, values, batch.num_rows)
    unlisted_offsets = np.searchsorted(
        np.flatnonzero(tokens.listed == -1), tokens.first
    )
    unlisted = to_list_array(unlisted_offsets, tokens.unlisted_words)
    return [
        batch["doc_id"],
        np.diff(tokens.first),
        sums[0].astype(np.int64),
        *sums[1:],
        unlisted,
    ]


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the
    same under a unigram model with add-one smoothing. ``n_known`` counts tokens seen in training.

    A null or empty text counts as one end token, and very long texts are processed in blocks. Rows
    are scored independently, so ids may be null or duplicated. Other columns are ignored, and empty
    input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )
    partial_scores = materialise(
        map_batches(
            docs.select(doc_id(), text()),
            lambda batch: _compute_partial_scores(batch, *model_bc.value),
            "doc_id long, n_tokens long, known long, log_counts double, log_per_count double, "
            "unlisted array<binary>",
        ).withColumn("row", monotonically_increasing_id())
    )
    unlisted = partial_scores.select("row", explode("unlisted").alias("word"))
    unlisted_scores = (
        salted_join(unlisted, model.word_counts, ["word"], spread_by=["row"])
        .groupBy("row")
        .agg(
            count("*").alias("more_known"),
            expr("sum(log10(count + 1)) AS more_log_counts"),
        )
    )
    log_counts = col("log_counts") + coalesce("more_log_counts", lit(0.0))
    base_log_per_count = -math.log10(model.train_tokens + model.distinct_tokens + 1)
    return partial_scores.join(unlisted_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + coalesce("more_known", lit(0))).alias("n_known"),
        (log_counts + col("n_tokens") * base_log_per_count).alias("base_score"),
        (log_counts + col("log_per_count")).alias("score"),
    )
