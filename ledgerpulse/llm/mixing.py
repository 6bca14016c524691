"""Temperature-based source mixing, using only DataFrame functions.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1
keeps the natural distribution and 0 makes it uniform. The exponent is found by bisection to meet a
target entropy and a repetition limit. Each source then fills its token quota from its documents,
which are hashed into blocks; every epoch reads the blocks in a new seeded order.

The number of blocks is about the square root of the document count, so neither ordering the blocks
nor sorting within a block pulls an entire source into a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from ledgerpulse.llm.documents import WORD_PATTERN, doc_id, text
from ledgerpulse.llm.workspace import Workspace, materialise

_BISECTIONS_PER_PASS = 8
_PASSES = 3


@dataclass(frozen=True)
class MixtureConfig:
    """Target distribution and limits for a mixture.

    ``target_entropy`` is the desired entropy of the weights in bits. If unset, it is interpolated
    by ``evenness`` between the natural (0) and uniform (1) entropies. ``max_epochs`` takes
    precedence and caps how often a source is read. ``budget_tokens`` defaults to the corpus size.
    """

    evenness: float = 0.75
    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    seed: int = 0


def word_count() -> Column:
    """Return a document's word count, used as its default token count."""
    return regexp_count(text(), lit(WORD_PATTERN))


def _entropy_bits(exponent: Column) -> Column:
    """Return an entropy aggregate for weights proportional to ``exp(exponent * log_share)``."""
    log_weight = exponent * col("log_share")
    total = F.sum(exp(log_weight))
    return (log(total) - F.sum(exp(log_weight) * log_weight) / total) / math.log(2)


def _bisect_exponent(
    shares: DataFrame, target_bits: float, max_upsampling: float
) -> float:
    """Return the smallest exponent within the entropy target and upsampling limit, or else 1.

    Entropy and upsampling both decrease as the exponent grows. Each pass over the sources evaluates
    every midpoint that the next several bisection steps could need.
    """
    exponent = col("exponent")
    log_share = col("log_share")
    upsampling = F.max(exp((exponent - 1) * log_share)) / F.sum(
        exp(exponent * log_share)
    )
    too_flat = (_entropy_bits(exponent) >= target_bits - 1e-12) | (
        upsampling > max_upsampling
    )
    midpoints = explode(sequence(lit(1), lit(2**_BISECTIONS_PER_PASS - 1))).alias("n")
    low, width = 0.0, 1.0
    for _ in range(_PASSES):
        width /= 2**_BISECTIONS_PER_PASS
        candidates = (
            shares.select("log_share", midpoints)
            .withColumn("exponent", low + col("n") * width)
            .groupBy("exponent")
            .agg(too_flat.alias("too_flat"))
        )
        low += width * candidates.filter("too_flat").count()
    return low + width


def compute_source_weights(
    totals: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``quota`` columns. ``source_tokens`` must be positive.

    Raises ``ValueError`` if the budget cannot be filled within the repetition limit.
    """
    totals = totals.withColumn("log_share", log("source_tokens"))
    n_sources, n_tokens, natural_bits = totals.agg(
        count("*"), F.sum("source_tokens"), _entropy_bits(lit(1.0))
    ).first()
    budget = (n_tokens or 0) if config.budget_tokens is None else config.budget_tokens
    exponent, normaliser = 1.0, 1.0
    if n_sources:
        if budget > config.max_epochs * n_tokens:
            raise ValueError(
                f"{budget} tokens are over {config.max_epochs} epochs of {n_tokens}"
            )
        totals = totals.withColumn("log_share", col("log_share") - math.log(n_tokens))
        target = config.target_entropy
        if target is None:
            target = natural_bits + config.evenness * (
                math.log2(n_sources) - natural_bits
            )
        exponent = _bisect_exponent(
            totals, target, config.max_epochs * n_tokens / max(budget, 1)
        )
        normaliser = totals.agg(F.sum(exp(exponent * col("log_share")))).first()[0]
    weight = exp(exponent * col("log_share")) / normaliser
    max_quota = floor(col("source_tokens") * float(config.max_epochs))
    quota = least(F.round(weight * budget).cast("long"), max_quota)
    new_columns = {"exponent": lit(exponent), "weight": weight, "quota": quota}
    return totals.withColumns(new_columns).drop("log_share")


def _tokens_before(tokens: str, window) -> Column:
    cumsum = F.sum(tokens).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cumsum - col(tokens)


def _schedule_blocks(bucketed_docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Materialise one row per block and epoch within budget, with its per-source token offset."""
    with Workspace(bucketed_docs.sparkSession) as workspace:
        blocks = workspace.save(
            bucketed_docs.groupBy("source_key", "block").agg(
                F.sum("n_tokens").alias("block_tokens")
            )
        ).filter("block_tokens > 0")
        totals = workspace.save(
            blocks.groupBy("source_key").agg(
                F.sum("block_tokens").alias("source_tokens")
            )
        )
        sources = compute_source_weights(totals, config).filter("quota > 0")
        epochs = expr("explode(sequence(0, int((quota - 1) div source_tokens)))")
        window = Window.partitionBy("source_key", "epoch").orderBy(
            xxhash64(lit(config.seed), "source_key", "epoch", "block"), "block"
        )
        start = col("epoch") * col("source_tokens") + _tokens_before(
            "block_tokens", window
        )
        schedule = blocks.join(sources, "source_key").withColumn("epoch", epochs)
        return materialise(
            schedule.withColumn("block_start", start).filter("block_start < quota")
        )


def _sample_documents(
    docs: DataFrame, row: Column, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    """Return one row per sampled occurrence of a document, including the ``row`` struct."""
    n_blocks = math.isqrt(docs.count()) + 1
    token_count = word_count() if tokens is None else tokens
    bucketed_docs = docs.select(
        row.alias("row"),
        xxhash64(row.withField("text", lit("")).cast("string")).alias("tie"),
        coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
            "source_key"
        ),
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
        xxhash64(lit(config.seed), doc_id(), text()).alias("draw"),
    ).withColumn("block", pmod("draw", lit(n_blocks)))
    block_window = Window.partitionBy("source_key", "block").orderBy(
        "draw", "n_tokens", "tie"
    )
    midpoint = col("block_start") + col("offset") + col("n_tokens") / 2
    return (
        bucketed_docs.withColumn("offset", _tokens_before("n_tokens", block_window))
        .join(_schedule_blocks(bucketed_docs, config), ["source_key", "block"])
        .withColumn("position", midpoint / col("quota"))
        .filter("n_tokens > 0 AND position < 1")
    )


def build_mixture_schedule(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled occurrence of a document, without shuffling any text.

    The columns are ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (zero-based), ``block``,
    ``position``, the source's ``weight`` and ``quota``, and ``exponent``. When sorted by
    ``position``, which runs from 0 to 1, any contiguous range follows the target weights.

    A document is included if more than half of it fits in its source's quota, so each quota is met
    to within half a document. Documents without tokens (null or empty texts) are never sampled. A
    null source is treated as a separate source. Ids only seed the ordering, so null ids and
    duplicate rows are ordinary documents. Other columns are ignored, and empty input returns no
    rows.
    """
    sampled = _sample_documents(docs, struct(doc_id(), "source"), config, tokens)
    return sampled.select(
        "row.*", "n_tokens", "epoch", "block", "position", "weight", "quota", "exponent"
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``build_mixture_schedule`` samples it.

    Adds ``epoch`` and ``position``, overwriting any existing columns with those names. Rows should
    be read in ``position`` order. If a quota cutoff falls among rows with the same id, text and
    source, a hash of their other columns breaks the tie.
    """
    sampled = _sample_documents(docs, struct("*"), config, tokens)
    row = (
        col("row")
        .withField("epoch", col("epoch"))
        .withField("position", col("position"))
    )
    return sampled.select(row.alias("row")).select("row.*")
