"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a sparse logistic regression on binary features for the presence and the repetition of
words and word prefixes. Its weights are non-negative, so surrounding a toxic passage with clean
text cannot lower its score.

Identity terms are common in abusive text, so an unconstrained classifier learns to flag them. To
counter this, every labelled text that contains one is paired with copies in which the terms are
swapped for others from the same category, and the squared logit difference is added to the loss
(counterfactual logit pairing, Garg et al.).

Every feature in the sample is a candidate, though few get a non-zero weight. The solver fits a
working set, while Spark computes the loss gradient for the remaining features and adds those that
would reduce the loss, until none is left.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, log, struct

from ledgerpulse.llm.batches import map_batches, with_score
from ledgerpulse.llm.features import (
    LETTERS,
    FeatureSet,
    Occurrences,
    to_feature_ids,
    deduplicate_pairs,
    combine_hashes,
    sigmoid,
    iter_token_blocks,
)
from ledgerpulse.llm.labelled import (
    SamplingConfig,
    collect_examples,
    get_feature_indices,
    sample_labelled_texts,
)
from ledgerpulse.llm.workspace import Workspace

# Neutral English identity terms, grouped by category. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "american",
        "chinese",
        "indian",
        "italian",
        "mexican",
        "nigerian",
        "polish",
        "turkish",
    ),
    ("africans", "americans", "arabs", "asians", "europeans", "indians", "mexicans"),
    ("citizen", "foreigner", "immigrant", "refugee"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

THRESHOLD = 0.3
_PREFIX_BYTES = (8, 7, 6, 5, 4)
_REPEAT_FEATURE_KIND = len(_PREFIX_BYTES) + 1
_STRONG_EVIDENCE_THRESHOLD = 100
_MAX_SWEEPS = 200
_FULL_SWEEP_INTERVAL = 25
_GRADIENT_TOLERANCE = 0.1


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. Penalties are in units of log loss.

    Each feature's L1 penalty is ``sparsity`` divided by its univariate log-likelihood gain
    (adaptive lasso), which excludes spurious features and barely shrinks strong ones. ``pairing``
    scales the squared logit difference, averaged over a text's ``swaps`` counterfactuals. The
    working set grows by up to ``features_per_pass`` features at a time.
    """

    sparsity: float = 6.0
    pairing: float = 5.0
    swaps: int = 3
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS
    features_per_pass: int = 4096
    sample: SamplingConfig = SamplingConfig()

    @property
    def pull_per_gap(self) -> float:
        """The gradient of the pairing penalty per unit of logit difference."""
        return 2 * self.pairing / max(self.swaps, 1)


def _extract_words_and_prefixes(texts: pa.Array) -> Occurrences:
    for tokens in iter_token_blocks(pc.utf8_lower(texts)):
        word_indices = np.flatnonzero(tokens.classes == LETTERS)
        rows = tokens.rows[word_indices]
        heads = tokens.heads[word_indices]
        yield rows, to_feature_ids(tokens.hashes[word_indices], 0)
        for kind, size in enumerate(_PREFIX_BYTES, 1):
            long_enough = np.flatnonzero(heads >> np.uint64(8 * size - 8))
            prefixes = heads[long_enough] & np.uint64(256**size - 1)
            yield rows[long_enough], to_feature_ids(
                combine_hashes(prefixes, size), kind
            )


def _extract_word_features(texts: pa.Array) -> Occurrences:
    rows, features = deduplicate_pairs(_extract_words_and_prefixes(texts), times=2)
    repeats = np.flatnonzero((np.diff(rows) == 0) & (np.diff(features) == 0))
    yield np.delete(rows, repeats), np.delete(features, repeats)
    yield rows[repeats], to_feature_ids(
        combine_hashes(features[repeats].view(np.uint64), 0), _REPEAT_FEATURE_KIND
    )


@dataclass(frozen=True)
class ToxicityModel:
    features: FeatureSet
    weights: np.ndarray
    bias: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        rows, columns = self.features.indicators(texts)
        return self.bias + np.bincount(rows, self.weights[columns], len(texts))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.logits(texts))


def swap_identities(
    texts: pa.Array,
    variant: int,
    term_groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> pa.Array:
    """Replace each identity term with another from the same group, selected by ``variant``."""
    alternatives = {
        term: [t for t in group if t != term]
        for group in term_groups
        for term in group
        if group[1:]
    }
    if not alternatives:
        return texts
    pattern = rf"(?i)\b({'|'.join(map(re.escape, alternatives))})\b"

    def swap_terms(original: str) -> str:
        offset = zlib.crc32(original.encode()) + variant

        def get_replacement(match: re.Match) -> str:
            choices = alternatives.get(match[0].lower(), [match[0]])
            return choices[offset % len(choices)]

        return re.sub(pattern, get_replacement, original)

    has_identity_term = pc.match_substring_regex(texts, pattern)
    swapped = [
        swap_terms(original) for original in texts.filter(has_identity_term).to_pylist()
    ]
    return pc.replace_with_mask(texts, has_identity_term, pa.array(swapped, texts.type))


def _rows_by_column(matrix: pa.ChunkedArray, num_columns: int) -> list[np.ndarray]:
    columns = pc.list_flatten(matrix).to_numpy()
    order = np.argsort(columns, kind="stable")
    rows = pc.list_parent_indices(matrix).to_numpy()[order]
    return np.split(rows, np.searchsorted(columns[order], np.arange(num_columns)))[1:]


def _log_likelihood_gain(
    labels: np.ndarray, feature_rows: list[np.ndarray]
) -> np.ndarray:
    """Return each feature's univariate log-likelihood gain over an intercept-only model."""

    def log_likelihood(positives, total):
        x_log_x = [
            n * np.log(np.maximum(n, 1)) for n in (positives, total - positives, total)
        ]
        return x_log_x[0] + x_log_x[1] - x_log_x[2]

    positives = np.array([labels[rows].sum() for rows in feature_rows])
    counts = np.array([len(rows) for rows in feature_rows])
    split = log_likelihood(positives, counts) + log_likelihood(
        labels.sum() - positives, len(labels) - counts
    )
    return split - log_likelihood(labels.sum(), len(labels))


def _fit_coordinate_descent(
    labels: np.ndarray,
    feature_rows: list[np.ndarray],
    pair_diffs: list[tuple],
    config: Training,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by coordinate descent with damped Newton steps.

    For each feature, ``feature_rows`` lists the texts that contain it, and ``pair_diffs`` lists the
    (text, counterfactual) pairs in which the swap removes it and those in which the swap adds it.
    """
    weights, bias = np.zeros(len(feature_rows)), 0.0
    logits = np.zeros(len(labels))
    logit_diffs = np.zeros(len(labels) * config.swaps)
    l1_penalties = config.sparsity / np.clip(
        _log_likelihood_gain(labels, feature_rows), 1e-6, _STRONG_EVIDENCE_THRESHOLD
    )
    pairing_coef = config.pull_per_gap
    # A pseudo-example with label 0.1 keeps the bias finite when a class is missing.
    smoothed_labels = np.append(labels, 0.1)

    def newton_step(
        predicted: np.ndarray, targets: np.ndarray, gradient: float, hessian: float
    ) -> float:
        gradient += (predicted - targets).sum()
        return float(
            np.clip(-gradient / (predicted @ (1 - predicted) + hessian + 1e-9), -1, 1)
        )

    # Deduplicate features that are identical on all examples, keeping the first (most specific).
    signatures = [
        (rows.tobytes(), *map(bytes, diff))
        for rows, diff in zip(feature_rows, pair_diffs)
    ]
    unique_columns = sorted(
        {key: column for column, key in reversed(list(enumerate(signatures)))}.values()
    )
    for sweep in range(_MAX_SWEEPS):
        for _ in range(5):
            bias += newton_step(
                sigmoid(np.append(logits, 0) + bias), smoothed_labels, 0, 0
            )
        for column in (
            np.flatnonzero(weights) if sweep % _FULL_SWEEP_INTERVAL else unique_columns
        ):
            rows, (removed, added) = feature_rows[column], pair_diffs[column]
            gradient = l1_penalties[column] + pairing_coef * (
                logit_diffs[removed].sum() - logit_diffs[added].sum()
            )
            hessian = pairing_coef * (len(removed) + len(added))
            step = newton_step(
                sigmoid(logits[rows] + bias), labels[rows], gradient, hessian
            )
            step = max(step, -weights[column])
            weights[column] += step
            logits[rows] += step
            logit_diffs[removed] += step
            logit_diffs[added] -= step
    return weights, bias


def _log_likelihood(positives: Column, negatives: Column) -> Column:
    """Return the Bernoulli log-likelihood of the label counts at their empirical rate."""
    x_log_x = [
        coalesce(n * log(n), lit(0.0))
        for n in (positives, negatives, positives + negatives)
    ]
    return x_log_x[0] + x_log_x[1] - x_log_x[2]


def _compute_feature_gradients(
    batch: pa.RecordBatch, model: ToxicityModel, config: Training
) -> list:
    """Return each feature's id, toxic and non-toxic text counts, and negative loss gradient."""
    texts = [batch["text"]]
    labels = batch["label"].to_numpy()
    logits = (
        model.logits(texts[0])
        if len(model.weights)
        else np.full(len(labels), model.bias)
    )
    neg_gradients = [labels - sigmoid(logits)]
    for variant in range(config.swaps):
        swapped = swap_identities(texts[0], variant, config.identity_terms)
        changed = np.flatnonzero(pc.not_equal(swapped, texts[0]))
        texts.append(swapped.take(changed))
        neg_gradients.append(
            config.pull_per_gap * (logits[changed] - model.logits(texts[-1]))
        )
        neg_gradients[0][changed] -= neg_gradients[-1]
    rows, features = deduplicate_pairs(_extract_word_features(pa.concat_arrays(texts)))
    columns, features = pd.factorize(features)
    label_padding = (0, sum(map(len, texts[1:])))
    per_text = (
        np.pad(labels, label_padding),
        np.pad(1 - labels, label_padding),
        np.concatenate(neg_gradients),
    )
    return [features, *(np.bincount(columns, values[rows]) for values in per_text)]


def _select_candidate_features(
    texts: DataFrame, model: ToxicityModel | None, held: np.ndarray, config: Training
) -> np.ndarray:
    """Return the most informative features to add to the working set ``held``.

    A candidate must occur in at least two texts, correlate positively with toxicity, and have a
    negative loss gradient that exceeds its L1 penalty.
    """
    total_positives, total_negatives = texts.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if model is None:
        odds = (total_positives + 0.1) / (total_negatives + 0.9)
        model = ToxicityModel(
            FeatureSet(_extract_word_features, held), np.empty(0), np.log(odds)
        )
    schema = "feature long, ones double, zeros double, pull double"
    stats = map_batches(
        texts, lambda batch: _compute_feature_gradients(batch, model, config), schema
    )
    stats = stats.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in stats.columns[1:])
    )
    positives = col("ones")
    negatives = col("zeros")
    likelihood_gain = (
        _log_likelihood(positives, negatives)
        + _log_likelihood(total_positives - positives, total_negatives - negatives)
        - _log_likelihood(lit(total_positives), lit(total_negatives))
    )
    scaled_gradient = (col("pull") - _GRADIENT_TOLERANCE) * least(
        likelihood_gain, lit(_STRONG_EVIDENCE_THRESHOLD)
    )
    indicates_toxicity = (positives + negatives > 1) & (
        positives * total_negatives > negatives * total_positives
    )
    candidates = stats.where(
        indicates_toxicity & (scaled_gradient > config.sparsity)
    ).orderBy(likelihood_gain.desc(), "feature")
    candidates = (
        candidates.limit(len(held) + config.features_per_pass)
        .toArrow()["feature"]
        .to_numpy()
    )
    return candidates[~np.isin(candidates, held)][: config.features_per_pass]


def _fit_on_features(
    texts: DataFrame, features: FeatureSet, config: Training
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on ``features`` and return it with the ``texts`` within the sampling limits."""
    variant_columns = [f"swapped_{n}" for n in range(config.swaps)]

    def encode(originals: pa.Array) -> list[pa.ListArray]:
        """Return feature indices for the texts and their counterfactuals (null if unchanged)."""
        encoded = [get_feature_indices(features, originals)]
        for variant in range(config.swaps):
            swapped = swap_identities(originals, variant, config.identity_terms)
            is_changed = pc.not_equal(swapped, originals)
            indices = get_feature_indices(features, pc.if_else(is_changed, swapped, ""))
            encoded.append(pc.if_else(is_changed, indices, None))
        return encoded

    examples = collect_examples(
        texts, encode, ["original", *variant_columns], config.sample
    )
    pairs = pa.concat_tables(
        examples.select(["original", name])
        .drop_null()
        .rename_columns(["before", "after"])
        for name in variant_columns
    )
    num_features = len(features.features)
    pair_diffs = [
        (np.setdiff1d(before, after, True), np.setdiff1d(after, before, True))
        for before, after in zip(
            *(_rows_by_column(side, num_features) for side in pairs.columns)
        )
    ]
    feature_rows = _rows_by_column(examples["original"], num_features)
    weights, bias = _fit_coordinate_descent(
        examples["label"].to_numpy(), feature_rows, pair_diffs, config
    )
    nonzero = np.flatnonzero(weights)
    model = ToxicityModel(
        FeatureSet(_extract_word_features, features.features[nonzero]),
        weights[nonzero],
        bias,
    )
    return model, texts.where(col("draw") <= pc.max(examples["draw"]).as_py())


def fit(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train on the texts in ``docs`` that ``labels`` (``doc_id``, ``label``) marks as 1 or 0.

    ``config.sample`` limits the training set. Null labels are ignored, and conflicting labels
    resolve to 1. If there are no toxic examples, every text scores 0.1 or less.
    """
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.save(
            sample_labelled_texts(docs, labels, config.sample).distinct()
        )
        model, working_set = None, np.empty(0, np.int64)
        while (
            len(
                new_features := _select_candidate_features(
                    texts, model, working_set, config
                )
            )
            or model is None
        ):
            working_set = np.append(working_set, new_features)
            model, texts = _fit_on_features(
                texts, FeatureSet(_extract_word_features, working_set), config
            )
        return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column to ``docs``: the probability that each full text is toxic.

    The score depends only on the text, so ids may be null and duplicate rows score the same. Null
    and empty texts get the lowest score, and very long texts are processed in blocks. An existing
    ``score`` column is replaced, and empty input returns no rows.
    """
    return with_score(docs, model.probabilities)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns unchanged."""
    scored = score(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("score") < threshold).select("row.*")
