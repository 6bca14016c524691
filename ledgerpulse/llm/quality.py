"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning).

Each text is represented by binary token and token-shape n-gram features, hashed into a fixed number
of columns. Features are scaled by their log-count ratio between the two classes, and vectors are
L2-normalised so that long texts carry no extra weight. A linear model with hinge loss is fitted by
dual coordinate descent (Hsieh et al.). Margins are calibrated to probabilities by Platt scaling on
held-out folds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerpulse.llm.batches import owners, with_score
from ledgerpulse.llm.features import (
    LETTERS,
    HashedFeatures,
    Occurrences,
    Tokens,
    to_feature_ids,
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

THRESHOLD = 0.3
_TOKEN_NGRAM_SIZE = 2
_SHAPE_NGRAM_SIZE = 4
_REPEATED_WORD_SHAPE = 9
_BYTE_CASE_CLASSES = np.array(
    [2 * bytes([n]).isdigit() + bytes([n]).isupper() for n in range(256)], np.uint64
)


@dataclass(frozen=True)
class TrainingConfig:
    """NBSVM training hyperparameters.

    ``cost`` weights the hinge loss against L2 regularisation, and ``smoothing`` is added to every
    feature count. Training stops when no margin violation exceeds ``tolerance``, or after
    ``max_epochs``.
    """

    cost: float = 1.0
    smoothing: float = 1.0
    tolerance: float = 0.02
    max_epochs: int = 50
    calibration_folds: int = 3
    column_bits: int = 19
    sample: SamplingConfig = SamplingConfig(max_rows=20_000)


def _get_token_shapes(
    tokens: Tokens, prev_word_hash: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's shape hash and the last word's hash, to pass to the next block.

    A word's shape encodes the case of its first and last bytes, or that it repeats the previous
    word. Other tokens keep their own hash. ``prev_word_hash`` identifies the word before this block.
    """
    word_indices = np.flatnonzero(tokens.classes == LETTERS)
    shapes = (
        3 * _BYTE_CASE_CLASSES[tokens.heads[word_indices].astype(np.uint8)]
        + _BYTE_CASE_CLASSES[tokens.last_bytes[word_indices]]
    )
    word_hashes = np.append(
        prev_word_hash,
        combine_hashes(
            tokens.hashes[word_indices], tokens.rows[word_indices].view(np.uint64)
        ),
    )
    shapes[np.diff(word_hashes) == 0] = _REPEATED_WORD_SHAPE
    result = tokens.hashes.copy()
    result[word_indices] = combine_hashes(shapes, 1)
    return result, word_hashes[-1:]


def _extract_ngram_features(texts: pa.Array) -> Occurrences:
    rows = np.empty(0, np.int64)
    prev_word_hash = np.zeros(1, np.uint64)
    hashes = shapes = np.empty(0, np.uint64)
    for tokens in iter_token_blocks(texts):
        block_shapes, prev_word_hash = _get_token_shapes(tokens, prev_word_hash)
        # Carry over the previous block's last tokens for n-grams that span the block boundary.
        array_pairs = zip(
            (rows, hashes, shapes), (tokens.rows, tokens.hashes, block_shapes)
        )
        rows, hashes, shapes = (
            np.append(old[1 - _SHAPE_NGRAM_SIZE :], new) for old, new in array_pairs
        )
        feature_types = iter(range(16))
        for unigrams, max_size in (
            (hashes, _TOKEN_NGRAM_SIZE),
            (shapes, _SHAPE_NGRAM_SIZE),
        ):
            ngrams = unigrams
            yield rows, to_feature_ids(ngrams, next(feature_types))
            for offset in range(1, max_size):
                ngrams = combine_hashes(ngrams[:-1], unigrams[offset:])
                is_same_row = rows[offset:] == rows[:-offset]
                yield rows[offset:][is_same_row], to_feature_ids(
                    ngrams[is_same_row], next(feature_types)
                )


def _l2_normalise(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    norms = np.sqrt(np.bincount(rows, values * values, count))
    return values / np.maximum(norms, 1e-12)[rows]


@dataclass(frozen=True)
class NbSvm:
    """A fitted NBSVM: feature log-count ratios and a linear classifier over the scaled features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, rows: np.ndarray, columns: np.ndarray, count: int) -> np.ndarray:
        values = _l2_normalise(rows, self.ratios[columns], count)
        return self.bias + np.bincount(rows, values * self.weights[columns], count)


def _nonzero_indices(matrix: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return owners(matrix.offsets.to_numpy()), matrix.values.to_numpy()


def fit_nbsvm(
    matrix: pa.ListArray,
    is_positive: np.ndarray,
    num_features: int,
    config: TrainingConfig,
) -> NbSvm:
    """Fit an NBSVM on each example's feature indices. The bias is a constant feature's weight."""
    (rows, columns), offsets, num_examples = (
        _nonzero_indices(matrix),
        matrix.offsets.to_pylist(),
        len(matrix),
    )
    pos_counts, neg_counts = (
        np.bincount(columns[class_mask[rows]], minlength=num_features)
        + config.smoothing
        for class_mask in (is_positive, ~is_positive)
    )
    ratios = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    values = _l2_normalise(rows, ratios[columns], num_examples)
    squared_norms = 1 + np.bincount(rows, values * values, num_examples)

    signs = np.where(is_positive, 1.0, -1.0)
    duals = np.zeros(num_examples)
    weights, bias = np.zeros(num_features), 0.0
    rng = np.random.default_rng(config.sample.seed)
    for _ in range(config.max_epochs):
        gradients = (
            signs * (bias + np.bincount(rows, values * weights[columns], num_examples))
            - 1
        )
        can_update = np.where(gradients < 0, duals < config.cost, duals > 0)
        violating_rows = np.flatnonzero(
            can_update & (np.abs(gradients) > config.tolerance)
        )
        if not len(violating_rows):
            break
        for i in rng.permutation(violating_rows).tolist():
            indices = columns[offsets[i] : offsets[i + 1]]
            x = values[offsets[i] : offsets[i + 1]]
            gradient = signs[i] * (weights[indices] @ x + bias) - 1
            dual = min(max(duals[i] - gradient / squared_norms[i], 0.0), config.cost)
            step, duals[i] = (dual - duals[i]) * signs[i], dual
            if step:
                weights[indices] += step * x
                bias += step
    return NbSvm(ratios, weights, bias)


def _fit_calibration(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the Platt slope and intercept by Newton's method, weakly regularised towards a prior."""
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([3.0, 0.0])
    coefficients, reg_strength = prior.copy(), 0.25
    for _ in range(100):
        predicted = sigmoid(design @ coefficients)
        gradient = design.T @ (predicted - is_positive) + reg_strength * (
            coefficients - prior
        )
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + reg_strength * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
    return coefficients


@dataclass(frozen=True)
class QualityModel:
    features: HashedFeatures
    machine: NbSvm
    slope: float
    offset: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = self.machine.margins(*self.features.indicators(texts), len(texts))
        return sigmoid(self.slope * margins + self.offset)


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the texts in ``docs`` labelled 1 or 0 in ``labels`` (``doc_id``, ``label``).

    ``config.sample`` limits the training rows. Null labels are ignored, and conflicting labels
    resolve to 1. With only one class, all predictions are biased towards it; with no labels, every
    text scores 0.5.
    """
    texts = sample_labelled_texts(docs, labels, config.sample)
    features = HashedFeatures(_extract_ngram_features, config.column_bits)
    examples = collect_examples(
        texts,
        lambda batch: [get_feature_indices(features, batch)],
        ["ngrams"],
        config.sample,
    )
    matrix = examples["ngrams"].combine_chunks()
    is_positive = examples["label"].to_numpy() == 1
    num_features = 2**features.bits
    margins = np.zeros(len(is_positive))
    for fold in range(config.calibration_folds):
        held_out = np.arange(len(is_positive)) % config.calibration_folds == fold
        svm = fit_nbsvm(
            matrix.filter(~held_out), is_positive[~held_out], num_features, config
        )
        margins[held_out] = svm.margins(
            *_nonzero_indices(matrix.filter(held_out)), held_out.sum()
        )
    svm = fit_nbsvm(matrix, is_positive, num_features, config)
    return QualityModel(features, svm, *_fit_calibration(margins, is_positive))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each row's full text is high quality.

    Scores depend only on the text, so ids may be null and duplicate rows get the same score. Null
    and empty texts are scored from the bias alone, and very long texts are processed in blocks. An
    existing ``score`` column is replaced. Empty input returns no rows.
    """
    return with_score(docs, model.probabilities)
