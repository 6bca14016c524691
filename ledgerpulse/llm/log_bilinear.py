"""NumPy implementation of a log-bilinear model that predicts a unit from the previous two.

Each context unit's embedding is multiplied by its position matrix, and the results are summed into
a predicted vector. A unit's score is the dot product of that vector and its target embedding, plus
a bias (Mnih and Hinton). Training uses noise-contrastive estimation (Mnih and Teh), which needs no
normalisation; scoring normalises exactly.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_GROUP_SIZE = 32
"""Number of examples that share noise samples, so noise scores reduce to matrix products."""


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(x, -30)))


def _sum_by_unit(units: np.ndarray, rows: np.ndarray, n_units: int) -> np.ndarray:
    """Sum ``rows`` by unit. Column pairs are viewed as complex numbers, which is twice as fast."""
    columns = (rows if rows.shape[1] % 2 else rows.view(np.complex64)).T
    sums = np.zeros((len(columns), n_units), columns.dtype)
    for total, column in zip(sums, columns):
        np.add.at(total, units, column)
    return np.ascontiguousarray(sums.T).view(np.float32)


class LogBilinear:
    """A log-bilinear model over the units of ``noise``, which is also its starting distribution.

    ``state`` holds the parameters in its first row and their AdaGrad accumulators in the second, so
    models trained in parallel can be averaged directly.
    """

    def __init__(self, noise: np.ndarray, dimensions: int, state: np.ndarray):
        self.noise = noise
        self.dimensions = dimensions
        self.state = state

    @classmethod
    def untrained(cls, noise: np.ndarray, dimensions: int, seed: int) -> LogBilinear:
        size = 2 * len(noise) * dimensions + 2 * dimensions**2 + len(noise)
        model = cls(
            noise,
            dimensions,
            np.stack([np.zeros(size), np.ones(size)], dtype=np.float32),
        )
        context, target, position, _ = model._parts(model.state[0])
        rng = np.random.default_rng(seed)
        context[:], target[:] = rng.normal(0, 0.1, (2, *context.shape))
        position[:] = np.eye(dimensions)
        return model

    def with_state(self, state: np.ndarray) -> LogBilinear:
        return LogBilinear(
            self.noise, self.dimensions, state.astype(np.float32).reshape(2, -1)
        )

    def _parts(self, params: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the context and target embeddings, position matrices and biases."""
        n_units, dim = len(self.noise), self.dimensions
        embeddings = params[: 2 * n_units * dim]
        position = params[2 * n_units * dim : -n_units]
        return (
            *embeddings.reshape(2, n_units, dim),
            position.reshape(2, dim, dim),
            params[-n_units:],
        )

    def gradient(self, trigrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the contrastive loss gradient. ``noise`` has one row per group of examples."""
        context, target, position, bias = self._parts(self.state[0])
        prev2, prev1, unit = trigrams
        n_units, dim = context.shape
        projected = context @ position
        predicted = projected[0].take(prev2, 0) + projected[1].take(prev1, 0)
        grouped = predicted.reshape(len(noise), -1, dim)
        true_emb = target.take(unit, 0)
        noise_emb = target.take(noise, 0)

        # Scores are relative to the noise distribution, which therefore cancels out of the odds.
        prior = bias - np.float32(np.log(noise.shape[1]))
        true_error = (
            _sigmoid(np.einsum("nd,nd->n", predicted, true_emb) + prior[unit])[:, None]
            - 1
        )
        noise_error = _sigmoid(grouped @ noise_emb.mT + prior[noise][:, None, :])

        grad = np.empty_like(self.state[0])
        d_context, d_target, d_position, d_bias = self._parts(grad)
        d_bias[:] = np.bincount(unit, true_error[:, 0], n_units)
        d_bias += np.bincount(noise.ravel(), noise_error.sum(axis=1).ravel(), n_units)
        d_target[:] = _sum_by_unit(unit, true_error * predicted, n_units)
        d_target += _sum_by_unit(
            noise.ravel(), (noise_error.mT @ grouped).reshape(-1, dim), n_units
        )
        d_predicted = true_error * true_emb + (noise_error @ noise_emb).reshape(-1, dim)
        d_projected = np.stack(
            [_sum_by_unit(prev, d_predicted, n_units) for prev in (prev2, prev1)]
        )
        d_context[:] = (d_projected @ position.mT).sum(axis=0)
        d_position[:] = context.T @ d_projected
        return grad

    def learn(
        self,
        trigrams: np.ndarray,
        rng: np.random.Generator,
        *,
        steps: int,
        noise_samples: int,
        rate: float,
    ) -> None:
        """Train on every column of ``trigrams`` in at most ``steps`` AdaGrad minibatch steps."""
        n_groups = -(-trigrams.shape[1] // _GROUP_SIZE)
        order = np.resize(rng.permutation(trigrams.shape[1]), (n_groups, _GROUP_SIZE))
        counts = rng.multinomial(n_groups * noise_samples, self.noise)
        noise = rng.permutation(np.repeat(np.arange(len(counts)), counts)).reshape(
            n_groups, -1
        )
        for batch in np.array_split(np.arange(n_groups), min(steps, n_groups)):
            grad = self.gradient(trigrams.take(order[batch].ravel(), 1), noise[batch])
            self.state[1] += grad * grad
            self.state[0] -= rate * grad / np.sqrt(self.state[1])

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lookup tables of per-position score contributions and per-context log normalisers.

        A score is a sum over the two positions, so its exponential factorises, and a single matrix
        product sums it over all units for all contexts.
        """
        context, target, position, bias = self._parts(self.state[0])
        scores = context @ position @ target.T
        scores[1] += bias + np.log(self.noise).astype(np.float32)
        scores -= scores.max(axis=2, keepdims=True)
        return *scores, np.log(np.exp(scores[0]) @ np.exp(scores[1]).T)

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the natural log of the normalised probability of each trigram's last unit."""
        prev2, prev1, unit = trigrams
        scores2, scores1, log_norm = self._tables
        return (
            scores2[prev2, unit].astype(float)
            + scores1[prev1, unit]
            - log_norm[prev2, prev1]
        )
