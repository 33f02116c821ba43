"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

Each context symbol's embedding is multiplied by a position-specific matrix, and the results are summed into a
predicted vector. A symbol's score is the dot product of that vector with its target embedding, plus a bias and its
log frequency. An untrained model therefore approximates the unigram model.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from feedfold.llm.arrays import lengths_to_offsets

_CONTEXTS_PER_BATCH = 128
_TOKENS_PER_BATCH = 1 << 12


class LogBilinear:
    """Log-bilinear model over the symbols ``0 .. len(frequencies) - 1``. An extra symbol pads the start of a text."""

    def __init__(
        self, frequencies: np.ndarray, context: int, dimensions: int, seed: int = 0
    ) -> None:
        n_symbols = len(frequencies)
        self.frequencies = frequencies
        self.context = context
        self.context_count = (n_symbols + 1) ** context
        self._grid = (n_symbols + 1,) * context
        self._shapes = [
            (rows, dimensions)
            for rows in (n_symbols + 1, context * dimensions, n_symbols)
        ] + [(n_symbols,)]
        self._bounds = lengths_to_offsets(
            [math.prod(shape) for shape in self._shapes]
        ).tolist()
        self.state = np.full((2, self._bounds[-1]), 1e-2, np.float32)
        """Flattened parameters (row 0) and their accumulated squared gradients (row 1)."""
        self.state[0] = np.random.default_rng(seed).normal(0, 0.1, self._bounds[-1])
        self._parameters()[-1][:] = 0

    def contexts_of(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the preceding symbols for each position, nearest first, without crossing text boundaries."""
        pad_id = len(self.frequencies)
        contexts = []
        shifted = symbols
        for _ in range(self.context):
            shifted = np.roll(shifted, 1)
            shifted[offsets[:-1]] = pad_id
            contexts.append(shifted)
        return np.column_stack(contexts)

    def nce_gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss, given ``noise`` symbols sampled from the unigram distribution."""
        context_vectors, projection, target_vectors, biases = self._parameters()
        inputs = context_vectors.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = inputs @ projection
        true_vectors = target_vectors.take(targets, axis=0)
        logit_biases = biases - np.float32(math.log(len(noise)))
        true_error = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, true_vectors) + logit_biases[targets]
            )[:, None]
            - 1
        )
        noise_error = _sigmoid(
            predicted @ target_vectors[noise].T + logit_biases[noise]
        )

        grad_predicted = true_error * true_vectors + noise_error @ target_vectors[noise]
        symbols = np.concatenate([targets, noise])
        gradients = [
            _sum_rows_by_group(
                contexts.ravel(),
                (grad_predicted @ projection.T).reshape(contexts.size, -1),
                len(context_vectors),
            ),
            (inputs.T @ grad_predicted).ravel(),
            _sum_rows_by_group(
                symbols,
                np.concatenate([true_error * predicted, noise_error.T @ predicted]),
                len(biases),
            ),
            np.bincount(
                symbols,
                np.concatenate([true_error[:, 0], noise_error.sum(axis=0)]),
                len(biases),
            ),
        ]
        return np.concatenate(gradients, dtype=np.float32)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one AdaGrad update to the parameters."""
        self.state[1] += gradient * gradient
        self.state[0] -= learning_rate * gradient / np.sqrt(self.state[1])

    def log_probabilities(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        log_normalizers: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each target's natural log probability, normalizing over all symbols once per distinct context.

        :param log_normalizers: optional precomputed :meth:`log_totals` for all contexts, indexed by context id.
        """
        codes = np.ravel_multi_index(contexts.T, self._grid)
        if log_normalizers is None:
            encoded = pa.array(codes).dictionary_encode()
            log_normalizers = self.log_totals(encoded.dictionary.to_numpy())
            codes = encoded.indices.to_numpy()

        context_vectors, projection, target_vectors, _ = self._parameters()
        log_probs = self._priors()[targets] - log_normalizers[codes]
        for start in range(0, len(targets), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            predicted = (
                context_vectors.take(contexts[batch], 0).reshape(-1, len(projection))
                @ projection
            )
            log_probs[batch] += np.einsum(
                "ij,ij->i", predicted, target_vectors.take(targets[batch], 0)
            )
        return log_probs

    def log_totals(self, context_ids: np.ndarray) -> np.ndarray:
        """Return the log normalizer (log-sum-exp of the scores) for each context id in ``[0, context_count)``."""
        context_vectors, projection, target_vectors, _ = self._parameters()
        contexts = np.column_stack(np.unravel_index(context_ids, self._grid))
        priors = self._priors()
        log_normalizers = np.empty(len(contexts))
        for start in range(0, len(contexts), _CONTEXTS_PER_BATCH):
            batch = slice(start, start + _CONTEXTS_PER_BATCH)
            scores = (
                context_vectors[contexts[batch]].reshape(-1, len(projection))
                @ projection
                @ target_vectors.T
            )
            scores += priors
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_normalizers[batch] = max_scores + np.log(
                np.exp(scores, out=scores).sum(axis=1)
            )
        return log_normalizers

    def _priors(self) -> np.ndarray:
        return self._parameters()[-1] + np.log(self.frequencies).astype(np.float32)

    def _parameters(self) -> list[np.ndarray]:
        spans = zip(self._bounds, self._bounds[1:], self._shapes)
        return [self.state[0, start:end].reshape(shape) for start, end, shape in spans]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum rows by group id and return the ``n_groups`` sums as one flat array."""
    width = rows.shape[1]
    flat_indices = group_ids.astype(np.intp)[:, None] * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), rows.ravel(), n_groups * width)
