"""Executor-side NumPy implementation of a log-bilinear language model (Mnih and Teh, 2012) over word ids.

The predicted vector is the sum of the context word embeddings, each multiplied by the matrix for its position. An
outcome's score is the dot product of its embedding with that vector, plus its log frequency. The softmax is factored
into a frequency class and a word within that class, so exact normalization takes two small matrix products.
Training skips normalization: noise-contrastive estimation (NCE) learns to distinguish the target from noise words.
"""

import math
from itertools import pairwise

import numpy as np

from rosterdock.llm.arrays import lengths_to_offsets

END = 0

_NUM_CLASSES = 128
_NUM_NOISE_SAMPLES = 16
_TOKENS_PER_NOISE_DRAW = 32
_TOKENS_PER_STEP = 2048
_TOKENS_PER_MATMUL = 1000
_LEARNING_RATE = 0.25


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", left, right)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scale_vectors(vectors: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each vector by its factor. Avoids NumPy broadcasting, which is slow for rows this short."""
    return vectors * factors.repeat(vectors.shape[1]).reshape(vectors.shape)


def _scatter_add(
    vectors: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``vectors`` by row index into ``num_rows`` rows. A complex view adds two coordinates at a time."""
    pairs = vectors.view(np.complex64)
    sums = np.zeros((pairs.shape[1], num_rows), np.complex64)
    for column, values in zip(sums, pairs.T):
        np.add.at(column, row_indices, values)
    return sums.T.copy().view(np.float32)


class LogBilinear:
    """A log-bilinear model over word ids starting at ``END``. Before training it predicts the unigram ``frequencies``.

    ``weights`` stacks all parameters in one matrix: context, target and class embeddings, then the position matrices.
    The predicted vector's last coordinate is fixed at 1, so an outcome's last coordinate acts as its bias.
    """

    def __init__(
        self, frequencies: np.ndarray, dimensions: int, context_words: int, seed: int
    ) -> None:
        self.context_words = context_words
        self._prior = frequencies / frequencies.sum()
        sqrt_prior = np.sqrt(self._prior)
        buckets = (
            (np.cumsum(sqrt_prior) - sqrt_prior) / sqrt_prior.sum() * _NUM_CLASSES
        ).astype(int)
        self._class_of = np.unique(buckets, return_inverse=True)[1].astype(np.int16)
        self._class_starts = lengths_to_offsets(np.bincount(self._class_of))

        vocab_size = len(frequencies)
        num_classes = len(self._class_starts) - 1
        self._word_rows = vocab_size
        self._class_rows = 2 * vocab_size
        self._position_rows = 2 * vocab_size + num_classes
        priors = np.concatenate(
            [np.ones(vocab_size), self._prior, np.bincount(self._class_of, self._prior)]
        )
        self._log_prior = np.log(priors).astype(np.float32)
        self.weights = np.zeros(
            (self._position_rows + context_words * dimensions, dimensions), np.float32
        )
        self.weights[:vocab_size] = np.random.default_rng(seed).normal(
            0, 0.05, (vocab_size, dimensions)
        )
        self.weights[self._position_rows :] = (
            np.tile(np.eye(dimensions), (context_words, 1)) / context_words**0.5
        )

    def examples(self, word_ids: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Build one example column per token, including each text's end token: the target, then its context."""
        pad_offsets = np.arange(1, len(word_counts) + 1) * self.context_words
        padded_ids = np.full(len(word_ids) + pad_offsets[-1] + 1, END, np.int32)
        padded_ids[np.arange(len(word_ids)) + np.repeat(pad_offsets, word_counts)] = (
            word_ids
        )
        target_positions = np.arange(len(word_ids) + len(word_counts)) + np.repeat(
            pad_offsets - np.arange(len(word_counts)), word_counts + 1
        )
        return np.stack(
            [
                padded_ids[target_positions - lag]
                for lag in range(self.context_words + 1)
            ]
        )

    def _context_vectors(self, examples: np.ndarray) -> np.ndarray:
        return self.weights.take(examples[1:].T, axis=0).reshape(examples.shape[1], -1)

    def _predict(self, context_vectors: np.ndarray) -> np.ndarray:
        predicted = context_vectors @ self.weights[self._position_rows :]
        predicted[:, -1] = 1
        return predicted

    def _learn(
        self, examples: np.ndarray, noise: np.ndarray, squared_grad_sums: np.ndarray
    ) -> None:
        """Run one Adagrad step. A group of examples shares each ``noise`` row, so its scores are a matrix product."""
        weights = self.weights
        dimensions = self.weights.shape[1]
        position_weights = self.weights[self._position_rows :]
        context_vectors = self._context_vectors(examples)
        predicted = self._predict(context_vectors)
        predicted_by_group = predicted.reshape(len(noise), -1, dimensions)
        predicted_grad = np.zeros_like(predicted)
        row_indices = []
        gradients = []
        for target_rows, noise_rows in (
            (word_ids + self._word_rows for word_ids in (examples[0], noise)),
            (
                self._class_of[word_ids].astype(int) + self._class_rows
                for word_ids in (examples[0], noise)
            ),
        ):
            target_vectors = weights.take(target_rows, axis=0)
            noise_vectors = weights.take(noise_rows, axis=0)
            target_error = _sigmoid(
                math.log(_NUM_NOISE_SAMPLES) - _dot(predicted, target_vectors)
            )
            noise_error = _sigmoid(
                predicted_by_group @ noise_vectors.mT.copy()
                - math.log(_NUM_NOISE_SAMPLES)
            )
            predicted_grad += _scale_vectors(target_vectors, target_error) - (
                noise_error @ noise_vectors
            ).reshape(predicted_grad.shape)
            row_indices += [target_rows, noise_rows]
            gradients += [
                _scale_vectors(predicted, target_error),
                -(noise_error.mT @ predicted_by_group),
            ]
        predicted_grad[:, -1] = 0
        row_indices = np.concatenate([*row_indices, examples[1:].T], axis=None)
        gradients = np.concatenate(
            [*gradients, predicted_grad @ position_weights.T], axis=None
        ).reshape(-1, dimensions)
        position_weights += (
            _LEARNING_RATE / len(predicted_grad) * (context_vectors.T @ predicted_grad)
        )

        is_active = np.zeros(len(weights), bool)
        compact_index = np.empty(len(weights), int)
        is_active[row_indices] = True
        active_rows = np.flatnonzero(is_active)
        compact_index[active_rows] = np.arange(len(active_rows))
        row_grads = _scatter_add(
            gradients, compact_index[row_indices], len(active_rows)
        )
        squared_grad_sums[active_rows] += _dot(row_grads, row_grads) / dimensions
        weights[active_rows] = weights.take(active_rows, axis=0) + _scale_vectors(
            row_grads, _LEARNING_RATE / np.sqrt(squared_grad_sums[active_rows])
        )

    def train(
        self,
        examples: np.ndarray,
        squared_grad_sums: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train on all ``examples`` in random order. ``squared_grad_sums`` is the per-row Adagrad accumulator."""
        num_groups = -(-examples.shape[1] // _TOKENS_PER_NOISE_DRAW)
        shuffled = examples.take(
            np.resize(
                rng.permutation(examples.shape[1]), num_groups * _TOKENS_PER_NOISE_DRAW
            ),
            axis=1,
        )
        noise = rng.choice(
            len(self._prior), (num_groups, _NUM_NOISE_SAMPLES), p=self._prior
        )
        for start in range(0, shuffled.shape[1], _TOKENS_PER_STEP):
            end = start + _TOKENS_PER_STEP
            self._learn(
                shuffled[:, start:end],
                noise[start // _TOKENS_PER_NOISE_DRAW : end // _TOKENS_PER_NOISE_DRAW],
                squared_grad_sums,
            )

    def _log_softmax(
        self,
        predicted: np.ndarray,
        start_row: int,
        end_row: int,
        targets: np.ndarray | int,
    ) -> np.ndarray:
        output_weights = self.weights[start_row:end_row].copy()
        output_weights[:, -1] += self._log_prior[start_row:end_row]
        # Training pushes the scores toward log probabilities, so exponentiating them cannot overflow.
        scores = output_weights @ predicted.T
        target_scores = scores[targets, np.arange(len(predicted))]
        return target_scores - np.log(
            np.ones(len(scores), np.float32) @ np.exp(scores, out=scores)
        )

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability. For any context, the probabilities of all words sum to 1."""
        classes = self._class_of[examples[0]]
        order = np.argsort(classes, kind="stable")
        log_probs = np.empty(len(classes))
        for class_id, (start, end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(classes)))
        ):
            class_start, class_end = self._class_starts[class_id : class_id + 2]
            for batch_start in range(start, end, _TOKENS_PER_MATMUL):
                batch_indices = order[
                    batch_start : min(batch_start + _TOKENS_PER_MATMUL, end)
                ]
                batch = examples.take(batch_indices, axis=1)
                predicted = self._predict(self._context_vectors(batch))
                class_log_probs = self._log_softmax(
                    predicted, self._class_rows, self._position_rows, class_id
                )
                word_row_range = (
                    self._word_rows + class_start,
                    self._word_rows + class_end,
                )
                log_probs[batch_indices] = class_log_probs + self._log_softmax(
                    predicted, *word_row_range, batch[0] - class_start
                )
        return log_probs
