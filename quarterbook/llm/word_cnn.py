"""A convolutional text classifier over hashed word embeddings.

The network follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): convolutions
of several widths over the word vectors, then max pooling and a logistic output layer. Pooling keeps each
filter's top two activations, which distinguishes a single occurrence of a word from repeated use.

No vocabulary is needed. A word's vector is the sum of four rows of one embedding table, two indexed by a
hash of the word and two by hashes of its prefixes. A hash collision therefore affects only part of a
vector, and an unseen form of a known word shares half of its rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np

from quarterbook.llm.learning import Adam, iter_minibatch_indices, sigmoid
from quarterbook.llm.tokens import Tokens

_STEM_LENGTHS = (4, 6)
_POOLING_TOP_K = 2
_ROWS_PER_WORD = 4
_PADDING_ROW = 0
_EMBEDDING_LEARNING_RATE = 1.0
_COMMON_TEXTS = 10

# Maximum number of positions convolved at a time, regardless of text length.
_POSITION_BATCH_SIZE = 1024


class WordCnn:
    """A binary text classifier. Every text scores near 0 before `fit`, or after fitting with no positive examples."""

    def __init__(
        self,
        num_embeddings: int = 1 << 19,
        embedding_dim: int = 8,
        filter_widths: Sequence[int] = (1, 2, 3),
        filters_per_width: int = 8,
        seed: int = 0,
    ):
        self._random = np.random.default_rng(seed)
        self._reach = max(filter_widths)
        # All filters share one array; narrower filters are masked to zero beyond their width.
        self._taps = (
            np.arange(self._reach)
            < np.repeat(filter_widths, filters_per_width)[:, None]
        )[:, :, None]
        self.embeddings = np.zeros((num_embeddings, embedding_dim), np.float32)
        shape = (len(self._taps), self._reach, embedding_dim)
        self.filters = (self._random.normal(0, 0.1, shape) * self._taps).astype(
            np.float32
        )
        self.filter_bias = np.zeros(len(self.filters), np.float32)
        self.output = np.zeros((_POOLING_TOP_K, len(self.filters)), np.float32)
        self.output_bias = np.full(1, -4, np.float32)

    def __getstate__(self) -> tuple:
        """Serialise the embeddings sparsely, since most rows stay zero and need not be sent to the executors."""
        nonzero_indices = np.flatnonzero(self.embeddings.any(axis=1)).astype(np.int32)
        return (
            {**vars(self), "embeddings": self.embeddings[nonzero_indices]},
            nonzero_indices,
            self.embeddings.shape,
        )

    def __setstate__(self, state: tuple) -> None:
        attributes, nonzero_indices, shape = state
        vars(self).update(attributes, embeddings=np.zeros(shape, np.float32))
        self.embeddings[nonzero_indices] = attributes["embeddings"]

    def probabilities(self, texts: Sequence[str]) -> list[float]:
        """Return the probability of label 1 for each text, scored independently and without truncation."""
        pooled = np.array(
            [self._strongest(indices)[0] for indices in self._encode(texts)]
        )
        logits = (np.maximum(pooled + self.filter_bias, 0) * self.output).sum(
            axis=(1, 2)
        ) + self.output_bias
        return sigmoid(logits.astype(np.float64)).tolist()

    def fit(
        self,
        texts: Sequence[str],
        labels: np.ndarray,
        steps: int = 300,
        batch_size: int = 32,
    ) -> WordCnn:
        """Minimise log loss by backpropagation, using Adam for the dense parameters and sparse SGD for the embeddings."""
        if not labels.any():
            return self
        # Encode on demand instead of caching, since encoded texts are several times larger than the originals.
        self._start_from_counts((self._encode([text])[0] for text in texts), labels)
        optimiser = Adam(
            [self.filters, self.filter_bias, self.output, self.output_bias], 0.01, steps
        )
        for batch_indices in iter_minibatch_indices(
            len(texts), batch_size, steps, self._random
        ):
            encoded_texts = self._encode([texts[i] for i in batch_indices])
            windows = np.array(
                [self._strongest_windows(indices) for indices in encoded_texts]
            )
            embedding_gradients, dense_gradients = self._gradients(
                windows, labels[batch_indices]
            )
            optimiser.step(dense_gradients)
            flat_indices = windows[..., None] * self.embeddings.shape[1] + np.arange(
                self.embeddings.shape[1]
            )
            updates = np.broadcast_to(
                _EMBEDDING_LEARNING_RATE * embedding_gradients[..., None, :],
                flat_indices.shape,
            )
            np.subtract.at(
                self.embeddings.ravel(), flat_indices.ravel(), updates.ravel()
            )
            self.embeddings[_PADDING_ROW] = 0
        return self

    def _encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as embedding indices, padded so that even an empty text fills one window."""
        tokens = Tokens(texts, symbols=False, stem_lengths=_STEM_LENGTHS)
        # A short word is its own stem, so derive each index from different bits of the hash.
        stem_hashes = [
            stem_hash >> np.uint64(length)
            for stem_hash, length in zip(tokens.stems, _STEM_LENGTHS)
        ]
        hashes = np.stack(
            [tokens.hashes, tokens.hashes >> np.uint64(32), *stem_hashes], axis=1
        ).astype(np.uint32)
        indices = (hashes % np.uint32(len(self.embeddings) - 1) + np.uint32(1)).astype(
            np.int32
        )
        padding = np.full((self._reach, _ROWS_PER_WORD), _PADDING_ROW, np.int32)
        return [
            np.concatenate([padding[1:], word_indices, padding])
            for word_indices in tokens.by_text(indices)
        ]

    def _strongest(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and pool one text, returning the top-k activations and their positions by rank and filter."""
        filter_indices = np.arange(len(self.filters))
        values = []
        positions = []
        for start in range(0, len(indices) - self._reach + 1, _POSITION_BATCH_SIZE):
            vectors = self.embeddings.take(
                indices[start : start + _POSITION_BATCH_SIZE + self._reach - 1].T, 0
            ).sum(axis=0)
            num_windows = len(vectors) - self._reach + 1
            windows = np.concatenate(
                [
                    vectors[offset : offset + num_windows]
                    for offset in range(self._reach)
                ],
                axis=1,
            )
            activations = self.filters.reshape(len(filter_indices), -1) @ windows.T
            for _ in range(_POOLING_TOP_K):
                max_positions = activations.argmax(axis=1)
                values.append(activations[filter_indices, max_positions])
                positions.append(start + max_positions)
                activations[filter_indices, max_positions] = -np.inf
        values = np.array(values)
        positions = np.array(positions)
        top_k_indices = np.argsort(-values, axis=0, kind="stable")[:_POOLING_TOP_K]
        return (
            values[top_k_indices, filter_indices],
            positions[top_k_indices, filter_indices],
        )

    def _strongest_windows(self, indices: np.ndarray) -> np.ndarray:
        """Return the embedding indices in each filter's top-k windows. Only these receive a gradient."""
        return indices[self._strongest(indices)[1][..., None] + np.arange(self._reach)]

    def _gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Compute gradients of the mean loss with respect to the windows' word vectors and the dense parameters."""
        vectors = self.embeddings.take(np.moveaxis(windows, -1, 0), 0).sum(axis=0)
        hidden = np.maximum(
            (vectors * self.filters).sum(axis=(-2, -1)) + self.filter_bias, 0
        )
        predictions = sigmoid(
            (hidden * self.output).sum(axis=(1, 2)) + self.output_bias
        )
        logit_gradients = ((predictions - labels) / len(labels))[:, None, None]
        conv_gradients = (logit_gradients * self.output * (hidden > 0))[..., None, None]
        return conv_gradients * self.filters, [
            (conv_gradients * vectors).sum(axis=(0, 1)) * self._taps,
            conv_gradients.sum(axis=(0, 1, 3, 4)),
            (logit_gradients * hidden).sum(axis=0),
            logit_gradients.sum(),
        ]

    def _start_from_counts(
        self, encoded_texts: Iterable[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialise each embedding's first dimension to its evidence for label 1, with weight 1 in every filter.

        Max pooling passes a gradient to only one window per filter. With random initialisation it would rarely
        select the few predictive words in a long text, and would overfit each positive text's rare words instead.
        """
        sorted_indices = (np.sort(indices, axis=None) for indices in encoded_texts)
        unique_indices = [
            indices[1:][indices[1:] != indices[:-1]] for indices in sorted_indices
        ]
        sample_weights = _compute_near_duplicate_weights(unique_indices)
        class_counts = np.zeros((2, len(self.embeddings)))
        for indices, label, weight in zip(unique_indices, labels, sample_weights):
            class_counts[int(label), indices] += weight
        base_rate = np.average(labels, weights=sample_weights)
        # Evidence is how far the positive rate of texts using an embedding, minus two standard errors, exceeds the base rate.
        doc_frequency = class_counts.sum(axis=0) + 1
        evidence = (
            class_counts[1] / doc_frequency - 1 / np.sqrt(doc_frequency) - base_rate
        ) / max(1 - base_rate, 0.1)
        self.embeddings[:, 0] = np.maximum(evidence, 0)
        # Add small random noise to common words so phrases can be learned when no single word is predictive.
        common_indices = np.flatnonzero(doc_frequency > _COMMON_TEXTS)
        self.embeddings[common_indices, 1:] = self._random.normal(
            0, 0.01, (len(common_indices), self.embeddings.shape[1] - 1)
        )
        self.filters[:, 0, 0] = 1
        self.output[:] = 4 / self.output.size


def _compute_near_duplicate_weights(
    unique_indices: Sequence[np.ndarray], num_sketches: int = 4
) -> np.ndarray:
    """Return per-text weights that sum to about 1 in each near-duplicate group, detected with bottom-k sketches."""
    group_sizes = np.ones(len(unique_indices))
    for sketch_index in range(num_sketches):
        signatures = [
            indices[indices % num_sketches == sketch_index][:6].tobytes()
            for indices in unique_indices
        ]
        counts = Counter(signatures)
        group_sizes = np.maximum(
            group_sizes, [counts[signature] for signature in signatures]
        )
    return 1 / group_sizes
