"""Byte-level convolutional text classifier.

The text is split into overlapping chunks. Each chunk's byte embeddings pass through a convolution,
max pooling and a hidden layer to produce its features. These are mean- and max-pooled across chunks to
give one probability, so the score reflects both the text's typical content and its worst passage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quarterbook.llm.learning import Adam, iter_minibatch_indices, sigmoid

# Token ID used to pad texts shorter than one chunk. It has an embedding like any byte.
_PADDING_ID = 256

# Maximum number of chunks convolved at a time, regardless of text length.
_CHUNK_BATCH_SIZE = 64


class ByteCnn:
    """Binary CNN classifier. Every text scores 0.5 before `fit` or after fitting on an empty dataset."""

    def __init__(
        self,
        chunk_bytes: int = 128,
        overlap: int = 16,
        embedding_dim: int = 8,
        width: int = 4,
        stride: int = 2,
        num_filters: int = 32,
        hidden_dim: int = 16,
        seed: int = 0,
    ):
        if (
            not width <= overlap < chunk_bytes
            or stride > width
            or (chunk_bytes - width) % stride
        ):
            raise ValueError(
                "Filters must reach every byte of a chunk, and chunks must overlap by a filter's width"
            )
        self._random = np.random.default_rng(seed)
        self._chunk_bytes = chunk_bytes
        self._overlap = overlap
        self._width = width
        self._stride = stride
        self.embeddings = self._normal(1, _PADDING_ID + 1, embedding_dim)
        self.filters = self._normal(
            (width * embedding_dim) ** -0.5, num_filters, width * embedding_dim
        )
        self.filter_bias = np.zeros(num_filters, np.float32)
        self.hidden = self._normal(num_filters**-0.5, num_filters, hidden_dim)
        self.hidden -= self.hidden.mean(axis=0)
        self.hidden_bias = np.zeros(hidden_dim, np.float32)
        self.output = np.zeros((2, hidden_dim), np.float32)
        self.output_bias = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        layer_params = (
            self.filters,
            self.filter_bias,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        )
        return [self.embeddings, *layer_params]

    def probabilities(self, texts: Sequence[str]) -> list[float]:
        """Predict the probability of label 1 for each full text, independently of the other texts."""
        logits = []
        for text in texts:
            pooled = np.concatenate(
                [
                    conv_out.max(axis=0)
                    for conv_out in self._responses(self.chunks(text))
                ]
            )
            _, features = self._features(pooled)
            logits.append(
                features.mean(axis=0) @ self.output[0]
                + features.max(axis=0) @ self.output[1]
            )
        return sigmoid(np.array(logits, np.float64) + self.output_bias).tolist()

    def fit(
        self,
        texts: Sequence[str],
        labels: np.ndarray,
        steps: int = 600,
        batch_size: int = 16,
    ) -> ByteCnn:
        """Train on full texts by backpropagating the log loss."""
        chunked_texts = [self.chunks(text) for text in texts]
        optimiser = Adam(self.parameters(), 0.01, steps)
        for batch_indices in iter_minibatch_indices(
            len(chunked_texts), batch_size, steps, self._random
        ):
            optimiser.step(
                self.gradients(
                    [chunked_texts[i] for i in batch_indices], labels[batch_indices]
                )
            )
        return self

    def chunks(self, text: str) -> np.ndarray:
        """Split the text into overlapping byte chunks. The last is right-aligned, so only short texts are padded."""
        token_ids = np.frombuffer(text.encode(), np.uint8).astype(np.int16)
        if len(token_ids) <= self._chunk_bytes:
            return np.pad(
                token_ids,
                (0, self._chunk_bytes - len(token_ids)),
                constant_values=_PADDING_ID,
            )[None]
        last_start = len(token_ids) - self._chunk_bytes
        starts = np.append(
            np.arange(0, last_start, self._chunk_bytes - self._overlap), last_start
        )
        return sliding_window_view(token_ids, self._chunk_bytes)[starts]

    def gradients(
        self, chunked_texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the batch's mean log loss, in the same order as `parameters`."""
        chunks = np.concatenate(chunked_texts)
        sizes = np.array([len(text_chunks) for text_chunks in chunked_texts])
        starts = np.cumsum(sizes) - sizes
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        # With max pooling, only each filter's argmax window contributes to the output.
        offsets = (
            np.concatenate(
                [conv_out.argmax(axis=0) for conv_out in self._responses(chunks)]
            )
            * self._stride
        )
        offsets += self._chunk_bytes * np.arange(len(chunks))[:, None]
        token_ids = chunks.take(offsets.T[:, :, None] + np.arange(self._width))
        windows = self.embeddings.take(token_ids, axis=0).reshape(
            len(self.filters), len(chunks), -1
        )
        activations, features = self._features(
            (windows @ self.filters[:, :, None])[:, :, 0].T
        )
        means = np.add.reduceat(features, starts) / sizes[:, None]
        argmax = np.array(
            [
                start + features[start : start + size].argmax(axis=0)
                for start, size in zip(starts, sizes)
            ]
        )
        unit_indices = np.arange(features.shape[1])
        maxima = features[argmax, unit_indices]
        error = (
            sigmoid(means @ self.output[0] + maxima @ self.output[1] + self.output_bias)
            - labels
        ) / len(labels)

        grad_features = (error / sizes)[text_indices, None] * self.output[0]
        grad_features[argmax, unit_indices] += error[:, None] * self.output[1]
        grad_hidden = grad_features * (1 - features * features)
        grad_conv = (grad_hidden @ self.hidden.T * (activations > 0)).T.astype(
            self.filters.dtype
        )
        # Accumulate the gradient by (filter, tap, byte) before backpropagating through the filter weights.
        taps = np.arange(len(self.filters) * self._width).reshape(-1, 1, self._width)
        bin_indices = (taps * len(self.embeddings) + token_ids).ravel()
        grad_by_tap = np.bincount(
            bin_indices,
            np.repeat(grad_conv, self._width),
            taps.size * len(self.embeddings),
        )
        return [
            grad_by_tap.reshape(taps.size, -1).T @ self.filters.reshape(taps.size, -1),
            (grad_conv[:, None, :] @ windows)[:, 0],
            grad_conv.sum(axis=1),
            activations.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            np.stack([error @ means, error @ maxima]),
            error.sum(keepdims=True),
        ]

    def _normal(self, scale: float, *shape: int) -> np.ndarray:
        return self._random.normal(0, scale, shape).astype(np.float32)

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (position, chunk, filter), one batch of chunks at a time."""
        window_indices = np.arange(
            0, self._chunk_bytes - self._width + 1, self._stride
        )[:, None] + np.arange(self._width)
        filters = np.ascontiguousarray(self.filters.T)
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            token_ids = (
                chunks[start : start + _CHUNK_BATCH_SIZE]
                .take(window_indices, axis=1)
                .swapaxes(0, 1)
            )
            yield self.embeddings.take(token_ids, axis=0).reshape(
                *token_ids.shape[:2], -1
            ) @ filters

    def _features(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each chunk's ReLU activations and hidden features from its max-pooled convolution output."""
        activations = np.maximum(pooled + self.filter_bias, 0)
        return activations, np.tanh(activations @ self.hidden + self.hidden_bias)
