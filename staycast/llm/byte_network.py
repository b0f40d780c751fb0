"""A convolutional network that classifies fixed-length windows of bytes."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 4, 5)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_EMBEDDING_DIM = 8
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """Byte-level CNN: embedding, multi-width convolutions, ReLU, global max pooling and softmax.

    All filters are zero-padded to the maximum width so that they can be applied in a single
    matrix multiplication.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution feature maps, with shape (positions, windows, filters)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_DIM
        ]
        feature_maps = (
            patches.swapaxes(0, 1).reshape(-1, len(self.filters)) @ self.filters
        )
        return feature_maps.reshape(-1, len(windows), self.filters.shape[1])

    def _head(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window, in batches that fit the CPU cache."""
        batches = (
            windows[i : i + _BATCH_SIZE] for i in range(0, len(windows), _BATCH_SIZE)
        )
        return np.concatenate(
            [self._head(self._responses(batch))[1] for batch in batches]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each parameter, in field order."""
        feature_maps = self._responses(windows)
        rows = np.arange(len(windows))
        pooled, d_logits = self._head(feature_maps)
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (pooled > 0)

        # Max pooling backpropagates only through each filter's argmax position.
        argmax_bytes = windows[
            rows[:, None, None],
            feature_maps.argmax(axis=0)[..., None] + range(_MAX_FILTER_WIDTH),
        ]
        patches = self.embedding[argmax_bytes].reshape(*pooled.shape, -1)
        d_patches = (d_pooled[..., None] * self.filters.T).reshape(-1, _EMBEDDING_DIM)
        d_embedding = np.stack(
            [np.bincount(argmax_bytes.ravel(), grad, 256) for grad in d_patches.T], 1
        )
        d_filters = np.einsum("wf,wfp->pf", d_pooled, patches)
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        ]


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network with Adam, using class-balanced minibatch sampling."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None] < widths * _EMBEDDING_DIM
    )
    initial_params = (
        rng.normal(0, 0.3, (256, _EMBEDDING_DIM)),
        rng.normal(size=filter_mask.shape)
        * filter_mask
        / np.sqrt(widths * _EMBEDDING_DIM),
        np.zeros(len(widths)),
        rng.normal(0, 0.1, (len(widths), len(class_counts))),
        np.zeros(len(class_counts)),
    )
    network = ByteNetwork(*(param.astype(np.float32) for param in initial_params))
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    batches = rng.choice(
        len(windows),
        (steps, _BATCH_SIZE),
        p=1 / (len(class_counts) * class_counts[labels]),
    )

    for step, batch in enumerate(batches, 1):
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch], labels[batch])
        for param, gradient, exp_avg, exp_avg_sq in zip(
            network, gradients, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        network.filters[~filter_mask] = 0
    return network
