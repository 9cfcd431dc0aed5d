"""NumPy implementation of a small CNN over byte windows (based on Kim, 2014), including training.

The network applies a byte embedding, convolutions of several widths, global max pooling with ReLU, and a
softmax classification layer.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = (8, 12, 16, 12)
EMBEDDING_SIZE = 8
# Pads a window that extends past the end of its text.
PADDING_ID = 256

_WIDEST = max(FILTER_WIDTHS)
# Narrow filters are zero-padded to the maximum width so that one matrix multiplication applies all filters.
_KERNEL_MASK = np.arange(_WIDEST).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteNetwork(NamedTuple):
    """Weights of the byte-level CNN. Inputs are integer arrays with one window per row."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray

    @classmethod
    def random(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        n_filters = _KERNEL_MASK.shape[1]
        weights = (
            rng.standard_normal((PADDING_ID + 1, EMBEDDING_SIZE)) * 0.3,
            rng.standard_normal(_KERNEL_MASK.shape)
            * _KERNEL_MASK
            / np.sqrt(_KERNEL_MASK.sum(axis=0)),
            np.zeros(n_filters),
            rng.standard_normal((n_filters, n_classes)) / np.sqrt(n_filters),
            np.zeros(n_classes),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and then window."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_biases, 0)
        return pooled, softmax(pooled @ self.class_weights + self.class_biases)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._classify(self._convolve(windows)[1])[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean cross-entropy loss. They flow only through each filter's argmax position."""
        patches, feature_maps = self._convolve(windows)
        pooled, d_logits = self._classify(feature_maps)
        rows = np.arange(len(windows))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.class_weights.T) * (pooled > 0)
        max_positions = feature_maps.argmax(axis=0)
        d_filters = (
            np.einsum("wfp,wf->pf", patches[max_positions, rows[:, None]], d_pooled)
            * _KERNEL_MASK
        )

        byte_ids = windows[
            rows[:, None, None], max_positions[:, :, None] + np.arange(_WIDEST)
        ].ravel()
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embeddings = np.column_stack(
            [np.bincount(byte_ids, column, PADDING_ID + 1) for column in d_patches.T]
        )
        return ByteNetwork(
            d_embeddings,
            d_filters,
            d_pooled.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        )


def train(
    network: ByteNetwork,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.02,
) -> None:
    """Train a network in place with Adam on (windows, labels) batches, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, steps + 1), batches):
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, network.gradients(windows, labels), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
