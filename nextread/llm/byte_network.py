"""A small convolutional classifier over fixed-length windows of UTF-8 bytes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from nextread.functions.matrices import add_to_rows

# This byte never occurs in UTF-8. Its embedding is fixed at zero, so padding does not activate any filter.
PADDING = 0xFF

_BYTE_EMBEDDING_DIM = 8
_BATCH_SIZE = 48
_LEARNING_RATE = 0.02
_MIN_CROP_LENGTH = 8


@dataclass(frozen=True)
class ByteNetwork:
    """A CNN with byte embeddings, filters of several widths, global max pooling and a softmax layer.

    Filters are stored as columns of one matrix sized for the widest filter; narrower ones are zero-padded at the end.
    """

    byte_vectors: np.ndarray
    filters: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        widths: Sequence[int],
        n_steps: int,
        seed: int,
    ) -> "ByteNetwork":
        """Train with RMSProp on cross-entropy loss, using one filter per entry in `widths` and zero-based labels.

        Sampling is class-balanced, and half the windows are cropped so the model also learns short texts.
        """
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels)
        filter_mask = (
            np.arange(max(widths) * _BYTE_EMBEDDING_DIM)[:, None]
            < np.array(widths) * _BYTE_EMBEDDING_DIM
        )
        params = [
            rng.normal(0, 0.5, (256, _BYTE_EMBEDDING_DIM))
            * (np.arange(256) != PADDING)[:, None],
            rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
            rng.normal(0, 0.1, (len(widths), len(class_counts))),
            rng.normal(0, 0.01, len(class_counts)),
        ]
        params = [param.astype(np.float32) for param in params]
        trainable_masks = [param != 0 for param in params]
        mean_squares = [np.zeros_like(param) for param in params]
        network = cls(*params)
        sample_weights = 1 / class_counts[labels]
        batches = rng.choice(
            len(windows),
            (n_steps, _BATCH_SIZE),
            p=sample_weights / sample_weights.sum(),
        )
        for step, batch in enumerate(batches):
            learning_rate = (
                _LEARNING_RATE * (1 - step / n_steps) * (1 - 0.99 ** (step + 1)) ** 0.5
            )
            gradients = network.gradients(
                _random_crop(windows[batch], rng), labels[batch]
            )
            for param, mask, mean_square, gradient in zip(
                params, trainable_masks, mean_squares, gradients
            ):
                mean_square += 0.01 * (gradient**2 - mean_square)
                param -= learning_rate * mask * gradient / (np.sqrt(mean_square) + 1e-6)
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities, returning one row per byte window."""
        pooled = np.empty((len(windows), self.filters.shape[1]), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            pooled[batch] = self._convolve(self._spans(windows[batch])).max(axis=0)
        return self._softmax(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each model parameter.

        Gradients flow only through the spans selected by max pooling.
        """
        spans = self._spans(windows)
        row_indices = np.arange(len(windows))
        conv_output = self._convolve(spans)
        pooled = np.maximum(conv_output.max(axis=0), 0)
        max_spans = spans[conv_output.argmax(axis=0), row_indices[:, None]]
        grad_logits = self._softmax(pooled)
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_conv = (grad_logits @ self.class_weights.T) * (pooled > 0)
        grad_filters = np.einsum(
            "wf,wfi->if",
            grad_conv,
            self.byte_vectors[max_spans].reshape(*pooled.shape, -1),
        )
        grad_embeddings = np.zeros_like(self.byte_vectors)
        add_to_rows(
            grad_embeddings,
            max_spans.ravel().astype(np.intp),
            grad_conv[:, :, None] * self.filters.T,
        )
        return [
            grad_embeddings,
            grad_filters,
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _spans(self, windows: np.ndarray) -> np.ndarray:
        """Return sliding byte spans the size of the widest filter, indexed by position and window."""
        return sliding_window_view(
            windows.T, len(self.filters) // _BYTE_EMBEDDING_DIM, axis=0
        )

    def _convolve(self, spans: np.ndarray) -> np.ndarray:
        inputs = self.byte_vectors.take(spans, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*spans.shape[:2], -1)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.class_weights + self.class_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _random_crop(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    length = windows.shape[1]
    crop_lengths = _MIN_CROP_LENGTH * (length / _MIN_CROP_LENGTH) ** rng.uniform(
        0, 2, (len(windows), 1)
    )
    return np.where(np.arange(length) < crop_lengths, windows, PADDING)
