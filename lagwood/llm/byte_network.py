"""A small CNN classifier for byte windows, based on Kim (2014) and Zhang et al. (2015).

The network consists of a byte embedding, convolutional filters of several widths, global max
pooling and a softmax layer that outputs class probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PAD = 256
_BATCH_SIZE = 32
_TRAINING_BATCH_SIZE = 96
_LEARNING_RATE = 0.02


class ByteNetwork:
    """Byte-level CNN. All filters share one weight matrix, with narrower filters zero-padded."""

    def __init__(
        self,
        n_classes: int,
        filter_widths: Sequence[int],
        filters_per_width: int,
        depth: int,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self.width = max(filter_widths)
        fan_in = depth * np.repeat(filter_widths, filters_per_width)
        self.mask = np.arange(self.width * depth)[:, None] < fan_in
        initial_weights = {
            "embedding": rng.normal(size=(PAD + 1, depth)),
            "filters": rng.normal(size=self.mask.shape) * self.mask / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": rng.normal(size=(len(fan_in), n_classes)) * 0.01,
            "output_bias": np.zeros(n_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window, in batches that fit in the CPU cache."""
        pooled = np.empty((len(windows), self.mask.shape[1]), np.float32)
        for start in range(0, len(windows), _BATCH_SIZE):
            _, _, feature_maps = self._convolve(windows[start : start + _BATCH_SIZE])
            feature_maps.max(axis=0, out=pooled[start : start + _BATCH_SIZE])
        return self._classify(pooled)[1]

    def train(
        self, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> None:
        """Minimise cross-entropy with Adam, randomly truncating windows to simulate short texts."""
        rng = np.random.default_rng(seed)
        first_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        window_length = windows.shape[1]
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
            cutoffs = rng.integers(
                self.width, 3 * window_length, size=(_TRAINING_BATCH_SIZE, 1)
            )
            batch = np.where(
                np.arange(window_length) < cutoffs, windows[batch_indices], PAD
            )
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            for name, gradient in self.gradients(batch, labels[batch_indices]).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                denom = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= (
                    learning_rate * first_moments[name] / (1 - 0.9**step) / denom
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return mean cross-entropy gradients, which flow only through the max-pooled positions."""
        ngrams, embeddings, feature_maps = self._convolve(windows)
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.weights["output"].T) * (features > 0)
        max_indices = feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        selected_bytes = ngrams[max_indices].ravel()
        grad_embeddings = grad_pooled[:, :, None] * self.weights["filters"].T
        grad_per_byte = grad_embeddings.reshape(len(selected_bytes), -1)
        return {
            "embedding": np.column_stack(
                [np.bincount(selected_bytes, g, PAD + 1) for g in grad_per_byte.T]
            ),
            "filters": np.einsum("wfi,wf->if", embeddings[max_indices], grad_pooled)
            * self.mask,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, embeddings and feature maps, each indexed by (position, window)."""
        ngrams = sliding_window_view(windows, self.width, axis=1).transpose(1, 0, 2)
        embeddings = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(*ngrams.shape[:2], -1)
        )
        return ngrams, embeddings, embeddings @ self.weights["filters"]

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = np.einsum("wf,fc->wc", features, self.weights["output"])
        logits += self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
