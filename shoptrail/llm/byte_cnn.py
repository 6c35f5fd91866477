"""A small convolutional classifier over fixed-length byte windows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Padding token, outside the 256 byte values, for window positions past the end of the text.
PADDING = 256

# Standard decay rates for Adam's first and second moments.
ADAM_BETAS = 0.9, 0.999


@dataclass
class ByteCnn:
    """A CNN with multiple filter widths, global max pooling, ReLU and a softmax output layer.

    The input is one-hot, so a filter is a (position, token, channel) lookup table and a convolution is a
    sum of lookups. Inputs are token matrices with one column per window.
    """

    filters: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls,
        widths: Sequence[int],
        num_channels: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> "ByteCnn":
        """Initialize a network with small random weights and ``num_channels`` filters of each width."""
        filters = [
            0.1 * rng.standard_normal((width, PADDING + 1, num_channels), np.float32)
            for width in widths
        ]
        weights = 0.1 * rng.standard_normal(
            (len(widths) * num_channels, num_classes), np.float32
        )
        return cls(filters, weights, np.zeros(num_classes, np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable parameters."""
        return [*self.filters, self.weights, self.biases]

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities, one row per window."""
        pooled = np.hstack(
            [_convolve(kernel, windows).max(axis=0) for kernel in self.filters]
        )
        return self._classify(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss with respect to ``parameters``."""
        feature_maps = [_convolve(kernel, windows) for kernel in self.filters]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = (
            self._classify(features) - np.eye(len(self.biases))[labels]
        ) / len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (features > 0), len(self.filters)
        )
        kernel_grads = [np.zeros(kernel.shape) for kernel in self.filters]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            max_positions, (window_idx, channel_idx) = feature_map.argmax(
                axis=0
            ), np.indices(pooled_grad.shape)
            for offset, token_grads in enumerate(kernel_grad):
                np.add.at(
                    token_grads,
                    (windows[max_positions + offset, window_idx], channel_idx),
                    pooled_grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def fit(
        self, batches: Iterator[tuple[np.ndarray, np.ndarray]], steps: int, lr: float
    ) -> None:
        """Train with Adam on (windows, labels) batches, decaying the learning rate linearly to zero."""
        moments = [np.zeros((2, *parameter.shape)) for parameter in self.parameters]
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - ADAM_BETAS[1] ** step) ** 0.5
                / (1 - ADAM_BETAS[0] ** step)
            )
            for parameter, grad, (exp_avg, exp_avg_sq) in zip(
                self.parameters, self.gradients(*batch), moments
            ):
                exp_avg += (1 - ADAM_BETAS[0]) * (grad - exp_avg)
                exp_avg_sq += (1 - ADAM_BETAS[1]) * (grad**2 - exp_avg_sq)
                parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

    def _classify(self, features: np.ndarray) -> np.ndarray:
        logits = features.astype(np.float64) @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Extract spans of ``data`` as matrix columns, padded or truncated to ``window_size`` tokens."""
    positions = np.arange(window_size)[:, None]
    return np.where(
        positions < lengths,
        data.take(starts + positions, mode="clip"),
        np.intp(PADDING),
    )


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Compute the feature map for one filter width, with shape (position, window, channel)."""
    output_length = len(windows) - len(kernel) + 1
    feature_map = kernel[0].take(windows[:output_length], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            windows[offset : offset + output_length], axis=0
        )
    return feature_map
