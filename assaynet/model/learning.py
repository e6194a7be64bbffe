"""Loss, gradient and SGD routines that a single task runs on a bounded block of labelled rows."""

from __future__ import annotations

import numpy as np

from assaynet.defaults import EPSILON
from assaynet.model.network import Network
from assaynet.model.settings import TrainingSettings


def row_weights(labels: np.ndarray, class_weight: float) -> np.ndarray:
    """Return sample weights: ``class_weight`` for rows of class 1, and 1 otherwise."""
    return np.where(labels == 1, float(class_weight), 1.0)


def clipped_losses(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return per-row cross-entropy, with probabilities clipped to ``[EPSILON, 1 - EPSILON]``."""
    return -np.log(
        probabilities[np.arange(len(labels)), labels].clip(EPSILON, 1 - EPSILON)
    )


def unclipped_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return unclipped per-row cross-entropy, using log-sum-exp to keep large losses finite."""
    return np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]


def gradient(
    network: Network, features: np.ndarray, labels: np.ndarray, class_weight: float
) -> np.ndarray:
    """Return the gradient of the class-weighted loss summed over all rows, in parameter order."""
    backprop = _Backpropagation(network, len(labels))
    backprop.run(
        features.T,
        _encode_targets(network, labels).T,
        row_weights(labels, class_weight),
    )
    return backprop.gradient


def run_sgd_epoch(
    network: Network,
    features: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
) -> tuple[Network, float]:
    """Run one epoch of mini-batch SGD over the rows in input order.

    Gradients are summed within a batch, so the full learning rate applies to every row. Returns
    the updated network and the total weighted loss, with each row's loss taken before its update.
    """
    return run_sgd_epoch_with_predictions(network, features, labels, settings)[:2]


def run_sgd_epoch_with_predictions(
    network: Network,
    features: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
) -> tuple[Network, float, np.ndarray]:
    """Like :func:`run_sgd_epoch`, but also return each row's probabilities before its update."""
    params = network.values.copy()
    batch_size = min(settings.batch_size, len(labels) or 1)
    updated_network = network.with_values(params)
    sample_weights = row_weights(labels, settings.class_weight)
    inputs = _split_into_batches(features, batch_size)
    targets = _split_into_batches(_encode_targets(network, labels), batch_size)
    step_sizes = _split_into_batches(
        settings.learning_rate * sample_weights[:, None], batch_size
    )

    backprop = _Backpropagation(updated_network, batch_size)
    batch_probabilities = np.empty_like(targets)
    for batch_idx, batch in enumerate(zip(inputs, targets, step_sizes)):
        batch_probabilities[batch_idx] = backprop.run(*batch)
        params -= backprop.gradient
    probabilities = batch_probabilities.swapaxes(1, 2).reshape(-1, network.classes)[
        : len(labels)
    ]
    return (
        updated_network,
        float((sample_weights * clipped_losses(probabilities, labels)).sum()),
        probabilities,
    )


class _Backpropagation:
    """Computes gradients for fixed-size batches using preallocated buffers.

    NumPy call overhead dominates for small batches. To reduce it, matrices have one column per
    example, and each layer's input has a leading row of ones for the bias term.
    """

    def __init__(self, network: Network, size: int) -> None:
        self.gradient = np.empty_like(network.values)
        self._blocks = network.blocks
        self._slopes = network.with_values(self.gradient).blocks
        self._inputs = [np.ones((1 + width, size)) for width in network.sizes[:-1]]
        self._signals = [matrix[1:] for matrix in self._inputs]
        self._weights = [block[1:] for block in self._blocks]

    def run(
        self, features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Store the batch's weighted loss gradient in ``gradient`` and return its probabilities."""
        blocks = self._blocks
        inputs = self._inputs
        activations = self._signals
        activations[0][...] = features
        for block, layer_input, layer_output in zip(blocks, inputs, activations[1:]):
            np.maximum(block.T.dot(layer_input), 0.0, out=layer_output)
        logits = blocks[-1].T.dot(inputs[-1])
        probabilities = np.exp(logits - np.logaddexp.reduce(logits, keepdims=True))

        delta = (probabilities - targets) * sample_weights
        for layer in range(len(blocks) - 1, 0, -1):
            inputs[layer].dot(delta.T, out=self._slopes[layer])
            delta = self._weights[layer].dot(delta) * np.sign(activations[layer])
        inputs[0].dot(delta.T, out=self._slopes[0])
        return probabilities


def _encode_targets(network: Network, labels: np.ndarray) -> np.ndarray:
    return np.equal.outer(labels, np.arange(network.classes)).astype(np.float64)


def _split_into_batches(rows: np.ndarray, size: int) -> np.ndarray:
    """Split rows into batches with one column per example.

    The last batch is zero-padded, so padding examples have zero weight.
    """
    padded = np.pad(rows, [(0, -len(rows) % size), (0, 0)])
    return padded.reshape(-1, size, rows.shape[1]).swapaxes(1, 2)
