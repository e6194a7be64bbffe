"""Dense network parameters and the NumPy forward pass that tasks run on each batch of rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from assaynet import defaults

# Networks are serialized to every task, so cap their parameters at 16 MB.
MAX_PARAMETERS = 2_000_000

# Sentinel ``src`` value that marks a bias in parameter tables.
BIAS_INDEX = -1


class ModelError(ValueError):
    """Raised when a model is invalid, too large, or incompatible with the data."""


@dataclass(frozen=True, eq=False)
class Network:
    """A fully connected network with ReLU hidden layers and a softmax output.

    ``sizes`` lists the input width followed by each layer's unit count. ``values`` holds all
    parameters in ``(layer, src, dst)`` order, so averaging and gradient updates are plain vector
    operations.
    """

    sizes: tuple[int, ...]
    values: np.ndarray = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.values) != sum(_count_layer_parameters(self.sizes)):
            raise ModelError(
                f"{len(self.values)} parameters do not make a {self.architecture}"
            )

    @classmethod
    def initial(cls, sizes: Sequence[int], seed: int = defaults.SEED) -> Network:
        """Create a network with zero biases and He-initialized weights (variance 2 / inputs)."""
        network = cls(tuple(sizes), np.zeros(sum(_count_layer_parameters(sizes))))
        rng = np.random.RandomState(seed)
        for _, weights in network.layers:
            weights[:] = rng.normal(scale=np.sqrt(2 / len(weights)), size=weights.shape)
        return network

    @classmethod
    def from_layers(
        cls, weights: Sequence[ArrayLike], biases: Sequence[ArrayLike]
    ) -> Network:
        """Build a network from each layer's pretrained (inputs, units) weights and bias vector."""
        sizes = (len(weights[0]), *(np.shape(matrix)[1] for matrix in weights))
        if [np.shape(matrix) for matrix in weights] != list(pairwise(sizes)):
            raise ModelError("the weight matrices do not fit together")
        blocks = [
            np.vstack(layer).ravel() for layer in zip(biases, weights, strict=True)
        ]
        return cls(sizes, np.concatenate(blocks, dtype=np.float64))

    @property
    def inputs(self) -> int:
        return self.sizes[0]

    @property
    def classes(self) -> int:
        return self.sizes[-1]

    @property
    def blocks(self) -> list[np.ndarray]:
        """Views of ``values`` as one matrix per layer: the bias row, then a row per input."""
        flat_blocks = np.split(
            self.values, np.cumsum(_count_layer_parameters(self.sizes))[:-1]
        )
        return [
            block.reshape(-1, units)
            for block, units in zip(flat_blocks, self.sizes[1:])
        ]

    @property
    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ``(bias, weights)`` pair for each layer."""
        return [(block[0], block[1:]) for block in self.blocks]

    @property
    def architecture(self) -> str:
        return "-".join(map(str, self.sizes))

    def with_values(self, values: np.ndarray) -> Network:
        """Return a network with the same architecture and the given parameters."""
        return type(self)(self.sizes, values)

    def require_inputs(self, n_features: int) -> None:
        """Raise :class:`ModelError` if ``n_features`` does not match the input width."""
        if n_features != self.inputs:
            raise ModelError(
                f"the model takes {self.inputs} features but the data has {n_features}"
            )

    def to_arrow(self) -> pa.Table:
        """Return an Arrow table with one ``(layer, src, dst, value)`` row per parameter."""
        grids = [
            np.mgrid[layer : layer + 1, BIAS_INDEX:inputs, :units].reshape(3, -1)
            for layer, (inputs, units) in enumerate(pairwise(self.sizes))
        ]
        layer, src, dst = np.hstack(grids).astype(np.int32)
        return pa.table({"layer": layer, "src": src, "dst": dst, "value": self.values})

    def propagate(self, features: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run a forward pass on a batch and return each layer's ``(z, activation)`` matrices."""
        *hidden_layers, (output_bias, output_weights) = self.layers
        layer_outputs, activation = [], features
        for bias, weights in hidden_layers:
            z = activation @ weights + bias
            activation = np.maximum(z, 0.0)
            layer_outputs.append((z, activation))
        logits = activation @ output_weights + output_bias
        return [*layer_outputs, (logits, _softmax(logits))]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each input row."""
        return self.propagate(features)[-1][1]


def _count_layer_parameters(sizes: Sequence[int]) -> list[int]:
    """Count parameters per layer, raising :class:`ModelError` for invalid or oversized networks."""
    if len(sizes) < 2 or min(sizes) < 1:
        raise ModelError(f"{list(sizes)} are not the sizes of a network")
    if sizes[-1] < 2:
        raise ModelError(
            "the softmax of a single output is always 1; use at least two outputs"
        )
    counts = [(inputs + 1) * units for inputs, units in pairwise(sizes)]
    if sum(counts) > MAX_PARAMETERS:
        raise ModelError(
            f"{sum(counts)} parameters exceed the limit of {MAX_PARAMETERS}"
        )
    return counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Compute a row-wise softmax, shifted to avoid overflow. Two tied classes get exactly 0.5."""
    exps = np.exp(logits - logits.max(axis=1)[:, None])
    exps /= exps.sum(axis=1)[:, None]
    return exps
