"""Naive reference implementations of the library's numerical routines, sharing no code with it."""

from __future__ import annotations

import cmath
import math
from collections import defaultdict

from assaynet.model import Network, StoppingLimits

ParameterMap = dict[tuple[int, int, int], complex]
Example = tuple[list[float], int]


def to_parameter_map(network: Network) -> ParameterMap:
    """Return the network parameters keyed by (layer, src, dst)."""
    return {
        (r["layer"], r["src"], r["dst"]): r["value"]
        for r in network.to_arrow().to_pylist()
    }


def loss(
    params: ParameterMap, features: list[float], label: int, class_weight: float = 1.0
) -> complex:
    """Compute the weighted cross-entropy of one example with a scalar forward pass."""
    activations = dict(enumerate(features))
    for depth in range(max(layer for layer, _, _ in params) + 1):
        pre_activations = defaultdict(complex)
        for (layer, src, dst), value in params.items():
            if layer == depth:
                pre_activations[dst] += value * (1 if src == -1 else activations[src])
        activations = {
            unit: z if z.real > 0 else 0 for unit, z in pre_activations.items()
        }
    cross_entropy = (
        cmath.log(sum(map(cmath.exp, pre_activations.values())))
        - pre_activations[label]
    )
    return cross_entropy * (class_weight if label == 1 else 1)


def mean_loss(
    params: ParameterMap, rows: list[Example], class_weight: float = 1.0
) -> float | None:
    """Return the mean loss over the rows, or None if there are no rows."""
    return (
        sum(loss(params, *row, class_weight).real for row in rows) / len(rows)
        if rows
        else None
    )


def gradient(
    params: ParameterMap, rows: list[Example], class_weight: float = 2.0
) -> ParameterMap:
    """Compute the summed gradient by complex-step differentiation, avoiding backpropagation."""
    step = 1e-30
    return {
        key: sum(
            loss(params | {key: value + step * 1j}, *row, class_weight).imag / step
            for row in rows
        )
        for key, value in params.items()
    }


def apply_gradient_step(
    params: ParameterMap, rows: list[Example], learning_rate: float
) -> ParameterMap:
    """Return the parameters after one gradient descent step on the rows."""
    return {
        key: params[key] - learning_rate * grad
        for key, grad in gradient(params, rows).items()
    }


def row_by_row(
    params: ParameterMap, rows: list[Example], learning_rate: float
) -> tuple[ParameterMap, float]:
    """Run online SGD and return the final parameters and the mean weighted pre-update loss."""
    losses = []
    for row in rows:
        losses.append(mean_loss(params, [row], 2.0))
        params = apply_gradient_step(params, [row], learning_rate)
    return params, sum(losses) / len(losses)


def verdict(history: dict[int, float | None], limits: StoppingLimits) -> tuple:
    """Return (stop epoch, reason, checkpoint epoch), recomputing early stopping for each epoch."""
    finite_losses = {
        e: value
        for e, value in history.items()
        if value is not None and math.isfinite(value)
    }

    def min_loss_before(epoch: int) -> float:
        return min(
            (finite_losses[e] for e in finite_losses if e < epoch), default=math.inf
        )

    improvements = {
        e: min_loss_before(e) - finite_losses[e]
        for e in finite_losses
        if finite_losses[e] < min_loss_before(e)
    }
    significant_epochs = [
        e for e in improvements if improvements[e] > limits.min_improvement
    ]
    for epoch in sorted(history.keys() - significant_epochs):
        checkpoint = max((e for e in significant_epochs if e < epoch), default=None)
        plateau_epochs = [
            e for e in history if (checkpoint is None or checkpoint < e) and e <= epoch
        ]
        best_loss = min_loss_before(epoch + 1)
        for reason, should_stop in (
            (
                "tiny",
                epoch in improvements
                and len(improvements.keys() & plateau_epochs)
                >= limits.max_tiny_improvements,
            ),
            ("patience", len(plateau_epochs) >= limits.patience),
            ("excellent", best_loss < limits.excellence_threshold),
            (
                "good",
                best_loss < limits.performance_threshold and epoch >= limits.min_epochs,
            ),
            ("max_epochs", epoch >= limits.absolute_max_epochs),
            ("invalid", epoch not in finite_losses),
        ):
            if should_stop:
                return epoch, reason, checkpoint
    return None, None, max(significant_epochs, default=None)


def confusion_counts(
    rows: list[tuple[int, float]], threshold: float
) -> tuple[int, int, int, int]:
    """Return (tp, fp, fn, tn) for (label, score) rows."""
    outcomes = [(label, score > threshold) for label, score in rows]
    return tuple(
        outcomes.count(outcome)
        for outcome in ((1, True), (0, True), (1, False), (0, False))
    )


def objective(rows: list[tuple[int, float]], threshold: float) -> float:
    """Compute the threshold-tuning objective for (label, score) rows."""
    tp, fp, fn, tn = confusion_counts(rows, threshold)
    return 0.7 * (tp / max(tp + fn, 1)) + 0.3 * (tn / max(tn + fp, 1))
