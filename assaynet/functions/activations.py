"""Activation functions and their derivatives. Null and NaN inputs return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    exp,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from assaynet.functions.scalars import ColumnOrName, nan_to_null
from assaynet.functions.vectors import all_finite


def sigmoid(logit: ColumnOrName) -> Column:
    """Apply the logistic function. Extreme logits saturate at 0 and 1."""
    return 1.0 / (1.0 + exp(-nan_to_null(logit)))


def sigmoid_grad(activation: ColumnOrName) -> Column:
    """Compute the derivative of the sigmoid from its output rather than its input."""
    value = nan_to_null(activation)
    return value * (1.0 - value)


def relu(logit: ColumnOrName) -> Column:
    """Apply ReLU without using ``greatest``, which would convert null to 0."""
    value = nan_to_null(logit)
    return when(value <= 0, 0.0).otherwise(value)


def relu_grad(logit: ColumnOrName) -> Column:
    """Compute the derivative of ReLU, defined as 0 at exactly zero."""
    return (nan_to_null(logit) > 0).cast("int")


def softmax(logits: ColumnOrName) -> Column:
    """Convert a logit vector to class probabilities, all null if any logit is not finite.

    The maximum and the sum are computed outside the per-element lambdas, which keeps the cost
    linear in the length of the vector.
    """
    max_logit = when(all_finite(logits), array_max(logits))
    exps = zip_with(
        logits, array_repeat(max_logit, size(logits)), lambda x, m: exp(x - m)
    )
    return aggregate(
        exps,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(exps, lambda x: x / total),
    )
