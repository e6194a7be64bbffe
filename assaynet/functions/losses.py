"""Per-row cross-entropy losses and the logit gradient used in backpropagation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, log, size, when, zip_with

from assaynet import defaults
from assaynet.functions.labels import class_weight, one_hot
from assaynet.functions.scalars import ColumnOrName, as_column, nan_to_null


def clip_probability(
    probability: ColumnOrName, eps: float = defaults.EPSILON
) -> Column:
    """Clip a probability to ``[eps, 1 - eps]`` so that its logarithm is finite."""
    value = nan_to_null(probability)
    return when(value < eps, eps).when(value > 1 - eps, 1 - eps).otherwise(value)


def binary_log_loss(
    label: ColumnOrName, score: ColumnOrName, eps: float = defaults.EPSILON
) -> Column:
    """Compute per-row binary cross-entropy from the probability of class 1."""
    label = as_column(label)
    clipped = clip_probability(score, eps)
    return -log(when(label == 1, clipped).when(label == 0, 1.0 - clipped))


def categorical_log_loss(
    label: ColumnOrName, probabilities: ColumnOrName, eps: float = defaults.EPSILON
) -> Column:
    """Compute per-row cross-entropy from per-class probabilities, or a single one for class 1."""
    return when(
        size(probabilities) == 1, binary_log_loss(label, get(probabilities, 0), eps)
    ).otherwise(-log(clip_probability(get(probabilities, as_column(label)), eps)))


def logit_gradient(
    label: ColumnOrName,
    probabilities: ColumnOrName,
    weight: Column | float = defaults.CLASS_WEIGHT,
) -> Column:
    """Compute the gradient of a row's class-weighted loss with respect to its logits."""
    row_weight = class_weight(label, weight)
    return zip_with(
        probabilities,
        one_hot(label, size(probabilities)),
        lambda probability, target: row_weight * (probability - target),
    )
