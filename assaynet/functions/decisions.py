"""Convert probabilities to predictions, and compare predictions with labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, size, when

from assaynet import defaults
from assaynet.functions.scalars import ColumnOrName, as_column
from assaynet.functions.vectors import all_probabilities

CORRECT = "correct"
FALSE_NEGATIVE = "false_negative"
FALSE_POSITIVE = "false_positive"


def threshold_decision(
    score: ColumnOrName, threshold: Column | float = defaults.THRESHOLD
) -> Column:
    """Return 1 if ``score > threshold``, else 0, or null if the score is not in [0, 1]."""
    score = as_column(score)
    return when(score.between(0.0, 1.0), (score > threshold).cast("int"))


def argmax_decision(probabilities: ColumnOrName) -> Column:
    """Return the most probable class, or null unless all elements are in [0, 1].

    Ties resolve to the lowest class index. A single-element vector is treated as the probability
    of class 1 in binary classification.
    """
    max_prob = array_max(probabilities)
    prediction = when(size(probabilities) == 1, (max_prob > 0.5).cast("int")).otherwise(
        (array_position(probabilities, max_prob) - 1).cast("int")
    )
    return when(all_probabilities(probabilities), prediction)


def classify_outcome(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Classify a binary prediction as correct, a false negative or a false positive.

    The result is null unless both the label and the prediction are 0 or 1.
    """
    label = as_column(label)
    prediction = as_column(prediction)
    return (
        when(label.isin(0, 1) & (label == prediction), CORRECT)
        .when((label == 1) & (prediction == 0), FALSE_NEGATIVE)
        .when((label == 0) & (prediction == 1), FALSE_POSITIVE)
    )
