"""Confusion matrix aggregates over ``label`` and ``score`` columns, and derived metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide

from assaynet import defaults
from assaynet.functions import sql_text
from assaynet.functions.scalars import safe_divide

CONFUSION_COUNT_COLUMNS = ("tp", "fp", "fn", "tn")

# Each pair of counts (a, b) defines the rate a / (a + b).
RATE_DEFINITIONS = {
    "sensitivity": ("tp", "fn"),
    "specificity": ("tn", "fp"),
    "precision": ("tp", "fp"),
    "npv": ("tn", "fn"),
}


def is_evaluable() -> Column:
    """Return whether a row has a binary ``label`` and a ``score`` in [0, 1]."""
    return expr("label IN (0, 1) AND score >= 0 AND score <= 1")


def confusion_counts(threshold: float = defaults.THRESHOLD) -> list[Column]:
    """Return the four confusion matrix aggregates. A score at the threshold counts as negative."""
    threshold_sql = sql_text.double(threshold)
    return [
        expr(f"count_if(label = 1 AND score > {threshold_sql}) AS tp"),
        expr(f"count_if(label = 0 AND score > {threshold_sql}) AS fp"),
        expr(f"count_if(label = 1 AND score <= {threshold_sql}) AS fn"),
        expr(f"count_if(label = 0 AND score <= {threshold_sql}) AS tn"),
    ]


def rate(name: str, prefix: str = "") -> Column:
    """Compute a rate in :data:`RATE_DEFINITIONS` from the optionally prefixed count columns.

    The result is 0 when both counts are 0.
    """
    correct_col, incorrect_col = (
        prefix + count_col for count_col in RATE_DEFINITIONS[name]
    )
    return safe_divide(correct_col, expr(f"{correct_col} + {incorrect_col}"))


def objective(prefix: str = "") -> Column:
    """Compute the weighted sum of sensitivity and specificity that threshold tuning maximises."""
    weighted_sensitivity = defaults.SENSITIVITY_WEIGHT * rate("sensitivity", prefix)
    return weighted_sensitivity + defaults.SPECIFICITY_WEIGHT * rate(
        "specificity", prefix
    )


def derived_metrics() -> dict[str, Column]:
    """Return the metrics derived from the confusion counts, for use with ``withColumns``."""
    n_rows = expr("tp + fp + fn + tn")
    return {
        "n_rows": n_rows,
        "accuracy": try_divide(expr("tp + tn"), n_rows),
        **{name: rate(name) for name in RATE_DEFINITIONS},
        "objective": objective(),
    }


def quality_gate_flags(
    max_false_negatives: int = defaults.MAX_FALSE_NEGATIVES,
    min_sensitivity: float = defaults.MIN_SENSITIVITY,
) -> dict[str, Column]:
    """Return a failure flag for each quality gate, plus an overall ``passed`` flag."""
    too_many_false_negatives = col("fn") > max_false_negatives
    low_sensitivity = rate("sensitivity") < min_sensitivity
    return {
        "too_many_misses": too_many_false_negatives,
        "low_sensitivity": low_sensitivity,
        "passed": ~(too_many_false_negatives | low_sensitivity),
    }
