"""Multiclass evaluation of ``probabilities`` vectors using argmax predictions.

A single-element vector is treated as the probability of class 1 in a binary problem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, size

from assaynet.functions.decisions import argmax_decision
from assaynet.functions.losses import categorical_log_loss
from assaynet.functions.vectors import all_probabilities


def filter_valid_outputs(outputs: DataFrame) -> DataFrame:
    """Keep rows whose probabilities are all valid and whose ``label`` is a valid class index."""
    n_classes = greatest(size("probabilities"), lit(2))
    is_valid_label = (col("label") >= 0) & (col("label") < n_classes)
    return outputs.filter(all_probabilities("probabilities") & is_valid_label)


def loss_and_accuracy(outputs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute unweighted mean cross-entropy and accuracy per group. Expects valid rows."""
    is_correct = argmax_decision("probabilities") == col("label")
    return outputs.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        avg(categorical_log_loss("label", "probabilities")).alias("loss"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )


def sparse_confusion_matrix(
    outputs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's non-zero confusion matrix cells, with their share of the true class."""
    prediction = argmax_decision("probabilities").alias("prediction")
    cells = outputs.groupBy(*group_cols, "label", prediction).agg(
        count("*").alias("n_rows")
    )
    # Each window partition is one matrix row, so its size is bounded by the number of classes.
    label_total = F.sum("n_rows").over(Window.partitionBy(*group_cols, "label"))
    return cells.withColumn("share_of_label", col("n_rows") / label_total)
