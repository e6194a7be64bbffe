"""Evaluation of binary scores against ground-truth labels. Class 1 (malignant) is positive.

Metrics cover only *evaluable* rows: a ``label`` of 0 or 1 and a ``score`` in [0, 1]. Each report is
a single aggregation with map-side partial sums, so skewed groups add no extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, isnull, lit, when

from assaynet import defaults
from assaynet.functions import decisions, metrics
from assaynet.functions.labels import class_name
from assaynet.functions.losses import binary_log_loss
from assaynet.functions.scalars import ColumnOrName, finite_or_null, safe_divide
from assaynet.operators.groups import top_n_per_group


def filter_evaluable(scored_df: DataFrame) -> DataFrame:
    """Return rows with a binary label and a score in [0, 1]."""
    return scored_df.filter(metrics.is_evaluable())


def tag_outcomes(
    scored_df: DataFrame, threshold: float = defaults.THRESHOLD
) -> DataFrame:
    """Add ``prediction``, the predicted and actual class names, and ``outcome`` to each row."""
    predictions_df = scored_df.withColumn(
        "prediction", decisions.threshold_decision("score", threshold)
    )
    return predictions_df.withColumns(
        {
            "predicted_name": class_name("prediction"),
            "actual_name": class_name("label"),
            "outcome": decisions.classify_outcome("label", "prediction"),
        }
    )


def confusion_matrix(
    scored_df: DataFrame,
    by: Sequence[ColumnOrName] = (),
    threshold: float = defaults.THRESHOLD,
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, even if only one class is present."""
    return (
        filter_evaluable(scored_df)
        .groupBy(*by)
        .agg(*metrics.confusion_counts(threshold))
    )


def diagnostic_rates(
    scored_df: DataFrame,
    by: Sequence[ColumnOrName] = (),
    threshold: float = defaults.THRESHOLD,
) -> DataFrame:
    """Return confusion counts with accuracy, the four diagnostic rates and the tuning objective."""
    return confusion_matrix(scored_df, by, threshold).withColumns(
        metrics.derived_metrics()
    )


def quality_gates(
    scored_df: DataFrame,
    by: Sequence[ColumnOrName] = (),
    threshold: float = defaults.THRESHOLD,
    max_misses: int = defaults.MAX_FALSE_NEGATIVES,
    min_sensitivity: float = defaults.MIN_SENSITIVITY,
) -> DataFrame:
    """Return :func:`diagnostic_rates` with flags for excess false negatives and low sensitivity."""
    rates_df = diagnostic_rates(scored_df, by, threshold)
    return rates_df.withColumns(metrics.quality_gate_flags(max_misses, min_sensitivity))


def evaluation_report(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = defaults.THRESHOLD
) -> DataFrame:
    """Report counts, accuracy, log loss, rates and the number of non-evaluable rows per group."""
    masked_df = scored_df.withColumn(
        "label", when(metrics.is_evaluable(), col("label"))
    )
    totals_df = masked_df.groupBy(*by).agg(
        count_if(isnull("label")).alias("n_skipped"),
        avg(binary_log_loss("label", "score")).alias("loss"),
        *metrics.confusion_counts(threshold),
    )
    return totals_df.withColumns(metrics.derived_metrics()).select(
        *by,
        "n_rows",
        "n_skipped",
        *metrics.CONFUSION_COUNT_COLUMNS,
        "accuracy",
        "loss",
        *metrics.RATE_DEFINITIONS,
    )


def preview(
    scored_df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    size: int = defaults.PREVIEW_SIZE,
    threshold: float = defaults.THRESHOLD,
) -> DataFrame:
    """Return each group's first ``size`` predictions and outcomes, numbered in ``example``."""
    top_n_df = top_n_per_group(
        filter_evaluable(scored_df), by, order_by, size, place="example"
    )
    return tag_outcomes(top_n_df, threshold)


def summarize_preview(preview_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count outcomes in a :func:`preview`. ``correct_share`` divides by the actual row count."""
    outcome = col("outcome")
    counts_df = preview_df.groupBy(*by).agg(
        count("*").alias("n_shown"),
        count_if(outcome == decisions.CORRECT).alias("n_correct"),
        count_if(outcome == decisions.FALSE_NEGATIVE).alias("false_negatives"),
        count_if(outcome == decisions.FALSE_POSITIVE).alias("false_positives"),
    )
    return counts_df.withColumn("correct_share", safe_divide("n_correct", "n_shown"))


def worst_errors(
    scored_df: DataFrame,
    by: Sequence[str],
    limit: int,
    threshold: float = defaults.THRESHOLD,
) -> DataFrame:
    """Return each group's most confident false negatives and false positives.

    Errors are deduplicated by ``sample_id`` within each group and outcome.
    """
    errors_df = tag_outcomes(filter_evaluable(scored_df), threshold).filter(
        col("outcome") != decisions.CORRECT
    )
    is_false_negative = col("outcome") == decisions.FALSE_NEGATIVE
    deduplicated_df = errors_df.groupBy(*by, "outcome", "sample_id").agg(
        when(is_false_negative, F.min("score")).otherwise(F.max("score")).alias("score")
    )
    sort_key = when(is_false_negative, col("score")).otherwise(-col("score"))
    ranked_df = top_n_per_group(
        deduplicated_df, [*by, "outcome"], [sort_key, "sample_id"], limit
    )
    return ranked_df.select(*by, "outcome", "place", "sample_id", "score")


def weighted_log_loss(scored_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute each run's log loss, both unweighted and with its training weight on class 1.

    As in training, the weighted sum is divided by the row count rather than the total weight.
    """
    loss = binary_log_loss("label", "score")
    label = col("label")
    loss_sums_df = (
        filter_evaluable(scored_df)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_rows"),
            F.sum(loss * label).alias("positive"),
            F.sum(loss * (1 - label)).alias("negative"),
        )
    )
    weight = _class_weight_or_default()
    n_rows = col("n_rows")
    return loss_sums_df.join(
        runs_df.select("run_id", "class_weight"), "run_id", "left"
    ).select(
        "run_id",
        "n_rows",
        weight.alias("class_weight"),
        ((col("positive") + col("negative")) / n_rows).alias("loss"),
        ((weight * col("positive") + col("negative")) / n_rows).alias("weighted_loss"),
    )


def class_weight_effect(
    scored_df: DataFrame, runs_df: DataFrame, threshold: float = defaults.THRESHOLD
) -> DataFrame:
    """Compute mean sensitivity and specificity by training class weight.

    Only registered runs with evaluable rows of both classes are included. Runs are weighted
    equally, regardless of row count.
    """
    rates_df = quality_gates(scored_df, ["run_id"], threshold).filter(
        "tp + fn > 0 AND tn + fp > 0"
    )
    weights_df = runs_df.select(
        "run_id", _class_weight_or_default().alias("class_weight")
    )
    return (
        rates_df.join(weights_df, "run_id")
        .groupBy("class_weight")
        .agg(
            count("*").alias("n_runs"),
            avg("sensitivity").alias("mean_sensitivity"),
            avg("specificity").alias("mean_specificity"),
            count_if("low_sensitivity").alias("n_low_sensitivity"),
        )
    )


def _class_weight_or_default() -> Column:
    return coalesce(finite_or_null("class_weight"), lit(defaults.CLASS_WEIGHT))
