"""Probability calibration metrics for model scores."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from assaynet import defaults
from assaynet.functions.scalars import finite_or_null
from assaynet.operators.evaluation import filter_evaluable
from assaynet.runtime import broadcast_if_small


def calibration_bands(
    scored_df: DataFrame, runs_df: DataFrame, n_bands: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate for each run and score band.

    Bands are equal-width bins that include their upper edge. Class-weighted training multiplies the
    odds by the weight; ``mean_corrected_score`` reverses this using the weight in ``runs_df``.
    ``calibration_error`` is the run's expected calibration error: the absolute difference between
    mean score and positive rate, averaged over bands and weighted by row count.
    """
    weights_df = runs_df.select(
        "run_id", finite_or_null("class_weight").alias("class_weight")
    )
    evaluable_df = filter_evaluable(scored_df).select("run_id", "label", "score")
    evaluable_df = evaluable_df.join(broadcast_if_small(weights_df), "run_id", "left")
    score = col("score")
    weight = col("class_weight")
    above_edge_flags = (
        (score > edge / n_bands).cast("int") for edge in range(1, n_bands)
    )
    corrected_score = when(weight > 0, try_divide(score, score + weight * (1 - score)))
    band_stats_df = (
        evaluable_df.fillna({"class_weight": defaults.CLASS_WEIGHT})
        .groupBy("run_id", reduce(operator.add, above_edge_flags, lit(0)).alias("band"))
        .agg(
            count("*").alias("n_rows"),
            F.sum("label").alias("n_malignant"),
            avg("label").alias("malignant_rate"),
            avg(score).alias("mean_score"),
            F.max(weight).alias("class_weight"),
            avg(corrected_score).alias("mean_corrected_score"),
        )
    )
    run_window = Window.partitionBy("run_id")
    weighted_error = col("n_rows") * F.abs(col("mean_score") - col("malignant_rate"))
    return band_stats_df.withColumn(
        "calibration_error",
        F.sum(weighted_error).over(run_window) / F.sum("n_rows").over(run_window),
    )
