"""Feature importance for a trained network, measured by mean ablation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, get, greatest, least, lit, try_divide

from assaynet.model import Classifier, learning
from assaynet.operators.batches import as_matrix, summarise_partitions
from assaynet.operators.groups import top_n_per_group


def feature_importance(
    train_df: DataFrame, validation_df: DataFrame, model: Classifier
) -> DataFrame:
    """Measure the effect of replacing each feature with its mean on usable validation examples.

    Returns one row per feature: its ``fill_value`` (the mean over ``train_df``), the ``loss`` and
    ``base_loss``, counts of changed predictions and new false negatives, and its rank by loss as
    ``place``. The result is empty if either input is empty. Each input is scanned once, and only
    partial sums are shuffled.
    """
    width = model.network.inputs
    feature_cols = [F.col("features")[pos] for pos in range(width)]
    # Clamp to [min, max] so rounding error cannot shift the mean of a constant feature.
    means = (least(greatest(avg(col), F.min(col)), F.max(col)) for col in feature_cols)
    fill_values = np.array(train_df.agg(*means).first(), float)

    def evaluate_batch(
        features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        probabilities = model.probabilities(features)
        loss = learning.clipped_losses(probabilities, labels).sum()
        return loss, probabilities[:, 1] > model.threshold

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        sums = np.zeros((5, width))
        for batch in batches:
            features = as_matrix(batch["features"], width).copy()
            labels = batch["label"].to_numpy()
            base_loss, base_preds = evaluate_batch(features, labels)
            for pos, fill_value in enumerate(fill_values):
                original_values, features[:, pos] = features[:, pos].copy(), fill_value
                loss, preds = evaluate_batch(features, labels)
                n_changed = (base_preds != preds).sum()
                n_new_misses = (base_preds & ~preds & (labels == 1)).sum()
                sums[:, pos] += (
                    len(features),
                    base_loss,
                    loss - base_loss,
                    n_changed,
                    n_new_misses,
                )
                features[:, pos] = original_values
        column_names = ("pos", "rows", "base", "extra", "changed", "missed")
        return pa.table([np.arange(width, dtype=np.int32), *sums], column_names)

    partial_sums = summarise_partitions(
        validation_df.select("label", "features"), aggregate_partition
    )
    n_rows = F.sum("rows")
    base_loss = try_divide(F.sum("base"), n_rows)
    totals = partial_sums.groupBy("pos").agg(
        n_rows.cast("long").alias("n_rows"),
        get(lit(fill_values), "pos").alias("fill_value"),
        base_loss.alias("base_loss"),
        (base_loss + try_divide(F.sum("extra"), n_rows)).alias("loss"),
        F.sum("changed").cast("long").alias("n_changed"),
        F.sum("missed").cast("long").alias("n_new_misses"),
    )
    importances = totals.filter("n_rows > 0 AND NOT isnan(fill_value)")
    return top_n_per_group(importances, [], [desc("loss"), "pos"], width)
