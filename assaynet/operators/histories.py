"""Learning curves and summaries over the epoch logs of many training runs.

A log has ``run_id``, ``epoch`` and the four metric columns. Rows may be duplicated, missing or out
of order; only the epoch number defines their order. Non-finite metrics are reported as null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, expr, lit, max_by

from assaynet import defaults
from assaynet.functions.scalars import finite_or_null, is_finite
from assaynet.operators.groups import top_n_per_group
from assaynet.operators.running import BLOCK_ROWS, GroupOrder, preceding_min

METRIC_COLUMNS = ("train_loss", "val_loss", "train_acc", "val_acc")


def deduplicate_epochs(
    log_df: DataFrame,
    metric_cols: Sequence[str] = METRIC_COLUMNS,
    *,
    by_run: bool = False,
) -> DataFrame:
    """Return one row per run and epoch, deduplicating both before and after the shuffle.

    Use ``by_run`` when each run is known to fit in one task. It deduplicates only after the
    shuffle, but leaves rows partitioned by run and sorted, so a per-run window needs no reshuffle.
    """
    cleaned = log_df.select(
        "run_id", "epoch", *[finite_or_null(name).alias(name) for name in metric_cols]
    )
    if not by_run:
        return cleaned.dropDuplicates(["run_id", "epoch"])
    # Share the downstream window's sort; dropDuplicates would also need a hash table.
    deduplicated = top_n_per_group(
        cleaned.repartition("run_id"), ["run_id", "epoch"], ["epoch"], 1
    )
    return deduplicated.select(*cleaned.columns)


def epoch_order(log_df: DataFrame, block_rows: int = BLOCK_ROWS) -> GroupOrder:
    """Return the ordering for per-run cumulative aggregates. Typical runs need only one window."""
    return GroupOrder.by_span(log_df, ["run_id"], "epoch", block_rows)


def learning_curve(log_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each epoch's metrics, the best prior validation loss, and the improvement over it."""
    curve_dfs = []
    for runs, order in epoch_order(log_df, block_rows).separate(log_df):
        epochs = deduplicate_epochs(runs, by_run=order.cut is None)
        curve_dfs.append(
            order.accumulate(epochs, best_earlier=preceding_min("val_loss"))
        )
    curve = reduce(DataFrame.unionByName, curve_dfs)
    return curve.withColumn("improvement", col("best_earlier") - col("val_loss"))


def downsample_history(log_df: DataFrame, interval: int = 10) -> DataFrame:
    """Keep the first ``interval`` epochs of each run and every ``interval``-th epoch after that."""
    epoch = col("epoch")
    return deduplicate_epochs(
        log_df.filter((epoch < interval) | (epoch % interval == 0))
    )


def summarize_runs(log_df: DataFrame) -> DataFrame:
    """Return each run's epoch count and the metrics of its last (not necessarily best) epoch."""
    return (
        deduplicate_epochs(log_df)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_epochs"),
            F.max("epoch").alias("last_epoch"),
            *[max_by(name, "epoch").alias(name) for name in METRIC_COLUMNS],
        )
    )


def best_runs(log_df: DataFrame, runs: DataFrame, limit: int) -> DataFrame:
    """Return each experiment's registered runs with the lowest validation loss, with settings."""
    min_loss = expr("min(struct(val_loss AS best_loss, epoch AS best_epoch))")
    best_epochs = (
        log_df.filter(is_finite("val_loss"))
        .groupBy("run_id")
        .agg(min_loss.alias("best"))
    )
    layers = coalesce("hidden_layers", lit(list(defaults.HIDDEN_LAYERS)))
    with_settings = best_epochs.join(runs, "run_id").select(
        "run_id",
        "experiment",
        "best.*",
        array_join(layers.cast("array<string>"), ",").alias("hidden_layers"),
        coalesce("learning_rate", lit(defaults.LEARNING_RATE)).alias("learning_rate"),
        coalesce("class_weight", lit(defaults.CLASS_WEIGHT)).alias("class_weight"),
    )
    ranked = top_n_per_group(
        with_settings, ["experiment"], ["best_loss", "run_id"], limit
    )
    return ranked.select("run_id", "experiment", "place", *with_settings.columns[2:])
