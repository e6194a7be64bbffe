"""Exact ROC curves over every distinct score.

Labels are counted per score first, so ties are aggregated before the shuffle. Running totals over
those counts are computed in blocks whenever a group is too large for one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    max_by,
    struct,
    try_divide,
    when,
)

from assaynet import defaults
from assaynet.functions import metrics
from assaynet.operators.evaluation import filter_evaluable
from assaynet.operators.running import (
    BLOCK_ROWS,
    GroupOrder,
    group_max,
    group_sum,
    running_sum,
)

_ROC_POINT_COLUMNS = [
    "threshold",
    *metrics.CONFUSION_COUNT_COLUMNS,
    "sensitivity",
    "specificity",
]


def roc_curve(
    scored: DataFrame, group_cols: Sequence[str] = (), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one ROC point per group and threshold, using 0 and each distinct score as thresholds.

    ``is_best`` marks the highest objective, with ties broken by the lowest threshold.
    """
    points, order = _compute_roc_points(scored, group_cols, block_rows)
    rank_key = struct(col("objective"), (-col("pos")).alias("earliness"))
    return order.accumulate(points, best=group_max(rank_key)).select(
        *group_cols,
        "pos",
        *_ROC_POINT_COLUMNS,
        "objective",
        (rank_key == col("best")).alias("is_best"),
    )


def roc_auc(
    scored: DataFrame, group_cols: Sequence[str] = (), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the ROC AUC per group, or null if the group has only one class.

    AUC is the probability that a positive scores higher than a negative, with ties counting half.
    A running total of negatives counts these pairs without materializing them.
    """
    counts, order = _count_labels_by_score(scored, group_cols, block_rows)
    cumulative = order.accumulate(counts, not_above=running_sum("negatives"))
    u_statistic = F.sum(col("positives") * (col("not_above") - col("negatives") / 2))
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    return cumulative.groupBy(*group_cols).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(u_statistic, n_positive.cast("double") * n_negative).alias("auc"),
    )


def threshold_for_sensitivity(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    min_sensitivity: float = defaults.MIN_SENSITIVITY,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the highest threshold that meets ``min_sensitivity`` for each group with positives.

    All metrics are null if too many positives scored exactly 0 for any threshold to qualify.
    """
    points, _ = _compute_roc_points(scored, group_cols, block_rows)
    eligible_threshold = when(col("sensitivity") >= min_sensitivity, col("threshold"))
    agg_exprs = [
        max_by(name, eligible_threshold).alias(name) for name in _ROC_POINT_COLUMNS
    ]
    return points.filter("tp + fn > 0").groupBy(*group_cols).agg(*agg_exprs)


def _count_labels_by_score(
    scored: DataFrame, group_cols: Sequence[str], block_rows: int
) -> tuple[DataFrame, GroupOrder]:
    """Return positive and negative counts per distinct score, and the ordering to sum them in."""
    evaluable_df = filter_evaluable(scored).select(
        *group_cols, "label", col("score").alias("threshold")
    )
    counts = evaluable_df.groupBy(*group_cols, "threshold").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    return counts, GroupOrder.by_quantiles(
        evaluable_df, group_cols, "threshold", block_rows
    )


def _compute_roc_points(
    scored: DataFrame, group_cols: Sequence[str], block_rows: int
) -> tuple[DataFrame, GroupOrder]:
    """Compute confusion counts and rates at each threshold."""
    counts, order = _count_labels_by_score(scored, group_cols, block_rows)
    cumulative = order.accumulate(
        counts,
        pos=running_sum((col("threshold") > 0).cast("int")),
        fn=running_sum("positives"),
        tn=running_sum("negatives"),
        n_positive=group_sum("positives"),
        n_negative=group_sum("negatives"),
    )
    # If no row scored 0, the group's lowest-score row also emits the point for threshold 0.
    point = struct("pos", "threshold", "fn", "tn")
    zero_point = expr("struct(0L AS pos, 0D AS threshold, 0L AS fn, 0L AS tn)")
    needs_zero_point = expr("threshold > 0 AND fn + tn = positives + negatives")
    point_array = when(needs_zero_point, array(zero_point, point)).otherwise(
        array(point)
    )
    points = (
        cumulative.select(*group_cols, "n_positive", "n_negative", inline(point_array))
        .withColumns({"tp": expr("n_positive - fn"), "fp": expr("n_negative - tn")})
        .withColumns(metrics.derived_metrics())
    )
    return points.select(*group_cols, "pos", *_ROC_POINT_COLUMNS, "objective"), order
