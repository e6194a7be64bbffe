"""Estimate score distributions with mergeable quantile sketches: one pass, no sort, bounded error."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from assaynet.functions import metrics
from assaynet.operators.evaluation import filter_evaluable

TOLERANCE = 0.005


def score_quantiles(
    scored: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return approximate score percentiles per group and class, within ``tolerance`` in rank."""
    fractions = [percent / 100 for percent in percents]
    quantiles_df = (
        filter_evaluable(scored)
        .groupBy(*by, "label")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("score", fractions, math.ceil(4 / tolerance)).alias(
                "score"
            ),
        )
    )
    exploded_quantiles = inline(
        arrays_zip(lit(list(percents)).alias("percent"), "score")
    )
    return quantiles_df.select(*by, "label", "n_rows", exploded_quantiles).select(
        *by, "label", "percent", "n_rows", "score"
    )


def near_best_threshold(
    scored: DataFrame, by: Sequence[str] = (), tolerance: float = TOLERANCE
) -> DataFrame:
    """Find a threshold per group whose objective is within ``tolerance`` of the optimum on [0, 1].

    Each class is approximated by evenly spaced quantiles, which are searched exhaustively for the
    best threshold. With m quantiles and a rank error of e, the objective error is at most
    1 / m + 2 e for any score distribution; m and e are chosen to keep it below the tolerance.
    """
    n_quantiles = math.ceil(2 / tolerance)
    accuracy = math.ceil(8 / tolerance)
    fractions = expr(
        f"array({', '.join(f'{i}D / {n_quantiles}' for i in range(1, n_quantiles + 1))})"
    )
    quantiles_df = (
        filter_evaluable(scored)
        .groupBy(*by, "label")
        .agg(
            count("*").alias("rows"),
            percentile_approx("score", fractions, accuracy).alias("quantiles"),
        )
    )
    # Position 0 adds threshold 0 as a candidate and carries the row count. It is not a quantile.
    candidates = posexplode(array_prepend("quantiles", 0.0)).alias("pos", "threshold")
    candidates_df = quantiles_df.select(*by, "label", "rows", candidates)

    # Groups now have at most 2 * n_quantiles + 2 rows. The default frame includes tied thresholds.
    running_window = Window.partitionBy(*by).orderBy("threshold")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives, negatives = (
        expr(f"count_if(pos > 0 AND label = {label})") for label in (1, 0)
    )
    curve_df = candidates_df.withColumns(
        {
            "fn": positives.over(running_window),
            "tn": negatives.over(running_window),
            "tp": positives.over(full_window) - positives.over(running_window),
            "fp": negatives.over(full_window) - negatives.over(running_window),
        }
    )
    best = F.max(struct(metrics.objective().alias("objective"), "threshold"))
    return curve_df.groupBy(*by).agg(
        F.sum(when(col("pos") == 0, col("rows"))).alias("n_rows"),
        best["threshold"].alias("threshold"),
        best["objective"].alias("objective"),
    )
