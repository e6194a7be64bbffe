"""Evaluate candidate decision thresholds and recommend one.

The threshold with the highest objective is recommended, with ties going to the earliest in the list.
If no objective exceeds 0, the fallback threshold is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
)

from assaynet import defaults
from assaynet.functions import metrics
from assaynet.operators.evaluation import filter_evaluable
from assaynet.runtime import new_scratch_path
from assaynet.sources.storage import write_table

MIN_CASES = 10


def sweep(
    scored: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = defaults.THRESHOLDS,
    **extras: Column,
) -> DataFrame:
    """Compute counts, rates and the objective per group and threshold; ``pos`` is the list index.

    All thresholds are evaluated in a single aggregation, so rows are not exploded before the
    shuffle. ``extras`` are additional aggregates to compute in the same pass.
    """
    return _trials(filter_evaluable(scored), by, thresholds, **extras)


def _trials(
    scored: DataFrame, by: Sequence[str], thresholds: Sequence[float], **extras: Column
) -> DataFrame:
    if not thresholds:
        raise ValueError("a sweep needs at least one threshold")
    trials = [
        struct(
            lit(pos).alias("pos"),
            lit(float(threshold)).alias("threshold"),
            *metrics.confusion_counts(threshold),
        )
        for pos, threshold in enumerate(thresholds)
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in extras.items()]
    counts_df = scored.groupBy(*by).agg(array(*trials).alias("trials"), *extra_aggs)
    return counts_df.select(*by, *extras, inline("trials")).withColumns(
        metrics.derived_metrics()
    )


def recommend_thresholds(
    scored: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = defaults.THRESHOLDS,
    **extras: Column,
) -> DataFrame:
    """Return each group's :func:`sweep` row at its recommended threshold, with ``is_fallback``."""
    trials_df = sweep(scored, by, [defaults.FALLBACK_THRESHOLD, *thresholds], **extras)
    fields = [name for name in trials_df.columns if name not in {*by, "pos"}]
    row = struct((col("pos") == 0).alias("is_fallback"), *fields)
    best_trial = max_by(row, _ranking_score(col("objective")))
    return (
        trials_df.groupBy(*by).agg(best_trial.alias("winner")).select(*by, "winner.*")
    )


def select_best_threshold(trials: Sequence[Row]) -> float:
    """Return the recommended threshold from one group's collected :func:`sweep` rows."""
    candidates = (trial for trial in trials if trial.objective > 0)
    best = max(
        candidates, key=lambda trial: (trial.objective, -trial.pos), default=None
    )
    return best.threshold if best else defaults.FALLBACK_THRESHOLD


def group_or_global_thresholds(
    scored: DataFrame,
    by: Sequence[str],
    thresholds: Sequence[float] = defaults.THRESHOLDS,
    min_cases: int = MIN_CASES,
) -> DataFrame:
    """Return each group's best threshold, or the global threshold if it has too few cases.

    A group needs ``min_cases`` rows of each class to use its own threshold, but appears in the
    output even with no evaluable rows. Counts and ``objective`` are measured at its ``threshold``,
    and ``common_objective`` at the global one. The scores are scanned once.
    """
    labelled_df = scored.withColumn("label", when(metrics.is_evaluable(), col("label")))
    trials_df = _trials(labelled_df, by, [defaults.FALLBACK_THRESHOLD, *thresholds])
    trials_df = write_table(trials_df, new_scratch_path(scored.sparkSession, "trials"))
    pooled = trials_df.filter("pos > 0").groupBy("pos", "threshold")
    pooled = pooled.agg(
        *(F.sum(name).alias(name) for name in metrics.CONFUSION_COUNT_COLUMNS)
    )
    global_threshold = select_best_threshold(
        pooled.withColumn("objective", metrics.objective()).collect()
    )

    is_global = col("threshold") == global_threshold
    counts_df = trials_df.withColumns(
        {"n_positive": expr("tp + fn"), "n_negative": expr("fp + tn")}
    )
    uses_global = least("n_positive", "n_negative") < min_cases
    row = struct(
        *("n_positive", "n_negative", lit(global_threshold).alias("common_threshold")),
        *(
            uses_global.alias("uses_common"),
            "threshold",
            *metrics.CONFUSION_COUNT_COLUMNS,
            "objective",
        ),
    )
    sort_key = when(is_global | ~uses_global, _ranking_score(col("objective")))
    return (
        counts_df.groupBy(*by)
        .agg(
            max_by(row, sort_key).alias("chosen"),
            F.max(when(is_global, col("objective"))).alias("common_objective"),
        )
        .select(*by, "chosen.*", "common_objective")
    )


def backtest(
    scored: DataFrame,
    by: Sequence[str],
    period: str,
    thresholds: Sequence[float] = defaults.THRESHOLDS,
    default: float = defaults.THRESHOLD,
) -> DataFrame:
    """For each group and period, tune a threshold on all earlier periods and evaluate it.

    ``tuned_objective`` and ``default_objective`` are measured on the period's own rows, which never
    influence its threshold. The window runs over one row per period, not over the scores.
    """
    trials_df = sweep(
        scored, [*by, period], [defaults.FALLBACK_THRESHOLD, *thresholds, default]
    )
    is_default = col("pos") == len(thresholds) + 1
    history_window = (
        Window.partitionBy(*by, "pos")
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_history_df = trials_df.withColumns(
        {
            f"past_{name}": F.sum(name).over(history_window)
            for name in metrics.CONFUSION_COUNT_COLUMNS
        }
    )
    sort_key = when(~is_default, _ranking_score(metrics.objective("past_")))
    return with_history_df.groupBy(*by, period).agg(
        F.max("n_rows").alias("n_rows"),
        max_by("threshold", sort_key).alias("threshold"),
        max_by("objective", sort_key).alias("tuned_objective"),
        F.max(when(is_default, col("objective"))).alias("default_objective"),
    )


def _ranking_score(objective: Column) -> Column:
    """Build the trial sort key. The fallback (``pos`` 0) wins only if no other trial exceeds 0."""
    pos = col("pos")
    return struct(when(pos == 0, 0.0).otherwise(objective), -pos)
