"""Replay the early-stopping rules over the training logs of many runs at once.

The rules are documented in :class:`assaynet.model.StoppingLimits`. Although they resemble a state
machine, they need no recursion: the best loss is a running minimum, and each counter is a running
count minus its value at the latest epoch with a significant improvement.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    when,
)

from assaynet.functions.scalars import nan_to_null
from assaynet.model.settings import DEFAULT_LIMITS, StoppingLimits, stopping_rules
from assaynet.operators.histories import deduplicate_epochs, epoch_order
from assaynet.operators.running import (
    BLOCK_ROWS,
    preceding_min,
    running_max,
    running_min,
    running_sum,
)


def replay_early_stopping(
    log_df: DataFrame,
    runs_df: DataFrame | None = None,
    limits: StoppingLimits = DEFAULT_LIMITS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute the early-stopping state after every logged epoch, including epochs after a stop.

    ``runs_df`` may provide per-run overrides, one column per limit; ``limits`` is the fallback for
    null, NaN and unlisted runs. Each output row has the limits, ``kind``, both counters,
    ``best_loss``, the latest checkpoint, and ``turn``, the running count of logged epochs.
    """
    order = epoch_order(log_df, block_rows)
    epochs_df = _with_limits(deduplicate_epochs(log_df, ["val_loss"]), runs_df, limits)
    epochs_df = order.accumulate(
        epochs_df, best_earlier=preceding_min("val_loss"), turn=running_sum(lit(1))
    )

    improvement = coalesce("best_earlier", lit(float("inf"))) - col("val_loss")
    kind = (
        when(improvement > greatest("min_improvement", lit(0.0)), "significant")
        .when(improvement > 0, "tiny")
        .otherwise("stalled")
    )
    epochs_df = epochs_df.withColumns(
        {"kind": kind, "best_loss": least("best_earlier", "val_loss")}
    )
    epochs_df = order.accumulate(
        epochs_df, tiny_total=running_sum(expr("int(kind = 'tiny')"))
    )

    def if_significant(name: str) -> Column:
        return when(col("kind") == "significant", col(name))

    # Loss strictly decreases across significant epochs, so the minimum is also the latest.
    epochs_df = order.accumulate(
        epochs_df,
        checkpoint_epoch=running_max(if_significant("epoch")),
        checkpoint_loss=running_min(if_significant("val_loss")),
        checkpoint_turn=running_max(if_significant("turn")),
        checkpoint_tiny=running_max(if_significant("tiny_total")),
    )
    return epochs_df.withColumns(
        {
            "patience_counter": expr("int(turn - coalesce(checkpoint_turn, 0))"),
            "tiny_counter": expr("int(tiny_total - coalesce(checkpoint_tiny, 0))"),
        }
    ).drop("best_earlier", "tiny_total", "checkpoint_turn", "checkpoint_tiny")


def get_stop_decisions(
    replayed_df: DataFrame, by: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Reduce :func:`replay_early_stopping` output to each run's first stop, or else its last epoch.

    ``stop_epoch`` and ``reason`` are null for a run that never stops. ``n_epochs`` and
    ``lowest_loss`` cover the whole log; all other columns ignore epochs after the stop.
    """
    with_reason_df = replayed_df.withColumn("reason", _stop_reason())
    should_stop = isnotnull("reason")
    # Sort stopping epochs first in ascending order, then the remaining epochs in descending order.
    sort_key = when(should_stop, col("turn") - 2**62).otherwise(-col("turn"))
    final_state_cols = {
        "stop_epoch": when(should_stop, col("epoch")),
        "reason": "reason",
        "best_loss": "best_loss",
        "end_epoch": "epoch",
        "end_loss": "val_loss",
        "checkpoint_epoch": "checkpoint_epoch",
        "checkpoint_loss": "checkpoint_loss",
        "epochs_used": "turn",
    }
    return with_reason_df.groupBy(*by).agg(
        *[
            min_by(value, sort_key).alias(name)
            for name, value in final_state_cols.items()
        ],
        count("*").alias("n_epochs"),
        F.min("val_loss").alias("lowest_loss"),
    )


def patience_tradeoff(
    log_df: DataFrame, patiences: Sequence[int], limits: StoppingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the epochs saved and validation loss regret across all runs for each patience value.

    A run's regret is its checkpoint's loss minus the lowest loss of its whole log. The counters do
    not depend on the patience, so the logs are replayed only once.
    """
    patience_col = explode(lit(sorted(set(patiences)))).alias("patience")
    decisions_df = get_stop_decisions(
        replay_early_stopping(log_df, limits=limits).withColumn(
            "patience", patience_col
        ),
        ["run_id", "patience"],
    )
    patiences_df = log_df.sparkSession.range(0, 1, 1, 1).select(patience_col)
    return (
        decisions_df.unionByName(patiences_df, allowMissingColumns=True)
        .groupBy("patience")
        .agg(
            count("n_epochs").alias("n_runs"),
            count("reason").alias("n_stopped"),
            expr("coalesce(sum(epochs_used), 0) AS epochs_used"),
            expr("coalesce(sum(n_epochs - epochs_used), 0) AS epochs_saved"),
            expr("avg(checkpoint_loss - lowest_loss) AS mean_regret"),
        )
    )


def _with_limits(
    epochs_df: DataFrame, runs_df: DataFrame | None, limits: StoppingLimits
) -> DataFrame:
    limit_cols = {name: lit(value) for name, value in asdict(limits).items()}
    if runs_df is not None:
        overrides = [name for name in limit_cols if name in runs_df.columns]
        epochs_df = epochs_df.join(
            runs_df.select("run_id", *overrides), "run_id", "left"
        )
        limit_cols |= {
            name: coalesce(nan_to_null(name), limit_cols[name]) for name in overrides
        }
    return epochs_df.withColumns(limit_cols)


def _stop_reason() -> Column:
    """Return the first stopping rule an epoch triggers, using the limits in its row."""
    rules = stopping_rules(
        SimpleNamespace(**{name: col(name) for name in asdict(DEFAULT_LIMITS)}),
        epoch=col("epoch"),
        best_loss=col("best_loss"),
        is_tiny=col("kind") == "tiny",
        is_invalid=isnull("val_loss"),
        patience_counter=col("patience_counter"),
        tiny_counter=col("tiny_counter"),
    )
    reason = when(col("kind") == "significant", lit(None))
    for name, condition in rules.items():
        reason = reason.when(condition, name)
    return reason
