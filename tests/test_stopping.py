"""Tests for early stopping rules, both as applied during training and as replayed in Spark."""

from dataclasses import asdict
from math import inf, isnan, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaynet.model import StoppingLimits
from assaynet.operators import histories, stopping
from assaynet.sources.tables import read_table
from tests import brute_force
from tests.comparison import assert_same_rows, to_tuples

# Each case is (limit overrides, validation losses, expected (stop epoch, reason, checkpoint epoch)).
EARLY_STOPPING_CASES = [
    ({}, [0.6, 0.61, 0.62, 0.63, 0.64, 0.65], (5, "patience", 0)),
    ({}, [0.6, 0.596, 0.592, 0.588, 0.584, 0.58], (5, "patience", 0)),
    ({"max_tiny_improvements": 3}, [0.6, 0.599, 0.7, 0.598, 0.597], (4, "tiny", 0)),
    ({}, [0.5, 0.14, 0.1, 0.099, 0.01], (3, "excellent", 2)),
    ({"min_epochs": 3}, [0.5, 0.24, 0.241, 0.242], (3, "good", 1)),
    ({"absolute_max_epochs": 2}, [0.9, 0.8, 0.7, 0.6, 0.61], (4, "max_epochs", 3)),
    ({}, [0.6, nan], (1, "invalid", 0)),
    ({"patience": 1}, [0.6, nan], (1, "patience", 0)),
    ({}, [nan], (0, "invalid", None)),
    ({}, [0.9, 0.8, 0.7], (None, None, 2)),
]

LOSS_STRATEGY = st.one_of(
    st.integers(100, 160).map(lambda n: n / 500), st.sampled_from([nan, inf, -inf])
)
LOSS_HISTORY_STRATEGY = st.dictionaries(st.integers(0, 25), LOSS_STRATEGY).map(
    lambda h: dict(sorted(h.items()))
)
STOPPING_LIMITS_STRATEGY = st.builds(
    StoppingLimits,
    patience=st.integers(0, 8),
    min_improvement=st.sampled_from([-1.0, 0.0, 0.004, 0.05]),
    min_epochs=st.integers(0, 20),
    excellence_threshold=st.sampled_from([0.15, 0.21]),
    max_tiny_improvements=st.integers(1, 4),
    absolute_max_epochs=st.integers(0, 30),
)


@pytest.mark.parametrize(("limits", "losses", "expected"), EARLY_STOPPING_CASES)
def test_stop_decision_matches_known_cases(limits, losses, expected):
    assert StoppingLimits(**limits).judge(range(len(losses)), losses) == expected


def test_replay_matches_known_cases_with_per_run_limits(spark):
    log_rows = [
        (run_id, *entry)
        for run_id, case in enumerate(EARLY_STOPPING_CASES)
        for entry in enumerate(case[1])
    ]
    run_rows = [
        {"run_id": run_id, **asdict(StoppingLimits(**case[0]))}
        for run_id, case in enumerate(EARLY_STOPPING_CASES)
    ]
    replayed_df = stopping.replay_early_stopping(
        spark.createDataFrame(
            log_rows[::-1] * 2, "run_id bigint, epoch int, val_loss double"
        ),
        spark.createDataFrame(run_rows),
    )
    decisions_df = stopping.get_stop_decisions(replayed_df).select(
        "run_id", "stop_epoch", "reason", "checkpoint_epoch"
    )
    assert_same_rows(
        to_tuples(decisions_df),
        [(run_id, *case[2]) for run_id, case in enumerate(EARLY_STOPPING_CASES)],
    )


@given(LOSS_HISTORY_STRATEGY, STOPPING_LIMITS_STRATEGY)
@settings(max_examples=500, deadline=None)
def test_stop_decision_matches_brute_force(history, limits):
    assert limits.judge([*history], [*history.values()]) == brute_force.verdict(
        history, limits
    )


@given(LOSS_HISTORY_STRATEGY, LOSS_HISTORY_STRATEGY, STOPPING_LIMITS_STRATEGY)
@settings(max_examples=300, deadline=None)
def test_truncating_history_at_horizon_does_not_change_later_decisions(
    history, late_losses, limits
):
    horizon = limits.horizon(np.array([*history]), np.array([*history.values()]))
    late_losses = {
        epoch: loss for epoch, loss in late_losses.items() if epoch not in history
    }
    truncated = dict([*history.items()][:horizon])
    assert brute_force.verdict(truncated | late_losses, limits) == brute_force.verdict(
        history | late_losses, limits
    )


@pytest.mark.parametrize("block_rows", [3, 100_000])
def test_replay_matches_brute_force_for_any_block_size(spark, odd_rows, block_rows):
    log_df, runs_df = (
        read_table(spark, odd_rows, name) for name in ("epoch_log", "training_runs")
    )
    losses_by_run, limits_by_run = {}, {}
    for run_id, epoch, loss in to_tuples(log_df.select("run_id", "epoch", "val_loss")):
        losses_by_run.setdefault(run_id, {})[epoch] = loss
    for row in (
        runs_df.select("run_id", *asdict(StoppingLimits())).toArrow().to_pylist()
    ):
        overrides = {
            name: value
            for name, value in row.items()
            if not (value is None or isnan(value))
        }
        limits_by_run[row["run_id"]] = {
            name: value for name, value in overrides.items() if name != "run_id"
        }
    expected = [
        (
            run_id,
            *brute_force.verdict(
                history, StoppingLimits(**limits_by_run.get(run_id, {}))
            ),
        )
        for run_id, history in losses_by_run.items()
    ]
    decisions_df = stopping.get_stop_decisions(
        stopping.replay_early_stopping(log_df, runs_df, block_rows=block_rows)
    )
    actual_df = decisions_df.select(
        "run_id", "stop_epoch", "reason", "checkpoint_epoch"
    )
    assert_same_rows(to_tuples(actual_df), expected)
    assert len({reason for _, _, reason, _ in expected}) == 7


def test_learning_curves_are_independent_of_block_size(spark, odd_rows):
    log_df = read_table(spark, odd_rows, "epoch_log")
    assert_same_rows(
        to_tuples(histories.learning_curve(log_df, block_rows=4)),
        to_tuples(histories.learning_curve(log_df)),
    )


@pytest.mark.parametrize("block_rows", [1, 3, 5, 100_000])
def test_learning_curves_handle_duplicate_and_incomplete_rows(spark, block_rows):
    log_rows = [
        (1, 2, 0.25),
        (1, 0, 0.5),
        (1, 0, 0.5),
        (1, 3, 1.0),
        (1, 1, nan),
        (1, 2, 0.25),
    ]
    log_rows += [(None, 1, 0.5), (None, None, 0.75), (None, None, 0.75), (None, 1, 0.5)]
    log_rows += [(2, 4, -inf), (2, 9, 0.5), (3, 0, None)]
    log_df = spark.createDataFrame(
        log_rows, "run_id bigint, epoch int, val_loss double"
    )
    log_df = log_df.withColumns(
        {name: log_df.val_loss for name in histories.METRIC_COLUMNS}
    )
    curve_df = histories.learning_curve(log_df, block_rows)
    assert_same_rows(
        to_tuples(
            curve_df.select(
                "run_id", "epoch", "val_loss", "best_earlier", "improvement"
            )
        ),
        [
            (1, 0, 0.5, None, None),
            (1, 1, None, 0.5, None),
            (1, 2, 0.25, 0.5, 0.25),
            (1, 3, 1.0, 0.25, -0.75),
            (None, None, 0.75, None, None),
            (None, 1, 0.5, 0.75, 0.25),
            (2, 4, None, None, None),
            (2, 9, 0.5, None, None),
            (3, 0, None, None, None),
        ],
    )
