"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from math import inf, log, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assaynet.queries import histories, networks, preparation, samples, scores, training
from assaynet.sources.tables import SCHEMAS, feature_names
from tests import odd_tables
from tests.comparison import assert_same_rows, to_tuples

JANUARY = datetime(2025, 1, 31, 23, 59)
FEBRUARY = datetime(2025, 2, 1)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query and asserts that it produces the expected rows.

    Input tables are given as (column names, rows) pairs. Unspecified columns are null.
    """

    def assert_query_result(query, expected, **tables):
        for table, (columns, rows) in tables.items():
            schema_columns = [field.split()[0] for field in SCHEMAS[table].split(", ")]
            padded_rows = [
                tuple(map(dict(zip(columns.split(), row)).get, schema_columns))
                for row in rows
            ]
            odd_tables.write_rows(tmp_path / f"{table}.parquet", table, padded_rows)
        assert_same_rows(to_tuples(query(spark, str(tmp_path))), expected)

    return assert_query_result


def build_model_registry(**feature_positions):
    """Build tables for models whose class 1 log odds equal the feature at the given position."""
    param_rows = [
        (name, 0, src, dst, float((src, dst) == (pos, 1)))
        for name, pos in feature_positions.items()
        for src in range(-1, 30)
        for dst in range(2)
    ]
    scaler_rows = [
        (name, pos, 0.0, 1.0) for name in feature_positions for pos in range(30)
    ]
    return {
        "model_params": ("model_name layer src dst value", param_rows),
        "model_scalers": ("model_name pos lo hi", scaler_rows),
    }


def probabilities_to_features(*probabilities):
    """Return features that the `build_model_registry` models score at the given probabilities."""
    return [log(p / (1 - p)) for p in probabilities] + [0.0] * (30 - len(probabilities))


def test_class_distribution(check):
    rows = [(1, "B"), (1, "M"), (1, "M"), (1, "m"), (None, None)]
    expected = [(False, 1, 4, 1, 2, 1, 2 / 3), (False, None, 1, 0, 0, 1, None)]
    expected.append((True, None, 5, 1, 2, 2, 2 / 3))
    check(
        preparation.class_distribution, expected, specimens=("site_id diagnosis", rows)
    )


def test_run_summary(check):
    rows = [
        (1, 4, 0.7, nan, None, 0.6),
        (1, 0, 0.1, 0.2, 0.3, 0.4),
        (1, 0, 0.1, 0.2, 0.3, 0.4),
    ]
    columns = "run_id epoch train_loss val_loss train_acc val_acc"
    check(
        histories.run_summary,
        [(1, 2, 4, 0.7, None, None, 0.6)],
        epoch_log=(columns, rows),
    )


def test_best_runs_per_experiment(check):
    runs = [
        (1, "a", [8, None, 4]),
        (2, "a", None),
        (3, "a", []),
        (4, "a", None),
        (5, "A", None),
    ]
    losses = [
        (1, 0, 0.5),
        (1, 1, 0.2),
        (1, 2, 0.2),
        (2, 0, 0.2),
        (3, 0, -inf),
        (3, 1, 0.3),
    ]
    losses += [(4, 0, 0.4), (5, 0, 0.9), (6, 0, 0.1)]
    expected = [
        (1, "a", 1, 0.2, 1, "8,4"),
        (2, "a", 2, 0.2, 0, "32,16"),
        (3, "a", 3, 0.3, 1, ""),
    ]
    check(
        histories.best_runs_per_experiment,
        [(*row, 0.001, 2.0) for row in [*expected, (5, "A", 1, 0.9, 0, "32,16")]],
        training_runs=("run_id experiment hidden_layers", runs),
        epoch_log=("run_id epoch val_loss", losses),
    )


def test_patience_tradeoff(check):
    rows = [
        (1, epoch, loss)
        for epoch, loss in enumerate([0.9, 0.9, 0.7, 0.7, 0.7, 0.7, 0.4])
    ]
    expected = [(1, 1, 1, 2, 5, 0.5), (3, 1, 1, 6, 1, 0.3)]
    expected += [(patience, 1, 0, 7, 0, 0.0) for patience in (5, 10, 20)]
    check(
        histories.patience_tradeoff, expected, epoch_log=("run_id epoch val_loss", rows)
    )


def test_checkpoint_epoch_is_null_when_min_improvement_is_infinite(check):
    check(
        histories.checkpoint_epoch,
        [(1, 1, 0.5, None, None), (2, 1, 0.5, 0, 0.9)],
        training_runs=("run_id min_improvement", [(1, inf), (2, 1e300)]),
        epoch_log=(
            "run_id epoch val_loss",
            [(1, 0, 0.9), (1, 1, 0.5), (2, 0, 0.9), (2, 1, 0.5)],
        ),
    )


def test_threshold_backtest(check):
    rows = [
        (JANUARY, 1, 0.65),
        (JANUARY, 0, 0.55),
        (FEBRUARY, 1, 0.5),
        (FEBRUARY, 0, 0.1),
    ]
    expected = [
        (1, date(2025, 1, 1), 2, 0.5, 0.7, 0.7),
        (1, date(2025, 2, 1), 2, 0.6, 0.3, 1.0),
    ]
    score_log = ("scored_at label score run_id", [(*row, 1) for row in rows])
    check(scores.threshold_backtest, expected, score_log=score_log)


def test_worst_errors(check):
    rows = [
        (1, 1, 1, 0.4),
        (1, 1, 1, 0.1),
        (1, 2, 1, 0.4),
        (1, 3, 0, 0.4),
        (1, 4, 1, -0.5),
    ]
    rows += [(1, sample_id, 0, 0.9) for sample_id in range(20, 9, -1)]
    expected = [(1, "false_negative", 1, 1, 0.1), (1, "false_negative", 2, 2, 0.4)]
    expected += [(1, "false_positive", rank, 9 + rank, 0.9) for rank in range(1, 11)]
    check(
        scores.worst_errors, expected, score_log=("run_id sample_id label score", rows)
    )


def test_class_weight_effect(check):
    rows = [(1, 1, 0.9)] * 3 + [(1, 1, 0.4), (1, 0, 0.1), (2, 1, 0.9), (2, 0, 0.9)]
    rows += [(3, 1, 0.9), (4, 1, 0.9), (4, 0, 0.1)]
    check(
        scores.class_weight_effect,
        [(2.0, 2, (0.75 + 1) / 2, 0.5, 1)],
        score_log=("run_id label score", rows),
        training_runs=("run_id class_weight", [(1, 2.0), (2, nan), (3, 5.0)]),
    )


def test_weighted_log_loss(check):
    clipped_loss = 15 * log(10)
    check(
        scores.weighted_log_loss,
        [
            (1, 2, 3.0, 1.5 * log(2), 2.5 * log(2)),
            (2, 1, 2.0, clipped_loss, 2 * clipped_loss),
        ],
        score_log=(
            "run_id label score",
            [(1, 1, 0.5), (1, 0, 0.75), (1, 2, 0.5), (2, 1, 0.0)],
        ),
        training_runs=("run_id class_weight", [(1, 3.0)]),
    )


def test_score_calibration(check):
    calibration_error = (2 * 0.25 + 0.1) / 3
    expected = [
        (1, 7, 2, 1, 0.5, 0.75, 3.0, 0.5, calibration_error),
        (1, 0, 1, 0, 0.0, 0.1, 3.0, 1 / 28, calibration_error),
    ]
    check(
        scores.score_calibration,
        [*expected, (2, 9, 1, 1, 1.0, 1.0, 0.0, None, 0.0)],
        score_log=(
            "run_id label score",
            [(1, 1, 0.75), (1, 0, 0.75), (1, 0, 0.1), (2, 1, 1.0)],
        ),
        training_runs=("run_id class_weight", [(1, 3.0), (2, 0.0)]),
    )


def test_scaled_range(check):
    features = [4.0, 9.0, 10.0, 30.0, 50.0, inf, *[None] * 24]
    rows = [(1, 7, JANUARY, features)] * 2 + [(2, 7, FEBRUARY, features[:29])]
    scaler_rows = [("current", pos, 10.0, 30.0 if pos else 10.0) for pos in range(30)]
    check(
        samples.scaled_range,
        [(7, date(2025, 1, 1), 5, -6.0, 2.0, 2, 1)],
        incoming_samples=("message_id site_id received_at features", rows),
        model_scalers=("model_name pos lo hi", scaler_rows),
    )


def test_model_swap_impact(check):
    score_pairs = [(0.9, 0.5), (0.1, 0.3), (0.7, 0.2), (0.35, 0.45), (0.3, 0.8)]
    rows = [
        (message_id, 7, probabilities_to_features(*pair))
        for message_id, pair in enumerate(score_pairs)
    ] * 2 + [(9, 7, [])]
    check(
        samples.model_swap_impact,
        [(7, 5, 1, 1, 1, 2, (0.4 + 0.2 + 0.5 + 0.1 + 0.5) / 5)],
        incoming_samples=("message_id site_id features", rows),
        **build_model_registry(current=0, candidate=1),
    )


def test_evaluate_confirmed_samples_with_feature_overflow(check):
    messages = [
        (1, 1, JANUARY, probabilities_to_features(0.9)),
        (2, 1, None, probabilities_to_features(0.1)),
        (3, 1, FEBRUARY, None),
    ]
    messages += [(4, 2, JANUARY, [-1e308] * 30), (5, 3, JANUARY, [1e308] * 30)]
    messages += [(6, 4, JANUARY, probabilities_to_features(0.9))]
    reports = [(1, 1, JANUARY, "B"), (2, 1, JANUARY, "M"), (3, 2, JANUARY, "M")]
    reports += [(4, 3, JANUARY, "B"), (5, 3, FEBRUARY, "?")]
    scaler_rows = [("current", pos, 0.0, 0.01) for pos in range(30)]
    check(
        samples.evaluate_confirmed_samples,
        [(None, 4, 1, 1, 1, 1, 0, 0.5, 0.0)],
        incoming_samples=("message_id sample_id measured_at features", messages),
        diagnosis_reports=("report_id sample_id reported_at diagnosis", reports),
        **build_model_registry(current=0)
        | {"model_scalers": ("model_name pos lo hi", scaler_rows)},
    )


def test_site_thresholds(check):
    cases = (
        [(1, 0.65, "M"), (1, 0.55, "B")] * 10
        + [(2, 0.35, "M")] * 9
        + [(None, 0.5, "?")]
    )
    messages = [
        (n, n, site_id, probabilities_to_features(score))
        for n, (site_id, score, _) in enumerate(cases)
    ]
    reports = [(n, n, diagnosis) for n, (_, _, diagnosis) in enumerate(cases)]
    check(
        samples.site_thresholds,
        [
            (1, 10, 10, 0.3, False, 0.6, 10, 0, 0, 10, 1.0, 0.7),
            (2, 9, 0, 0.3, True, 0.3, 9, 0, 0, 0, 0.7, 0.7),
            (None, 0, 0, 0.3, True, 0.3, 0, 0, 0, 0, 0.0, 0.0),
        ],
        incoming_samples=("message_id sample_id site_id features", messages),
        diagnosis_reports=("report_id sample_id diagnosis", reports),
        **build_model_registry(current=0),
    )


def test_feature_importance(check):
    rows = [
        ("train", 0, *probabilities_to_features(0.25)),
        ("valid", 1, *probabilities_to_features(0.5)),
        ("valid", 2, *probabilities_to_features(0.5)),
    ]
    unused_feature_rows = [
        (pos, 1, 0.0, log(2), log(2), 0, 0, pos + 1) for pos in range(1, 30)
    ]
    check(
        networks.feature_importance,
        [(0, 1, -log(3), log(2), log(4), 1, 1, 1), *unused_feature_rows],
        prepared_samples=(" ".join(["split", "diagnosis", *feature_names()]), rows),
        **build_model_registry(current=0),
    )


@pytest.mark.parametrize("width", [11, 13])
def test_fit_multiclass_learns_from_last_feature_for_any_feature_count(
    spark, tmp_path, width
):
    row_ids = np.arange(4000)
    columns = {"row_id": row_ids, "split": np.where(row_ids % 5, "train", "valid")}
    columns |= {
        "diagnosis": np.int32(row_ids % 2 * 3),
        **dict.fromkeys(feature_names(width), 0 * row_ids),
    }
    columns[f"feature_{width - 1}"] = row_ids % 2 * 4.0 - 2
    pq.write_table(pa.table(columns), tmp_path / "graded_samples.parquet")
    predictions = training.fit_multiclass(spark, str(tmp_path)).collect()
    assert len(predictions) == 800 and all(
        row.prediction == row.label for row in predictions
    )
