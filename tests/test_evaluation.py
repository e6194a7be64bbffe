"""Tests for evaluation metrics, threshold selection, exact ROC curves and quantile sketches."""

from math import nan

import numpy as np
import pyarrow as pa
import pytest

from assaynet.operators import evaluation, roc, sketches, thresholds
from assaynet.sources.tables import read_table
from tests import brute_force
from tests.comparison import assert_same_rows, to_tuples

# Four of these scores are exactly equal to a threshold.
POSITIVES = [0.95, 0.7, 0.45, 0.4]
NEGATIVES = [0.6, 0.35, 0.3, 0.2, 0.1, 0.05]
INVALID_LABEL_SCORE_PAIRS = [(None, 0.9), (2, 0.9), (1, None), (1, nan), (0, 55.0)]


def scores(spark, rows):
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    return spark.createDataFrame(indexed_rows, "id int, label int, score double")


@pytest.fixture(scope="module")
def scored(spark):
    return scores(
        spark,
        INVALID_LABEL_SCORE_PAIRS
        + [(1, s) for s in POSITIVES]
        + [(0, s) for s in NEGATIVES],
    )


def test_report_matches_expected_metrics(scored):
    expected = (10, 5, 3, 1, 1, 5, 0.8, 0.420631262, 0.75, 5 / 6, 0.75, 5 / 6)
    assert tuple(evaluation.evaluation_report(scored).first()) == pytest.approx(
        expected
    )


def test_report_handles_empty_input(scored):
    expected = (0, 0, 0, 0, 0, 0, None, None, 0.0, 0.0, 0.0, 0.0)
    assert (
        tuple(evaluation.evaluation_report(scored.filter("false")).first()) == expected
    )


@pytest.mark.parametrize(
    ("hits", "misses", "flags"),
    [(20, 5, (False, False)), (24, 6, (True, False)), (3, 1, (False, True))],
)
def test_quality_gate_limits_are_inclusive(spark, hits, misses, flags):
    row = evaluation.quality_gates(
        scores(spark, [(1, 0.9)] * hits + [(1, 0.1)] * misses)
    ).first()
    assert (row.too_many_misses, row.low_sensitivity, row.passed) == (
        *flags,
        not any(flags),
    )


@pytest.mark.parametrize(
    ("size", "expected"), [(50, (10, 8, 1, 1, 0.8)), (0, (0, 0, 0, 0, 0.0))]
)
def test_preview_summary_aggregates_only_previewed_rows(scored, size, expected):
    preview_df = evaluation.preview(scored, ["id"], size=size)
    assert tuple(evaluation.summarize_preview(preview_df).first()) == expected


def test_score_equal_to_threshold_is_classified_negative(scored):
    sweep_df = thresholds.sweep(scored).select("threshold", "tp", "fp", "objective")
    expected = [
        (0.3, 4, 2, 0.9),
        (0.4, 3, 1, 0.775),
        (0.5, 2, 1, 0.6),
        (0.6, 2, 0, 0.65),
    ]
    assert_same_rows(to_tuples(sweep_df), [*expected, (0.7, 1, 0, 0.475)])


@pytest.mark.parametrize(
    ("candidates", "expected"),
    [((0.7, 0.3), (0.3, False)), ((0.55, 0.5), (0.55, False)), ((), (0.5, True))],
)
def test_recommends_best_threshold_and_breaks_ties_by_candidate_order(
    scored, candidates, expected
):
    row = thresholds.recommend_thresholds(scored, thresholds=candidates).first()
    assert (row.threshold, row.is_fallback) == expected


def test_fallback_threshold_is_evaluated_even_when_not_a_candidate(spark):
    row = thresholds.recommend_thresholds(
        scores(spark, [(1, 0.6), (0, 0.9)]), thresholds=[0.7]
    ).first()
    assert (row.threshold, row.is_fallback, row.tp, row.fp) == (0.5, True, 1, 1)


@pytest.mark.parametrize("block_rows", [40, 100_000])
@pytest.mark.parametrize("by", [["site_id"], []])
def test_roc_curve_and_auc_match_brute_force_for_any_block_size(
    spark, odd_rows, by, block_rows
):
    log_df = read_table(spark, odd_rows, "score_log").filter("run_id <> 0")
    groups = {}
    for *key, label, score in to_tuples(
        evaluation.filter_evaluable(log_df).select(*by, "label", "score")
    ):
        groups.setdefault(tuple(key), []).append((label, score))
    expected_points, expected_aucs = [], []
    for key, rows in groups.items():
        candidates = sorted({0.0, *(score for _, score in rows)})
        objectives = [
            brute_force.objective(rows, threshold) for threshold in candidates
        ]
        for pos, threshold in enumerate(candidates):
            is_best = pos == objectives.index(max(objectives))
            expected_points.append(
                (
                    *key,
                    pos,
                    threshold,
                    *brute_force.confusion_counts(rows, threshold),
                    is_best,
                )
            )
        positives, negatives = (
            [score for label, score in rows if label == target_label]
            for target_label in (1, 0)
        )
        expected_aucs.append(
            (
                *key,
                float(np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2,
            )
        )
    curve_df = roc.roc_curve(log_df, by, block_rows).drop(
        "sensitivity", "specificity", "objective"
    )
    assert_same_rows(to_tuples(curve_df), expected_points)
    assert_same_rows(
        to_tuples(roc.roc_auc(log_df, by, block_rows).select(*by, "auc")), expected_aucs
    )


@pytest.fixture(scope="module")
def distributions():
    """Return the sorted negative-class and positive-class scores for each run."""
    rng = np.random.default_rng(0)
    beta_scores = rng.beta(2, 5, 60_000), rng.beta(5, 2, 30_000)
    runs = [
        beta_scores,
        [class_scores.round(1) for class_scores in beta_scores],
        [1 - (1 - class_scores) * 1e-9 for class_scores in beta_scores],
        beta_scores[::-1],
        (np.full(999, 0.5), np.full(7, 0.5)),
        (np.zeros(50), np.r_[np.zeros(30), np.ones(5)]),
        (beta_scores[0][:401], []),
        ([], [0.0, 0.3, 1.0]),
    ]
    return [[np.sort(class_scores) for class_scores in run] for run in runs]


@pytest.fixture(scope="module")
def sketched_log(spark, distributions):
    tables = [
        pa.table(
            dict(
                run=np.full(len(class_scores), run),
                label=np.full(len(class_scores), label),
                score=class_scores,
            )
        )
        for run, scores_by_label in enumerate(distributions)
        for label, class_scores in enumerate(scores_by_label)
    ]
    return spark.createDataFrame(pa.concat_tables(tables).combine_chunks())


def test_sketch_quantiles_are_within_rank_error_bound(sketched_log, distributions):
    rows = to_tuples(
        sketches.score_quantiles(sketched_log, ["run"], (5, 20, 50, 80, 95))
    )
    assert len(rows) == 14 * 5
    for run, label, percentile, n_rows, score in rows:
        class_scores = distributions[run][label]
        assert n_rows == len(class_scores) and score in class_scores
        assert (
            (class_scores < score).mean() - 0.005
            <= percentile / 100
            <= (class_scores <= score).mean() + 0.005
        )


def test_sketch_threshold_is_near_optimal(sketched_log, distributions):
    rows = to_tuples(sketches.near_best_threshold(sketched_log, ["run"]))
    assert len(rows) == len(distributions)
    for run, n_rows, threshold, estimate in rows:
        negatives, positives = distributions[run]
        candidates = np.r_[threshold, 0, negatives, positives]
        tp = len(positives) - np.searchsorted(positives, candidates, "right")
        tn = np.searchsorted(negatives, candidates, "right")
        objectives = 0.7 * tp / max(len(positives), 1) + 0.3 * tn / max(
            len(negatives), 1
        )
        assert n_rows == len(negatives) + len(positives)
        assert objectives[0] >= objectives.max() - 0.005
        assert estimate == pytest.approx(objectives[0], abs=0.005)
