"""End-to-end tests of the batch jobs, from input files to written outputs."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from math import log, nan
from unittest import mock

import numpy as np
import pytest

from assaynet.model import Classifier, ModelError, Network, TrainingSettings
from assaynet.operators import samples, scoring, thresholds
from assaynet.plans import (
    deliveries,
    end_to_end,
    evaluate,
    experiments,
    prepare,
    retrain,
    train,
)
from assaynet.sources.model_store import load_model, save_model
from assaynet.sources.tables import SCHEMAS
from tests import toy
from tests.comparison import assert_same_rows, to_tuples

FAST_SETTINGS = TrainingSettings(
    hidden_layers=(8,), epochs=6, learning_rate=0.05, batch_size=2
)
FIXED_EPOCH_SETTINGS = replace(FAST_SETTINGS, stopping=None)

# Synthetic malformed lines.
BAD_LINES = {"": "blank", "id,diagnosis,a,b,c": "bad_id", "900,m,1e9,1,40": "unmapped"}
MISSING_VALUE_LINE = "901,B,NA,-2.5,40"


def upload(directory, *files):
    directory.mkdir(exist_ok=True)
    for index, lines in enumerate(files):
        (directory / f"{index}.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


def read_data_lines(directory):
    return [
        line
        for file in directory.glob("*.csv")
        for line in file.read_text().splitlines()[1:]
    ]


def test_preparation_writes_splits_scaler_quarantine_and_report(spark, tmp_path):
    lines = toy.raw_lines(60) + toy.raw_lines(1) * 39 + [MISSING_VALUE_LINE, *BAD_LINES]
    output = tmp_path / "out"
    first_result = prepare.prepare_dataset(
        spark, upload(tmp_path / "a", lines), str(output), 3
    )
    first_rows = to_tuples(first_result.rows)
    reordered_path = upload(tmp_path / "b", lines[::-2], lines[-2::-2])
    result = prepare.prepare_dataset(spark, reordered_path, str(output), 3)

    assert_same_rows(to_tuples(result.rows), first_rows)
    assert {split for id_, split, *_ in first_rows if id_ == 0} == {"train", "valid"}
    assert dict(to_tuples(result.quarantine.select("line", "reason"))) == BAD_LINES
    split_lines = {
        split: read_data_lines(output / f"splits/split={split}")
        for split in ("train", "valid")
    }
    assert {split: len(rows) for split, rows in split_lines.items()} == {
        "train": 80,
        "valid": 20,
    }
    headers = {
        file.read_text().splitlines()[0] for file in output.glob("splits/*/*.csv")
    }
    assert headers == {"diagnosis,feature_0,feature_1,feature_2"}
    scaler = prepare.load_prepared_scaler(spark, str(output))
    assert scaler.hi[0] < 1000 and (scaler.lo[2], scaler.hi[2]) == (40, 40)
    report = result.report.collect()
    for row in report:
        class_counts = Counter(line[0] for line in split_lines[row.split])
        assert (row.n_benign, row.n_malignant) == (class_counts["0"], class_counts["1"])
        assert (row.n_columns, row.n_quarantined, row.n_unmapped) == (4, 3, 1)
    assert (min(r.scaled_min for r in report), max(r.scaled_max for r in report)) == (
        0,
        1,
    )


def test_training_quarantines_invalid_rows_and_saved_model_reproduces_loss(
    spark, tmp_path
):
    rows = to_tuples(toy.create_separable_examples(spark, 500))
    val_rows = [
        (features, label) for _, split, label, features in rows if split == "valid"
    ]
    train_lines = [
        f"{label},{a},{b}" for _, split, label, (a, b) in rows if split == "train"
    ]
    train_path = upload(
        tmp_path / "t", ["diagnosis,a,b", *train_lines, "2,0,0", ",0,0", "1,NaN,0"]
    )
    val_lines = [f"{b},{a},{label}" for (a, b), label in val_rows]
    val_path = upload(tmp_path / "v", ["b,a,diagnosis", *val_lines])
    result = train.train_from_files(
        spark, train_path, val_path, f"{tmp_path}/out", FAST_SETTINGS
    )

    reasons = Counter(spark.read.parquet(f"{tmp_path}/out/unusable").toPandas().reason)
    assert (result.n_unusable, reasons) == (3, {"bad_label": 2, "incomplete": 1})
    model = load_model(spark, train.model_path(f"{tmp_path}/out"))
    assert (model.network.architecture, model.feature_names) == ("2-8-2", ("a", "b"))
    [checkpoint] = result.history.where("is_checkpoint").collect()
    losses = [
        -log(model.probabilities(np.array([x]))[0, label]) for x, label in val_rows
    ]
    assert (checkpoint.n_train, checkpoint.val_loss) == pytest.approx(
        (400, np.mean(losses))
    )


@pytest.fixture
def toy_files(spark, tmp_path):
    """Save the toy model and write its rows to two CSV files with reordered columns."""
    save_model(
        spark, Classifier(toy.NETWORK, feature_names=("a", "b")), f"{tmp_path}/model"
    )
    lines = [f"{b},{a},{label}" for (a, b), label in toy.ROWS]
    header = ["b,a,diagnosis"]
    data_path = upload(
        tmp_path / "data", [*header, lines[0], ",1,1"], [*header, *lines[1:]]
    )
    return f"{tmp_path}/model", data_path, f"{tmp_path}/out"


def test_evaluation_reports_and_previews_in_file_order(spark, toy_files):
    result = evaluate.evaluate_model(spark, *toy_files, preview_size=3)
    report = result.report.first()
    assert report[:7] == (0.4, 4, 1, 1, 1, 1, 1) and report.low_sensitivity
    assert result.predictions.count() == 5
    preview_rows = sorted(
        to_tuples(result.preview.select("example", "score", "outcome"))
    )
    assert [score for _, score, _ in preview_rows] == pytest.approx(
        toy.EXPECTED_SCORES[:3]
    )
    assert tuple(result.preview_summary.first()) == pytest.approx((3, 2, 1, 0, 2 / 3))


def test_tuning_classifies_all_rows_at_recommended_threshold(spark, toy_files):
    with mock.patch.object(thresholds, "_trials", wraps=thresholds._trials) as spy:
        result = evaluate.tune_model(
            spark, *toy_files, candidates=[0.6, 0.3, 0.25, 0.3]
        )
    assert spy.call_count == 1
    assert to_tuples(result.sweep.where("is_best").select("pos", "threshold")) == [
        (1, 0.3)
    ]
    assert result.evaluation.report.first()[:5] == (0.3, 4, 1, 2, 1)
    assert result.evaluation.predictions.where("prediction = 1").count() == 3


def test_tuning_on_empty_input_recommends_fallback_threshold(
    spark, toy_files, tmp_path
):
    model_path, _, output = toy_files
    result = evaluate.tune_model(
        spark, model_path, upload(tmp_path / "none", ["diagnosis,a,b"]), output
    )
    assert result.sweep.count() == 5
    assert to_tuples(result.sweep.where("is_best").select("threshold", "accuracy")) == [
        (0.5, None)
    ]


@pytest.mark.parametrize("sizes", [(3, 2), (2, 3)])
def test_evaluation_rejects_incompatible_model(spark, toy_files, sizes):
    save_model(spark, Classifier(Network.initial(sizes)), toy_files[0])
    with pytest.raises(ModelError):
        evaluate.evaluate_model(spark, *toy_files)


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_path = upload(tmp_path / "in", [*toy.raw_lines(400), MISSING_VALUE_LINE])
    calls = []

    def spy_on(module, name):
        original = getattr(module, name)

        def wrapper(*args, **kwargs):
            calls.append(name)
            if calls == ["prepare_dataset", "train_from_files", "tune_model"]:
                raise KeyboardInterrupt
            return original(*args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)

    def run_pipeline():
        return end_to_end.prepare_train_tune(
            spark, input_path, f"{tmp_path}/out", 3, settings=FAST_SETTINGS
        )

    spy_on(prepare, "prepare_dataset")
    spy_on(train, "train_from_files")
    spy_on(evaluate, "tune_model")
    with pytest.raises(KeyboardInterrupt):
        run_pipeline()
    result = run_pipeline()
    assert calls[3:] == ["tune_model"] and result.history.first().n_train == 320

    model = load_model(spark, result.model_path)
    assert model.threshold == result.sweep.where("is_best").first().threshold
    raw_df = spark.createDataFrame(
        [([500.0, -2.9, 40.0],), ([500.0, -2.1, 40.0],)], ["features"]
    )
    assert to_tuples(scoring.predict(raw_df, model).select("prediction")) == [
        (0,),
        (1,),
    ]

    upload(tmp_path / "in", toy.raw_lines(200))
    assert run_pipeline().history.first().n_train == 160 and calls[4:] == calls[:3]


def test_cross_validation_does_not_leak_held_out_rows(spark, tmp_path):
    examples_df = toy.create_separable_examples(spark, 600)

    def score_out_of_fold(df):
        result_df = experiments.cross_validate(
            df, ["row_id"], 2, str(tmp_path), FIXED_EPOCH_SETTINGS, folds=3
        )
        return {row.row_id: row for row in result_df.collect()}

    before = score_out_of_fold(examples_df)
    outlier_expr = "if(row_id = 0, array(50D, -50D), features) AS features"
    after = score_out_of_fold(examples_df.selectExpr("row_id", "label", outlier_expr))
    for row_id in range(1, 600):
        is_unchanged = after[row_id].score == pytest.approx(
            before[row_id].score, rel=1e-12
        )
        assert is_unchanged == (before[row_id].fold == before[0].fold)
    assert spark.read.parquet(f"{tmp_path}/report").count() == 3
    with pytest.raises(ValueError, match="early stopping"):
        experiments.cross_validate(
            examples_df, ["row_id"], 2, str(tmp_path), FAST_SETTINGS
        )


def test_hyperparameter_search_saves_best_candidate_and_tolerates_divergence(
    spark, tmp_path
):
    candidates = [
        replace(FAST_SETTINGS, learning_rate=rate) for rate in (1e300, 1e-5, 0.05)
    ]
    examples_df = toy.create_separable_examples(spark, 500)
    results_df = experiments.search_hyperparameters(
        examples_df, ["row_id"], ["a", "b"], str(tmp_path), candidates
    )
    [best] = results_df.where("is_best").collect()
    checkpoints = [
        load_model(spark, str(path)) for path in tmp_path.glob("journal/*/checkpoint")
    ]
    saved_params = load_model(spark, train.model_path(str(tmp_path))).network.values
    assert best.candidate == 2 and len(list(tmp_path.glob("journal/*"))) == 3
    assert (
        sum(np.array_equal(model.network.values, saved_params) for model in checkpoints)
        == 1
    )
    epoch_counts_df = (
        spark.read.parquet(f"{tmp_path}/history").groupBy("run_id").count()
    )
    assert_same_rows(
        to_tuples(epoch_counts_df),
        to_tuples(results_df.select("candidate", "n_epochs")),
    )


def make_message(message_id, sample_id, month, features, measured_day=1):
    return (
        message_id,
        sample_id,
        1,
        datetime(2025, 1, measured_day),
        datetime(2025, month, 5),
        features,
    )


def test_ingestion_handles_late_and_duplicate_batches(spark, tmp_path):
    batches = {
        "new": [
            make_message(1, 7, 1, [0.0, 1.0], 2),
            make_message(2, 8, 1, [nan, 1.0]),
            make_message(3, 9, 1, None),
        ],
        "late": [
            make_message(4, 7, 2, [1.0, 0.0], 1),
            make_message(5, 8, 2, [1.0, 0.0]),
        ],
    }
    for name in ("new", "late", "new"):
        batch_df = spark.createDataFrame(batches[name], SCHEMAS["incoming_samples"])
        deliveries.ingest_batch(batch_df, Classifier(toy.NETWORK), str(tmp_path), name)
    stored_df = deliveries.sample_scores_table(spark, str(tmp_path)).read()
    current_df = stored_df.select("sample_id", "message_id", "prediction")
    assert sorted(to_tuples(current_df)) == [(7, 1, 1), (8, 5, 0)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "message_id", "reason"
    )
    assert sorted(to_tuples(quarantine_df)) == [(2, "not_finite"), (3, "no_features")]


def test_confirmation_timeline_is_point_in_time_correct(spark):
    messages = [
        make_message(1, 7, 1, [1.0], 2),
        make_message(2, 7, 4, [2.0], 1),
        make_message(3, 7, 5, [3.0], 3),
    ]
    messages += [make_message(4, 8, 1, [4.0]), make_message(5, 7, 6, [nan], 9)]
    reports = [(1, 7, datetime(2025, 2, 1), "B"), (2, 7, datetime(2025, 3, 1), "M")]
    timeline_df = samples.confirmation_timeline(
        spark.createDataFrame(messages * 2, SCHEMAS["incoming_samples"]),
        spark.createDataFrame(reports * 2, SCHEMAS["diagnosis_reports"]),
        width=1,
    )
    rows = timeline_df.orderBy("month").collect()
    intervals = [
        (row.month.month, row.next_month and row.next_month.month) for row in rows
    ]
    assert [
        (*interval, row.features, row.label) for interval, row in zip(intervals, rows)
    ] == [
        (2, 3, [1.0], 0),
        (3, 4, [1.0], 1),
        (4, 5, [1.0], 1),
        (5, None, [3.0], 1),
    ]
    assert {row.confirmed_in for row in rows} == {date(2025, 2, 1)}


def run_release_cycle(spark, path, n_months, model, policy):
    rows = [
        (n, n % 3 + 1, label, x)
        for n, _, label, x in to_tuples(toy.create_separable_examples(spark, 1800))
    ]
    rows = [row for row in rows if row[1] <= n_months]
    messages = [make_message(n, n, month, features) for n, month, _, features in rows]
    reports = [
        (n, n, datetime(2025, month, 9), "BM"[label]) for n, month, label, _ in rows
    ]
    releases_df = retrain.retrain_on_failed_gates(
        spark.createDataFrame(messages, SCHEMAS["incoming_samples"]),
        spark.createDataFrame(reports, SCHEMAS["diagnosis_reports"]),
        model,
        str(path),
        policy,
    )
    return releases_df.orderBy("month").collect()


def test_failing_model_is_retrained_without_leaking_future_data(spark, tmp_path):
    inverted_model = Classifier(Network.from_layers([[[0, 0], [2, -2]]], [[0, 0]]))
    policy = retrain.ReleasePolicy(max_misses=30, retraining=FAST_SETTINGS)
    first, second = run_release_cycle(
        spark, tmp_path / "two", 2, inverted_model, policy
    )
    assert (first.action, first.low_sensitivity, first.released_version) == (
        "retrained",
        True,
        1,
    )
    assert first.retrained_objective > 0.9 > first.kept_objective
    assert (second.version, second.action, second.n_rows) == (1, "passed", 600)
    released_model = load_model(spark, f"{tmp_path}/two/models/version=1")
    assert released_model.threshold == first.released_threshold
    assert run_release_cycle(spark, tmp_path / "one", 1, inverted_model, policy) == [
        first
    ]


def test_prefers_lower_threshold_when_retraining_does_not_improve_model(
    spark, tmp_path
):
    high_threshold_model = Classifier(
        Network.from_layers([[[0, 0], [0, 2]]], [[0, -2]]), threshold=0.7
    )
    policy = retrain.ReleasePolicy(
        retraining=replace(FAST_SETTINGS, epochs=1, learning_rate=1e-12)
    )
    [release] = run_release_cycle(spark, tmp_path, 1, high_threshold_model, policy)
    assert (release.action, release.released_threshold) == ("retuned", 0.3)
