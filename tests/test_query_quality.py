"""Invariants and held-out accuracy of queries that have no exact SQL equivalent."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assaynet.operators.evaluation import diagnostic_rates
from assaynet.model import learning
from assaynet.queries import networks, preparation, samples, scores, training
from assaynet.queries.inputs import FEATURES, load_validated_network
from assaynet.sources.model_store import load_network
from assaynet.sources.tables import feature_names, read_table


@pytest.fixture
def run(spark, lab_tables):
    return lambda query: query(spark, lab_tables).toPandas()


@pytest.fixture(scope="module")
def prepared(lab_tables):
    """Return the prepared samples that have a binary label and finite features."""
    df = pd.read_parquet(f"{lab_tables}/prepared_samples.parquet")
    is_usable = df.diagnosis.isin([0, 1]) & np.isfinite(df[FEATURES]).all(axis=1)
    return df[is_usable].astype({"diagnosis": int})


def cross_entropy(labels, positive_scores):
    return -np.log(np.where(labels == 1, positive_scores, 1 - positive_scores)).mean()


@pytest.mark.parametrize("tables", ["lab_tables", "odd_rows"])
def test_scaler_is_fitted_only_on_training_rows_of_exact_split(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    raw_df = (
        pd.read_parquet(f"{tables_dir}/specimens.parquet")
        .set_index("row_id")
        .sort_index()
    )
    raw_df = raw_df[raw_df.diagnosis.isin(["B", "M"])][FEATURES].replace(
        [np.inf, -np.inf], np.nan
    )
    split_df, scaled_df = (
        query(spark, tables_dir).toPandas().set_index("row_id").sort_index()
        for query in (preparation.stratified_split, preparation.scale_on_train_only)
    )
    assert split_df.index.equals(raw_df.index) and split_df.split.equals(
        scaled_df.split
    )
    assert (split_df.split == "valid").sum() == math.ceil(len(raw_df) / 5)
    train_df = raw_df[split_df.split == "train"]
    expected_df = (raw_df - train_df.min()) / (train_df.max() - train_df.min()).replace(
        0, 1
    )
    np.testing.assert_array_equal(
        scaled_df[FEATURES].to_numpy(float), expected_df.to_numpy()
    )


def test_epoch_shuffle_is_a_permutation_of_training_rows(run, lab_tables):
    n_train = (
        pd.read_parquet(f"{lab_tables}/prepared_samples.parquet").split == "train"
    ).sum()
    positions = run(preparation.epoch_shuffle).pivot(
        index="row_id", columns="epoch", values="place"
    )
    assert np.array_equal(np.sort(positions.T), np.tile(np.arange(n_train), (3, 1)))


def test_sketch_estimates_match_exact_roc_curve(run):
    roc_df = run(scores.roc_curve).sort_values("threshold")
    estimate_df = run(scores.approx_best_threshold).sort_values("threshold")
    joined_df = pd.merge_asof(
        estimate_df, roc_df, on="threshold", by="run_id", suffixes=("_sketch", "")
    )
    joined_df = joined_df.set_index("run_id")
    best = roc_df.groupby("run_id").objective.max()
    assert len(joined_df) == len(best) and (best - joined_df.objective).max() <= 0.005
    assert (joined_df.objective - joined_df.objective_sketch).abs().max() <= 0.005
    quantiles_df = run(scores.approx_score_quantiles).sort_values("percent")
    assert quantiles_df.groupby(["run_id", "label"]).score.is_monotonic_increasing.all()
    assert quantiles_df.n_rows.sum() == 5 * joined_df.n_rows.sum()


def test_sampled_rates_are_within_margin_of_error(spark, run, lab_tables, prepared):
    network = load_validated_network(spark, lab_tables, "current")
    predictions = network.probabilities(prepared[FEATURES].to_numpy())[:, 1] > 0.4
    rows = list(run(networks.sampled_validation).itertuples())
    assert len(rows) == 2
    for row in rows:
        class_preds = predictions[prepared.diagnosis == row.diagnosis]
        assert (row.n_rows, row.n_sampled) == (
            len(class_preds),
            math.ceil(len(class_preds) / 10),
        )
        assert abs(row.rate - (class_preds == row.diagnosis).mean()) <= row.margin


def test_one_epoch_reduces_loss_and_leaves_unused_weights_unchanged(
    spark, lab_tables, prepared
):
    train_df = prepared[prepared.split == "train"]
    features = train_df[FEATURES].to_numpy()
    labels = train_df.diagnosis.to_numpy()
    result_df = training.train_epoch(spark, lab_tables)
    before = load_validated_network(spark, lab_tables, "warmup")
    after = load_network(result_df)
    sample_weights = np.where(labels == 1, 2, 1)
    loss_before, loss_after = (
        (
            sample_weights
            * learning.clipped_losses(network.probabilities(features), labels)
        ).mean()
        for network in (before, after)
    )
    summary = result_df.first()
    assert loss_after < summary.train_loss < loss_before and summary.n_rows == len(
        train_df
    )
    assert (
        summary.train_acc
        == (after.probabilities(features).argmax(axis=1) == labels).mean()
    )
    unused = ~features.any(axis=0)
    assert unused.any() and np.array_equal(
        after.layers[0][1][unused], before.layers[0][1][unused]
    )


def test_full_batch_descent_improves_on_stored_network(
    spark, run, lab_tables, prepared
):
    steps_df = run(training.full_batch_descent)
    val_df = prepared[prepared.split == "valid"]
    initial_probs = load_validated_network(spark, lab_tables, "warmup").probabilities(
        val_df[FEATURES].to_numpy()
    )
    assert steps_df.step.tolist() == list(range(21))
    assert steps_df.val_loss[0] == pytest.approx(
        cross_entropy(val_df.diagnosis, initial_probs[:, 1])
    )
    assert steps_df.train_loss[20] < steps_df.train_loss[0]


def test_fine_tuning_covers_every_site_and_reduces_overall_loss(run, prepared):
    sites_df = run(training.fine_tune_per_site).set_index("site_id")
    counts = prepared[prepared.split == "train"].groupby("site_id").size()
    assert sites_df.n_train.to_dict() == counts.to_dict()
    assert (
        (sites_df.val_loss_after - sites_df.val_loss_before) * sites_df.n_valid
    ).sum() < 0


def test_resumed_run_matches_uninterrupted_run(run):
    history = run(training.resume_training).sort_values("epoch")
    assert history.attempt.tolist() == [1] * 5 + [2] * 5
    assert (
        history.val_loss.equals(history.straight_val_loss)
        and history.val_loss.iloc[-1] <= 0.55
    )


def test_warm_start_outperforms_released_network(run):
    df = run(training.warm_start_retrain)
    loss_before = cross_entropy(df.label, df.score_before)
    loss_after = cross_entropy(df.label, df.score_after)
    assert loss_after <= 0.75 * loss_before


def test_multiclass_model_learns_four_classes(run):
    df = run(training.fit_multiclass)
    assert (df.prediction == df.label).mean() >= 0.85 and df.prediction.nunique() == 4
    assert df[["p0", "p1", "p2", "p3"]].sum(axis=1).to_numpy() == pytest.approx(1)


def test_cross_validation_is_stratified_and_accurate(run):
    df = run(training.cross_validate)
    fold_sizes = pd.crosstab(df.fold, df.label)
    assert (
        fold_sizes.shape == (5, 2) and (fold_sizes.max() - fold_sizes.min()).max() <= 1
    )
    assert df.row_id.is_unique and (df.prediction == df.label).mean() >= 0.85


def test_hyperparameter_search_selects_lowest_validation_loss(run):
    df = run(training.search_hyperparameters).sort_values("candidate")
    [best] = df[df.is_best].itertuples()
    assert df.n_params.tolist() == [1554] * 3 + [4626] * 3
    assert best.val_loss == df.val_loss.min() and best.val_acc >= 0.88
    assert df.val_loss.max() <= 0.35 and (df.checkpoint_epoch < df.n_epochs).all()


def test_higher_class_weight_increases_scores(run):
    df = run(training.class_weight_sweep)
    assert df.groupby("class_weight").score.mean().is_monotonic_increasing
    positive_rates = df.pivot_table("prediction", "class_weight", "label")
    assert (
        len(positive_rates) == 3
        and (0.7 * positive_rates[1] + 0.3 * (1 - positive_rates[0])).min() >= 0.85
    )


def test_model_fitted_on_specimens_generalizes_to_incoming_samples(run):
    df = run(samples.fit_and_score_incoming)
    labeled_df = df.dropna()
    assert (
        df.message_id.is_unique
        and (labeled_df.prediction == labeled_df.label).mean() >= 0.82
    )


def test_model_passing_quality_gates_stays_released(run):
    releases_df = run(samples.retrain_on_failed_gates)
    passed_df = releases_df[~releases_df.too_many_misses & ~releases_df.low_sensitivity]
    assert set(passed_df.action) == {"passed"} and passed_df.version.equals(
        passed_df.released_version
    )


def test_release_cycle_improves_objective_on_unseen_months(spark, busy_lab_tables):
    releases_df = (
        samples.retrain_on_failed_gates(spark, busy_lab_tables)
        .orderBy("month")
        .toPandas()
    )
    objectives = 0.7 * releases_df.sensitivity + 0.3 * releases_df.specificity
    assert releases_df.version.tolist() == [0, *releases_df.released_version[:-1]]
    assert (
        objectives[releases_df.version > 0].mean()
        > objectives[releases_df.version == 0].mean()
    )


def test_meets_objective_with_small_training_set_and_large_validation_set(
    spark, busy_lab_tables, tmp_path
):
    rows = read_table(spark, busy_lab_tables, "prepared_samples").dropna(
        subset=feature_names()
    )
    rows = rows.where("diagnosis IN (0, 1)").orderBy("row_id").limit(8000).toArrow()
    splits = pa.array(["train"] * 1000 + ["valid"] * 7000)
    table = rows.drop_columns("split").append_column("split", splits)
    pq.write_table(table, tmp_path / "prepared_samples.parquet")
    sweep_df = training.class_weight_sweep(spark, str(tmp_path))
    rates = diagnostic_rates(sweep_df, ["class_weight"]).collect()
    assert len(rates) == 3 and min(row.objective for row in rates) >= 0.85
