"""Tests for sharded training, resuming runs, full-batch descent and per-site fine-tuning."""

from dataclasses import replace
from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from assaynet.model import ModelError, Run, StoppingLimits, TrainingSettings
from assaynet.model.run import TRAIN_PART, VALID_PART
from assaynet.operators import (
    finetuning,
    gradients,
    row_by_row,
    splitting,
    stopping,
    training,
)
from assaynet.operators import shards as sharding
from assaynet.operators.shards import ShardLayout, sharded
from assaynet.sources.model_store import load_model
from assaynet.sources.run_journal import RunJournal
from tests import brute_force, toy
from tests.comparison import assert_same_rows, to_tuples

FIXED_EPOCH_SETTINGS = TrainingSettings(
    (6,),
    epochs=6,
    learning_rate=0.01,
    stopping=None,
    batch_size=10,
    shard_rows=1000,
    merge_rounds=1,
)
EARLY_STOPPING_SETTINGS = replace(
    FIXED_EPOCH_SETTINGS,
    epochs=50,
    stopping=StoppingLimits(patience=2, min_improvement=0.03),
)


@pytest.fixture(scope="module")
def examples(spark):
    return toy.create_separable_examples(spark, 5000)


@pytest.fixture(scope="module")
def shards(examples):
    with shard_examples(examples) as dataset:
        yield dataset


def shard_examples(examples, key=("row_id",), settings=FIXED_EPOCH_SETTINGS):
    return sharded(examples, 2, key, settings=settings)


def run_training(shards, settings, journal_dir=None):
    [run] = training.train(
        shards, [Run.fresh(settings, 2)], journal_dir and str(journal_dir)
    )
    return run


def assert_runs_equal(actual, expected):
    assert [e._replace(attempt=1) for e in actual.history] == list(expected.history)
    assert actual.model.digest() == expected.model.digest()


def get_shard_sizes(shards):
    n_shards = shards.layout.total
    return shards.total(
        lambda shard: [np.eye(n_shards)[shard.number] * len(shard.labels)], n_shards
    )[0]


def test_shard_layout_scales_with_row_count():
    settings = replace(FIXED_EPOCH_SETTINGS, merge_rounds=8)
    sizes = (0, 1000, 1001, 8001, 4 * 10**11)
    layouts = [
        ShardLayout.of({TRAIN_PART: size, VALID_PART: 2500}, settings) for size in sizes
    ]
    assert layouts == [(1, 3, 1), (1, 3, 1), (2, 3, 2), (9, 3, 8), (4 * 10**8, 3, 8)]


def test_sharding_without_key_uses_single_shuffle(examples):
    with shard_examples(examples.union(examples), key=()) as dataset:
        plan = dataset.packed._jdf.queryExecution().analyzed().toString()
    assert plan.count("RepartitionByExpression") == 1 and "Aggregate" not in plan


def test_duplicate_rows_do_not_skew_shards(spark, examples):
    duplicates_df = spark.range(3000).selectExpr("0L", "'train'", "0", "array(0D, 0D)")
    with shard_examples(examples.union(duplicates_df), key=()) as dataset:
        sizes = get_shard_sizes(dataset)
    assert sizes.sum() == 8000 and sizes.max() < 1200


def test_tree_aggregation_matches_flat_aggregation(shards, monkeypatch):
    flat_sizes = get_shard_sizes(shards)
    monkeypatch.setattr(sharding, "_MAX_FAN_IN", 2)
    assert (
        flat_sizes.sum() == 5000
        and get_shard_sizes(shards).tolist() == flat_sizes.tolist()
    )


def test_single_shard_with_batch_size_one_matches_sequential_sgd(spark):
    train_row, validation_rows = toy.ROWS[1], toy.ROWS
    rows = [(n, "train", train_row[1], train_row[0]) for n in range(3)]
    rows += [
        (10 + n, "valid", label, features)
        for n, (features, label) in enumerate(validation_rows)
    ]
    settings = TrainingSettings(
        epochs=2, learning_rate=0.1, batch_size=1, stopping=None
    )
    with sharded(
        spark.createDataFrame(rows, toy.EXAMPLES_SCHEMA), 2, ["row_id"]
    ) as dataset:
        [run] = training.train(dataset, [Run(settings, toy.NETWORK)])
    params = brute_force.to_parameter_map(toy.NETWORK)
    for epoch in run.history:
        params, train_loss = brute_force.row_by_row(params, [train_row] * 3, 0.1)
        expected = (
            3,
            4,
            train_loss,
            brute_force.mean_loss(params, validation_rows),
            1.0,
        )
        assert epoch[2:7] == pytest.approx(expected)
    assert brute_force.to_parameter_map(run.network) == pytest.approx(params)


@pytest.mark.parametrize("rounds", [1, 3])
def test_each_round_averages_shard_parameters_weighted_by_row_count(
    examples, shards, rounds
):
    settings = replace(
        FIXED_EPOCH_SETTINGS,
        epochs=1,
        learning_rate=1e-4,
        batch_size=10**6,
        merge_rounds=rounds,
    )
    initial_network = Run.fresh(settings, 2).network
    n_shards = shards.layout.total

    def to_padded_array(shard):
        padded = np.zeros((n_shards, 1500, 4))
        shard_rows = np.c_[shard.features, shard.labels, shard.parts == 0]
        padded[shard.number, : len(shard_rows)] = shard_rows
        return [padded]

    shard_tables = (
        shards.total(to_padded_array, n_shards * 6000)[0]
        .reshape(n_shards, -1, 4)
        .tolist()
    )
    train_rows_by_shard = [
        [([a, b], int(label)) for a, b, label, is_train in table if is_train]
        for table in shard_tables
    ]
    params = brute_force.to_parameter_map(initial_network)
    for round_index in range(rounds):
        round_shards = train_rows_by_shard[
            round_index : shards.layout.learning : rounds
        ]
        shard_params = [
            [*brute_force.apply_gradient_step(params, rows, 1e-4).values()]
            for rows in round_shards
        ]
        params = dict(
            zip(params, np.average(shard_params, 0, [*map(len, round_shards)]))
        )
    with shard_examples(examples, settings=settings) as dataset:
        assert run_training(dataset, settings).network.values == pytest.approx(
            [*params.values()]
        )


def test_more_training_rows_give_lower_loss_after_one_epoch(spark):
    settings = replace(FIXED_EPOCH_SETTINGS, epochs=1, shard_rows=400, merge_rounds=5)
    losses = []
    for n_rows in (500, 5000):
        df = toy.create_separable_examples(spark, 5000).filter(
            f"split = 'valid' OR row_id < {n_rows}"
        )
        with shard_examples(df, settings=settings) as dataset:
            losses.append(run_training(dataset, settings).history[0].val_loss)
    assert losses[1] < 0.7 * losses[0]


@pytest.mark.parametrize("key", [["row_id"], []])
def test_training_is_independent_of_row_order_and_partitioning(examples, key):
    runs = []
    for df in (examples.coalesce(1), examples.orderBy(desc("row_id")).repartition(7)):
        with shard_examples(df, key) as dataset:
            runs.append(run_training(dataset, replace(FIXED_EPOCH_SETTINGS, epochs=2)))
    assert_runs_equal(*runs)


def test_unpersisted_shards_are_recomputed_identically(examples):
    with shard_examples(examples.repartition(3)) as dataset:
        baseline_run = run_training(dataset, replace(FIXED_EPOCH_SETTINGS, epochs=1))
        dataset.packed.unpersist(blocking=True)
        assert_runs_equal(
            run_training(dataset, replace(FIXED_EPOCH_SETTINGS, epochs=1)), baseline_run
        )


@pytest.mark.parametrize("key", [["row_id"], []])
def test_validation_rows_do_not_affect_parameters(spark, examples, key):
    settings = replace(FIXED_EPOCH_SETTINGS, epochs=1, merge_rounds=2)
    digests = set()
    validation_df = toy.create_separable_examples(spark, 7000, seed=5).withColumn(
        "split", lit("valid")
    )
    for n_valid in (0, 300, 7000):
        df = examples.filter("split = 'train'").union(
            validation_df.filter(f"row_id < {n_valid}")
        )
        with shard_examples(df, key, settings) as dataset:
            digests.add(run_training(dataset, settings).model.digest())
    assert len(digests) == 1


def test_runs_trained_together_match_runs_trained_separately(shards):
    deeper_settings = replace(FIXED_EPOCH_SETTINGS, hidden_layers=(3, 3))
    all_settings = [
        EARLY_STOPPING_SETTINGS,
        deeper_settings,
        replace(FIXED_EPOCH_SETTINGS, seed=1),
    ]
    runs = training.train(shards, [Run.fresh(settings, 2) for settings in all_settings])
    for run, settings in zip(runs, all_settings):
        assert_runs_equal(run, run_training(shards, settings))


def test_early_stopping_matches_replay_and_saves_checkpoint(
    spark, examples, shards, tmp_path
):
    run = run_training(shards, EARLY_STOPPING_SETTINGS, tmp_path)
    history_df = training.history_table(spark, [run])
    decision = stopping.get_stop_decisions(
        stopping.replay_early_stopping(
            history_df, limits=EARLY_STOPPING_SETTINGS.stopping
        )
    ).first()
    assert run.verdict == (
        len(run.history) - 1,
        decision.reason,
        decision.checkpoint_epoch,
    )
    assert (
        decision.checkpoint_epoch < decision.stop_epoch
        and run.model_epoch.val_acc > 0.9
    )
    validation_rows = to_tuples(
        examples.filter("split = 'valid'").select("features", "label")
    )
    loss = brute_force.mean_loss(
        brute_force.to_parameter_map(run.model.network), validation_rows
    )
    assert loss == pytest.approx(decision.checkpoint_loss)
    [checkpoint] = tmp_path.glob("*/checkpoint")
    assert load_model(spark, str(checkpoint)).digest() == run.model.digest()


def test_run_without_validation_loss_stops_and_keeps_last_parameters(examples):
    with shard_examples(examples.filter("split = 'train'")) as dataset:
        run = run_training(dataset, EARLY_STOPPING_SETTINGS)
    assert run.verdict == (0, "invalid", None) and run.model.network is run.network


def test_rejects_empty_training_set_and_mismatched_feature_count_or_shard_size(
    examples, shards
):
    with shard_examples(examples.filter("split = 'valid'")) as dataset:
        with pytest.raises(ValueError, match="no usable training rows"):
            run_training(dataset, FIXED_EPOCH_SETTINGS)
    with pytest.raises(ModelError):
        training.train(shards, [Run.fresh(FIXED_EPOCH_SETTINGS, 3)])
    with pytest.raises(ValueError, match="packed for another"):
        run_training(shards, replace(FIXED_EPOCH_SETTINGS, shard_rows=10))


@pytest.mark.parametrize("settings", [FIXED_EPOCH_SETTINGS, EARLY_STOPPING_SETTINGS])
def test_resumed_run_matches_uninterrupted_run(shards, tmp_path, monkeypatch, settings):
    original_record = RunJournal.record

    def record_until_interrupted(journal, run):
        original_record(journal, run)
        if len(run.history) == 3:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RunJournal, "record", record_until_interrupted)
        run_training(shards, settings, tmp_path)
    resumed = run_training(shards, settings, tmp_path)
    assert_runs_equal(resumed, run_training(shards, settings))
    assert [e.attempt for e in resumed.history[:4]] == [1, 1, 1, 2]


def test_resume_ignores_truncated_state_and_state_from_other_runs(
    spark, shards, tmp_path
):
    run_training(shards, replace(FIXED_EPOCH_SETTINGS, epochs=4), tmp_path)
    [last_epoch_file] = tmp_path.glob("*/epoch-3.parquet")
    last_epoch_file.write_bytes(last_epoch_file.read_bytes()[:100])
    run_training(shards, replace(FIXED_EPOCH_SETTINGS, class_weight=3.0), tmp_path)
    with shard_examples(
        toy.create_separable_examples(spark, 5000, seed=9)
    ) as other_dataset:
        run_training(other_dataset, FIXED_EPOCH_SETTINGS, tmp_path)
    resumed = run_training(shards, FIXED_EPOCH_SETTINGS, tmp_path)
    assert [epoch.attempt for epoch in resumed.history] == [1, 1, 1, 2, 2, 2]
    assert_runs_equal(resumed, run_training(shards, FIXED_EPOCH_SETTINGS))


@pytest.mark.parametrize("splits", [("train", "valid"), ("train",), ("valid",), ()])
def test_full_batch_descent_matches_brute_force(spark, splits):
    rows_by_split = {"train": toy.ROWS, "valid": toy.ROWS[:3]}
    train_rows, validation_rows = (
        rows_by_split[split] if split in splits else [] for split in rows_by_split
    )
    rows = [
        (0, split, label, features)
        for split in splits
        for features, label in rows_by_split[split]
    ]
    with shard_examples(
        spark.createDataFrame(rows * 600, toy.EXAMPLES_SCHEMA), key=()
    ) as dataset:
        network, log_df = gradients.full_batch_descent(
            dataset, toy.NETWORK, steps=3, step_size=0.1
        )
    params_by_step = [brute_force.to_parameter_map(toy.NETWORK)]
    while len(params_by_step) < 4:
        params_by_step.append(
            brute_force.apply_gradient_step(
                params_by_step[-1], train_rows, 0.1 / max(len(train_rows), 1)
            )
        )
    expected = [
        (
            step,
            brute_force.mean_loss(params, train_rows, 2.0),
            brute_force.mean_loss(params, validation_rows),
        )
        for step, params in enumerate(params_by_step)
    ]
    assert_same_rows(to_tuples(log_df.drop("val_acc")), expected)
    assert brute_force.to_parameter_map(network) == pytest.approx(params_by_step[-1])


@pytest.mark.parametrize("segment_rows", [5, 1000])
def test_per_site_fine_tuning_matches_brute_force_for_any_segment_size(
    spark, segment_rows
):
    rng = np.random.default_rng(3)
    group_sizes = {(1, "train"): 13, (1, "valid"): 11, (2, "train"): 5, (3, "valid"): 2}
    group_sizes[None, "train"] = 2
    group_keys = [
        group_key for group_key, size in group_sizes.items() for _ in range(size)
    ]
    rows = [
        (int(row_id), split, int(rng.integers(2)), rng.random(2).tolist(), site_id)
        for row_id, (site_id, split) in zip(rng.permutation(100), group_keys)
    ]
    invalid_rows = [(200, "train", 2, [0.0, 0.0], 1), (201, "train", 1, [nan, 0.0], 1)]
    df = spark.createDataFrame(
        rows + invalid_rows, f"{toy.EXAMPLES_SCHEMA}, site_id bigint"
    )
    settings = replace(finetuning.PER_ROW_SGD_SETTINGS, learning_rate=0.1)
    result = finetuning.fine_tune_per_site(df, toy.NETWORK, settings, segment_rows)

    initial_params = brute_force.to_parameter_map(toy.NETWORK)
    expected_report = []
    expected_params = []
    for site_id in (1, 2):
        train_rows, validation_rows = (
            [
                (row[3], row[2])
                for row in sorted(rows)
                if (row[4], row[1]) == (site_id, split)
            ]
            for split in ("train", "valid")
        )
        params = initial_params
        for _ in range(3):
            params, train_loss = brute_force.row_by_row(params, train_rows, 0.1)
        val_losses = [
            brute_force.mean_loss(p, validation_rows) for p in (initial_params, params)
        ]
        expected_report.append(
            (site_id, len(train_rows), len(validation_rows), train_loss, *val_losses)
        )
        expected_params += [
            (site_id, *param_key, value) for param_key, value in params.items()
        ]
    assert_same_rows(to_tuples(result.report), expected_report)
    assert_same_rows(to_tuples(result.parameters), expected_params)
    state_files = [file for file in result.report.inputFiles() if "/state-" in file]
    sites_df = spark.read.schema("site_id bigint").parquet(*state_files)
    assert to_tuples(sites_df) == ([(1,)] if segment_rows == 5 else [])


def test_row_by_row_training_follows_epoch_shuffle_order_across_segments(
    spark, tmp_path
):
    examples = toy.create_separable_examples(spark, 15)
    settings = TrainingSettings(epochs=2, learning_rate=0.1, stopping=None)
    run, steps = row_by_row.train(
        examples, Run(settings, toy.NETWORK), ["row_id"], str(tmp_path), segment_rows=7
    )
    expected_order_df = splitting.shuffle_per_epoch(
        examples.filter("split = 'train'"), ["row_id"], 2
    )
    assert_same_rows(to_tuples(steps.drop("score")), to_tuples(expected_order_df))
    rows_by_id = {row.row_id: (row.features, row.label) for row in examples.collect()}
    steps, params = steps.orderBy(
        "epoch", "place"
    ).collect(), brute_force.to_parameter_map(toy.NETWORK)
    for record in run.history:
        losses = []
        for step in (step for step in steps if step.epoch == record.epoch):
            positive_class_loss = brute_force.mean_loss(
                params, [(rows_by_id[step.row_id][0], 1)]
            )
            assert step.score == pytest.approx(np.exp(-positive_class_loss))
            params, loss = brute_force.row_by_row(
                params, [rows_by_id[step.row_id]], 0.1
            )
            losses.append(loss)
        val_loss = brute_force.mean_loss(
            params, [rows_by_id[row_id] for row_id in (0, 5, 10)]
        )
        assert record[2:6] == pytest.approx((12, 3, np.mean(losses), val_loss))
    assert brute_force.to_parameter_map(run.network) == pytest.approx(params)
