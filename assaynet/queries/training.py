"""Training jobs and experiments on the labelled tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from assaynet.functions.decisions import argmax_decision
from assaynet.functions.vectors import expand_vector
from assaynet.model import Classifier, Run, TrainingSettings
from assaynet.model.settings import DEFAULT_SETTINGS
from assaynet.operators import finetuning, gradients, scoring, training
from assaynet.operators.examples import to_examples, filter_valid_examples
from assaynet.operators.shards import sharded
from assaynet.operators.splitting import TRAIN, VALID
from assaynet.plans import experiments
from assaynet.plans.train import train_on_examples, train_row_by_row
from assaynet.queries.inputs import (
    FEATURES,
    KEY,
    FEATURE_COUNT,
    prepared_examples,
    specimen_examples,
    load_validated_network,
)
from assaynet.runtime import new_scratch_path
from assaynet.sources.model_store import save_model
from assaynet.sources.storage import write_table
from assaynet.sources.tables import GRADE_COUNT, read_table_with_inferred_features

_TEN_EPOCHS = TrainingSettings(epochs=10, stopping=None)
_TWENTY_EPOCHS = TrainingSettings(epochs=20, stopping=None)
# Keep the batch size small enough for the highest learning rate in the search grid.
_SEARCH_BATCH = 16


def train_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the warm-up network for one shuffled epoch and return its parameters and metrics."""
    run = Run(
        TrainingSettings(epochs=1, stopping=None),
        load_validated_network(spark, data_dir, "warmup"),
    )
    with sharded(
        filter_valid_examples(prepared_examples(spark, data_dir, TRAIN)),
        FEATURE_COUNT,
        KEY,
    ) as shards:
        [run] = training.train(shards, [run])
    [epoch_metrics] = run.history
    return spark.createDataFrame(run.network.to_arrow()).withColumns(
        {
            "n_rows": lit(epoch_metrics.n_train).cast("long"),
            "train_loss": lit(epoch_metrics.train_loss),
            "train_acc": lit(epoch_metrics.train_acc),
        }
    )


def fit_row_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three reshuffled epochs of per-row SGD; return each row's position and score per epoch."""
    run = Run(
        finetuning.PER_ROW_SGD_SETTINGS,
        load_validated_network(spark, data_dir, "warmup"),
    )
    examples = prepared_examples(spark, data_dir)
    output_path = new_scratch_path(spark, "row-by-row")
    result, row_scores = train_row_by_row(examples, run, FEATURES, output_path, KEY)
    epoch_metrics = result.history.select("epoch", "n_train", "train_loss", "val_loss")
    return row_scores.join(broadcast(epoch_metrics), "epoch").select(
        "epoch", "row_id", "place", "n_train", "score", "train_loss", "val_loss"
    )


def full_batch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the warm-up network for 20 full-batch steps, save it and return the loss per step."""
    network = load_validated_network(spark, data_dir, "warmup")
    with sharded(
        filter_valid_examples(prepared_examples(spark, data_dir)), FEATURE_COUNT, KEY
    ) as shards:
        network, loss_history = gradients.full_batch_descent(
            shards, network, steps=20, step_size=0.1
        )
    save_model(
        spark,
        Classifier(network, None, tuple(FEATURES)),
        new_scratch_path(spark, "model"),
    )
    return loss_history


def fine_tune_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the released network per site, save all parameters and report whether it helps."""
    network = load_validated_network(spark, data_dir, "current")
    result = finetuning.fine_tune_per_site(prepared_examples(spark, data_dir), network)
    write_table(result.parameters, new_scratch_path(spark, "site-parameters"))
    return result.report


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a run resumed after five epochs with an uninterrupted run."""
    examples = prepared_examples(spark, data_dir)

    def run_training(settings: TrainingSettings, output_path: str) -> DataFrame:
        run = Run.fresh(settings, FEATURE_COUNT)
        return train_on_examples(examples, run, FEATURES, output_path, KEY).history

    baseline_history = run_training(_TEN_EPOCHS, new_scratch_path(spark, "straight"))
    output_path = new_scratch_path(spark, "resumed")
    run_training(replace(_TEN_EPOCHS, epochs=5), output_path)
    resumed_history = run_training(_TEN_EPOCHS, output_path).select(
        "epoch", "attempt", "n_train", "val_loss", "val_acc"
    )
    return resumed_history.join(
        baseline_history.selectExpr("epoch", "val_loss AS straight_val_loss"), "epoch"
    )


def warm_start_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score validation rows before and after training the released network for ten more epochs."""
    examples = prepared_examples(spark, data_dir)
    network = load_validated_network(spark, data_dir, "current")
    run = Run(_TEN_EPOCHS, network)
    retrained = train_on_examples(
        examples, run, FEATURES, new_scratch_path(spark, "retrained"), KEY
    )
    scores_col = scoring.scores([Classifier(network), retrained.model]).alias("scores")
    scored_df = (
        filter_valid_examples(examples)
        .filter(col("split") == VALID)
        .select("row_id", "label", scores_col)
    )
    return scored_df.select(
        "row_id", "label", *expand_vector("scores", ["score_before", "score_after"])
    )


def fit_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a four-class network and predict probabilities and a grade for each validation row."""
    samples, features = read_table_with_inferred_features(
        spark, data_dir, "graded_samples"
    )
    examples = to_examples(samples, features)
    run = Run.fresh(DEFAULT_SETTINGS, len(features), GRADE_COUNT)
    model = train_on_examples(
        examples, run, features, new_scratch_path(spark, "graded"), KEY
    ).model
    validation_df = filter_valid_examples(examples, GRADE_COUNT).filter(
        col("split") == VALID
    )
    return validation_df.withColumn(
        "probabilities", scoring.probabilities(model)
    ).select(
        "row_id",
        "label",
        *expand_vector("probabilities", [f"p{grade}" for grade in range(GRADE_COUNT)]),
        argmax_decision("probabilities").alias("prediction"),
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the out-of-fold score of each valid specimen."""
    examples = specimen_examples(spark, data_dir)
    output_path = new_scratch_path(spark, "folds")
    return experiments.cross_validate(
        examples, KEY, FEATURE_COUNT, output_path, _TWENTY_EPOCHS
    )


def search_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two architectures at three learning rates, each with early stopping; the best is saved."""
    candidates = [
        TrainingSettings(
            hidden_layers, learning_rate=learning_rate, batch_size=_SEARCH_BATCH
        )
        for hidden_layers in ((32, 16), (64, 32, 16))
        for learning_rate in (0.001, 0.003, 0.01)
    ]
    examples = prepared_examples(spark, data_dir)
    output_path = new_scratch_path(spark, "search")
    return experiments.search_hyperparameters(
        examples, KEY, FEATURES, output_path, candidates
    )


def class_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each validation row using networks trained with class weights 1, 2 and 5."""
    examples = prepared_examples(spark, data_dir)
    output_path = new_scratch_path(spark, "weights")
    return experiments.sweep_class_weights(
        examples, KEY, FEATURE_COUNT, output_path, _TWENTY_EPOCHS, (1, 2, 5)
    )
