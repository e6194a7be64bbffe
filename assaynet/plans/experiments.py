"""Experiments that train multiple networks together, sharing each pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assaynet import defaults
from assaynet.functions.decisions import threshold_decision
from assaynet.model import Run, TrainingSettings
from assaynet.operators import scoring, training
from assaynet.operators.evaluation import evaluation_report
from assaynet.operators.examples import filter_valid_examples
from assaynet.operators.scaling import fit_fold_scalers
from assaynet.operators.shards import sharded
from assaynet.operators.splitting import VALID, stratified_folds
from assaynet.plans.train import model_path
from assaynet.runtime import cached
from assaynet.sources.model_store import save_model
from assaynet.sources.storage import write_table

_CANDIDATES_SCHEMA = pa.schema(
    {
        "candidate": pa.int32(),
        "hidden_layers": pa.string(),
        "learning_rate": pa.float64(),
        "n_params": pa.int64(),
        "n_epochs": pa.int32(),
        "checkpoint_epoch": pa.int32(),
        "val_loss": pa.float64(),
        "val_acc": pa.float64(),
        "is_best": pa.bool_(),
    }
)


def cross_validate(
    examples: DataFrame,
    key: Sequence[str],
    feature_count: int,
    output_path: str,
    settings: TrainingSettings,
    folds: int = 5,
    threshold: float = defaults.THRESHOLD,
) -> DataFrame:
    """Compute out-of-fold predictions for every valid, unscaled example.

    Each fold is held out from both scaler fitting and network training. Writes and returns
    ``predictions``, and writes a ``report`` with one row per fold.
    """
    if settings.stopping is not None:
        raise ValueError(
            "early stopping would let a held-out fold steer its own network"
        )
    with cached(
        filter_valid_examples(examples).select(*key, "label", "features")
    ) as df:
        df = stratified_folds(df, key, folds, settings.seed)
        runs = [
            Run.fresh(settings, feature_count, scaler=scaler, holdout=fold)
            for fold, scaler in enumerate(fit_fold_scalers(df, feature_count, folds))
        ]
        with sharded(df, feature_count, key, col("fold"), settings) as shards:
            models = [run.model for run in training.train(shards, runs)]
        score = scoring.score_with_routing(models, "fold").alias("score")
        return _write_predictions_and_report(
            df.select(*key, "label", "fold", score), "fold", threshold, output_path
        )


def sweep_class_weights(
    examples: DataFrame,
    key: Sequence[str],
    feature_count: int,
    output_path: str,
    settings: TrainingSettings,
    weights: Sequence[float],
    threshold: float = defaults.THRESHOLD,
) -> DataFrame:
    """Train one model per positive-class weight and score the validation split.

    All models share the same initialization. Writes and returns ``predictions``, and writes a
    ``report`` with one row per weight.
    """
    df = filter_valid_examples(examples)
    runs = [
        Run.fresh(replace(settings, class_weight=weight), feature_count)
        for weight in weights
    ]
    with sharded(df, feature_count, key, settings=settings) as shards:
        models = [run.model for run in training.train(shards, runs)]
    validation_df = df.filter(col("split") == VALID).select(*key, "label", "features")
    scored_df = scoring.score_with_models(
        validation_df, dict(zip(weights, models)), "class_weight"
    )
    return _write_predictions_and_report(
        scored_df, "class_weight", threshold, output_path
    )


def search_hyperparameters(
    examples: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    output_path: str,
    candidates: Sequence[TrainingSettings],
    classes: int = 2,
) -> DataFrame:
    """Train all candidates and select the one with the lowest validation loss (the first on a tie).

    Writes the best model to ``model``, all epochs to ``history``, and each candidate's checkpoints
    to its own subdirectory of ``journal``. Also writes and returns the ``candidates`` table.
    """
    spark = examples.sparkSession
    runs = [Run.fresh(settings, len(features), classes) for settings in candidates]
    with sharded(
        filter_valid_examples(examples, classes),
        len(features),
        key,
        settings=candidates[0],
    ) as shards:
        runs = training.train(shards, runs, f"{output_path}/journal")
    write_table(training.history_table(spark, runs), f"{output_path}/history")

    best_run = min(runs, key=lambda run: run.model_epoch.comparable_loss)
    save_model(
        spark,
        replace(best_run.model, feature_names=tuple(features)),
        model_path(output_path),
    )
    rows = [
        {
            "candidate": index,
            "hidden_layers": ",".join(map(str, run.settings.hidden_layers)),
            "learning_rate": run.settings.learning_rate,
            "n_params": len(run.network.values),
            "n_epochs": len(run.history),
            "checkpoint_epoch": run.verdict.checkpoint_epoch,
            "val_loss": run.model_epoch.val_loss,
            "val_acc": run.model_epoch.val_acc,
            "is_best": run is best_run,
        }
        for index, run in enumerate(runs)
    ]
    candidates_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, _CANDIDATES_SCHEMA)
    )
    return write_table(candidates_df.coalesce(1), f"{output_path}/candidates")


def _write_predictions_and_report(
    scored_df: DataFrame, group_col: str, threshold: float, output_path: str
) -> DataFrame:
    classified_df = scored_df.withColumn(
        "prediction", threshold_decision("score", threshold)
    )
    predictions_df = write_table(classified_df, f"{output_path}/predictions")
    write_table(
        evaluation_report(predictions_df, [group_col], threshold),
        f"{output_path}/report",
    )
    return predictions_df
