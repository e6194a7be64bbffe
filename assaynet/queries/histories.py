"""Learning curves and early-stopping replays over the log of past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaynet.operators import histories, stopping
from assaynet.sources.tables import read_table


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's loss and accuracy per epoch, with the improvement over the previous best."""
    return histories.learning_curve(_read_epoch_log(spark, data_dir))


def thin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run's history to the first ten epochs and every tenth epoch after that."""
    return histories.downsample_history(_read_epoch_log(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final losses and accuracies."""
    return histories.summarize_runs(_read_epoch_log(spark, data_dir))


def best_runs_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three runs with the lowest validation loss in each experiment."""
    return histories.best_runs(
        _read_epoch_log(spark, data_dir), _read_training_runs(spark, data_dir), limit=3
    )


def stopping_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's per-epoch early-stopping state, to explain why it stops or continues."""
    return _replay_early_stopping(spark, data_dir).select(
        "run_id", "epoch", "kind", "patience_counter", "tiny_counter", "best_loss"
    )


def early_stop_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's stop epoch and reason under its own early-stopping settings."""
    decisions_df = stopping.get_stop_decisions(_replay_early_stopping(spark, data_dir))
    return decisions_df.select("run_id", "stop_epoch", "reason", "best_loss")


def checkpoint_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final epoch and the checkpoint epoch it would restore."""
    return stopping.get_stop_decisions(_replay_early_stopping(spark, data_dir)).select(
        "run_id", "end_epoch", "end_loss", "checkpoint_epoch", "checkpoint_loss"
    )


def patience_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare epochs saved against the increase in loss for five patience settings."""
    return stopping.patience_tradeoff(
        _read_epoch_log(spark, data_dir), patiences=(1, 3, 5, 10, 20)
    )


def _read_epoch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epoch_log")


def _read_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def _replay_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    return stopping.replay_early_stopping(
        _read_epoch_log(spark, data_dir), _read_training_runs(spark, data_dir)
    )
