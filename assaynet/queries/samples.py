"""Queries that score and monitor incoming samples and evaluate against confirmed diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaynet.functions.scalars import month_start
from assaynet.operators import samples, thresholds
from assaynet.plans import deliveries, retrain, train
from assaynet.queries.inputs import FEATURES, KEY, specimen_examples
from assaynet.runtime import new_scratch_path
from assaynet.sources.model_registry import (
    load_registered_model,
    load_registered_models,
    load_registered_scaler,
)
from assaynet.sources.model_store import load_model
from assaynet.sources.storage import write_table
from assaynet.sources.tables import read_table

_SITE = ["site_id"]


def scaled_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far feature values fall outside the current scaler's range, per site and month."""
    messages = _read_messages(spark, data_dir).withColumn(
        "month", month_start("received_at")
    )
    scaler = load_registered_scaler(spark, data_dir, "current")
    return samples.scaled_range(messages, scaler, ["site_id", "month"])


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions per site that would change if the candidate model were released."""
    current, candidate = load_registered_models(
        spark, data_dir, ["current", "candidate"]
    ).values()
    return samples.compare_model_predictions(
        _read_messages(spark, data_dir), current, candidate, _SITE
    )


def evaluate_confirmed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current model per site against subsequently confirmed diagnoses."""
    messages = _read_messages(spark, data_dir)
    reports = _read_reports(spark, data_dir)
    model = load_registered_model(spark, data_dir, "current")
    return samples.evaluate_confirmed(messages, reports, model, _SITE)


def site_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a threshold per site, using the global one for sites with too few confirmed samples."""
    model = load_registered_model(spark, data_dir, "current")
    scored_df = samples.score_latest_with_labels(
        _read_messages(spark, data_dir), _read_reports(spark, data_dir), model
    )
    return thresholds.group_or_global_thresholds(scored_df, _SITE)


def upsert_sample_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert message scores in monthly batches and return the latest score for each sample."""
    model = load_registered_model(spark, data_dir, "current")
    output_dir = new_scratch_path(spark, "samples")
    return deliveries.backfill_by_month(
        _read_messages(spark, data_dir), model, output_dir
    )


def fit_and_score_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model (scaler and network) on the specimens, reload it and score every message."""
    output_dir = new_scratch_path(spark, "fitted")
    train.train_on_raw_features(
        specimen_examples(spark, data_dir), KEY, FEATURES, output_dir
    )
    model = load_model(spark, train.model_path(output_dir))
    messages = _read_messages(spark, data_dir)
    reports = _read_reports(spark, data_dir)
    return write_table(
        samples.predict_with_labels(messages, reports, model), f"{output_dir}/scores"
    )


def retrain_on_failed_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the released model's quality gates monthly, retrain on failure and report releases."""
    messages = _read_messages(spark, data_dir)
    reports = _read_reports(spark, data_dir)
    model = load_registered_model(spark, data_dir, "current")
    output_dir = new_scratch_path(spark, "releases")
    return retrain.retrain_on_failed_gates(messages, reports, model, output_dir)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_samples")


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "diagnosis_reports")
