"""Schemas and batch and streaming readers for the laboratory's Parquet tables.

``raw_lines``          uploaded CSV files, one row per line of text
``specimens``          typed, unscaled features with their raw diagnosis
``prepared_samples``   scaled features with an encoded label and a split assignment
``graded_samples``     prepared samples for a test with fewer features and four grades
``model_params``       networks in the model registry, one row per parameter
``model_scalers``      scaler feature ranges for those networks
``training_runs``      past runs with their settings and stopping limits; null means the default
``epoch_log``          per-epoch metrics of those runs
``score_log``          scores from deployed runs, with the ground-truth label
``class_outputs``      logged logits or probabilities of networks with any number of classes
``incoming_samples``   incoming unlabelled measurements
``diagnosis_reports``  confirmed diagnoses that arrive later for those samples

Timestamps are UTC, stored without a time zone. Logs may contain late rows and exact duplicates.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from assaynet import defaults

# The grading test uses fewer features and classifies samples into four grades.
GRADED_FEATURE_COUNT = 12
GRADE_COUNT = 4

_FEATURE_NAME_PATTERN = re.compile(r"feature_\d+")


def feature_names(count: int = defaults.FEATURE_COUNT) -> list[str]:
    """Return the column names ``feature_0`` to ``feature_<count - 1>``."""
    return [f"feature_{index}" for index in range(count)]


def feature_fields(count: int) -> str:
    """Return the DDL schema fragment for the feature columns."""
    return ", ".join(f"{name} double" for name in feature_names(count))


SCHEMAS = {
    "raw_lines": "line_id bigint, file_name string, landed_at timestamp_ntz, line string",
    "specimens": (
        "row_id bigint, id bigint, site_id bigint, diagnosis string, "
        + feature_fields(defaults.FEATURE_COUNT)
    ),
    "prepared_samples": (
        "row_id bigint, site_id bigint, split string, diagnosis int, "
        + feature_fields(defaults.FEATURE_COUNT)
    ),
    "graded_samples": (
        "row_id bigint, split string, diagnosis int, "
        + feature_fields(GRADED_FEATURE_COUNT)
    ),
    "model_params": "model_name string, layer int, src int, dst int, value double",
    "model_scalers": "model_name string, pos int, lo double, hi double",
    "training_runs": (
        "run_id bigint, experiment string, started_at timestamp_ntz, hidden_layers array<int>, "
        "epochs int, learning_rate double, class_weight double, patience int, "
        "min_improvement double, min_epochs int, performance_threshold double, "
        "excellence_threshold double, max_tiny_improvements int, absolute_max_epochs int"
    ),
    "epoch_log": (
        "run_id bigint, epoch int, train_loss double, val_loss double, train_acc double, "
        "val_acc double, logged_at timestamp_ntz"
    ),
    "score_log": (
        "sample_id bigint, run_id bigint, site_id bigint, scored_at timestamp_ntz, label int, "
        "score double"
    ),
    "class_outputs": (
        "output_id bigint, network_id bigint, label int, logits array<double>, "
        "probabilities array<double>"
    ),
    "incoming_samples": (
        "message_id bigint, sample_id bigint, site_id bigint, measured_at timestamp_ntz, "
        "received_at timestamp_ntz, features array<double>"
    ),
    "diagnosis_reports": (
        "report_id bigint, sample_id bigint, reported_at timestamp_ntz, diagnosis string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_with_inferred_features(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, list[str]]:
    """Read a table using schema inference and return it with its ordered feature column names."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    feature_cols = feature_names(
        sum(bool(_FEATURE_NAME_PATTERN.fullmatch(column)) for column in df.columns)
    )
    if not feature_cols or not set(feature_cols) <= set(df.columns):
        raise ValueError(
            f"{table_name} needs features numbered from 0, but has {df.columns}"
        )
    return df, feature_cols


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
