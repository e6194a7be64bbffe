"""Shared query inputs: labelled examples and validated networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaynet.functions.labels import encode_label
from assaynet.model import Network
from assaynet.operators.examples import to_examples
from assaynet.sources.model_registry import load_registered_network
from assaynet.sources.tables import feature_names, read_table

FEATURES = feature_names()
FEATURE_COUNT = len(FEATURES)
KEY = ["row_id"]


def labelled_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide, unscaled specimens table and add ``label`` (null for unknown diagnoses)."""
    return read_table(spark, data_dir, "specimens").withColumn(
        "label", encode_label("diagnosis")
    )


def specimen_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens with their feature columns assembled into a vector."""
    return to_examples(labelled_specimens(spark, data_dir), FEATURES, "label")


def prepared_examples(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Return the scaled samples as examples, optionally filtered to one split."""
    examples = to_examples(read_table(spark, data_dir, "prepared_samples"), FEATURES)
    return examples.filter(col("split") == split) if split else examples


def load_validated_network(
    spark: SparkSession, data_dir: str, model_name: str
) -> Network:
    """Load a registered network, raising if its input size does not match the feature count."""
    network = load_registered_network(spark, data_dir, model_name)
    network.require_inputs(FEATURE_COUNT)
    return network
