"""Queries that validate, encode, scale, split and export the labelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from assaynet.functions import labels, vectors
from assaynet.operators import profiling, scaling, splitting
from assaynet.operators.examples import to_examples
from assaynet.plans.prepare import split_and_scale
from assaynet.queries.inputs import FEATURES, KEY, FEATURE_COUNT, labelled_specimens
from assaynet.runtime import repartition_if_small, new_scratch_path
from assaynet.sources import prepared_csv, raw_csv
from assaynet.sources.storage import write_table
from assaynet.sources.tables import GRADE_COUNT, read_table


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each uploaded file's valid training lines and its rejected lines by reason."""
    return raw_csv.audit_files(
        repartition_if_small(read_table(spark, data_dir, "raw_lines"))
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw specimen columns: table shape and missing values per column."""
    specimens = read_table(spark, data_dir, "specimens")
    return profiling.table_overview(specimens.select("id", "diagnosis", *FEATURES))


def drop_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the specimen identifiers, keeping only the label and feature columns."""
    return labelled_specimens(spark, data_dir).select("label", *FEATURES)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each specimen's diagnosis as 0 (benign), 1 (malignant) or null (unknown)."""
    return labelled_specimens(spark, data_dir).select("row_id", "diagnosis", "label")


def one_hot_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each sample's grade as a training target (null for unknown grades)."""
    return read_table(spark, data_dir, "graded_samples").select(
        "row_id", "diagnosis", labels.one_hot("diagnosis", GRADE_COUNT).alias("target")
    )


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class weight used in the training loss for each labelled prepared sample."""
    samples = read_table(spark, data_dir, "prepared_samples").filter(
        col("diagnosis").isin(0, 1)
    )
    return samples.select(
        "row_id", "diagnosis", labels.class_weight("diagnosis").alias("weight")
    )


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the specimens for each diagnosis value that cannot be encoded."""
    return profiling.unmapped_labels(read_table(spark, data_dir, "specimens"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count benign, malignant and unmapped specimens per site and overall."""
    distribution = profiling.class_distribution(
        labelled_specimens(spark, data_dir), ["site_id"]
    )
    return distribution.withColumnRenamed("n_other", "n_unmapped")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's label, ordered feature vector and missing value count."""
    examples = to_examples(
        labelled_specimens(spark, data_dir), FEATURES, "label", finite_only=True
    )
    n_missing = vectors.count_missing("features").alias("n_missing")
    return examples.select("row_id", "label", "features", n_missing)


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's min and max over all specimens and save them for later scoring."""
    specimens = read_table(spark, data_dir, "specimens")
    ranges = scaling.feature_ranges(
        specimens, vectors.assemble_vector(FEATURES), FEATURE_COUNT
    )
    return write_table(ranges, new_scratch_path(spark, "scaler"))


def minmax_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all specimen features to [0, 1]."""
    specimens = read_table(spark, data_dir, "specimens").select("row_id", *FEATURES)
    scaler = scaling.fit_scaler(
        specimens, vectors.assemble_vector(FEATURES), FEATURE_COUNT
    )
    return scaling.scale_columns(specimens, FEATURES, scaler)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled specimens 80/20 with exact sizes, stratified by label."""
    labelled_df = labelled_specimens(spark, data_dir).filter(isnotnull("label"))
    return splitting.stratified_split(labelled_df.select("row_id", "label"), KEY)


def scale_on_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled specimens, then apply a scaler fitted on the training set only."""
    labelled_df = labelled_specimens(spark, data_dir).filter(isnotnull("label"))
    output_dir = new_scratch_path(spark, "prepared")
    scaled_df = split_and_scale(
        labelled_df, KEY, FEATURES, output_dir, fit_on_train=True
    )
    return scaled_df.select("row_id", "label", "split", *FEATURES)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and class balance of the prepared training and validation sets."""
    samples = read_table(spark, data_dir, "prepared_samples")
    return profiling.split_summary(samples.withColumnRenamed("diagnosis", "label"))


def epoch_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training rows deterministically for each of the first three epochs."""
    samples = read_table(spark, data_dir, "prepared_samples")
    return splitting.shuffle_per_epoch(
        samples.filter(col("split") == splitting.TRAIN), KEY, epochs=3
    )


def write_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prepared splits as CSV and compute column totals from the written files.

    The export runs twice so that the totals also verify that a rerun overwrites the earlier files.
    """
    samples = read_table(spark, data_dir, "prepared_samples")
    output_dir = new_scratch_path(spark, "splits")
    for _ in range(2):
        prepared_csv.write_splits(samples, FEATURES, output_dir)
    reloaded_df = prepared_csv.read_splits(spark, output_dir, FEATURES)
    return profiling.column_totals(
        reloaded_df, [prepared_csv.LABEL_COLUMN, *FEATURES], ["split"]
    )
