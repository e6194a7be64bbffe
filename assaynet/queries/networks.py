"""Persistence, scoring, inspection and gradient queries for networks in the model registry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from assaynet.model import Classifier
from assaynet.operators import (
    gradients,
    importance,
    inspection,
    multiclass,
    registry,
    scoring,
)
from assaynet.operators.examples import filter_valid_examples
from assaynet.operators.splitting import TRAIN, VALID
from assaynet.queries.inputs import (
    FEATURES,
    KEY,
    FEATURE_COUNT,
    prepared_examples,
    load_validated_network,
)
from assaynet.runtime import new_scratch_path
from assaynet.sources import model_registry, model_store
from assaynet.sources.storage import write_table
from assaynet.sources.tables import read_table


def read_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred architecture and validation status of each stored model."""
    return registry.describe_models(read_table(spark, data_dir, "model_params")).drop(
        "sizes"
    )


def write_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save three models of different depths with their scalers and return the reloaded values.

    A wider model is written to each path first to verify that overwriting leaves no stale data.
    """
    output_dir = new_scratch_path(spark, "models")
    model_paths = {
        name: f"{output_dir}/{name}" for name in ("compact", "current", "candidate")
    }
    wide_model_exports = [("broad", path) for path in model_paths.values()]
    model_registry.export_models(
        spark, data_dir, [*wide_model_exports, *model_paths.items()]
    )
    model_dfs = (
        model_store.read_model_values(spark, path).select(
            lit(name).alias("model_name"), "*"
        )
        for name, path in model_paths.items()
    )
    return reduce(DataFrame.union, model_dfs)


def dense_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current network's first-layer pre-activations for each prepared sample."""
    pre_activations = inspection.affine(
        load_validated_network(spark, data_dir, "current"), layer=0
    )
    exploded_units = posexplode(pre_activations).alias("unit", "z")
    return prepared_examples(spark, data_dir).select("row_id", exploded_units)


def network_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prepared sample's class probabilities with three network architectures."""
    params_df = read_table(spark, data_dir, "model_params")
    networks = model_registry.load_networks(
        params_df, ["compact", "candidate", "three_grades"]
    )
    for network in networks.values():
        network.require_inputs(FEATURE_COUNT)
    models = {name: Classifier(network) for name, network in networks.items()}
    return scoring.class_probabilities(prepared_examples(spark, data_dir), models, KEY)


def network_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the current network's per-unit activations for each validation row."""
    network = load_validated_network(spark, data_dir, "current")
    return inspection.trace_activations(
        prepared_examples(spark, data_dir, VALID), network, KEY
    )


def hidden_unit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the candidate network on the training set to find dead or rarely active units."""
    network = load_validated_network(spark, data_dir, "candidate")
    return inspection.hidden_unit_activity(
        prepared_examples(spark, data_dir, TRAIN), network
    )


def network_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient of the current network's class-weighted loss on the training set."""
    network = load_validated_network(spark, data_dir, "current")
    examples = prepared_examples(spark, data_dir, TRAIN)
    return gradients.loss_gradients(examples, network).drop("value")


def gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one full-batch gradient step to the candidate network and save it as a new model."""
    network = load_validated_network(spark, data_dir, "candidate")
    output_dir = new_scratch_path(spark, "step")
    updates_df = gradients.gradient_step(
        prepared_examples(spark, data_dir, TRAIN), network
    )
    updates_df = write_table(updates_df, f"{output_dir}/step")
    updated_network = model_store.load_network(
        updates_df.withColumnRenamed("new_value", "value")
    )
    model_store.save_model(
        spark, Classifier(updated_network, None, tuple(FEATURES)), f"{output_dir}/model"
    )
    return updates_df


def validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current network's unweighted loss and accuracy on each split."""
    model = Classifier(load_validated_network(spark, data_dir, "current"))
    examples = filter_valid_examples(prepared_examples(spark, data_dir))
    scored_df = examples.withColumn("probabilities", scoring.probabilities(model))
    return multiclass.loss_and_accuracy(scored_df, ["split"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the increase in the current model's loss when each one is ablated."""
    model = Classifier(load_validated_network(spark, data_dir, "current"))
    train_df, val_df = (
        filter_valid_examples(prepared_examples(spark, data_dir, split))
        for split in (TRAIN, VALID)
    )
    return importance.feature_importance(train_df, val_df, model)


def sampled_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current network's sensitivity and specificity from a 10% stratified sample."""
    model = Classifier(load_validated_network(spark, data_dir, "current"))
    recall_df = scoring.estimate_class_recall(
        filter_valid_examples(prepared_examples(spark, data_dir)), model, KEY, 0.1
    )
    return recall_df.withColumnRenamed("label", "diagnosis")


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all usable binary models on the validation set.

    Also writes a ``screening`` table with the reason each skipped model was excluded.
    """
    params_df = read_table(spark, data_dir, "model_params")
    screening_df = registry.validate_models(params_df, FEATURE_COUNT)
    screening_df = write_table(screening_df, new_scratch_path(spark, "screening"))
    return registry.rank_models(
        params_df, screening_df, prepared_examples(spark, data_dir, VALID)
    )
