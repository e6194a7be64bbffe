"""Activation, residual, prediction and loss queries over logged variable-length output vectors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    isnotnull,
    posexplode,
    size,
    transform,
)

from assaynet.functions import activations, decisions, labels, losses
from assaynet.operators import multiclass
from assaynet.sources.tables import read_table


def sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sigmoid function element-wise to each logit vector."""
    return _elementwise(spark, data_dir, "logits", activations.sigmoid, "activations")


def sigmoid_grad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigmoid derivative with respect to the logit from each logged probability."""
    return _elementwise(
        spark, data_dir, "probabilities", activations.sigmoid_grad, "gradients"
    )


def relu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ReLU element-wise to each logit vector."""
    return _elementwise(spark, data_dir, "logits", activations.relu, "activations")


def relu_grad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ReLU gradient mask for each logit vector."""
    return _elementwise(spark, data_dir, "logits", activations.relu_grad, "gradients")


def clip_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each probability vector away from 0 and 1, as the loss function does."""
    return _elementwise(
        spark, data_dir, "probabilities", losses.clip_probability, "clipped"
    )


def sigmoid_with_grad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logit with its sigmoid activation and gradient."""
    activation = activations.sigmoid("logit")
    gradient = activations.sigmoid_grad(activation)
    return _explode_logits(spark, data_dir).select(
        "output_id", "pos", activation.alias("activation"), gradient.alias("gradient")
    )


def relu_with_grad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logit with its ReLU activation and gradient."""
    activation = activations.relu("logit")
    gradient = activations.relu_grad("logit")
    return _explode_logits(spark, data_dir).select(
        "output_id", "pos", activation.alias("activation"), gradient.alias("gradient")
    )


def softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logit with its softmax probability."""
    probabilities = posexplode(activations.softmax("logits")).alias(
        "pos", "probability"
    )
    return _read_class_outputs(spark, data_dir).select("output_id", probabilities)


def output_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target, weight and weighted residual for each class of each labelled output."""
    n_classes = size("probabilities")
    outputs = multiclass.filter_valid_outputs(
        _read_class_outputs(spark, data_dir)
    ).filter(n_classes > 1)
    per_class = arrays_zip(
        col("probabilities").alias("probability"),
        labels.one_hot("label", n_classes).alias("target"),
        losses.logit_gradient("label", "probabilities").alias("error"),
    )
    return outputs.select(
        "output_id", "label", posexplode(per_class).alias("pos", "c")
    ).select(
        "output_id",
        "pos",
        "c.target",
        labels.class_weight("label").alias("weight"),
        losses.clip_probability("c.probability").alias("clipped"),
        "c.error",
    )


def argmax_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probability vector's most probable class and whether it matches the label."""
    outputs = _read_class_outputs(spark, data_dir).filter(isnotnull("probabilities"))
    prediction = decisions.argmax_decision("probabilities")
    is_correct = prediction == col("label")
    return outputs.select(
        "output_id", prediction.alias("prediction"), is_correct.alias("is_correct")
    )


def categorical_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy loss and accuracy for each network."""
    outputs = multiclass.filter_valid_outputs(_read_class_outputs(spark, data_dir))
    return multiclass.loss_and_accuracy(outputs, ["network_id"])


def multiclass_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sparse confusion matrix for each network."""
    outputs = multiclass.filter_valid_outputs(_read_class_outputs(spark, data_dir))
    return multiclass.sparse_confusion_matrix(outputs, ["network_id"])


def _read_class_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_outputs")


def _explode_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    exploded_logits = posexplode("logits").alias("pos", "logit")
    return _read_class_outputs(spark, data_dir).select("output_id", exploded_logits)


def _elementwise(
    spark: SparkSession,
    data_dir: str,
    vector: str,
    function: Callable[[Column], Column],
    name: str,
) -> DataFrame:
    result_col = transform(vector, lambda element: function(element)).alias(name)
    return (
        _read_class_outputs(spark, data_dir)
        .filter(isnotnull(vector))
        .select("output_id", result_col)
    )
