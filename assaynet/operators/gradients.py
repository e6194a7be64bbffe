"""Exact full-batch gradients and gradient descent for the class-weighted loss."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first

from assaynet import defaults
from assaynet.model import Network, learning
from assaynet.model.run import TRAIN_PART, VALID_PART
from assaynet.operators.batches import as_matrix, summarise_partitions
from assaynet.operators.examples import filter_valid_examples
from assaynet.operators.shards import Shard, ShardedDataset

_PARAMETER_KEY = ["layer", "src", "dst"]
_DESCENT_HISTORY_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        **dict.fromkeys(["train_loss", "val_loss", "val_acc"], pa.float64()),
    }
)


def loss_gradients(
    examples_df: DataFrame,
    network: Network,
    class_weight: float = defaults.CLASS_WEIGHT,
) -> DataFrame:
    """Return each parameter's ``value`` and its loss ``gradient`` summed over all valid examples.

    Gradients are pre-aggregated per partition, so only one vector per task is shuffled.
    """

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        gradient_sum = np.zeros_like(network.values)
        for batch in batches:
            features = as_matrix(batch["features"], network.inputs)
            gradient_sum += learning.gradient(
                network, features, batch["label"].to_numpy(), class_weight
            )
        return network.to_arrow().append_column("gradient", [gradient_sum])

    input_df = filter_valid_examples(examples_df, network.classes).select(
        "features", "label"
    )
    return (
        summarise_partitions(input_df, sum_gradients)
        .groupBy(*_PARAMETER_KEY)
        .agg(first("value").alias("value"), F.sum("gradient").alias("gradient"))
    )


def gradient_step(
    examples_df: DataFrame,
    network: Network,
    learning_rate: float = defaults.LEARNING_RATE,
    class_weight: float = defaults.CLASS_WEIGHT,
) -> DataFrame:
    """Return parameters before and after one descent step on the summed (not mean) gradient."""
    return loss_gradients(examples_df, network, class_weight).select(
        *_PARAMETER_KEY,
        col("value").alias("old_value"),
        (col("value") - learning_rate * col("gradient")).alias("new_value"),
    )


def full_batch_descent(
    shards: ShardedDataset,
    network: Network,
    steps: int,
    step_size: float,
    class_weight: float = defaults.CLASS_WEIGHT,
) -> tuple[Network, DataFrame]:
    """Run ``steps`` iterations of full-batch gradient descent on the mean training loss.

    Returns the final network and the history of unclipped losses for steps 0 to ``steps``. Each
    step computes the metrics and the gradient in a single pass. An empty split has null metrics.
    """
    n_train = shards.rows.get(TRAIN_PART, 0)
    n_valid = shards.rows.get(VALID_PART, 0)
    history = [{"step": step} for step in range(steps + 1)]
    for entry in history if shards.rows else ():
        shard_func = partial(_compute_metrics_and_gradient, network, class_weight)
        (train_loss, val_loss, n_correct), gradient = shards.total(
            shard_func, len(network.values)
        )
        if n_valid:
            entry.update(val_loss=val_loss / n_valid, val_acc=n_correct / n_valid)
        if n_train:
            entry.update(train_loss=train_loss / n_train)
            if entry["step"] < steps:
                network = network.with_values(
                    network.values - step_size * gradient / n_train
                )
    return network, shards.packed.sparkSession.createDataFrame(
        pa.Table.from_pylist(history, _DESCENT_HISTORY_SCHEMA)
    )


def _compute_metrics_and_gradient(
    network: Network, class_weight: float, shard: Shard
) -> list[np.ndarray]:
    train_mask = shard.parts == TRAIN_PART
    val_mask = shard.parts == VALID_PART
    logits, probabilities = network.propagate(shard.features)[-1]
    losses = learning.unclipped_losses(logits, shard.labels)
    weighted_losses = losses * learning.row_weights(shard.labels, class_weight)
    is_correct = probabilities.argmax(axis=1) == shard.labels
    gradient = learning.gradient(
        network, shard.features[train_mask], shard.labels[train_mask], class_weight
    )
    return [
        np.array(
            [
                weighted_losses[train_mask].sum(),
                losses[val_mask].sum(),
                is_correct[val_mask].sum(),
            ]
        ),
        gradient,
    ]
