"""Train a network incrementally on a stream of labelled rows, using each row exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from assaynet.model import Classifier, Run, TrainingSettings
from assaynet.model.run import TRAIN_PART
from assaynet.operators.examples import filter_valid_examples
from assaynet.operators.shards import sharded
from assaynet.operators.training import train_one_epoch
from assaynet.sources.model_store import load_model, save_model
from assaynet.sources.storage import (
    read_small_table,
    list_path_numbers,
    write_small_table,
)
from assaynet.streaming.launch import start

SINGLE_EPOCH_SETTINGS = TrainingSettings(epochs=1, stopping=None)


class OnlineModel(NamedTuple):
    """A model and the number of streamed rows it has been trained on."""

    model: Classifier
    n_learned: int


def train_online(
    examples_df: DataFrame,
    initial_model: Classifier,
    output_path: str,
    key_cols: Sequence[str] = (),
    settings: TrainingSettings = SINGLE_EPOCH_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Train on each micro-batch's valid rows and save the model to ``models/batch=<n>``.

    Each batch starts from the previous batch's model, so retries are idempotent: a batch retried
    after a failure produces the same model instead of training on its rows twice.
    """

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous = (
            _load_batch_model(spark, output_path, batch_id - 1)
            if batch_id
            else OnlineModel(initial_model, 0)
        )
        if previous is None:
            raise RuntimeError(
                f"the model of batch {batch_id - 1} is missing from {output_path}"
            )
        model = previous.model
        network = previous.model.network
        valid_df = filter_valid_examples(batch_df, network.classes)
        with sharded(
            valid_df, network.inputs, key_cols, lit(TRAIN_PART), settings
        ) as shards:
            if shards.rows:
                network = train_one_epoch(
                    shards, Run(settings, network, model.scaler), batch_id
                )
        model_path = _batch_model_path(output_path, batch_id)
        save_model(spark, replace(model, network=network), model_path)
        row_count_table = pa.table(
            {"n_learned": [previous.n_learned + sum(shards.rows.values())]}
        )
        write_small_table(spark, row_count_table, f"{model_path}/learned.parquet")

    return start(
        examples_df.writeStream.foreachBatch(train_on_batch), output_path, interval
    )


def load_latest_model(spark: SparkSession, output_path: str) -> OnlineModel | None:
    """Load the latest fully saved model, or return None if no batch has completed."""
    batch_ids = list_path_numbers(spark, _batch_model_path(output_path, ""))
    return next(
        filter(
            None,
            (_load_batch_model(spark, output_path, batch_id) for batch_id in batch_ids),
        ),
        None,
    )


def _load_batch_model(
    spark: SparkSession, output_path: str, batch_id: int
) -> OnlineModel | None:
    """Load a batch's model, or return None if it is missing or incomplete.

    The row count is written last, so it serves as the commit marker.
    """
    model_path = _batch_model_path(output_path, batch_id)
    row_count_table = read_small_table(spark, f"{model_path}/learned.parquet")
    if row_count_table is None:
        return None
    return OnlineModel(
        load_model(spark, model_path), row_count_table["n_learned"][0].as_py()
    )


def _batch_model_path(output_path: str, batch_id: int | str) -> str:
    return f"{output_path}/models/batch={batch_id}"
