"""Exact stochastic gradient descent, with a full reshuffle each epoch and one update per row.

Each update depends on all previous ones, so this cannot run in parallel. It is the reference for
:mod:`assaynet.operators.training`, and suits tables of modest size. Shuffling and evaluation are
still distributed, and each epoch is split into segments of bounded size, so no task holds the whole
table and losing an executor recomputes at most one segment.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from assaynet.model import Classifier, Epoch, Network, Run, learning
from assaynet.operators import multiclass, scoring
from assaynet.operators.batches import as_matrix
from assaynet.operators.finetuning import SEGMENT_ROWS
from assaynet.operators.splitting import TRAIN, VALID, with_shuffle_position
from assaynet.sources.storage import temporary_folder, write_table


def train(
    examples: DataFrame,
    run: Run,
    key_cols: Sequence[str],
    steps_path: str,
    segment_rows: int = SEGMENT_ROWS,
) -> tuple[Run, DataFrame]:
    """Train a new run on usable examples that have a ``split``, ignoring its batch size setting.

    Also writes and returns the SGD steps: for each ``epoch`` and training key, the row's shuffle
    position (``place``) and its ``score`` just before its update.
    """
    spark = examples.sparkSession
    train_df = examples.filter(col("split") == TRAIN).select(
        *key_cols, "label", "features"
    )
    n_train, result_paths = train_df.count(), []
    if not n_train:
        raise ValueError("there are no usable training rows")
    with temporary_folder(spark, "turns") as folder:
        while not run.finished:
            epoch, network, loss = len(run.history), run.network, 0.0
            shuffled = with_shuffle_position(
                train_df.withColumn("epoch", lit(epoch)), key_cols, run.settings.seed
            )
            segmented = shuffled.withColumn(
                "segment", expr(f"int(place div {segment_rows})")
            )
            segmented = segmented.hint("rebalance", "segment")
            with temporary_folder(spark, "segments") as epoch_folder:
                segments = write_table(segmented, f"{epoch_folder}/rows", ["segment"])
                for segment_id in range(math.ceil(n_train / segment_rows)):
                    result_paths.append(f"{folder}/turns-{epoch}-{segment_id}")
                    segment = segments.filter(col("segment") == segment_id)
                    steps = write_table(
                        _train_segment(segment, key_cols, run, network),
                        result_paths[-1],
                    )
                    [(state,)] = (
                        steps.filter("state IS NOT NULL").select("state").collect()
                    )
                    network, loss = (
                        network.with_values(np.array(state[1:])),
                        loss + state[0],
                    )
            epoch_metrics = _compute_epoch_metrics(
                examples, Classifier(network, run.scaler)
            )
            record = Epoch(
                epoch, run.attempt, n_train, train_loss=loss / n_train, **epoch_metrics
            )
            run = run.advanced(network, record)
        all_steps = spark.read.parquet(*result_paths).drop("state")
        return run, write_table(all_steps, steps_path)


def _train_segment(
    segment: DataFrame, key_cols: Sequence[str], run: Run, network: Network
) -> DataFrame:
    """Run SGD over one segment and return a row per step.

    The last row's ``state`` holds the total loss followed by the updated parameters.
    """
    passthrough_cols = ["epoch", *key_cols, "place"]
    settings = replace(run.settings, batch_size=1)

    def run_sgd(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        features = as_matrix(table["features"], network.inputs)
        features = run.scaler.apply(features) if run.scaler else features
        updated_network, loss, probabilities = learning.run_sgd_epoch_with_predictions(
            network, features, table["label"].to_numpy(), settings
        )
        state = pa.array(
            [*[None] * (table.num_rows - 1), np.r_[loss, updated_network.values]]
        )
        scored = table.select(passthrough_cols).append_column(
            "score", pa.array(probabilities[:, 1])
        )
        return scored.append_column("state", state)

    schema = f"{segment.select(*passthrough_cols).schema.toDDL()}, score double, state array<double>"
    return segment.groupBy("segment").applyInArrow(run_sgd, schema)


def _compute_epoch_metrics(
    examples: DataFrame, model: Classifier
) -> dict[str, float | None]:
    scored = examples.select(
        "split", "label", scoring.probabilities(model).alias("probabilities")
    )
    metrics_df = multiclass.loss_and_accuracy(
        scored.filter(col("split").isin(TRAIN, VALID)), ["split"]
    )
    metrics_by_split = {row.split: row for row in metrics_df.collect()}
    val_metrics = metrics_by_split.get(VALID)
    return {
        "n_valid": val_metrics.n_rows if val_metrics else 0,
        "val_loss": val_metrics and val_metrics.loss,
        "train_acc": metrics_by_split[TRAIN].accuracy,
        "val_acc": val_metrics and val_metrics.accuracy,
    }
