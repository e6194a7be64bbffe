"""Train and save a single model from prepared files or a table.

All jobs in this module use the same output layout:

``model``     the checkpoint, or the final parameters if the run has no checkpoint
``history``   one row per epoch
``unusable``  quarantined rows, each with a rejection reason
``journal``   per-epoch progress, used to resume an interrupted job on a rerun
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from assaynet import defaults
from assaynet.model import Classifier, Run, Scaler, TrainingSettings
from assaynet.model.settings import DEFAULT_SETTINGS
from assaynet.operators import row_by_row, training
from assaynet.operators.examples import (
    to_examples,
    filter_invalid_examples,
    filter_valid_examples,
)
from assaynet.operators.groups import with_row_key
from assaynet.operators.scaling import fit_scaler
from assaynet.operators.shards import ShardedDataset, sharded
from assaynet.operators.splitting import TRAIN, VALID, stratified_split
from assaynet.runtime import cached
from assaynet.sources.model_store import save_model
from assaynet.sources.prepared_csv import read_prepared_csv
from assaynet.sources.storage import write_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The saved model, the stored history, and the number of quarantined rows."""

    model: Classifier
    history: DataFrame
    n_unusable: int


def model_path(output_path: str) -> str:
    """Return the path where a training job saves its model."""
    return f"{output_path}/model"


def train_from_files(
    spark: SparkSession,
    train_path: str,
    valid_path: str,
    output_path: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    *,
    classes: int = 2,
    scaler: Scaler | None = None,
    exact: bool = False,
) -> TrainingResult:
    """Train a new network on prepared CSV files, inferring the feature count from the header.

    ``scaler`` is the scaler used to prepare the files. It is not applied here, only saved with the
    model so that it can later score raw features. Set ``exact`` to use :func:`train_row_by_row`.
    """
    train_df, features = read_prepared_csv(spark, train_path)
    validation_df, validation_features = read_prepared_csv(spark, valid_path)
    if set(validation_features) != set(features):
        raise ValueError(
            f"the splits have different features: {features} and {validation_features}"
        )
    train_examples, validation_examples = (
        to_examples(df, features).select(lit(split).alias("split"), "label", "features")
        for df, split in ((train_df, TRAIN), (validation_df, VALID))
    )
    run = Run.fresh(settings, len(features), classes)
    with ExitStack() as stack:
        # Cache the parsed files only until the shards are materialized.
        with cached(train_examples.union(validation_examples)) as examples:
            if exact:
                keyed_df = with_row_key(examples)
                return train_row_by_row(
                    keyed_df, run, features, output_path, ["row_key"], scaler
                )[0]
            n_invalid = _quarantine_invalid_examples(examples, classes, output_path)
            shard_context = sharded(
                filter_valid_examples(examples, classes),
                len(features),
                settings=settings,
            )
            shards = stack.enter_context(shard_context)
            shards.packed.count()
        return TrainingResult(
            *_train_and_save(shards, run, features, output_path, scaler), n_invalid
        )


def train_on_raw_features(
    examples: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    output_path: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    *,
    classes: int = 2,
    valid_share: float = defaults.VALIDATION_FRACTION,
) -> TrainingResult:
    """Split unscaled examples, then fit a scaler and a network and save them as one model."""
    n_invalid = _quarantine_invalid_examples(examples, classes, output_path)
    split_df = stratified_split(
        filter_valid_examples(examples, classes), key, valid_share, settings.seed
    )
    scaler = fit_scaler(split_df, "features", len(features))
    run = Run.fresh(settings, len(features), classes, scaler=scaler)
    with sharded(split_df, len(features), key, settings=run.settings) as shards:
        return TrainingResult(
            *_train_and_save(shards, run, features, output_path, scaler), n_invalid
        )


def train_on_examples(
    examples: DataFrame,
    run: Run,
    features: Sequence[str],
    output_path: str,
    key: Sequence[str] = (),
    prepared_scaler: Scaler | None = None,
) -> TrainingResult:
    """Train on examples that already have a ``split`` column. The run may start from any network.

    ``prepared_scaler`` is the scaler to save with the model if the examples are already scaled.
    """
    classes = run.network.classes
    n_invalid = _quarantine_invalid_examples(examples, classes, output_path)
    df = filter_valid_examples(examples, classes)
    scaler = run.scaler or prepared_scaler
    with sharded(df, len(features), key, settings=run.settings) as shards:
        return TrainingResult(
            *_train_and_save(shards, run, features, output_path, scaler), n_invalid
        )


def train_row_by_row(
    examples: DataFrame,
    run: Run,
    features: Sequence[str],
    output_path: str,
    key: Sequence[str],
    prepared_scaler: Scaler | None = None,
) -> tuple[TrainingResult, DataFrame]:
    """Train like :func:`train_on_examples`, but sequentially, updating parameters after every row.

    Instead of a journal, writes and returns ``turns``, which records each row's position and score
    in every epoch. Adding executors does not speed it up.
    """
    classes = run.network.classes
    run.network.require_inputs(len(features))
    n_invalid = _quarantine_invalid_examples(examples, classes, output_path)
    run, steps_df = row_by_row.train(
        filter_valid_examples(examples, classes), run, key, f"{output_path}/turns"
    )
    artifacts = _save(
        examples.sparkSession, run, features, output_path, run.scaler or prepared_scaler
    )
    return TrainingResult(*artifacts, n_invalid), steps_df


def _quarantine_invalid_examples(
    examples: DataFrame, classes: int, output_path: str
) -> int:
    """Write invalid examples to ``unusable`` and return their count."""
    count = write_table(
        filter_invalid_examples(examples, classes), f"{output_path}/unusable"
    ).count()
    _log.info("set aside %d unusable rows in %s", count, output_path)
    return count


def _train_and_save(
    shards: ShardedDataset,
    run: Run,
    features: Sequence[str],
    output_path: str,
    scaler: Scaler | None,
) -> tuple[Classifier, DataFrame]:
    [run] = training.train(shards, [run], f"{output_path}/journal")
    return _save(shards.packed.sparkSession, run, features, output_path, scaler)


def _save(
    spark: SparkSession,
    run: Run,
    features: Sequence[str],
    output_path: str,
    scaler: Scaler | None,
) -> tuple[Classifier, DataFrame]:
    model = replace(run.model, scaler=scaler, feature_names=tuple(features))
    save_model(spark, model, model_path(output_path))
    return model, write_table(
        training.history_table(spark, [run]), f"{output_path}/history"
    )
