"""End-to-end pipeline from raw uploads to a trained model, scaler and recommended threshold."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from assaynet import defaults
from assaynet.model import TrainingSettings
from assaynet.model.settings import DEFAULT_SETTINGS
from assaynet.operators.splitting import TRAIN, VALID
from assaynet.plans import evaluate, prepare, train
from assaynet.sources.model_store import load_model, save_model
from assaynet.sources.prepared_csv import split_path
from assaynet.sources.storage import read_small_table, write_small_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """The final model's path, with its stored training history and threshold sweep."""

    model_path: str
    history: DataFrame
    sweep: DataFrame


def prepare_train_tune(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    feature_count: int = defaults.FEATURE_COUNT,
    valid_share: float = defaults.VALIDATION_FRACTION,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    candidates: Sequence[float] = defaults.THRESHOLDS,
) -> Release:
    """Run preparation, training and tuning, writing to ``prepared``, ``trained`` and ``tuned``.

    The trained model is saved to ``model`` with its recommended threshold. Each stage reads the
    previous stage's output without modifying it. A rerun skips stages that have already completed
    with the same input files and settings.
    """
    prepared_dir = f"{output_path}/prepared"
    trained_dir = f"{output_path}/trained"
    tuned_dir = f"{output_path}/tuned"
    train_path = split_path(prepared_dir, TRAIN)
    valid_path = split_path(prepared_dir, VALID)
    untuned_model_path = train.model_path(trained_dir)
    final_model_path = train.model_path(output_path)

    def prepare_files() -> None:
        prepare.prepare_dataset(
            spark,
            input_path,
            prepared_dir,
            feature_count,
            valid_share,
            settings.seed,
            allow_missing=False,
        )

    def train_network() -> None:
        scaler = prepare.load_prepared_scaler(spark, prepared_dir)
        train.train_from_files(
            spark, train_path, valid_path, trained_dir, settings, scaler=scaler
        )

    def tune_threshold() -> None:
        tuning = evaluate.tune_model(
            spark, untuned_model_path, valid_path, tuned_dir, candidates
        )
        model = replace(
            load_model(spark, untuned_model_path), threshold=tuning.evaluation.threshold
        )
        save_model(spark, model, final_model_path)

    fingerprint = _file_listing_digest(spark, input_path)
    for stage, stage_params in (
        (prepare_files, (feature_count, valid_share, settings.seed)),
        (train_network, settings),
        (tune_threshold, tuple(candidates)),
    ):
        fingerprint = hashlib.sha256(
            repr((fingerprint, stage_params)).encode()
        ).hexdigest()
        _run_unless_finished(spark, stage, fingerprint, f"{output_path}/stages")
    return Release(
        final_model_path,
        spark.read.parquet(f"{trained_dir}/history"),
        spark.read.parquet(f"{tuned_dir}/sweep"),
    )


def _file_listing_digest(spark: SparkSession, path: str) -> str:
    """Hash file metadata to detect added, removed or rewritten files without reading their content."""
    files_df = spark.read.format("binaryFile").load(path)
    summary_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return repr(tuple(summary_df.first()))


def _run_unless_finished(
    spark: SparkSession, stage: Callable[[], None], fingerprint: str, marker_dir: str
) -> None:
    """Run a stage unless its marker matches ``fingerprint``. The marker is empty during the run."""
    marker_path = f"{marker_dir}/{stage.__name__}.parquet"
    success_marker = pa.table({"basis": [fingerprint]})
    if read_small_table(spark, marker_path) == success_marker:
        _log.info("%s has already finished", stage.__name__)
        return
    write_small_table(spark, success_marker.slice(0, 0), marker_path)
    stage()
    write_small_table(spark, success_marker, marker_path)
