"""Evaluate a saved binary classifier on prepared files at a given or tuned threshold.

Both jobs write:

``predictions``      each row's file position, label, score, prediction and outcome
``report``           the threshold with its counts, rates, loss and quality gates
``preview``          the first predictions in file order, summarized in ``preview_summary``
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from assaynet import defaults
from assaynet.functions import metrics
from assaynet.model import Classifier, ModelError
from assaynet.operators import evaluation, scoring, thresholds
from assaynet.operators.examples import to_examples
from assaynet.runtime import cached
from assaynet.sources.model_store import load_model
from assaynet.sources.prepared_csv import file_position, read_prepared_csv
from assaynet.sources.storage import write_table


@dataclass(frozen=True)
class Evaluation:
    """The stored results of an evaluation at one threshold."""

    threshold: float
    predictions: DataFrame
    report: DataFrame
    preview: DataFrame
    preview_summary: DataFrame


@dataclass(frozen=True)
class TuningResult:
    """The stored sweep (one row per candidate) and the evaluation at the recommended threshold."""

    sweep: DataFrame
    evaluation: Evaluation


def evaluate_model(
    spark: SparkSession,
    model_path: str,
    data_path: str,
    output_path: str,
    threshold: float | None = None,
    preview_size: int = defaults.PREVIEW_SIZE,
) -> Evaluation:
    """Evaluate the model at ``threshold``, which defaults to the model's saved threshold."""
    model = load_model(spark, model_path)
    threshold = model.threshold if threshold is None else threshold
    return _evaluate(
        _score_files(spark, model, data_path), threshold, preview_size, output_path
    )


def tune_model(
    spark: SparkSession,
    model_path: str,
    data_path: str,
    output_path: str,
    candidates: Sequence[float] = defaults.THRESHOLDS,
    preview_size: int = defaults.PREVIEW_SIZE,
) -> TuningResult:
    """Sweep the candidate thresholds, write the results to ``sweep``, and evaluate at the best one.

    Rows are scored only once. If the fallback threshold is recommended and is not among the
    candidates, ``is_best`` is false for every row.
    """
    with cached(
        _score_files(spark, load_model(spark, model_path), data_path)
    ) as scored_df:
        sweep_df = spark.createDataFrame(
            thresholds.sweep(scored_df, thresholds=candidates).toArrow()
        )
        best_threshold = thresholds.select_best_threshold(sweep_df.collect())
        best_pos = (
            list(candidates).index(best_threshold)
            if best_threshold in candidates
            else None
        )
        flagged_df = sweep_df.coalesce(1).withColumn(
            "is_best", col("pos").eqNullSafe(best_pos)
        )
        return TuningResult(
            write_table(flagged_df, f"{output_path}/sweep"),
            _evaluate(scored_df, best_threshold, preview_size, output_path),
        )


def _score_files(spark: SparkSession, model: Classifier, path: str) -> DataFrame:
    """Score prepared files, skipping the model's scaler because they are already scaled.

    Features are matched by name if the names match the model's, and by position otherwise.
    """
    prepared_df, features = read_prepared_csv(spark, path)
    model.network.require_inputs(len(features))
    if model.network.classes != 2:
        raise ModelError(
            f"thresholds need a binary model, not a {model.network.architecture}"
        )
    if set(model.feature_names or ()) == set(features):
        features = model.feature_names
    examples = to_examples(
        prepared_df.withColumn("_position", file_position()), features
    )
    score = scoring.score(Classifier(model.network))
    return examples.select(
        col("_position").alias("position"), "label", score.alias("score")
    )


def _evaluate(
    scored_df: DataFrame, threshold: float, preview_size: int, path: str
) -> Evaluation:
    predictions_df = write_table(
        evaluation.tag_outcomes(scored_df, threshold), f"{path}/predictions"
    )
    report_df = evaluation.evaluation_report(predictions_df, threshold=threshold)
    report_df = report_df.select(lit(float(threshold)).alias("threshold"), "*")
    preview_df = evaluation.preview(
        predictions_df, ["position"], size=preview_size, threshold=threshold
    )
    preview_df = write_table(preview_df, f"{path}/preview")
    return Evaluation(
        threshold,
        predictions_df,
        write_table(
            report_df.withColumns(metrics.quality_gate_flags()), f"{path}/report"
        ),
        preview_df,
        write_table(
            evaluation.summarize_preview(preview_df), f"{path}/preview_summary"
        ),
    )
