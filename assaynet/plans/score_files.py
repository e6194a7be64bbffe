"""Score unscaled measurements from raw CSV lines, with or without a diagnosis."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from assaynet import defaults
from assaynet.model import ModelError
from assaynet.operators import scoring
from assaynet.sources import raw_csv
from assaynet.sources.model_store import load_model


@dataclass(frozen=True)
class LineLayout:
    """Layout of a CSV line: the id, a diagnosis field if ``labelled``, then the feature values."""

    feature_count: int = defaults.FEATURE_COUNT
    labelled: bool = True


@dataclass(frozen=True)
class ScoredFiles:
    """The stored ``scores`` for well-formed lines and ``quarantine`` for malformed lines."""

    scores: DataFrame
    quarantine: DataFrame


def score_raw_csv(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    layout: LineLayout = LineLayout(),
    threshold: float | None = None,
) -> ScoredFiles:
    """Score every line of the headerless files under ``input_path`` in one pass without a shuffle.

    Lines with a missing feature value get no score or prediction. ``threshold`` defaults to the
    model's saved threshold.
    """
    scored_df = _score(
        raw_csv.read_lines(spark, input_path), model_path, layout, threshold
    )
    accepted_df, quarantine_df = raw_csv.write_by_status(
        scored_df, f"{output_path}/lines"
    )
    return ScoredFiles(accepted_df.select("id", "score", "prediction"), quarantine_df)


def score_record(
    spark: SparkSession,
    model_path: str,
    line: str,
    layout: LineLayout = LineLayout(),
    threshold: float | None = None,
) -> Row:
    """Return the id, score and prediction for one line, using the same logic as batch scoring.

    Raises ``ValueError`` if the line is malformed.
    """
    lines_df = spark.range(1, numPartitions=1).select(lit(line).alias("line"))
    [row] = _score(lines_df, model_path, layout, threshold).collect()
    if row.reason:
        raise ValueError(f"the record is malformed: {row.reason}")
    return Row(id=row.id, score=row.score, prediction=row.prediction)


def _score(
    lines_df: DataFrame, model_path: str, layout: LineLayout, threshold: float | None
) -> DataFrame:
    model = load_model(lines_df.sparkSession, model_path)
    model.network.require_inputs(layout.feature_count)
    if model.scaler is None:
        raise ModelError(
            f"the model in {model_path} has no scaler, so it cannot take raw readings"
        )
    model = model if threshold is None else replace(model, threshold=threshold)
    parsed_df = raw_csv.parse_lines(
        lines_df, layout.feature_count, labelled=layout.labelled
    )
    features_df = parsed_df.withColumn(
        "features", when(isnull("reason"), col("features"))
    )
    return scoring.predict(features_df, model).drop("diagnosis", "features")
