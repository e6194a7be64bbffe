"""Batch and streaming inference. Incomplete or non-finite feature vectors get a null score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, get, lit, posexplode, sqrt

from assaynet import defaults
from assaynet.functions.decisions import threshold_decision
from assaynet.functions.scalars import ColumnOrName
from assaynet.model import Classifier, ModelError
from assaynet.operators.batches import map_vectors
from assaynet.operators.splitting import stratified_sample
from assaynet.runtime import with_optimizer_barrier

# The standard error of a proportion is at most 0.5 / sqrt(n); the margin is five times that.
_MARGIN_FACTOR = 2.5


def probabilities(model: Classifier, features: ColumnOrName = "features") -> Column:
    """Return an array with one probability per class."""
    return map_vectors(model.probabilities, features, model.network.inputs)


def scores(models: Sequence[Classifier], features: ColumnOrName = "features") -> Column:
    """Return each model's class 1 probability, serializing the rows to Python only once."""

    def predict_batch(batch: np.ndarray) -> np.ndarray:
        return np.column_stack([model.probabilities(batch)[:, 1] for model in models])

    return map_vectors(predict_batch, features, _common_input_width(models))


def score(model: Classifier, features: ColumnOrName = "features") -> Column:
    """Return the class 1 probability."""
    return scores([model], features)[0]


def score_with_routing(
    models: Sequence[Classifier],
    route: ColumnOrName,
    features: ColumnOrName = "features",
) -> Column:
    """Return the class 1 probability from the model indexed by each row's ``route``."""

    def predict_batch(batch: np.ndarray, routes: np.ndarray) -> np.ndarray:
        result = np.full((len(batch), 1), np.nan)
        for index, model in enumerate(models):
            result[routes == index, 0] = model.probabilities(batch[routes == index])[
                :, 1
            ]
        return result

    return map_vectors(predict_batch, features, _common_input_width(models), route)[0]


def predict(df: DataFrame, model: Classifier) -> DataFrame:
    """Add ``score`` and ``prediction`` columns, using the model's decision threshold."""
    scored_df = df.withColumn("score", with_optimizer_barrier(score(model)))
    return scored_df.withColumn(
        "prediction", threshold_decision("score", model.threshold)
    )


def score_with_models(
    df: DataFrame, models: Mapping[object, Classifier], key_col: str
) -> DataFrame:
    """Return one row per input row and model, with ``score`` and the model's key in ``key_col``."""
    passthrough_cols = [column for column in df.columns if column != "features"]
    exploded_scores = posexplode(scores(list(models.values()))).alias("_model", "score")
    return df.select(*passthrough_cols, exploded_scores).select(
        get(lit(list(models)), "_model").alias(key_col), *passthrough_cols, "score"
    )


def class_probabilities(
    df: DataFrame, models: Mapping[str, Classifier], key: Sequence[str]
) -> DataFrame:
    """Return one row per model, key and class. Models may differ in depth and number of classes."""
    classifiers = list(models.values())
    model_names = [
        name for name, model in models.items() for _ in range(model.network.classes)
    ]
    class_indices = [
        index for model in classifiers for index in range(model.network.classes)
    ]

    def predict_batch(batch: np.ndarray) -> np.ndarray:
        return np.hstack([model.probabilities(batch) for model in classifiers])

    outputs = map_vectors(predict_batch, "features", _common_input_width(classifiers))
    return df.select(*key, posexplode(outputs).alias("pos", "probability")).select(
        get(lit(model_names), "pos").alias("model_name"),
        *key,
        get(lit(class_indices), "pos").alias("class_index"),
        "probability",
    )


def estimate_class_recall(
    examples: DataFrame,
    model: Classifier,
    key: Sequence[str],
    fraction: float,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Estimate per-class recall by scoring only a ``fraction`` of each class.

    ``rate`` is the specificity for class 0 and the sensitivity for class 1. ``margin`` bounds its
    sampling error at five standard errors.
    """
    predictions_df = predict(stratified_sample(examples, key, fraction, seed), model)
    counts_df = predictions_df.groupBy("label", col("class_rows").alias("n_rows")).agg(
        count("*").alias("n_sampled"),
        count_if(col("prediction") == col("label")).alias("n_correct"),
    )
    return counts_df.withColumns(
        {
            "rate": col("n_correct") / col("n_sampled"),
            "margin": _MARGIN_FACTOR / sqrt("n_sampled"),
        }
    )


def _common_input_width(models: Sequence[Classifier]) -> int:
    widths = {model.network.inputs for model in models}
    if len(widths) != 1:
        raise ModelError(
            f"models that score together need one input width, not {sorted(widths)}"
        )
    return widths.pop()
