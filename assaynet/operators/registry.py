"""Validation and ranking of the models in a registry's parameter table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    avg,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    expr,
    isnull,
    sort_array,
    struct,
    when,
)

from assaynet import defaults
from assaynet.functions import metrics
from assaynet.functions.losses import binary_log_loss
from assaynet.functions.scalars import is_finite
from assaynet.model import Classifier
from assaynet.model.network import BIAS_INDEX, MAX_PARAMETERS
from assaynet.operators import scoring, thresholds
from assaynet.operators.examples import filter_valid_examples
from assaynet.operators.groups import top_n_per_group
from assaynet.runtime import collect_bounded
from assaynet.sources.model_registry import load_networks

# Ranking collects the model names to the driver and sorts in one task, so the count is capped.
MAX_COMPARED_MODELS = 1_000_000


def describe_models(parameters: DataFrame) -> DataFrame:
    """Return each model's size, layer ``sizes``, ``architecture`` and ``status`` without loading it.

    The status is the first match among ``incomplete`` (a layer or parameter is missing),
    ``mismatched`` (adjacent layer shapes disagree), ``not_finite``, ``single_output`` and ``ok``.
    """
    layers = parameters.groupBy("model_name", "layer").agg(
        (F.max("src").cast("long") + 1).alias("inputs"),
        (F.max("dst").cast("long") + 1).alias("units"),
        count("*").alias("n_params"),
        count_if((col("src") >= BIAS_INDEX) & (col("dst") >= 0)).alias("n_cells"),
        bool_and(is_finite("value")).alias("is_finite"),
    )
    is_layer_complete = expr(
        "inputs > 0 AND units > 0 AND n_cells = (inputs + 1) * units"
    )
    has_contiguous_layers = (F.min("layer") == 0) & (F.max("layer") == count("*") - 1)
    models = layers.groupBy("model_name").agg(
        count("*").cast("int").alias("n_layers"),
        F.sum("n_params").alias("n_params"),
        (bool_and(is_layer_complete) & has_contiguous_layers).alias("is_complete"),
        bool_and("is_finite").alias("is_finite"),
        sort_array(collect_list(struct("layer", "inputs", "units"))).alias("stack"),
    )
    sizes = array_prepend("stack.units", col("stack.inputs")[0])
    shapes_match = F.slice(sizes, 1, col("n_layers")) == col("stack.inputs")
    valid_sizes = when(col("is_complete") & shapes_match, sizes)
    status = (
        when(~col("is_complete"), "incomplete")
        .when(~shapes_match, "mismatched")
        .when(~col("is_finite"), "not_finite")
        .when(element_at(sizes, -1) == 1, "single_output")
        .otherwise("ok")
    )
    return models.select(
        "model_name",
        "n_layers",
        "n_params",
        valid_sizes.alias("sizes"),
        array_join(valid_sizes.cast("array<string>"), "-").alias("architecture"),
        status.alias("status"),
    )


def validate_models(parameters: DataFrame, width: int) -> DataFrame:
    """Check that each model is a valid binary classifier for ``width`` features.

    ``reason`` holds the rejection reason, or null if the model passes.
    """
    reason = (
        when(col("status") != "ok", col("status"))
        .when(element_at("sizes", 1) != width, "wrong_input_width")
        .when(element_at("sizes", -1) != 2, "not_binary")
    )
    return describe_models(parameters).select(
        "model_name", "n_params", "architecture", reason.alias("reason")
    )


def rank_models(
    parameters: DataFrame,
    validation_results: DataFrame,
    examples: DataFrame,
    candidates: Sequence[float] = defaults.THRESHOLDS,
) -> DataFrame:
    """Rank the models that passed :func:`validate_models`, each at its recommended threshold.

    Models are ordered by objective descending, then loss ascending. They are scored in batches that
    fit the per-task parameter limit, with one pass over the examples per batch.
    """
    valid_models = validation_results.filter(isnull("reason")).select(
        "model_name", "n_params"
    )
    models = collect_bounded(
        valid_models, MAX_COMPARED_MODELS, "the list of models"
    ).to_pylist()
    valid_examples = filter_valid_examples(examples)
    empty_scores = valid_examples.limit(0).selectExpr(
        "'' AS model_name", "label", "0D AS score"
    )
    batches = [
        _score_model_batch(parameters, names, valid_examples)
        for names in _batch_models_by_size(models)
    ]
    scored = reduce(DataFrame.unionByName, batches, empty_scores)
    loss = avg(binary_log_loss("label", "score"))
    best_thresholds = thresholds.recommend_thresholds(
        scored, ["model_name"], candidates, loss=loss
    )
    fallback_values = {"threshold": defaults.FALLBACK_THRESHOLD, "objective": 0.0}
    results = valid_models.join(best_thresholds, "model_name", "left").fillna(
        fallback_values | dict.fromkeys(metrics.CONFUSION_COUNT_COLUMNS, 0)
    )
    ranked = top_n_per_group(
        results, [], [desc("objective"), "loss", "model_name"], len(models)
    )
    return ranked.select(
        "model_name",
        "place",
        "threshold",
        "objective",
        "loss",
        *metrics.CONFUSION_COUNT_COLUMNS,
    )


def _batch_models_by_size(models: list[dict]) -> Iterator[list[str]]:
    """Yield batches of model names whose total parameter count fits the per-task limit."""
    batch, n_params = [], 0
    for model in models:
        if batch and n_params + model["n_params"] > MAX_PARAMETERS:
            yield batch
            batch, n_params = [], 0
        batch.append(model["model_name"])
        n_params += model["n_params"]
    if batch:
        yield batch


def _score_model_batch(
    parameters: DataFrame, names: list[str], examples: DataFrame
) -> DataFrame:
    networks = load_networks(parameters, names)
    models = {name: Classifier(network) for name, network in networks.items()}
    return scoring.score_with_models(
        examples.select("label", "features"), models, "model_name"
    )
