"""Monthly release cycle: evaluate the released model and replace it when it fails a quality gate.

Each month is processed point-in-time, using only the data available at month end. The gates are
checked on samples first confirmed in that month, which no model has seen. If a gate fails, three
candidates are compared: the current model, the current model with a retuned threshold, and a
retrained model with a retuned threshold.

Each sample is assigned to a split by a hash of its id, so the split is stable across months: 60%
for training, 20% for validation (early stopping and threshold tuning) and 20% for testing. The test
split is used only to compare candidates, so none of them benefits from data leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnull, lit, pmod

from assaynet import defaults
from assaynet.functions import metrics
from assaynet.model import Classifier, Run, TrainingSettings
from assaynet.model.run import TRAIN_PART
from assaynet.operators import evaluation, samples, scoring, thresholds, training
from assaynet.operators.shards import sharded
from assaynet.operators.splitting import TRAIN, VALID, draw
from assaynet.sources.model_store import save_model
from assaynet.sources.storage import write_table

_TEST = "test"
_SPLIT_BY_BUCKET = [TRAIN, TRAIN, TRAIN, VALID, _TEST]

# Ordered from least to most disruptive; ties go to the earlier candidate.
_CANDIDATE_NAMES = ("kept", "retuned", "retrained")

_RETRAIN_LOG_SCHEMA = pa.schema(
    {
        "month": pa.date32(),
        "version": pa.int32(),
        "threshold": pa.float64(),
        **dict.fromkeys(["n_rows", *metrics.CONFUSION_COUNT_COLUMNS], pa.int64()),
        **dict.fromkeys(["sensitivity", "specificity"], pa.float64()),
        **dict.fromkeys(["too_many_misses", "low_sensitivity"], pa.bool_()),
        **{f"{name}_objective": pa.float64() for name in _CANDIDATE_NAMES},
        "action": pa.string(),
        "released_version": pa.int32(),
        "released_threshold": pa.float64(),
    }
)


@dataclass(frozen=True)
class ReleasePolicy:
    """Quality gate limits, candidate thresholds and warm-start retraining settings."""

    max_misses: int = defaults.MAX_FALSE_NEGATIVES
    min_sensitivity: float = defaults.MIN_SENSITIVITY
    thresholds: Sequence[float] = defaults.THRESHOLDS
    retraining: TrainingSettings = TrainingSettings(epochs=20)


DEFAULT_POLICY = ReleasePolicy()


def retrain_on_failed_gates(
    messages: DataFrame,
    reports: DataFrame,
    current_model: Classifier,
    output_path: str,
    policy: ReleasePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the release cycle for every month with newly confirmed samples, starting at version 0.

    Saves each released model to ``models/version=<n>``. Writes and returns ``releases``, with one
    row per month: gate results, each candidate's objective, the ``action`` and the active version.
    """
    spark = messages.sparkSession
    timeline_df = samples.confirmation_timeline(
        messages, reports, current_model.network.inputs
    )
    timeline_df = timeline_df.withColumn("split", _assign_split(policy.retraining.seed))
    timeline_df = write_table(
        timeline_df, f"{output_path}/confirmed", partition_by=["month"]
    )

    release_log, version = [], 0
    save_model(spark, current_model, f"{output_path}/models/version={version}")
    for month in samples.distinct_months(timeline_df, "confirmed_in"):
        entry, selected_model = _evaluate_month(
            timeline_df, month, current_model, policy
        )
        entry.update(month=month, version=version, threshold=current_model.threshold)
        if selected_model is not current_model:
            current_model = selected_model
            version = version + 1
            save_model(spark, current_model, f"{output_path}/models/version={version}")
        release_log.append(
            {
                **entry,
                "released_version": version,
                "released_threshold": current_model.threshold,
            }
        )
    releases_df = spark.createDataFrame(
        pa.Table.from_pylist(release_log, _RETRAIN_LOG_SCHEMA)
    )
    return write_table(releases_df.coalesce(1), f"{output_path}/releases")


def _assign_split(seed: int) -> Column:
    bucket = pmod(draw(["sample_id"], seed), lit(len(_SPLIT_BY_BUCKET)))
    return get(lit(_SPLIT_BY_BUCKET), bucket.cast("int"))


def _evaluate_month(
    timeline_df: DataFrame,
    month: date,
    current_model: Classifier,
    policy: ReleasePolicy,
) -> tuple[dict, Classifier]:
    """Return the month's evaluation results and the model to use from then on."""
    new_samples_df = timeline_df.filter(
        (col("month") == month) & (col("confirmed_in") == month)
    )
    results = _check_gates(new_samples_df, current_model, policy)
    if results["passed"]:
        return {**results, "action": "passed"}, current_model

    is_current = isnull("next_month") | (col("next_month") > month)
    snapshot_df = timeline_df.filter((col("month") <= month) & is_current)
    candidates = _build_candidates(snapshot_df, current_model, policy)
    objectives = _evaluate_candidates(snapshot_df, candidates)
    action = max(candidates, key=lambda name: objectives.get(name, 0.0))
    results |= {f"{name}_objective": value for name, value in objectives.items()}
    return {**results, "action": action}, candidates[action]


def _check_gates(
    new_samples_df: DataFrame, model: Classifier, policy: ReleasePolicy
) -> dict:
    gates_df = evaluation.quality_gates(
        scoring.predict(new_samples_df, model),
        threshold=model.threshold,
        max_misses=policy.max_misses,
        min_sensitivity=policy.min_sensitivity,
    )
    return gates_df.first().asDict()


def _build_candidates(
    snapshot_df: DataFrame, current_model: Classifier, policy: ReleasePolicy
) -> dict[str, Classifier]:
    """Build the release candidates, omitting any that lack the required training or validation rows."""
    untuned_models = {"retuned": current_model}
    with sharded(
        snapshot_df,
        current_model.network.inputs,
        ["sample_id"],
        settings=policy.retraining,
    ) as shards:
        if TRAIN_PART in shards.rows:
            [run] = training.train(
                shards,
                [Run(policy.retraining, current_model.network, current_model.scaler)],
            )
            untuned_models["retrained"] = replace(
                current_model, network=run.model.network
            )
    scored_df = scoring.score_with_models(
        snapshot_df.filter(col("split") == VALID), untuned_models, "option"
    )
    recommended_df = thresholds.recommend_thresholds(
        scored_df, ["option"], policy.thresholds
    )
    best_thresholds = dict(recommended_df.select("option", "threshold").collect())
    return {"kept": current_model} | {
        name: replace(model, threshold=best_thresholds[name])
        for name, model in untuned_models.items()
        if name in best_thresholds
    }


def _evaluate_candidates(
    snapshot_df: DataFrame, candidates: dict[str, Classifier]
) -> dict[str, float]:
    """Compute each candidate's objective on the test split at its own threshold."""
    scored_df = scoring.score_with_models(
        snapshot_df.filter(col("split") == _TEST), candidates, "option"
    )
    candidate_thresholds = [model.threshold for model in candidates.values()]
    sweep_df = thresholds.sweep(scored_df, ["option"], candidate_thresholds).select(
        "option", "threshold", "objective"
    )
    return {
        name: objective
        for name, threshold, objective in sweep_df.collect()
        if threshold == candidates[name].threshold
    }
