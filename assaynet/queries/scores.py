"""Performance metrics and threshold tuning queries for deployed runs, based on the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaynet.functions.metrics import CONFUSION_COUNT_COLUMNS, RATE_DEFINITIONS
from assaynet.functions.scalars import month_start
from assaynet.operators import calibration, evaluation, roc, sketches, thresholds
from assaynet.sources.tables import read_table

_RUN = ["run_id"]
_ARRIVAL_ORDER = ["scored_at", "sample_id", "score", "label"]


def threshold_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged score with its prediction at the default threshold."""
    tagged_df = evaluation.tag_outcomes(_read_scores(spark, data_dir))
    return tagged_df.select("sample_id", "run_id", "score", "prediction")


def tag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each logged score as correct, a false negative or a false positive."""
    return evaluation.tag_outcomes(_read_scores(spark, data_dir)).drop(
        "site_id", "label", "score"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per site across all runs."""
    return evaluation.confusion_matrix(_read_scores(spark, data_dir), ["site_id"])


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy per site."""
    rates = evaluation.diagnostic_rates(
        _read_scores_with_month(spark, data_dir), ["site_id", "month"]
    )
    return rates.select("site_id", "month", "n_rows", "accuracy")


def binary_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly log loss per run, which reveals degradation before predictions change."""
    report = evaluation.evaluation_report(
        _read_scores_with_month(spark, data_dir), ["run_id", "month"]
    )
    return report.select("run_id", "month", "n_rows", "loss")


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and weighted log loss per run, using each run's class weight."""
    runs = read_table(spark, data_dir, "training_runs")
    return evaluation.weighted_log_loss(_read_scores(spark, data_dir), runs)


def diagnostic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and diagnostic rates per run and site."""
    group_cols = ["run_id", "site_id"]
    return evaluation.diagnostic_rates(
        _read_scores(spark, data_dir), group_cols
    ).select(*group_cols, *CONFUSION_COUNT_COLUMNS, *RATE_DEFINITIONS)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all evaluation metrics for each run."""
    return evaluation.evaluation_report(_read_scores(spark, data_dir), _RUN)


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months in which a run had too many false negatives or low sensitivity."""
    group_cols = ["run_id", "month"]
    return evaluation.quality_gates(
        _read_scores_with_month(spark, data_dir), group_cols
    ).select(
        *group_cols,
        "n_rows",
        "tp",
        "fn",
        "sensitivity",
        "too_many_misses",
        "low_sensitivity",
        "passed",
    )


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's earliest predictions for manual review."""
    return evaluation.preview(
        _read_scores(spark, data_dir), _ARRIVAL_ORDER, _RUN
    ).select(
        "run_id", "example", "sample_id", "score", "label", "prediction", "outcome"
    )


def preview_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of each run's earliest predictions."""
    return evaluation.summarize_preview(prediction_preview(spark, data_dir), _RUN)


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top ten false negatives and top ten false positives by confidence."""
    return evaluation.worst_errors(_read_scores(spark, data_dir), _RUN, limit=10)


def class_weight_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare production sensitivity and specificity across training class weights."""
    runs = read_table(spark, data_dir, "training_runs")
    return evaluation.class_weight_effect(_read_scores(spark, data_dir), runs)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every run at each of the default thresholds."""
    return thresholds.sweep(_read_scores(spark, data_dir), _RUN).drop("n_rows")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended threshold for each run."""
    recommended_df = thresholds.recommend_thresholds(
        _read_scores(spark, data_dir), _RUN
    )
    return recommended_df.select(
        "run_id", "threshold", "is_fallback", "objective", *CONFUSION_COUNT_COLUMNS
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest thresholds tuned on prior months against the default, per run and month."""
    return thresholds.backtest(_read_scores_with_month(spark, data_dir), _RUN, "month")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC curve and flag the optimal threshold."""
    return roc.roc_curve(_read_scores(spark, data_dir), _RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return roc.roc_auc(_read_scores(spark, data_dir), _RUN)


def threshold_for_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's highest threshold that meets the minimum sensitivity."""
    return roc.threshold_for_sensitivity(_read_scores(spark, data_dir), _RUN)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per run and true class."""
    return sketches.score_quantiles(
        _read_scores(spark, data_dir), _RUN, percents=(5, 20, 50, 80, 95)
    )


def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's optimal threshold in a single pass, without sorting its scores."""
    return sketches.near_best_threshold(_read_scores(spark, data_dir), _RUN)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's scores with the observed malignant rate in ten calibration bins."""
    runs = read_table(spark, data_dir, "training_runs")
    return calibration.calibration_bands(_read_scores(spark, data_dir), runs)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _read_scores_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_scores(spark, data_dir).withColumn("month", month_start("scored_at"))
