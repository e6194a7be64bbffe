"""Operators for incoming measurements and the diagnosis reports that later confirm them.

Messages and reports may be redelivered, and a sample may be measured or reported several times.
Each operator first reduces a message's features to a few scalars to avoid shuffling the wide
vectors.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lead,
    size,
    struct,
)

from assaynet.functions import metrics
from assaynet.functions.labels import encode_label
from assaynet.functions.scalars import month_start
from assaynet.functions.vectors import is_complete
from assaynet.model import Classifier, Scaler
from assaynet.operators import scoring
from assaynet.operators.groups import latest_per_key, salted_left_join
from assaynet.operators.scaling import scale_vector
from assaynet.runtime import collect_bounded

# Sort keys that determine a sample's latest message or report.
MESSAGE_ORDER_COLUMNS = ("measured_at", "message_id")
REPORT_ORDER_COLUMNS = ("reported_at", "report_id")

_MAX_MONTHS = 12 * 10_000


def distinct_months(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct values of a column of month-start dates."""
    months = collect_bounded(
        df.select(column).distinct(), _MAX_MONTHS, "the list of months"
    )
    return sorted(months[column].to_pylist())


def score_complete_messages(messages: DataFrame, model: Classifier) -> DataFrame:
    """Add a score and prediction to messages with complete features, then drop the features."""
    complete_df = messages.filter(is_complete("features", model.network.inputs))
    return scoring.predict(complete_df, model).drop("features")


def labelled_reports(reports: DataFrame) -> DataFrame:
    """Encode ``diagnosis`` as ``label``, keeping reports with a sample ID and a known diagnosis."""
    encoded = reports.withColumn("label", encode_label("diagnosis")).drop("diagnosis")
    return encoded.filter(isnotnull("sample_id") & isnotnull("label"))


def confirmed_labels(reports: DataFrame) -> DataFrame:
    """Return each sample's ``label`` from its latest valid report."""
    latest = latest_per_key(
        labelled_reports(reports), ["sample_id"], REPORT_ORDER_COLUMNS
    )
    return latest.select("sample_id", "label")


def predict_with_labels(
    messages: DataFrame, reports: DataFrame, model: Classifier
) -> DataFrame:
    """Return deduplicated messages with score, prediction and the sample's label if confirmed."""
    scored = scoring.predict(
        messages.select("message_id", "sample_id", "features"), model
    )
    deduplicated = scored.drop("features").dropDuplicates(["message_id"])
    labelled = salted_left_join(
        deduplicated, confirmed_labels(reports), "sample_id", "message_id", messages
    )
    return labelled.select("message_id", "sample_id", "label", "score", "prediction")


def score_latest_with_labels(
    messages: DataFrame, reports: DataFrame, model: Classifier
) -> DataFrame:
    """Score each sample's latest complete measurement and left join its latest report's label."""
    latest = latest_per_key(
        score_complete_messages(messages, model), ["sample_id"], MESSAGE_ORDER_COLUMNS
    )
    return latest.join(confirmed_labels(reports), "sample_id", "left")


def evaluate_confirmed(
    messages: DataFrame,
    reports: DataFrame,
    model: Classifier,
    group_cols: Sequence[str],
) -> DataFrame:
    """Evaluate each sample's latest measurement against its latest report.

    Samples without a confirmed label are counted as pending.
    """
    counts = (
        score_latest_with_labels(messages, reports, model)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_samples"),
            count_if(isnull("label")).alias("n_pending"),
            *metrics.confusion_counts(model.threshold),
        )
    )
    return counts.withColumns(
        {name: metrics.rate(name) for name in ("sensitivity", "specificity")}
    )


def compare_model_predictions(
    messages: DataFrame,
    current: Classifier,
    candidate: Classifier,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compare two models on deduplicated messages, each using its own scaler and threshold."""
    complete_df = messages.filter(is_complete("features", current.network.inputs))
    scored = complete_df.select(
        "message_id", *group_cols, scoring.scores([current, candidate]).alias("scores")
    )
    score_pairs = scored.selectExpr(
        "message_id", *group_cols, "scores[0] AS old", "scores[1] AS new"
    )
    current_positive = col("old") > current.threshold
    candidate_positive = col("new") > candidate.threshold
    return (
        score_pairs.dropDuplicates(["message_id"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_messages"),
            count_if(current_positive & candidate_positive).alias("both_positive"),
            count_if(~current_positive & ~candidate_positive).alias("both_negative"),
            count_if(current_positive & ~candidate_positive).alias("only_current"),
            count_if(~current_positive & candidate_positive).alias("only_candidate"),
            avg(F.abs(col("old") - col("new"))).alias("mean_gap"),
        )
    )


def scaled_range(
    messages: DataFrame, scaler: Scaler, group_cols: Sequence[str]
) -> DataFrame:
    """Return the range of the finite scaled features and the counts outside [0, 1].

    Messages are deduplicated before aggregation.
    """
    scaled_values = array_compact(scale_vector("features", scaler)).alias("cells")
    message_stats = (
        messages.filter(size("features") == scaler.width)
        .select("message_id", *group_cols, scaled_values)
        .select(
            "message_id",
            *group_cols,
            size("cells").alias("cells"),
            array_min("cells").alias("low"),
            array_max("cells").alias("high"),
            size(F.filter("cells", lambda x: x < 0)).alias("below"),
            size(F.filter("cells", lambda x: x > 1)).alias("above"),
        )
    )
    return (
        message_stats.dropDuplicates(["message_id"])
        .groupBy(*group_cols)
        .agg(
            F.sum("cells").alias("n_cells"),
            F.min("low").alias("scaled_min"),
            F.max("high").alias("scaled_max"),
            F.sum("below").alias("n_below"),
            F.sum("above").alias("n_above"),
        )
        .filter(col("n_cells") > 0)
    )


def confirmation_timeline(
    messages: DataFrame, reports: DataFrame, width: int
) -> DataFrame:
    """Build a point-in-time history of each confirmed sample as of each month end.

    Each row holds a sample's latest complete ``features`` and latest ``label``, valid from
    ``month`` (inclusive) to ``next_month`` (exclusive; null for the current row). ``confirmed_in``
    is the first month in which the sample had both.
    """
    complete_df = messages.filter(is_complete("features", width))
    message_events = complete_df.select(
        "sample_id",
        month_start("received_at").alias("month"),
        struct(*MESSAGE_ORDER_COLUMNS, "features").alias("message"),
    )
    report_events = labelled_reports(reports).select(
        "sample_id",
        month_start("reported_at").alias("month"),
        struct(*REPORT_ORDER_COLUMNS, "label").alias("report"),
    )
    monthly_updates = (
        message_events.unionByName(report_events, allowMissingColumns=True)
        .groupBy("sample_id", "month")
        .agg(F.max("message").alias("message"), F.max("report").alias("report"))
    )
    # Pre-aggregating limits each window to one row per month, however often a sample is measured.
    sample_window = Window.partitionBy("sample_id").orderBy("month")
    snapshots = monthly_updates.select(
        "sample_id",
        "month",
        lead("month").over(sample_window).alias("next_month"),
        F.max("message").over(sample_window)["features"].alias("features"),
        F.max("report").over(sample_window)["label"].alias("label"),
    )
    confirmed = snapshots.filter(isnotnull("features") & isnotnull("label"))
    return confirmed.withColumn("confirmed_in", F.min("month").over(sample_window))
