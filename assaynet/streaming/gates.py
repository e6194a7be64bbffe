"""Monitor each deployed run's quality gates over sliding windows of streaming scores.

Counts are additive, so each micro-batch just increments the totals in a persisted table. The query
is stateless, and rows are counted no matter how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_sub, explode, isnotnull
from pyspark.sql.streaming import StreamingQuery

from assaynet import defaults
from assaynet.functions import metrics
from assaynet.operators.evaluation import confusion_matrix
from assaynet.sources.keyed_table import CountTable
from assaynet.streaming.launch import start

_PERIODS_SCHEMA = (
    "run_id bigint, first_day date, tp bigint, fp bigint, fn bigint, tn bigint"
)
_MONTH_BUCKET_EXPR = "12 * year(first_day) + month(first_day)"


def watch_gates(
    scores: DataFrame,
    output_path: str,
    period_days: int = 7,
    threshold: float = defaults.THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain per-run confusion counts over ``period_days`` windows that start every midnight."""

    def merge_batch_counts(batch_df: DataFrame, batch_id: int) -> None:
        day = col("scored_at").cast("date").alias("day")
        daily_counts_df = confusion_matrix(
            batch_df.filter(isnotnull("scored_at")), ["run_id", day], threshold
        )
        window_starts = array(
            *(date_sub("day", offset) for offset in range(period_days))
        )
        windows_df = daily_counts_df.withColumn("first_day", explode(window_starts))
        _period_table(batch_df.sparkSession, output_path).merge(windows_df, batch_id)

    return start(
        scores.writeStream.foreachBatch(merge_batch_counts), output_path, interval
    )


def read_periods(
    spark: SparkSession,
    output_path: str,
    max_misses: int = defaults.MAX_FALSE_NEGATIVES,
    min_sensitivity: float = defaults.MIN_SENSITIVITY,
) -> DataFrame:
    """Read all windows with their confusion counts, sensitivity and quality gate failure flags."""
    windows_df = _period_table(spark, output_path).read()
    metrics_df = windows_df.withColumn("sensitivity", metrics.rate("sensitivity"))
    return metrics_df.withColumns(
        metrics.quality_gate_flags(max_misses, min_sensitivity)
    ).drop("passed")


def _period_table(spark: SparkSession, output_path: str) -> CountTable:
    key_cols = ["run_id", "first_day"]
    return CountTable(
        spark,
        f"{output_path}/periods",
        _PERIODS_SCHEMA,
        key_cols,
        bucket_by=_MONTH_BUCKET_EXPR,
    )
