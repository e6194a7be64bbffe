"""Ingest batches of measurements incrementally, maintaining the latest score per sample.

The output directory contains the keyed table ``scores`` and a ``quarantine`` directory with one
partition per batch for the messages that could not be scored.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from assaynet.functions.scalars import month_start
from assaynet.functions.vectors import invalid_reason
from assaynet.model import Classifier
from assaynet.operators import scoring
from assaynet.operators.samples import MESSAGE_ORDER_COLUMNS, distinct_months
from assaynet.runtime import cached, new_scratch_path
from assaynet.sources.keyed_table import KeyedTable
from assaynet.sources.storage import write_table

_SCORES_SCHEMA = "sample_id bigint, message_id bigint, measured_at timestamp_ntz, score double, prediction int"


def sample_scores_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of scores for each sample's latest measurement, regardless of arrival order."""
    return KeyedTable(
        spark,
        f"{output_path}/scores",
        _SCORES_SCHEMA,
        ["sample_id"],
        MESSAGE_ORDER_COLUMNS,
    )


def ingest_batch(
    messages: DataFrame, model: Classifier, output_path: str, batch_name: str
) -> None:
    """Score and upsert one batch. Ingesting it again under the same name is idempotent."""
    with cached(_validate_and_score(messages, model)) as scored_df:
        _merge(scored_df, output_path, batch_name)


def backfill_by_month(
    messages: DataFrame, model: Classifier, output_path: str
) -> DataFrame:
    """Backfill one batch per month of ``received_at`` and return the stored scores.

    Messages are scored in a single pass and staged in monthly partitions, so each batch reads only
    its own rows.
    """
    spark = messages.sparkSession
    scored_df = _validate_and_score(messages, model).withColumn(
        "month", month_start("received_at")
    )
    staged_df = write_table(
        scored_df, new_scratch_path(spark, "deliveries"), partition_by=["month"]
    )
    for month in distinct_months(staged_df, "month"):
        _merge(
            staged_df.filter(col("month") == month).drop("month"),
            output_path,
            f"{month:%Y-%m}",
        )
    return sample_scores_table(spark, output_path).read()


def _validate_and_score(messages: DataFrame, model: Classifier) -> DataFrame:
    """Score each message. Invalid messages get a rejection reason and retain their features."""
    reason = invalid_reason("features", model.network.inputs)
    return scoring.predict(messages, model).withColumns(
        {"reason": reason, "features": when(reason.isNotNull(), col("features"))}
    )


def _merge(scored_df: DataFrame, output_path: str, batch_name: str) -> None:
    rejected_df = scored_df.filter(isnotnull("reason")).drop("score", "prediction")
    write_table(
        rejected_df, f"{output_path}/quarantine/delivery={quote(batch_name, safe='')}"
    )
    sample_scores_table(scored_df.sparkSession, output_path).merge(
        scored_df.filter(isnull("reason"))
    )
