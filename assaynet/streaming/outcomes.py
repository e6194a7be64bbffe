"""Join streaming predictions with diagnosis reports and alert immediately on false negatives.

The query is stateless. Past events are stored in the ``history`` table in four-week buckets, and
each micro-batch reads only the buckets near its own events. Rows are therefore matched no matter
how late they arrive, and the cost of a batch does not grow with the length of the history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from assaynet.functions import decisions
from assaynet.model import Classifier
from assaynet.operators.samples import labelled_reports, score_complete_messages
from assaynet.runtime import cached, collect_bounded
from assaynet.sources.keyed_table import KeyedTable
from assaynet.sources.storage import write_table
from assaynet.streaming.launch import start

_BUCKET_DAYS = 28
_MAX_BUCKETS = 200_000
_BUCKET_EXPR = f"floor(unix_date(date(at)) / {_BUCKET_DAYS})"
# An event is a scored message or a labelled report; the other type's columns are null.
_EVENTS_SCHEMA = (
    "message_id bigint, report_id bigint, sample_id bigint, at timestamp_ntz, "
    "score double, label int"
)
_EVENT_KEY = ("message_id", "report_id", "at")
_PAIRS_SCHEMA = "message_id bigint, report_id bigint, sample_id bigint, score double, label int, outcome string"


def match_outcomes(
    messages: DataFrame,
    reports: DataFrame,
    model: Classifier,
    output_path: str,
    max_gap_days: int = 14,
    salts: int = 4,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each sample's messages and reports within ``max_gap_days`` and append to ``pairs``.

    False negatives are also written to ``alerts``. Either side may arrive first, and events are
    deduplicated. The history is updated last, so a batch retried after a failure produces the same
    pairs.

    To avoid skew, the join key is salted into a ``salts`` by ``salts`` grid. Each message is
    replicated across one row and each report across one column, so every pair joins exactly once.
    """
    outcome = decisions.classify_outcome(
        "label", decisions.threshold_decision("score", model.threshold)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        history_path = f"{output_path}/history"
        history = KeyedTable(
            spark, history_path, _EVENTS_SCHEMA, _EVENT_KEY, bucket_by=_BUCKET_EXPR
        )
        if history.has_batch(batch_id):
            return
        with cached(batch_df), cached(
            _union_with_nearby_events(batch_df, history, max_gap_days)
        ) as events_df:
            pairs_df = _join_new_pairs(events_df, max_gap_days, salts).withColumn(
                "outcome", outcome
            )
            written_pairs_df = write_table(
                pairs_df, f"{output_path}/pairs/batch={batch_id}"
            )
            false_negatives_df = written_pairs_df.filter(
                col("outcome") == decisions.FALSE_NEGATIVE
            )
            write_table(false_negatives_df, f"{output_path}/alerts/batch={batch_id}")
            history.merge(events_df.filter("is_new"), batch_id)

    scored_df = score_complete_messages(messages, model)
    scored_df = scored_df.select(
        "message_id", "sample_id", col("received_at").alias("at"), "score"
    )
    labelled_df = labelled_reports(reports)
    labelled_df = labelled_df.select(
        "report_id", "sample_id", col("reported_at").alias("at"), "label"
    )
    incoming_df = scored_df.unionByName(labelled_df, allowMissingColumns=True).filter(
        isnotnull("at")
    )
    return start(
        incoming_df.writeStream.foreachBatch(process_batch), output_path, interval
    )


def read_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all message-report pairs written so far."""
    return (
        spark.read.schema(_PAIRS_SCHEMA).parquet(f"{output_path}/pairs").drop("batch")
    )


def read_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all false negative alerts written so far."""
    return (
        spark.read.schema(_PAIRS_SCHEMA).parquet(f"{output_path}/alerts").drop("batch")
    )


def _union_with_nearby_events(
    batch_df: DataFrame, history: KeyedTable, max_gap_days: int
) -> DataFrame:
    """Union the batch with nearby history buckets, deduplicate and add an ``is_new`` flag."""
    batch_buckets = collect_bounded(
        batch_df.selectExpr(_BUCKET_EXPR).distinct(), _MAX_BUCKETS, "the bucket list"
    )
    max_offset = math.ceil(max_gap_days / _BUCKET_DAYS)
    nearby_buckets = (
        bucket + offset
        for bucket in batch_buckets[0].to_pylist()
        for offset in range(-max_offset, max_offset + 1)
    )
    history_df = history.read_buckets(nearby_buckets).withColumn("is_new", lit(False))
    events_df = batch_df.withColumn("is_new", lit(True)).unionByName(history_df)
    agg_exprs = (
        F.min(name).alias(name) for name in events_df.columns if name not in _EVENT_KEY
    )
    return events_df.groupBy(*_EVENT_KEY).agg(*agg_exprs)


def _join_new_pairs(events_df: DataFrame, max_gap_days: int, salts: int) -> DataFrame:
    def salt_events(
        event_type: str, value_col: str, hashed_salt_col: str, exploded_salt_col: str
    ) -> DataFrame:
        return events_df.filter(isnotnull(f"{event_type}_id")).select(
            *(f"{event_type}_id", "sample_id", value_col),
            struct("at", "is_new").alias(event_type),
            pmod(xxhash64(f"{event_type}_id"), lit(salts))
            .cast("int")
            .alias(hashed_salt_col),
            explode(sequence(lit(0), lit(salts - 1))).alias(exploded_salt_col),
        )

    return (
        salt_events("message", "score", "row", "column")
        .join(
            salt_events("report", "label", "column", "row"),
            ["sample_id", "row", "column"],
        )
        .filter("message.is_new OR report.is_new")
        .filter(f"abs(report.at - message.at) <= INTERVAL {max_gap_days} DAYS")
        .select("message_id", "report_id", "sample_id", "score", "label")
    )
