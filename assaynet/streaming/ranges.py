"""Update the scaler's feature ranges incrementally from a stream of measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size
from pyspark.sql.streaming import StreamingQuery

from assaynet import defaults
from assaynet.operators.scaling import aggregate_ranges
from assaynet.sources.keyed_table import KeyedTable
from assaynet.streaming.launch import start

_RANGES_SCHEMA = "pos int, n_values bigint, lo double, hi double"


def range_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the feature range table. ``n_values`` only grows, so it acts as the row version."""
    return KeyedTable(
        spark, f"{output_path}/ranges", _RANGES_SCHEMA, ["pos"], ["n_values"]
    )


def track_ranges(
    messages: DataFrame,
    output_path: str,
    feature_count: int = defaults.FEATURE_COUNT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each feature's finite min and max over vectors of length ``feature_count``.

    The state is bounded at one row per feature, no matter how long the job runs.
    """

    def upsert_ranges(batch_df: DataFrame, _batch_id: int) -> None:
        range_table(batch_df.sparkSession, output_path).merge(
            batch_df.filter("n_values > 0")
        )

    ranges_df = aggregate_ranges(
        messages.filter(size("features") == feature_count), "features"
    )
    return start(
        ranges_df.writeStream.outputMode("update").foreachBatch(upsert_ranges),
        output_path,
        interval,
    )
