"""Stream uploaded CSV lines into a typed table, upserting corrections over earlier records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assaynet import defaults
from assaynet.functions.labels import encode_label
from assaynet.functions.vectors import expand_vector
from assaynet.runtime import cached, repartition_if_small
from assaynet.sources import raw_csv
from assaynet.sources.keyed_table import KeyedTable
from assaynet.sources.storage import write_table
from assaynet.sources.tables import feature_fields, feature_names
from assaynet.streaming.launch import start


def specimen_table(
    spark: SparkSession, output_path: str, feature_count: int = defaults.FEATURE_COUNT
) -> KeyedTable:
    """Return the table holding, per ``id``, the full valid record with the highest ``line_id``."""
    schema = f"id bigint, line_id bigint, label int, {feature_fields(feature_count)}"
    return KeyedTable(spark, f"{output_path}/specimens", schema, ["id"], ["line_id"])


def ingest_lines(
    lines: DataFrame,
    output_path: str,
    feature_count: int = defaults.FEATURE_COUNT,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert well-formed lines into ``specimens`` and write malformed lines to ``quarantine``.

    Both writes are idempotent: a batch retried after a failure merges the same rows and replaces
    its own quarantine partition.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = raw_csv.drop_accepted_text(
            raw_csv.parse_lines(repartition_if_small(batch_df), feature_count)
        )
        with cached(parsed_df):
            malformed_df = raw_csv.filter_rejected(parsed_df, "line_id", "file_name")
            write_table(malformed_df, f"{output_path}/quarantine/batch={batch_id}")
            specimens_df = raw_csv.filter_accepted(parsed_df).select(
                "id",
                "line_id",
                encode_label("diagnosis").alias("label"),
                *expand_vector("features", feature_names(feature_count)),
            )
            specimen_table(batch_df.sparkSession, output_path, feature_count).merge(
                specimens_df
            )

    return start(lines.writeStream.foreachBatch(process_batch), output_path, interval)
