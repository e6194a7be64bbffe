"""Schemas and readers for the corpus tables.

``documents``  document text with its language, source and length in code points
``benchmark``  test items that must not leak into training data
``labels``     binary (0 or 1) ``quality`` and ``toxic`` labels for a subset of documents
``pages``      raw web pages
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaynet.sources.storage import is_small_file

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is a single small file."""
    df = read_table(spark, data_dir, name)
    if is_small_file(spark, f"{data_dir}/{name}.parquet"):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
