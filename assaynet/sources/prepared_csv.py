"""Read and write prepared CSV files: a header, a numeric ``diagnosis`` label and feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when
from pyspark.sql.types import DoubleType, StructField, StructType

from assaynet.functions.sql_text import quote_identifier
from assaynet.sources.storage import archive_existing_path

LABEL_COLUMN = "diagnosis"

# These files are machine-generated, so fail fast on malformed rows or mismatched headers.
_READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nanValue": "NA",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def split_path(output_path: str, split: str | None = None) -> str:
    """Return the :func:`write_splits` directory for one split, or the root for all splits."""
    return f"{output_path}/splits" + (f"/split={split}" if split else "")


def write_splits(df: DataFrame, features: Sequence[str], output_path: str) -> None:
    """Write CSV files partitioned by ``split`` in a single pass, replacing any previous export.

    The files contain the diagnosis followed by the features, at full precision and without ID
    columns. Null and NaN are written as empty fields. The previous export is archived.
    """
    feature_exprs = [
        f"nanvl({quote_identifier(name)}, NULL) AS {quote_identifier(name)}"
        for name in features
    ]
    writer = df.selectExpr("split", LABEL_COLUMN, *feature_exprs).write.partitionBy(
        "split"
    )
    archive_existing_path(df.sparkSession, split_path(output_path))
    writer.csv(split_path(output_path), header=True)


def read_splits(
    spark: SparkSession, output_path: str, features: Sequence[str]
) -> DataFrame:
    """Read all splits written by :func:`write_splits`, validating each file's header."""
    schema = _numeric_schema([LABEL_COLUMN, *features]).add("split", "string")
    return _read(spark, split_path(output_path), schema)


def read_prepared_csv(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Read the CSVs under ``path``; return a typed DataFrame and its feature names in header order.

    Column names come from the header, which must be identical in all files and include the label.
    """
    columns = spark.read.csv(path, header=True, recursiveFileLookup=True).columns
    if LABEL_COLUMN not in columns or len(columns) < 2:
        raise ValueError(
            f"{path} needs a '{LABEL_COLUMN}' column and features, but has {columns}"
        )
    features = [name for name in columns if name != LABEL_COLUMN]
    return _read(spark, path, _numeric_schema(columns)), features


def file_position() -> Column:
    """Return a sort key that orders newly read rows by file path, then position within the file."""
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("sequence"),
    )


def _numeric_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, DoubleType()) for name in columns])


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.csv(path, schema=schema, **_READ_OPTIONS)
    # Tools without nullable integers write the label as 1.0; fractional labels are set to null.
    int_label = col(LABEL_COLUMN).try_cast("int")
    return df.withColumn(LABEL_COLUMN, when(int_label == col(LABEL_COLUMN), int_label))
