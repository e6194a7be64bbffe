"""Data profiling for a labelled table: shape, missing values and class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from assaynet.functions import sql_text
from assaynet.functions.labels import encode_label

_CLASS_COUNT_COLUMNS = ("n_rows", "n_benign", "n_malignant", "n_other")


def table_overview(df: DataFrame) -> DataFrame:
    """Return one row per column with its missing-value count and the table's shape, in one pass.

    NaN and infinite values count as missing in floating-point columns.
    """
    count_exprs = []
    for name, dtype in df.dtypes:
        quoted = sql_text.quote_identifier(name)
        count_exprs.append(
            f"count({sql_text.finite(quoted) if dtype in ('float', 'double') else quoted})"
        )
    counts = df.selectExpr(
        "count(*) AS n_rows", f"array({', '.join(count_exprs)}) AS present"
    )
    return counts.select(
        "n_rows", posexplode("present").alias("pos", "n_present")
    ).select(
        "pos",
        get(lit(df.columns), "pos").alias("column_name"),
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
        (col("n_rows") - col("n_present")).alias("n_missing"),
    )


def column_totals(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute export control totals: count, min, max and sum of each column's finite values."""
    values_sql = ", ".join(
        sql_text.finite(f"double({sql_text.quote_identifier(name)})")
        for name in columns
    )
    unpivoted = df.selectExpr(
        *group_cols, f"posexplode(array({values_sql})) AS (pos, value)"
    )
    totals = unpivoted.groupBy(*group_cols, "pos").agg(
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.sum("value").alias("total"),
    )
    name = get(lit(list(columns)), "pos").alias("column_name")
    return totals.select(
        *group_cols, "pos", name, "n_rows", "n_values", "lo", "hi", "total"
    )


def unmapped_labels(df: DataFrame) -> DataFrame:
    """Return each unmapped ``diagnosis`` with its row count, share and lowest ``row_id``."""
    unmapped = (
        df.filter(encode_label("diagnosis").isNull())
        .groupBy("diagnosis")
        .agg(count("*").alias("n_rows"), F.min("row_id").alias("first_row_id"))
    )
    return unmapped.select(
        "diagnosis", "n_rows", _row_fraction(df).alias("share"), "first_row_id"
    )


def class_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    *extra_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Count rows per ``label`` in each group (0 for an absent class) and add any extra aggregates.

    For pre-aggregated input, ``weight`` names the column that holds each row's count.
    """

    def count_if(condition: Column) -> Column:
        if weight is None:
            return F.count_if(condition)
        return coalesce(F.sum(when(condition, col(weight))), lit(0))

    label = col("label")
    counts = df.groupBy(*group_cols).agg(
        count_if(lit(True)).alias("n_rows"),
        count_if(label == 0).alias("n_benign"),
        count_if(label == 1).alias("n_malignant"),
        count_if(label.isNull() | ~label.isin(0, 1)).alias("n_other"),
        *extra_aggs,
    )
    return _with_malignant_share(counts)


def class_distribution(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return :func:`class_counts` per group, plus an ``is_total`` row even for empty input."""
    groups = class_counts(df, group_cols)
    sums = groups.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in _CLASS_COUNT_COLUMNS]
    )
    total = _with_malignant_share(sums).withColumn("is_total", lit(True))
    groups = groups.select(lit(False).alias("is_total"), "*")
    return groups.unionByName(total, allowMissingColumns=True)


def split_summary(df: DataFrame) -> DataFrame:
    """Return the row count, share of all rows and class balance of each ``split``."""
    return class_counts(df, ["split"]).select(
        "split",
        "n_rows",
        _row_fraction(df).alias("share"),
        *_CLASS_COUNT_COLUMNS[1:],
        "malignant_share",
    )


def _row_fraction(df: DataFrame) -> Column:
    return col("n_rows") / df.select(count("*")).scalar()


def _with_malignant_share(counts: DataFrame) -> DataFrame:
    n_labelled = col("n_benign") + col("n_malignant")
    return counts.withColumn("malignant_share", try_divide("n_malignant", n_labelled))
