"""Fit and apply min-max scaling. Null, NaN and infinite values are treated as missing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from assaynet.functions import sql_text
from assaynet.functions.scalars import ColumnOrName, finite_or_null, nan_to_null
from assaynet.model import Scaler
from assaynet.model.network import MAX_PARAMETERS
from assaynet.runtime import collect_bounded


def aggregate_ranges(
    df: DataFrame, vector: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, min and max of finite values per vector ``pos``. Supports streaming."""
    exploded_df = df.select(*by, posexplode(vector).alias("pos", "reading"))
    value = finite_or_null("reading")
    return exploded_df.groupBy(*by, "pos").agg(
        count(value).alias("n_values"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
    )


def feature_ranges(df: DataFrame, vector: ColumnOrName, width: int) -> DataFrame:
    """Return :func:`aggregate_ranges` for all ``width`` positions, even if the input is empty."""
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).select(
        array_repeat(lit(None).cast("double"), width)
    )
    return aggregate_ranges(
        df.select(vector).union(placeholder_df).toDF("features"), "features"
    )


def to_scaler(ranges_df: DataFrame) -> Scaler:
    """Collect a DataFrame with one range per feature into a scaler."""
    return Scaler.from_arrow(
        collect_bounded(ranges_df, MAX_PARAMETERS, "the table of ranges")
    )


def fit_scaler(df: DataFrame, vector: ColumnOrName, width: int) -> Scaler:
    """Fit a scaler in one pass."""
    return to_scaler(feature_ranges(df, vector, width))


def fit_fold_scalers(df: DataFrame, width: int, folds: int) -> list[Scaler]:
    """Fit one scaler per ``fold`` on the ``features`` of all other folds, in a single pass."""
    other_folds = array_remove(sequence(lit(0), lit(folds - 1)), col("fold"))
    ranges_df = (
        aggregate_ranges(df, "features", ["fold"])
        .select(explode(other_folds).alias("held_out"), "pos", "lo", "hi")
        .groupBy("held_out", "pos")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    )
    table = collect_bounded(ranges_df, folds * width, "the table of ranges per fold")
    held_out = table["held_out"].to_numpy()
    return [Scaler.from_arrow(table.filter(held_out == fold)) for fold in range(folds)]


def scale_columns(df: DataFrame, columns: Sequence[str], scaler: Scaler) -> DataFrame:
    """Replace wide-format feature columns with scaled values. Ranges are inlined as literals."""

    def scale_column(name: str, lo: float, span: float) -> Column:
        if math.isnan(lo):
            return lit(None).cast("double")
        value_sql = sql_text.finite(sql_text.quote_identifier(name))
        return expr(f"({value_sql} - {sql_text.double(lo)}) / {sql_text.double(span)}")

    ranges = zip(columns, scaler.lo, scaler.span, strict=True)
    return df.withColumns(
        {name: scale_column(name, lo, span) for name, lo, span in ranges}
    )


def scale_vector(vector: ColumnOrName, scaler: Scaler) -> Column:
    """Return the scaled vector, or null if its width does not match the scaler."""
    lo, span = (
        expr(f"array({', '.join(map(sql_text.double, values))})")
        for values in (scaler.lo, scaler.span)
    )
    scaled = transform(
        vector, lambda x, pos: nan_to_null((finite_or_null(x) - lo[pos]) / span[pos])
    )
    return when(size(vector) == scaler.width, scaled)
