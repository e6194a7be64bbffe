"""Build and validate examples: model input rows with a ``label`` and a ``features`` vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from assaynet.functions.scalars import ColumnOrName, as_column
from assaynet.functions.vectors import all_finite, assemble_vector
from assaynet.runtime import with_optimizer_barrier


def to_examples(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: ColumnOrName = "diagnosis",
    *,
    finite_only: bool = False,
) -> DataFrame:
    """Assemble the feature columns into a vector and add ``label``, keeping all other columns."""
    passthrough_cols = [
        name for name in df.columns if name not in {*feature_cols, "label"}
    ]
    vector = with_optimizer_barrier(
        assemble_vector(feature_cols, finite_only=finite_only)
    )
    return df.select(
        *passthrough_cols, as_column(label_col).alias("label"), vector.alias("features")
    )


def filter_valid_examples(examples_df: DataFrame, n_classes: int = 2) -> DataFrame:
    """Return examples with a valid class label and only finite features."""
    return examples_df.filter(_has_valid_label(n_classes) & all_finite("features"))


def filter_invalid_examples(examples_df: DataFrame, n_classes: int = 2) -> DataFrame:
    """Return the examples rejected by :func:`filter_valid_examples`, with a ``reason`` column."""
    reason = when(~_has_valid_label(n_classes), "bad_label").when(
        ~all_finite("features"), "incomplete"
    )
    return examples_df.withColumn("reason", reason).filter(isnotnull("reason"))


def _has_valid_label(n_classes: int) -> Column:
    return isnotnull("label") & col("label").between(0, n_classes - 1)
