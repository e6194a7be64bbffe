"""Helpers for running NumPy matrix operations on Spark's Arrow batches.

Layers run in NumPy because a matrix product over a batch is far faster than Spark's interpreted
higher-order functions, which would also recompute each layer for every unit of the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from assaynet.functions.scalars import ColumnOrName
from assaynet.model import ModelError


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow vectors, which must all have length ``width``, to a matrix with NaN for null."""
    if not _has_expected_width(vectors, width).all():
        raise ModelError(
            f"the model takes {width} features but some rows have another number"
        )
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, width)


def map_vectors(
    func: Callable[..., np.ndarray],
    vector_col: ColumnOrName,
    width: int,
    *extra_cols: ColumnOrName,
) -> Column:
    """Apply a matrix-to-matrix function to a vector column in batches, without a shuffle.

    ``func`` receives only rows with exactly ``width`` finite values, followed by the matching
    values of ``extra_cols``. All other rows yield an all-null vector of the normal output length.
    """

    def apply(vectors: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        width_matches = _has_expected_width(vectors, width)
        matrix = as_matrix(
            vectors if width_matches.all() else vectors.filter(width_matches), width
        )
        is_finite = np.isfinite(matrix).all(axis=1)
        valid_indices = np.flatnonzero(width_matches)[is_finite]
        extra_args = [
            array.take(valid_indices).to_numpy(zero_copy_only=False)
            for array in extra_arrays
        ]
        with np.errstate(all="ignore"):
            outputs = func(matrix[is_finite], *extra_args)
        result = np.full((len(vectors), outputs.shape[1]), np.nan)
        result[valid_indices] = outputs
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * outputs.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(result.ravel(), from_pandas=True)
        )

    return arrow_udf(apply, ArrayType(DoubleType()))(vector_col, *extra_cols)


def summarise_partitions(
    df: DataFrame, agg_func: Callable[[Iterator[pa.RecordBatch]], pa.Table]
) -> DataFrame:
    """Reduce each partition to a small table of partial aggregates.

    The aggregate of zero rows is always included, so an empty input still yields every group.
    """
    zero_df = df.sparkSession.createDataFrame(agg_func(iter(()))).coalesce(1)
    partial_df = df.mapInArrow(
        lambda batches: iter(agg_func(batches).to_batches()), zero_df.schema
    )
    return partial_df.union(zero_df)


def _has_expected_width(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy(zero_copy_only=False) == width
