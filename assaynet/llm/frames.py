"""DataFrame helpers for corpus operators: new columns, bounded Arrow batches and materialisation."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from assaynet.runtime import with_optimizer_barrier, new_scratch_path
from assaynet.sources.storage import temporary_folder, write_table

Materialiser = Callable[[DataFrame], DataFrame]

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream filters."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, with_optimizer_barrier(struct))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over row slices, each smaller than ``max_bytes`` excluding its first text.

    A text is either a string or a list of 32-bit token ids.
    """
    is_tokenised = pa.types.is_list(texts.type)
    sizes = (
        pc.multiply(texts.value_lengths(), 4)
        if is_tokenised
        else pc.binary_length(texts)
    )
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // max_bytes, prepend=-1)
    ).tolist()
    return itertools.starmap(slice, itertools.pairwise([*slice_starts, len(texts)]))


def map_texts(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    text: Column,
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text with an Arrow UDF, without a shuffle.

    Each task calls ``make_transform`` once and applies the result to size-bounded slices of texts.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or make_transform()
            for row_slice in iter_slices(texts, max_bytes):
                yield transform(texts[row_slice])

    return arrow_udf(process_batches, result_type)(text)


def map_slices(
    df: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each size-bounded slice to any number of rows. Requires a non-null ``text`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield transform(batch[row_slice])

    return df.mapInArrow(process_batches, schema)


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a new shared directory and read it back, to survive executor loss."""
    return _write_intermediate(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Materialiser]:
    """Yield a function like :func:`materialise` for results needed only inside the block."""
    with temporary_folder(spark, purpose) as temp_dir:
        step_counter = itertools.count()
        yield lambda df: _write_intermediate(
            df, f"{temp_dir}/step-{next(step_counter)}"
        )


def _write_intermediate(df: DataFrame, path: str) -> DataFrame:
    """Write a table and let Spark clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_table(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
