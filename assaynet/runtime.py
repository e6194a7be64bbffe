"""Spark execution helpers: shared scratch paths, caching and bounded collects."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode

# Row limit for broadcasts, assuming only a few numeric columns per row.
BROADCAST_ROWS = 1_000_000

_log = logging.getLogger(__name__)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that all executors share.

    Only a local session may leave the setting out, and it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_temp_root()
    path = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _log.info("writing to %s", path)
    return path


@cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="assaynet-")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for a ``with`` block, keeping lineage to recover from executor loss."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a newly read input across all cores before expensive per-row work.

    The input is shuffled only if it has at most half as many partitions as there are cores.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if 2 * frame.rdd.getNumPartitions() <= parallelism
        else frame
    )


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to avoid repeated evaluation.

    The optimizer inlines a plain projection into every filter that references it, but cannot
    inline a generator's output.
    """
    return explode(array(expr))


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is within the row limit.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows} rows")
    return table
