"""Parquet I/O and path utilities for any Hadoop file system available to the session."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from assaynet.runtime import new_scratch_path

MAX_SMALL_TABLE_BYTES = 256 << 20
# Spark's readers skip directories whose names begin with an underscore.
SUPERSEDED = "_superseded"

_TRUNCATION_ERRORS = ("org.apache.hadoop.fs.ChecksumException", "java.io.EOFException")

_log = logging.getLogger(__name__)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back, which also truncates its lineage.

    Existing data at ``path`` is first archived by :func:`archive_existing_path`.
    """
    archive_existing_path(df.sparkSession, path)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def archive_existing_path(spark: SparkSession, path: str) -> None:
    """Move any existing data at ``path`` into the sibling ``_superseded`` directory.

    The data may be a previous output, a partial write or unrelated files, so it is archived intact
    rather than deleted. This library never cleans up the archive.
    """
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return
    archive_path = f"{hadoop_path.getParent().toString()}/{SUPERSEDED}/{hadoop_path.getName()}-{uuid.uuid4().hex}"
    _, target_path = _locate(spark, archive_path)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(hadoop_path, target_path)
    ):
        raise OSError(f"{path} exists and cannot be kept as {archive_path}")
    _log.info("kept the earlier %s as %s", path, archive_path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory and delete it when the context exits."""
    temp_dir = new_scratch_path(spark, purpose)
    file_system, hadoop_path = _locate(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def is_small_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file no larger than ``MAX_SMALL_TABLE_BYTES``."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.isFile(hadoop_path):
        return False
    return file_system.getFileStatus(hadoop_path).getLen() <= MAX_SMALL_TABLE_BYTES


def stored_paths(spark: SparkSession, prefix: str, pattern: str) -> list[str]:
    """List the paths that match the literal ``prefix`` followed by the glob ``pattern``."""
    escaped_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", prefix)
    file_system, glob_path = _locate(spark, escaped_prefix + pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    ]


def list_path_numbers(spark: SparkSession, prefix: str, suffix: str = "") -> list[int]:
    """List every n for which the path ``<prefix><n><suffix>`` exists, in descending order."""
    paths = stored_paths(spark, prefix, f"*{suffix}")
    path_regex = re.compile(
        rf"/{re.escape(prefix.rpartition('/')[2])}(\d+){re.escape(suffix)}$"
    )
    return sorted(
        (int(match[1]) for match in map(path_regex.search, paths) if match),
        reverse=True,
    )


def write_small_table(spark: SparkSession, table: pa.Table, path: str) -> None:
    """Write a small table, such as model parameters, to one Parquet file without a Spark job.

    An existing file at ``path`` is overwritten in place; an existing directory is archived.
    """
    file_system, hadoop_path = _locate(spark, path)
    if file_system.isDirectory(hadoop_path):
        archive_existing_path(spark, path)
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(buffer.getvalue().to_pybytes())
    finally:
        stream.close()


def read_small_table(spark: SparkSession, path: str) -> pa.Table | None:
    """Read a small table on the driver, or return None if it is missing or partially written.

    Raises ``ValueError`` if the table exceeds ``MAX_SMALL_TABLE_BYTES``. The Parquet footer is
    written last, so an interrupted write is never mistaken for a complete one.
    """
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    if file_system.getContentSummary(hadoop_path).getLength() > MAX_SMALL_TABLE_BYTES:
        raise ValueError(f"{path} holds more than {MAX_SMALL_TABLE_BYTES} bytes")
    if file_system.isDirectory(hadoop_path):
        is_complete = file_system.exists(hadoop_path.suffix("/_SUCCESS"))
        return spark.read.parquet(path).toArrow() if is_complete else None
    stream = file_system.open(hadoop_path)
    try:
        return pq.ParquetFile(pa.BufferReader(bytes(stream.readAllBytes()))).read()
    except pa.ArrowInvalid:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() in _TRUNCATION_ERRORS:
            return None
        raise
    finally:
        stream.close()


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
