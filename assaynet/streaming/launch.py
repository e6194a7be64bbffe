"""Shared helpers for configuring the state store and starting streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Store state in RocksDB instead of on the executor heap for queries started in this context.

    Options already set on the session are not overridden.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_STORE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    writer: DataStreamWriter, output_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes all available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_path}/progress")
        .trigger(**trigger)
        .start()
    )
