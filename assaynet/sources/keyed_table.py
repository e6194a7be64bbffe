"""Plain Parquet tables with one current row per key, updated through batch upserts.

Keys are partitioned into buckets. Each bucket consists of a few *parts*, stored in
``version=<n>/bucket=<b>`` directories. A merge writes one new part per affected bucket and
compacts the bucket's newest parts into it while they are not much larger than the new part, so the
part count per bucket grows logarithmically. Except for one bucket, a merge rewrites at most a fixed
multiple of its batch size.

A manifest tracks the active parts, which avoids directory listings. It is written last, alternating
between two files, so a failed merge leaves the table unchanged. Concurrent writers are unsupported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from assaynet.operators.groups import latest_per_key
from assaynet.runtime import BROADCAST_ROWS, cached, collect_bounded, shuffle_partitions
from assaynet.sources.storage import (
    read_small_table,
    stored_paths,
    write_small_table,
    write_table,
)

_MIN_BUCKETS, _MAX_BUCKETS = 8, 200_000
_PARTITIONS_PER_BUCKET = 16
_REWRITES_PER_ROW = 16


class _Part(NamedTuple):
    """Metadata for one part. ``rows`` counts input rows, so it is an upper bound on stored rows."""

    bucket: int
    version: int
    rows: int

    @property
    def folder(self) -> str:
        return f"version={self.version}/bucket={self.bucket}"


class _Manifest(NamedTuple):
    version: int
    last_batch: int
    bucket_by: str
    parts: list[_Part]

    def by_bucket(self) -> dict[int, list[_Part]]:
        """Group the parts by bucket, oldest first."""
        buckets = defaultdict(list)
        for part in sorted(self.parts):
            buckets[part.bucket].append(part)
        return buckets


@dataclass(frozen=True)
class KeyedTable:
    """An upsert table that keeps the row with the highest ``recency`` values for each key.

    The result is independent of arrival order, so batches may be late, out of order or replayed.
    ``bucket_by`` is a SQL expression over the keys, fixed by the first merge. It defaults to a hash
    of the keys, with the bucket count derived from the session's number of shuffle partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    recency: Sequence[str] = ()
    bucket_by: str | None = None

    def read(self) -> DataFrame:
        """Return the current row for each key.

        If the deltas (parts after each bucket's oldest) are small, only their keys are shuffled.
        """
        buckets = self._manifest().by_bucket().values()
        unchanged_df = self._rows(parts[0] for parts in buckets if len(parts) == 1)
        base_df = self._rows(parts[0] for parts in buckets if len(parts) > 1)
        delta_parts = [part for parts in buckets for part in parts[1:]]
        delta_df = self._rows(delta_parts)
        if sum(part.rows for part in delta_parts) <= BROADCAST_ROWS:
            changed_keys = broadcast(delta_df.select(struct(*self.keys).alias("_key")))
            join_condition = struct(*self.keys) == col("_key")
            unchanged_df = unchanged_df.union(
                base_df.join(changed_keys, join_condition, "left_anti")
            )
            base_df = base_df.join(changed_keys, join_condition, "left_semi")
        return unchanged_df.union(self._combined(base_df.union(delta_df)))

    def read_buckets(self, buckets: Iterable[int]) -> DataFrame:
        """Read the given buckets without a shuffle. The result may include superseded rows."""
        parts_by_bucket = self._manifest().by_bucket()
        return self._rows(
            part for bucket in set(buckets) for part in parts_by_bucket[bucket]
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch has already been merged."""
        return batch_id <= self._manifest().last_batch

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch, skipping it if its ``batch_id`` has already been merged."""
        manifest = self._manifest()
        if batch_id is not None and batch_id <= manifest.last_batch:
            return
        schema = self._rows(()).schema
        bucket_col = expr(manifest.bucket_by).cast("int").alias("bucket")
        version = manifest.version + 1
        with cached(batch_df.select(*schema.names).to(schema)) as updates_df:
            counts = collect_bounded(
                updates_df.groupBy(bucket_col).count(), _MAX_BUCKETS, "the bucket list"
            )
            sizes = dict(zip(counts["bucket"].to_pylist(), counts["count"].to_pylist()))
            parts_to_compact = _select_parts_to_compact(manifest.by_bucket(), sizes)
            merged_df = self._combined(
                updates_df.union(self._rows(parts_to_compact))
            ).select("*", bucket_col)
            version_path = f"{self.path}/version={version}"
            write_table(
                merged_df.hint("rebalance", "bucket"),
                version_path,
                partition_by=["bucket"],
            )
        for part in parts_to_compact:
            sizes[part.bucket] += part.rows
        new_parts = [_Part(bucket, version, size) for bucket, size in sizes.items()]
        last_batch = manifest.last_batch if batch_id is None else batch_id
        new_manifest = _Manifest(
            version,
            last_batch,
            manifest.bucket_by,
            [*{*manifest.parts} - parts_to_compact, *new_parts],
        )
        table = pa.Table.from_pylist([new_manifest._asdict()])
        write_small_table(self.spark, table, self._manifest_path(version))

    def superseded_folders(self) -> list[str]:
        """List directories that new reads no longer need. Cleanup is left to a retention policy."""
        manifest = self._manifest()
        active_dirs = {part.folder for part in manifest.parts}
        paths = stored_paths(self.spark, f"{self.path}/version=", "*/bucket=*")
        unreferenced_dirs = {
            "/".join(path.split("/")[-2:]) for path in paths
        } - active_dirs
        uncommitted_prefix = f"version={manifest.version + 1}/"
        return sorted(
            f"{self.path}/{name}"
            for name in unreferenced_dirs
            if not name.startswith(uncommitted_prefix)
        )

    def _combined(self, rows: DataFrame) -> DataFrame:
        if not self.recency:
            return rows.dropDuplicates(list(self.keys))
        return latest_per_key(rows, self.keys, self.recency)

    def _rows(self, parts: Iterable[_Part]) -> DataFrame:
        paths = sorted(f"{self.path}/{part.folder}" for part in parts)
        if not paths:
            # limit(0) lets the optimizer treat this as an empty relation.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _manifest(self) -> _Manifest:
        tables = (
            read_small_table(self.spark, self._manifest_path(slot)) for slot in range(2)
        )
        manifests = [
            _Manifest(**table.to_pylist()[0]) for table in tables if table is not None
        ]
        if manifests:
            latest = max(manifests)
            return latest._replace(parts=[_Part(*part) for part in latest.parts])
        n_buckets = max(
            _MIN_BUCKETS, shuffle_partitions(self.spark) // _PARTITIONS_PER_BUCKET
        )
        hash_expr = f"pmod(xxhash64({', '.join(self.keys)}), {n_buckets})"
        return _Manifest(0, -1, self.bucket_by or hash_expr, [])

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifest-{version % 2}.parquet"


class CountTable(KeyedTable):
    """A table that sums non-key columns per key. Pass ``batch_id`` to make merges idempotent."""

    def _combined(self, rows: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in rows.columns if name not in self.keys
        )
        return rows.groupBy(*self.keys).agg(*sums).select(*rows.columns)


def _select_parts_to_compact(
    parts_by_bucket: dict[int, list[_Part]], sizes: dict[int, int]
) -> set[_Part]:
    """Select the parts to compact when merging a batch with ``sizes`` rows per bucket.

    The affected bucket with the most parts is exempt from the rewrite budget; the others share it.
    """
    rewrite_budget = _REWRITES_PER_ROW * sum(sizes.values())
    selected_parts = set()
    ranked_buckets = sorted(
        sizes, key=lambda bucket: (-len(parts_by_bucket[bucket]), bucket)
    )
    for rank, bucket in enumerate(ranked_buckets):
        row_count = sizes[bucket]
        for part in reversed(parts_by_bucket[bucket]):
            if part.rows > 2 * row_count or rank and part.rows > rewrite_budget:
                break
            selected_parts.add(part)
            row_count = row_count + part.rows
            rewrite_budget = rewrite_budget - part.rows * bool(rank)
    return selected_parts
