"""Chosen-path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a fixed number of MinHash values. Two sets match on any one of them with
probability equal to their Jaccard similarity. A run starts with all sets in one bucket. Each bucket
randomly picks an average of 1 / threshold MinHash positions and splits on the value at each, so a
pair at the threshold is expected to collide in one child bucket. Small buckets are compared by
brute force, and the rest are split recursively. Runs are repeated until such a pair is found with
the target recall.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode

from assaynet.llm.arrays import get_byte_buffers, mix64, find_run_starts
from assaynet.llm.components import find_local_roots
from assaynet.llm.frames import Materialiser
from assaynet.runtime import broadcast_if_small

SKETCH_SIZE = 128

_ROWS_SCHEMA = "path bigint, id bigint, sketch binary"
_GROUPS_SCHEMA = "group bigint, leader bigint, id bigint"
_CACHED_TOKENS = 1 << 16


@dataclass(frozen=True)
class ChosenPathSearch:
    """Configuration for a chosen-path search.

    ``recall`` is the minimum probability of finding a pair whose similarity equals ``threshold``;
    recall is higher for more similar pairs. A bucket stops splitting once it has at most
    ``brute_force_rows`` sets or reaches ``max_depth``. ``task_rows`` is the largest bucket that a
    single task processes locally, and does not affect the result.
    """

    threshold: float = 0.8
    recall: float = 0.999999
    brute_force_rows: int = 32
    max_depth: int = 6
    task_rows: int = 20_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        if not (self.max_depth >= 1 and 2 <= self.brute_force_rows <= self.task_rows):
            raise ValueError(
                "max_depth must be positive, and 2 <= brute_force_rows <= task_rows"
            )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum MinHash matches for a candidate pair. Uses half of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances()), (1 - self.recall) / 2)
        )

    @cached_property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall."""
        return next(
            n for n in itertools.count(1) if self.recall_after(n) >= self.recall
        )

    def recall_after(self, runs: int) -> float:
        """Return the recall at the threshold, assuming every bucket is split to ``max_depth``."""
        match_rate = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        p_extra_child, min_children = math.modf(1 / self.threshold)
        p_collision = np.ones(SKETCH_SIZE + 1)
        for _ in range(self.max_depth):
            p_miss = 1 - match_rate * p_collision
            p_collision = 1 - p_miss**min_children * (
                1 - p_extra_child + p_extra_child * p_miss
            )
        p_found = self._agreement_chances() * (1 - (1 - p_collision) ** runs)
        return float(p_found[self.min_agreement :].sum())

    def _agreement_chances(self) -> np.ndarray:
        p, n = self.threshold, SKETCH_SIZE
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )

    def embed(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sketches and every run's initial buckets for non-empty sets of hashed tokens.

        A sketch stores one byte per MinHash, which is enough for later splits. The first split uses
        the full hashes, so unrelated sets are separated immediately regardless of corpus size.
        """
        n_sets = len(offsets) - 1
        seeds = mix64(
            mix64(np.array([self.seed]))
            + np.arange(SKETCH_SIZE + self.runs, dtype=np.uint64)
        )
        minhashes = np.empty((n_sets, SKETCH_SIZE), np.uint64)
        chunk_starts = find_run_starts(offsets[:-1] // _CACHED_TOKENS).tolist()
        for start, end in itertools.pairwise([*chunk_starts, n_sets]):
            chunk = tokens[offsets[start] : offsets[end]]
            set_starts = offsets[start:end] - offsets[start]
            for hash_idx, multiplier in enumerate(seeds[:SKETCH_SIZE] | np.uint64(1)):
                minhashes[start:end, hash_idx] = np.minimum.reduceat(
                    chunk * multiplier, set_starts
                )
        root_paths = seeds[SKETCH_SIZE:]
        _, paths = self.split(
            minhashes, np.arange(n_sets).repeat(self.runs), np.tile(root_paths, n_sets)
        )
        sketches = (mix64(minhashes) >> np.uint64(56)).astype(np.uint8)
        return sketches, paths.reshape(n_sets, self._children(root_paths).sum())

    def split(
        self, minhashes: np.ndarray, rows: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign sets to child buckets. A bucket's path seeds all of its random choices."""
        n_children = self._children(paths)
        rows = rows.repeat(n_children)
        child_idx = np.arange(len(rows)) - (np.cumsum(n_children) - n_children).repeat(
            n_children
        )
        child_seeds = mix64(
            mix64(paths).repeat(n_children) + child_idx.astype(np.uint64)
        )
        values = minhashes[
            rows, (child_seeds % np.uint64(SKETCH_SIZE)).astype(np.int64)
        ]
        return rows, mix64(child_seeds ^ mix64(values)).view(np.int64)

    def _children(self, paths: np.ndarray) -> np.ndarray:
        return (1 / self.threshold + (mix64(paths) >> np.uint64(32)) / 2**32).astype(
            np.int64
        )


def find_candidate_groups(
    sets: DataFrame, search: ChosenPathSearch, materialiser: Materialiser
) -> DataFrame:
    """Run the search on a materialised DataFrame of ``id``, ``sketch`` and initial ``paths``.

    Every candidate pair shares at least one ``group``, whose ``leader`` is its minimum id. Returns
    one row per member, not per pair. Buckets too large for one task are split across the cluster.
    """
    members = sets.select("id", explode("paths").alias("path"))
    shared_buckets = members.groupBy("path").count().filter("count > 1")
    paths_by_id = (
        members.join(shared_buckets, "path")
        .groupBy("id")
        .agg(collect_list("path").alias("in"))
    )
    candidates = materialiser(sets.select("id", "sketch").join(paths_by_id, "id"))
    bucket_rows = candidates.select(explode("in").alias("path"), "id", "sketch")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_numpy()
            row_indices, paths = search.split(
                _get_sketch_matrix(batch), np.arange(len(batch)), paths
            )
            yield batch.take(row_indices).set_column(0, "path", pa.array(paths))

    group_dfs = []
    for depth in range(1, search.max_depth + 1):
        bucket_sizes = bucket_rows.groupBy("path").agg(
            count("*").alias("n"), F.min("id").alias("leader")
        )
        oversized_buckets = materialiser(
            bucket_sizes.filter(col("n") > search.task_rows).drop("n")
        )
        if oversized_buckets.isEmpty():
            group_dfs.append(_finish_search(bucket_rows, search, depth))
            break
        flagged_rows = bucket_rows.join(
            broadcast_if_small(oversized_buckets), "path", "left"
        )
        group_dfs.append(
            _finish_search(
                flagged_rows.filter("leader IS NULL").drop("leader"), search, depth
            )
        )
        bucket_rows = flagged_rows.filter("leader IS NOT NULL")
        if depth < search.max_depth:
            bucket_rows = materialiser(
                bucket_rows.drop("leader").mapInArrow(split_batches, _ROWS_SCHEMA)
            )
        else:
            group_dfs.append(
                bucket_rows.select(col("path").alias("group"), "leader", "id")
            )
    return materialiser(reduce(DataFrame.union, group_dfs).distinct())


def _finish_search(
    bucket_rows: DataFrame, search: ChosenPathSearch, depth: int
) -> DataFrame:
    sorted_rows = bucket_rows.repartition("path").sortWithinPartitions("path", "id")
    return sorted_rows.mapInArrow(
        partial(_finish_buckets, search, depth), _GROUPS_SCHEMA
    )


def _finish_buckets(
    search: ChosenPathSearch, first_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the remaining recursion levels locally, vectorised over all buckets in a batch.

    Matches from a bucket's descendants are merged, so a set is in at most one group per bucket.
    """
    for batch in _rebatch_by_bucket(batches):
        sketches, edges = _get_sketch_matrix(batch), []
        rows = np.arange(len(batch))
        paths = batch["path"].to_numpy()
        for depth in range(first_depth, search.max_depth + 1):
            if depth > first_depth:
                rows, paths = search.split(sketches, rows, paths)
                order = np.argsort(paths)
                rows, paths = rows[order], paths[order]
            bucket_sizes = np.diff(find_run_starts(paths), append=len(paths))
            is_small = (bucket_sizes <= search.brute_force_rows).repeat(bucket_sizes)
            pairs = _find_pairs_brute_force(
                sketches[rows[is_small]], paths[is_small], search.min_agreement
            )
            edges.append(rows[is_small][pairs])
            rows, paths = rows[~is_small], paths[~is_small]
        # Sets that still share a large bucket at max_depth are all candidates of each other.
        edges.append(np.array([rows, rows[np.searchsorted(paths, paths)]]))
        yield _build_groups(
            batch["id"].to_numpy(), find_local_roots(len(batch), *np.hstack(edges))
        )


def _find_pairs_brute_force(
    sketches: np.ndarray, paths: np.ndarray, min_agreement: int
) -> np.ndarray:
    """Compare all sketches within each bucket and return the row indices of candidate pairs."""
    left_rows = np.arange(len(paths))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in itertools.count(1):
        left_rows = left_rows[left_rows + offset < len(paths)]
        left_rows = left_rows[paths[left_rows] == paths[left_rows + offset]]
        if not len(left_rows):
            return np.hstack(pairs)
        match_bits = (sketches[left_rows] == sketches[left_rows + offset]).view(
            np.uint64
        )
        matched_rows = left_rows[
            np.bitwise_count(match_bits).sum(axis=1) >= min_agreement
        ]
        pairs.append(np.array([matched_rows, matched_rows + offset]))


def _build_groups(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Key each group by a hash of its members, so groups can be deduplicated across runs."""
    group_ids = np.zeros(len(ids), np.uint64)
    np.add.at(group_ids, roots, mix64(ids))
    groups = pa.record_batch(
        {"group": group_ids[roots].view(np.int64), "leader": ids[roots], "id": ids}
    )
    return groups.filter(np.bincount(roots)[roots] > 1)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no bucket spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_bucket_start = find_run_starts(combined["path"].to_numpy())[-1]
        yield combined[:last_bucket_start]
        pending = [combined[last_bucket_start:]]
    yield from pending


def _get_sketch_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return get_byte_buffers(batch["sketch"])[0].reshape(-1, SKETCH_SIZE)
