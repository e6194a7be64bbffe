"""Verify candidate pairs by exact Jaccard similarity, in tasks of bounded size.

Candidates with the same minimum id across their groups form a *family*, which is partitioned into
*blocks*. Each task handles one *tile*: the candidates in two blocks that share a group, compared as
one matrix product. A pair belongs to one tile, so it is counted once however many runs found it.

The number of tiles is quadratic in the family size, so large families are first searched in linear
time for *cores*, whose members need no pairwise comparison:

- When counting links, a core holds sets so close to the family's centroid that any two are linked.
- When only clustering, a core is a connected component from comparing each block with a few others.

Candidates outside a core are compared as usual, so cores never change the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from assaynet.llm.arrays import get_byte_buffers
from assaynet.llm.components import connected_components, find_local_roots
from assaynet.llm.frames import Materialiser

# When sizing blocks, a document's weight is its shingle count divided by this value, rounded up.
_SHINGLES_PER_DOCUMENT = 2048
# Up to this many blocks, comparing a whole family is cheaper than searching for its cores.
_SMALL_GROUP_BLOCKS = 8
_MAX_MATRIX_CELLS = 4 << 20
_ROUNDING_MARGIN = 1e-6

_LINKS_SCHEMA = "id bigint, leader bigint, links bigint"
_PAIRS_SCHEMA = "left_id bigint, right_id bigint, jaccard double"


@dataclass(frozen=True)
class CandidateVerifier:
    """Verifies the candidate ``groups`` from a similarity search to produce exact links.

    Its methods take the ``blocks`` from :meth:`deal` and the candidates' ``shingle_sets``: one row
    per ``id`` and ``digest``, with the distinct 64-bit ``shingles`` packed as bytes.
    """

    groups: DataFrame
    threshold: float
    block_docs: int
    store: Materialiser

    def deal(self, members: DataFrame) -> DataFrame:
        """Hash-partition each ``family`` into ``n_blocks``, adding ``block`` and its ``number``."""
        members = members.select("id", "digest", "size", "copies", "family")
        weight = F.sum(ceil(col("size") / _SHINGLES_PER_DOCUMENT))
        block_counts = members.groupBy("family").agg(
            ceil(weight / self.block_docs).alias("n_blocks")
        )
        block_index = pmod(xxhash64("id"), col("n_blocks"))
        block_cols = {"number": block_index, "block": xxhash64("family", block_index)}
        return self.store(members.join(block_counts, "family").withColumns(block_cols))

    def pairs(self, blocks: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return each linked pair once, with its ``jaccard`` similarity."""
        return self._compare(
            self._meetings(_without_cores(blocks)),
            shingle_sets,
            _list_links,
            _PAIRS_SCHEMA,
        )

    def links(
        self, blocks: DataFrame, shingle_sets: DataFrame, exact_counts: bool
    ) -> DataFrame:
        """Return edges from each linked ``id`` to a ``leader`` that together connect each cluster.

        With ``exact_counts``, an id's ``links`` sum to its link count, including exact duplicates.
        """
        large_families = blocks.filter(col("n_blocks") > _SMALL_GROUP_BLOCKS)
        if large_families.isEmpty():
            return self._compare(
                self._meetings(_without_cores(blocks)),
                shingle_sets,
                _count_links,
                _LINKS_SCHEMA,
            )
        shingle_sets = self.store(shingle_sets)
        large_families = self.deal(self._whole_families(large_families))
        find_cores = self._central_members if exact_counts else self._connected_members
        core_links = self.store(
            self._links_within(
                find_cores(large_families, shingle_sets).join(large_families, "id")
            )
        )
        cores = core_links.select("id", col("leader").alias("core"))
        family_key = when(isnull("core"), col("family")).otherwise(xxhash64("core"))
        blocks = self.deal(
            blocks.join(cores, "id", "left").withColumn("family", family_key)
        )
        comparisons = self._meetings(blocks.join(cores, "id", "left"))
        return core_links.union(
            self._compare(comparisons, shingle_sets, _count_links, _LINKS_SCHEMA)
        )

    def _whole_families(self, large_families: DataFrame) -> DataFrame:
        """Merge families that share a group, as a dissimilar low-id candidate can split a family."""
        group_families = (
            self.groups.join(large_families, "id").select("group", "family").distinct()
        )
        min_families = group_families.groupBy("group").agg(
            F.min("family").alias("lowest")
        )
        roots = connected_components(
            group_families.join(min_families, "group").drop("group"), self.store
        )
        joined = large_families.join(roots.toDF("family", "root"), "family", "left")
        return joined.withColumn("family", coalesce("root", "family"))

    def _central_members(self, blocks: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return ids near the centroid of their family's first block, with the family as ``core``."""
        threshold = self.threshold
        members = blocks.join(shingle_sets, ["id", "digest"])
        first_blocks = (
            members.filter("number = 0").select("family", "shingles").groupBy("family")
        )
        centroids = first_blocks.applyInArrow(
            _compute_centroid, "family bigint, centre binary"
        )
        block_centroids = self.store(
            blocks.select("family", "block").distinct().join(centroids, "family")
        )
        return (
            members.select("block", "id", col("family").alias("core"), "shingles")
            .groupBy("block")
            .cogroup(block_centroids.groupBy("block"))
            .applyInArrow(
                lambda block, centroid: _filter_near_centroid(
                    block, centroid, threshold
                ),
                "id bigint, core bigint",
            )
        )

    def _connected_members(
        self, blocks: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Compare blocks adjacent in a binary tree and return each id's component as ``core``."""
        block_index = col("number")
        adjacent = array(
            block_index, floor(block_index / 2), 2 * block_index, 2 * block_index + 1
        )
        valid_indices = F.filter(
            array_distinct(adjacent), lambda n: n < col("n_blocks")
        )
        target_blocks = transform(valid_indices, lambda n: xxhash64("family", n))
        links = self._compare(
            blocks.withColumn("met", target_blocks),
            shingle_sets,
            _count_links,
            _LINKS_SCHEMA,
        )
        roots = connected_components(links.select("id", "leader"), self.store)
        return blocks.join(roots, "id", "left").select(
            "id", coalesce("root", "id").alias("core")
        )

    def _links_within(self, cores: DataFrame) -> DataFrame:
        """Link all members of each core. Cores that fit in one block save no tiles and are dropped."""
        core_stats = cores.groupBy("core").agg(
            count("*").alias("n"),
            F.min("id").alias("leader"),
            F.sum("copies").alias("total"),
        )
        large_cores = cores.join(core_stats.filter(col("n") > self.block_docs), "core")
        return large_cores.select(
            "id", "leader", (col("total") - col("copies")).alias("links")
        )

    def _meetings(self, blocks: DataFrame) -> DataFrame:
        """Add ``met``: the blocks of candidates in the same groups, excluding the row's own core."""
        members = self.groups.join(blocks.select("id", "block", "core"), "id")
        group_blocks = members.groupBy("group", col("core").alias("other_core")).agg(
            sort_array(collect_set("block")).alias("blocks")
        )
        to_compare = members.join(group_blocks, "group").filter(
            "(core = other_core) IS NOT TRUE"
        )
        target_blocks = array_distinct(flatten(collect_set("blocks"))).alias("met")
        return self.store(
            blocks.join(to_compare.groupBy("id").agg(target_blocks), "id")
        )

    def _compare(
        self,
        comparisons: DataFrame,
        shingle_sets: DataFrame,
        format_links: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Replicate each shingle set to its tiles and apply ``format_links`` to each tile's links."""
        threshold = self.threshold
        tiles = transform(
            "met",
            lambda other: struct(
                least("block", other).alias("first_block"),
                greatest("block", other).alias("second_block"),
                (col("block") <= other).alias("in_first"),
                (col("block") >= other).alias("in_second"),
            ),
        )
        return (
            shingle_sets.join(comparisons, ["id", "digest"])
            .select("id", "copies", "shingles", inline(tiles))
            .groupBy("first_block", "second_block")
            .applyInArrow(
                lambda tile: format_links(*_find_exact_links(tile, threshold)), schema
            )
        )


def _without_cores(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("core", lit(None).cast("long"))


def _flatten_shingles(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingles of all rows and the shingle count per row."""
    data, offsets = get_byte_buffers(table["shingles"].combine_chunks())
    return data.view(np.uint64), np.diff(offsets) // 8


def _compute_centroid(block: pa.Table) -> pa.Table:
    """Return the shingles that occur in more than half of the block's sets."""
    shingles, counts = np.unique(_flatten_shingles(block)[0], return_counts=True)
    centroid = shingles[2 * counts > len(block)].tobytes()
    return pa.table({"family": block["family"][:1], "centre": [centroid]})


def _filter_near_centroid(
    block: pa.Table, centroids: pa.Table, threshold: float
) -> pa.Table:
    """Keep sets whose distance from the centroid is under half the pair limit for threshold t.

    Two sets that together miss m of the centroid's c shingles and add e others have an intersection
    of at least c - m and a union of at most c + e, so they are linked if m + t * e <= (1 - t) * c.
    """
    centroid = np.frombuffer(b"".join(centroids["centre"].to_pylist()), np.uint64)
    shingles, sizes = _flatten_shingles(block)
    overlap = np.bincount(
        np.arange(len(block)).repeat(sizes), np.isin(shingles, centroid)
    )
    distance = len(centroid) - overlap + threshold * (sizes - overlap)
    is_near = 2 * distance < (1 - threshold) * len(centroid) - _ROUNDING_MARGIN
    return block.select(["id", "core"]).filter(is_near)


def _find_exact_links(
    tile: pa.Table, threshold: float
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile sorted by id, plus each link's two row indices and Jaccard similarity."""
    tile = tile.sort_by("id")
    shingles, sizes = _flatten_shingles(tile)
    first, second = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_first", "in_second")
    )

    order = np.argsort(shingles)
    rows = np.arange(len(tile)).repeat(sizes)[order]
    shingles = shingles[order]
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = rows[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    overlap = np.zeros((len(first), len(second)))
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(_MAX_MATRIX_CELLS // len(tile), 1)
    for start in range(0, n_columns, chunk_size):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(tile), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        overlap += incidence[first] @ incidence[second].T
    jaccard = overlap / (sizes[first, None] + sizes[second] - overlap)
    is_linked = jaccard >= threshold
    left, right = np.nonzero(
        np.triu(is_linked, 1) if np.array_equal(first, second) else is_linked
    )
    return tile, first[left], second[right], jaccard[left, right]


def _count_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each linked document's link count, including duplicates, and minimum reachable id."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    leaders = ids[find_local_roots(len(ids), left, right)]
    result = pa.table({"id": ids, "leader": leaders, "links": n_links.astype(np.int64)})
    return result.filter(n_links > 0)


def _list_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    pair_ids = np.sort(tile["id"].to_numpy()[[left, right]], axis=0)
    return pa.table(
        {"left_id": pair_ids[0], "right_id": pair_ids[1], "jaccard": jaccard}
    )
