"""Similarity self-join of documents on the Jaccard similarity of their word n-gram sets.

1. A single pass computes a digest and a sketch for each text. Documents with the same digest are
   exact duplicates, and only the one with the lowest id is kept as their *representative*.
2. The chosen-path search generates candidate groups from the sketches alone.
3. The candidates' texts are read again and verified exactly by :mod:`assaynet.llm.tiles`, so there
   are no false positives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from assaynet.llm.arrays import to_binary_array, to_list_array, mix64, sizes_to_offsets
from assaynet.llm.chosen_path import (
    SKETCH_SIZE,
    ChosenPathSearch,
    find_candidate_groups,
)
from assaynet.llm.components import connected_components
from assaynet.llm.expressions import text_of
from assaynet.llm.frames import Materialiser, map_slices, scratch, materialise
from assaynet.llm.tiles import CandidateVerifier
from assaynet.llm.words import Words
from assaynet.runtime import broadcast_if_small

SHINGLE_WORDS = 5
BLOCK_DOCS = 512


def jaccard_classes(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    width: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_docs: int = BLOCK_DOCS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per integer id with ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets meets
    the search threshold. A class is a connected component, identified by its lowest id. Disabling
    ``count_links`` omits the link count ``n_links`` and takes far fewer comparisons on large classes.

    A text shorter than ``width`` words forms a single shingle, and one without words has no links.
    The ``n_rows`` rows that share an id are treated as one document, using one of their texts. Rows
    with a null id are ignored.
    """
    with scratch(docs.sparkSession, "jaccard-join") as materialiser:
        join = _JaccardJoin(
            docs, search, width, id_col, text_col, block_docs, materialiser
        )
        partial_links = materialiser(
            join.verifier.links(join.blocks, join.sets, count_links)
        )
        components = connected_components(
            partial_links.select("id", "leader"), materialiser
        )
        link_counts = partial_links.groupBy("id").agg(F.sum("links").alias("links"))
        linked_digests = materialiser(
            join.representatives.join(
                link_counts.join(components, "id", "left"), "id", "left"
            )
            .select(
                "digest",
                coalesce("root", "id").alias("class_id"),
                (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            )
            .filter("n_links > 0")
        )
        classes = join.documents.join(
            broadcast_if_small(linked_digests), "digest", "left"
        ).select(
            col("id").alias(id_col),
            coalesce("class_id", "id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            "n_rows",
        )
        return materialise(
            classes if count_links else classes.drop("n_links"), "jaccard-classes"
        )


def jaccard_pairs(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    width: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_docs: int = BLOCK_DOCS,
) -> tuple[DataFrame, DataFrame]:
    """Find the similar pairs behind :func:`jaccard_classes`, without expanding exact duplicates.

    Returns the pairs of representatives (``left_id < right_id``) with their ``jaccard`` similarity,
    and a mapping from each document that has words to its ``representative_id``.
    """
    with scratch(docs.sparkSession, "jaccard-join") as materialiser:
        join = _JaccardJoin(
            docs, search, width, id_col, text_col, block_docs, materialiser
        )
        pairs = join.verifier.pairs(join.blocks, join.sets)
        id_lookup = join.representatives.select(
            "digest", col("id").alias("representative_id")
        )
        members = join.documents.join(id_lookup, "digest")
        members = members.select(col("id").alias(id_col), "representative_id")
        return materialise(pairs, "jaccard-pairs"), materialise(
            members, "jaccard-members"
        )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    width: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row for the lowest id in each near-duplicate class, plus all rows with a null id."""
    classes = jaccard_classes(docs, search, width, id_col, text_col, count_links=False)
    is_canonical = col(id_col) == col("class_id")
    has_duplicate_id = col("n_rows") > 1
    drop_ids = broadcast_if_small(
        classes.filter(~is_canonical | has_duplicate_id).select(id_col)
    )
    unique_docs = docs.join(drop_ids, docs[id_col] == drop_ids[id_col], "left_anti")
    dedup_ids = classes.filter(is_canonical & has_duplicate_id).select(id_col)
    if dedup_ids.isEmpty():
        return unique_docs
    duplicate_rows = docs.join(
        broadcast_if_small(dedup_ids), docs[id_col] == dedup_ids[id_col], "left_semi"
    )
    return unique_docs.union(duplicate_rows.dropDuplicates([id_col]))


class _JaccardJoin:
    """Intermediate results shared by :func:`jaccard_classes` and :func:`jaccard_pairs`."""

    def __init__(
        self,
        docs: DataFrame,
        search: ChosenPathSearch,
        width: int,
        id_col: str,
        text_col: str,
        block_docs: int,
        materialiser: Materialiser,
    ) -> None:
        if width < 1 or block_docs < 1:
            raise ValueError("the shingle width and the block size must be positive")
        texts = docs.select(
            col(id_col).cast("long").alias("id"), text_of(text_col).alias("text")
        )
        texts = texts.filter("id IS NOT NULL")
        sketches = map_slices(
            texts,
            partial(_sketch, search, width),
            "id bigint, digest binary, size bigint, sketch binary, paths array<bigint>",
        )
        sketch_cols = ("size", "sketch", "paths")
        self.documents = materialiser(
            _deduplicate_by_key(sketches, "id", ("digest", *sketch_cols), "n_rows")
        )
        non_empty_docs = self.documents.filter("digest IS NOT NULL")
        self.representatives = materialiser(
            _deduplicate_by_key(
                non_empty_docs, "digest", ("id", *sketch_cols), "copies"
            )
        )

        groups = find_candidate_groups(self.representatives, search, materialiser)
        self.verifier = CandidateVerifier(
            groups, search.threshold, block_docs, materialiser
        )
        min_leaders = groups.groupBy("id").agg(F.min("leader").alias("family"))
        self.blocks = self.verifier.deal(self.representatives.join(min_leaders, "id"))
        candidates = texts.join(
            broadcast_if_small(self.blocks.select("id")), "id", "left_semi"
        )
        self.sets = map_slices(
            candidates,
            partial(_build_shingle_sets, width),
            "id bigint, digest binary, shingles binary",
        ).dropDuplicates(["id", "digest"])


def _deduplicate_by_key(
    df: DataFrame, key_col: str, value_cols: tuple[str, ...], count_col: str
) -> DataFrame:
    """Return each key's lowest row by ``value_cols`` and its row count. Aggregates map-side."""
    min_row = F.min(struct(*value_cols)).alias("first")
    return (
        df.groupBy(key_col)
        .agg(min_row, count("*").alias(count_col))
        .select(key_col, "first.*", count_col)
    )


def _hash_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return a mask of the texts that have words, and their shingle hashes, offsets and digests."""
    words = Words(texts)
    has_words = words.counts > 0
    shingles = words.grams(width)[(words.remaining >= width) | (words.position == 0)]
    offsets = sizes_to_offsets(np.maximum(words.counts[has_words] - width + 1, 1))
    digest_parts = [
        np.add.reduceat(hashes, offsets[:-1]) for hashes in (shingles, mix64(shingles))
    ]
    digests = to_binary_array(
        np.column_stack(digest_parts).ravel(), 2 * np.arange(len(offsets))
    )
    return has_words, shingles, offsets, digests


def _sketch(
    search: ChosenPathSearch, width: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    has_words, shingles, offsets, digests = _hash_shingles(batch["text"], width)
    sketches, paths = search.embed(shingles, offsets)
    row_offsets = np.arange(len(offsets))
    columns = {
        "digest": digests,
        "size": np.diff(offsets),
        "sketch": to_binary_array(sketches.ravel(), row_offsets * SKETCH_SIZE),
        "paths": to_list_array(paths.ravel(), row_offsets * paths.shape[1]),
    }
    row_indices = pa.array(np.cumsum(has_words) - 1, mask=~has_words)
    return pa.record_batch(columns).take(row_indices).add_column(0, "id", batch["id"])


def _build_shingle_sets(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    has_words, shingles, offsets, digests = _hash_shingles(batch["text"], width)
    sets = [
        np.unique(shingles[start:end]).tobytes()
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    ids = batch["id"].filter(has_words)
    return pa.record_batch(
        {"id": ids, "digest": digests, "shingles": pa.array(sets, pa.binary())}
    )
