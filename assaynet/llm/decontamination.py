"""Detect benchmark contamination in documents using an Aho-Corasick automaton.

Benchmark items and documents share the same normalisation: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters collapses to a single space. Each word n-gram of an item, padded
with a space on both sides, is a pattern. The automaton matches all of its patterns in a single
pass over a document, and each match is mapped back to code point offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from assaynet.llm.arrays import (
    get_byte_buffers,
    to_list_array,
    sizes_to_offsets,
    record,
)
from assaynet.llm.expressions import let, merged, text_of
from assaynet.llm.frames import (
    map_texts,
    scratch,
    materialise,
    temp_column_name,
    with_struct_fields,
)

WINDOW_WORDS = 10
# The automaton uses up to 80 bytes of memory per pattern byte in each Python worker.
MAX_PATTERN_BYTES = 4_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPACE = ord(" ")
_NORMALISATION_TABLE = np.frombuffer(
    bytes(b if b > 127 or bytes([b]).isalnum() else _SPACE for b in range(256)).lower(),
    np.uint8,
)
_HITS_SCHEMA = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_SCAN_SCHEMA = f"n_words bigint, item_ids array<string>, hits {_HITS_SCHEMA}"


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_cols: Sequence[str] = ("text",),
    window_size: int = WINDOW_WORDS,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Add columns describing each document's word n-gram overlap with the benchmark.

    A match is ``window_size`` consecutive words shared with a benchmark item. Each column in
    ``item_cols`` (e.g. question and answer) is matched independently. Values shorter than the
    window must match in full, and values that are null or contain no words never match.

    ``n_words``       number of words in the text; 0 for null text
    ``n_hit``         number of words covered by at least one match
    ``contaminated``  whether the text has any match
    ``item_ids``      distinct non-null IDs of the matched items, sorted as strings
    ``spans``         merged match spans, as code point offsets with exclusive ends

    The documents are not shuffled if the patterns fit in ``max_pattern_bytes``. A larger benchmark
    is hash-partitioned into parts of roughly that size, and the corpus is scanned once per part,
    sequentially.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        col(item_id_col).cast("string").alias("item_id"),
        explode(array(*map(text_of, item_cols))).alias("text"),
    )
    item_bytes = items.agg(F.sum(octet_length("text") + 2)).first()[0] or 0
    n_parts = -(-item_bytes * (window_size + 1) // max_pattern_bytes)
    text = text_of(text_col)
    if n_parts <= 1:
        return with_struct_fields(
            docs, let(_build_scanner(items, window_size)(text), _summarise_scan)
        )
    return _scan_in_parts(docs, text, items, window_size, n_parts)


def _scan_in_parts(
    docs: DataFrame, text: Column, items: DataFrame, window_size: int, n_parts: int
) -> DataFrame:
    """Scan once per benchmark part, aggregate hits by text digest and join them to ``docs``."""
    digest = sha2(text, 256)
    part_id = pmod(xxhash64("item_id", "text"), lit(n_parts))
    with scratch(docs.sparkSession, "benchmark-parts") as store:
        part_hits = []
        for part_index in range(n_parts):
            scanner = _build_scanner(items.filter(part_id == part_index), window_size)
            texts = docs.select(digest.alias("digest"), text.alias("text"))
            matched = with_struct_fields(texts, scanner(col("text"))).filter(
                size("hits") > 0
            )
            part_hits.append(
                store(matched.select("digest", "item_ids", "hits").distinct())
            )
        hits_agg = struct(
            flatten(collect_list("item_ids")).alias("item_ids"),
            sort_array(flatten(collect_list("hits"))).alias("hits"),
        )
        join_key = temp_column_name()
        hits_col = temp_column_name()
        by_digest = reduce(DataFrame.union, part_hits).groupBy(
            col("digest").alias(join_key)
        )
        hits_by_digest = materialise(
            by_digest.agg(hits_agg.alias(hits_col)), "benchmark-hits"
        )
    scan = struct(
        regexp_count(text, lit(_WORD_PATTERN)).cast("long").alias("n_words"),
        coalesce(col(hits_col).item_ids, array()).alias("item_ids"),
        coalesce(col(hits_col).hits, array()).alias("hits"),
    )
    joined = docs.join(hits_by_digest, digest == col(join_key), "left")
    return with_struct_fields(joined, let(scan, _summarise_scan)).drop(
        join_key, hits_col
    )


def _summarise_scan(scan: Column) -> Column:
    def build_summary(merged_hits: Column) -> Column:
        n_hit = aggregate(
            merged_hits, lit(0), lambda acc, x: acc + x.end_word - x.first_word
        )
        spans = transform(merged_hits, lambda x: x.dropFields("first_word", "end_word"))
        return struct(
            scan.n_words.alias("n_words"),
            n_hit.cast("long").alias("n_hit"),
            (size(merged_hits) > 0).alias("contaminated"),
            sort_array(array_distinct(scan.item_ids)).alias("item_ids"),
            spans.alias("spans"),
        )

    return let(merged(scan.hits, "first_word", ("end_word", "end")), build_summary)


def _build_scanner(items: DataFrame, window_size: int) -> Callable[[Column], Column]:
    """Build and broadcast the automaton, and return a function that scans a text column.

    ``items`` is collected to the driver, so the caller must ensure its patterns fit in memory.
    """
    table = items.toArrow()
    ids_by_ngram = defaultdict(set)
    for batch in table.to_batches():
        lines = _NormalisedBatch(batch["text"]).spelled.split("\n")
        for item_id, line in zip(batch["item_id"].to_pylist(), lines):
            words = [word for word in line.split(" ") if word]
            for start in range(max(len(words) - window_size + 1, min(len(words), 1))):
                ids_by_ngram[tuple(words[start : start + window_size])].add(item_id)
    automaton = ahocorasick.Automaton()
    for words, item_ids in ids_by_ngram.items():
        automaton.add_word(
            f" {' '.join(words)} ", (len(words), frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    broadcast = items.sparkSession.sparkContext.broadcast(automaton)
    return lambda text: map_texts(
        lambda: lambda texts: _scan_batch(broadcast.value, texts), text, _SCAN_SCHEMA
    )


class _NormalisedBatch:
    """A batch of normalised texts with a mapping back to their original offsets.

    ``spelled`` concatenates the texts as `` word word \\n word \\n``, with one character per byte.
    ``offsets`` holds the word indices that delimit each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, text_offsets = get_byte_buffers(texts)
        ends = np.repeat(text_offsets[1:], 3)
        separators = np.tile(np.frombuffer(b" \n ", np.uint8), len(texts))
        self._folded = np.insert(
            _NORMALISATION_TABLE[data],
            np.append(0, ends),
            np.append(_SPACE, separators),
        )
        self._text_starts = text_offsets + 3 * np.arange(len(texts) + 1) + 1
        non_space = self._folded != _SPACE
        keep_mask = np.append(True, non_space[1:] | non_space[:-1])
        self._spelled = self._folded[keep_mask]
        self._edges = _find_word_boundaries(self._folded)
        self.spelled = self._spelled.tobytes().decode("latin-1")
        self.offsets = np.searchsorted(self._edges[:, 0], self._text_starts)

    def words_ending_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the indices of the words that end just before ``positions`` in ``spelled``."""
        return np.searchsorted(_find_word_boundaries(self._spelled)[:, 1], positions)

    def code_points(
        self, rows: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Map word ranges ``[first, last]`` to code point offsets in their original texts."""
        continuation_offsets = np.flatnonzero(self._folded & 0xC0 == 0x80)
        positions = np.array(
            [self._text_starts[rows], self._edges[first, 0], self._edges[last, 1]]
        )
        positions -= np.searchsorted(continuation_offsets, positions)
        return positions[1:] - positions[0]


def _find_word_boundaries(normalised_bytes: np.ndarray) -> np.ndarray:
    in_word = normalised_bytes > _SPACE
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2) + 1


def _scan_batch(automaton: ahocorasick.Automaton, texts: pa.Array) -> pa.Array:
    batch = _NormalisedBatch(texts)
    matches = list(automaton.iter(batch.spelled)) if len(automaton) else []
    last = batch.words_ending_at(
        np.array([end_pos for end_pos, _ in matches], np.int64)
    )
    first = last + 1 - np.array([n_words for _, (n_words, _) in matches], np.int64)
    rows = np.searchsorted(batch.offsets, last, "right") - 1
    row_id_sets = [set() for _ in range(len(texts))]
    for row, (_, (_, item_ids)) in zip(rows.tolist(), matches):
        row_id_sets[row].add(item_ids)

    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    start, end = batch.code_points(rows, first, last).astype(np.int32)
    hits = record(
        first_word=(first - batch.offsets[rows]).astype(np.int32),
        end_word=(last + 1 - batch.offsets[rows]).astype(np.int32),
        start=start,
        end=end,
    )
    return record(
        n_words=np.diff(batch.offsets),
        item_ids=pa.array(
            [list(set().union(*sets)) for sets in row_id_sets], pa.list_(pa.string())
        ),
        hits=to_list_array(
            hits, sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
        ),
    )
