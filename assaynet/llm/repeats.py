"""Deduplicate long word sequences across documents using suffix automata.

The corpus is matched against itself, and streaming all of it through every shard's automaton would
take quadratic time. It is therefore sharded so that each window of words needs only one shard:

1. A window's *anchor* is the minimum hash of its shorter n-grams, so equal windows have equal
   anchors. A window whose anchor is in no other document cannot be a repeat or the source of one.
2. The remaining windows get a *route*: a partition key equal to the lowest id of a document with
   their anchor. Adjacent windows usually share a route and are merged into a *passage*.
3. A shard holds the distinct passages of a set of routes. Each passage is streamed through its
   shard's automaton, and the matching statistics give the spans to remove.
4. A route too large for one shard is split into several parts. Only windows with no earlier match
   in their part can have one elsewhere, so they are matched again, routed by their own text hash.

Hashes only determine partitioning. The automata compare the actual words, so the result is exact.
Automata are broadcast when the whole reference is small. Otherwise, each shard is sent only to the
tasks that stream its passages, and shards with many passages are replicated across several tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from assaynet.llm import suffix_automaton
from assaynet.llm.arrays import to_list_array, sizes_to_offsets, find_run_starts
from assaynet.llm.expressions import let, merged, replace_spans, text_of
from assaynet.llm.frames import (
    Materialiser,
    map_slices,
    scratch,
    materialise,
    temp_column_name,
    with_struct_fields,
)
from assaynet.llm.suffix_automaton import Automaton
from assaynet.llm.words import Words
from assaynet.runtime import broadcast_if_small

MIN_WORDS = 13

_RUNS_PER_WINDOW = 6
_PASSAGES_SCHEMA = (
    "id bigint, text_hash bigint, route bigint, start int, n_words int, text string"
)
# Rows with null text are spans to remove. Rows with text are windows that need a second pass.
_SPANS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["id", "text_hash"], pa.int64()),
        **dict.fromkeys(["start", "end"], pa.int32()),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class ShardSizes:
    """Size settings, in words, that bound memory usage without affecting the result.

    An automaton uses about 400 bytes per word. ``shard`` is the target size of one automaton,
    ``broadcast`` is the maximum combined size at which automata are broadcast, and ``stream`` is
    how many words one task streams through its replica of a shard.
    """

    shard: int = 100_000
    broadcast: int = 300_000
    stream: int = 2_000_000


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    sizes: ShardSizes = ShardSizes(),
) -> DataFrame:
    """Remove sequences of ``min_words`` words also found in a document with a lower integer id.

    ``kept_text``      the text without those words and their trailing whitespace
    ``removed_spans``  the maximal removed spans, as word offsets with exclusive ends
    ``n_words``        the original word count, of which ``n_removed`` were removed

    Matching uses the original input, and repeats within a single document are kept. Null text
    becomes an empty string. Rows that share an id are not deduplicated against each other, and rows
    with a null id are excluded from matching.
    """
    if not 1 <= min_words <= sizes.shard // 10:
        raise ValueError(
            "a repeat needs at least one word, and a shard room for ten repeats"
        )
    doc_id = col(id_col).cast("long")
    text = text_of(text_col)
    texts = docs.select(doc_id.alias("id"), text.alias("text")).where("id IS NOT NULL")
    with scratch(docs.sparkSession, "repeats") as store:
        spans = _find_repeated_spans(texts, min_words, sizes, store)
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        spans_by_doc = spans.groupBy("id", "text_hash").agg(
            merged(sorted_spans).alias("spans")
        )
        temp_cols = [temp_column_name() for _ in spans_by_doc.columns]
        repeats = materialise(spans_by_doc, "repeated-spans").toDF(*temp_cols)
    repeat_id, repeat_hash, repeat_spans = map(col, temp_cols)
    joined = docs.join(
        repeats, (doc_id == repeat_id) & (xxhash64(text) == repeat_hash), "left"
    )
    result = let(
        text, lambda value: _remove_spans(value, coalesce(repeat_spans, array()))
    )
    return with_struct_fields(joined, result).drop(*temp_cols)


def _remove_spans(text: Column, spans: Column) -> Column:
    word_pattern = lit(r"\S+\s*")
    indent = regexp_extract(text, r"^\s*", 0)
    kept_text = concat(
        indent, replace_spans(regexp_extract_all(text, word_pattern, 0), spans, "")
    )
    n_removed = aggregate(spans, lit(0), lambda acc, span: acc + span.end - span.start)
    return struct(
        when(size(spans) > 0, kept_text).otherwise(text).alias("kept_text"),
        spans.alias("removed_spans"),
        regexp_count(text, word_pattern).cast("long").alias("n_words"),
        n_removed.cast("long").alias("n_removed"),
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, sizes: ShardSizes, store: Materialiser
) -> DataFrame:
    passages = store(_route_passages(texts, min_words, sizes.shard // 4 + 1, store))
    first_pass = store(_match_passages(passages, min_words, sizes, store))
    spans = first_pass.where("text IS NULL")
    unresolved = first_pass.where("text IS NOT NULL")
    if unresolved.isEmpty():
        return spans
    windows = unresolved.withColumns(
        {"route": xxhash64("text"), "n_words": lit(min_words)}
    )
    return spans.union(
        _match_passages(windows.drop("end"), min_words, sizes, store).where(
            "text IS NULL"
        )
    )


def _match_passages(
    passages: DataFrame, min_words: int, sizes: ShardSizes, store: Materialiser
) -> DataFrame:
    """Partition passages into shards and match each passage against its shard's automaton."""
    reference = store(
        passages.groupBy("route", "text", "n_words").agg(F.min("id").alias("id"))
    )
    n_words = reference.agg(F.sum("n_words")).first()[0] or 0
    part_counts = reference.groupBy("route").agg(
        ceil(F.sum("n_words") / sizes.shard).alias("parts")
    )
    skewed_routes = broadcast_if_small(store(part_counts.where("parts > 1")))
    salt = pmod(xxhash64("text"), col("parts"))
    shard_cols = {
        "shard": pmod(xxhash64("route", salt), lit(n_words // sizes.shard + 1)),
        "in_part": isnotnull("parts"),
    }
    reference, passages = (
        df.join(skewed_routes, "route", "left").withColumns(shard_cols)
        for df in (reference, passages)
    )
    if n_words <= sizes.broadcast:
        return _match_by_broadcast(reference, passages, min_words)
    return _match_by_shard(reference, passages, min_words, sizes.stream, store)


def _route_passages(
    texts: DataFrame, min_words: int, max_windows: int, store: Materialiser
) -> DataFrame:
    anchors = map_slices(
        texts, partial(_distinct_anchors, min_words), "id bigint, anchor bigint"
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.min("id").alias("route"), F.max("id").alias("last"))
        .where("route < last")
        .drop("last")
    )
    routes = collect_set(struct("anchor", "route")).alias("routes")
    routed = texts.join(
        store(anchors.join(shared_anchors, "anchor").groupBy("id").agg(routes)), "id"
    )
    hashed = routed.withColumn("text_hash", xxhash64("text"))
    return map_slices(
        hashed, partial(_split_by_route, min_words, max_windows), _PASSAGES_SCHEMA
    )


def _anchored_windows(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and anchor hash of each full-length window."""
    ngrams_per_window = min(_RUNS_PER_WINDOW, (min_words + 1) // 2)
    ngram_hashes = words.grams(min_words - ngrams_per_window + 1).view(np.int64)
    min_hashes = ngram_hashes.copy()
    for shift in range(1, ngrams_per_window):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
    windows = np.flatnonzero(words.remaining >= min_words)
    return windows, min_hashes[windows]


def _distinct_anchors(min_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch["text"])
    windows, anchors = _anchored_windows(words, min_words)
    rows = words.row[windows]
    run_starts = find_run_starts(rows, anchors)
    return pa.record_batch(
        {"id": batch["id"].take(rows[run_starts]), "anchor": anchors[run_starts]}
    )


def _split_by_route(
    min_words: int, max_windows: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Build a passage from each run of up to ``max_windows`` consecutive windows on one route."""
    words = Words(batch["text"])
    windows, anchors = _anchored_windows(words, min_words)
    route_lookup = batch["routes"].flatten()
    lookup_indices = pc.index_in(anchors, route_lookup.field("anchor"))
    windows = windows[lookup_indices.is_valid().to_numpy(zero_copy_only=False)]
    routes = route_lookup.field("route").take(lookup_indices.drop_null()).to_numpy()

    n_skipped = windows - np.arange(len(windows))
    chunk_ids = words.position[windows] // max_windows
    run_starts = find_run_starts(n_skipped, words.row[windows], chunk_ids, routes)
    starts = windows[run_starts]
    n_words = np.diff(run_starts, append=len(windows)) + min_words - 1
    offsets = sizes_to_offsets(n_words)
    passage_words = words.flat.take(
        np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(n_words)
    )
    return pa.record_batch(
        {
            "id": batch["id"].take(words.row[starts]),
            "text_hash": batch["text_hash"].take(words.row[starts]),
            "route": routes[run_starts],
            "start": words.position[starts].astype(np.int32),
            "n_words": n_words.astype(np.int32),
            "text": pc.binary_join(to_list_array(passage_words, offsets), " "),
        }
    )


def _match_by_broadcast(
    reference: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    def build_shard_automaton(rows: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": rows["shard"][:1], "automaton": [pickle.dumps(_automaton(rows))]}
        )

    pickled = reference.groupBy("shard").applyInArrow(
        build_shard_automaton, "shard bigint, automaton binary"
    )
    automata = {row.shard: pickle.loads(row.automaton) for row in pickled.collect()}
    broadcast_automata = reference.sparkSession.sparkContext.broadcast(automata)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _scan_passages(
                broadcast_automata.value, batch, min_words
            ).to_batches()

    return passages.mapInArrow(match_batches, from_arrow_schema(_SPANS_SCHEMA))


def _match_by_shard(
    reference: DataFrame,
    passages: DataFrame,
    min_words: int,
    words_per_task: int,
    store: Materialiser,
) -> DataFrame:
    def match_shard(shard: pa.Table, shard_passages: pa.Table) -> pa.Table:
        return _scan_passages(
            {shard["shard"][0].as_py(): _automaton(shard)}, shard_passages, min_words
        )

    n_replicas = ceil(F.sum("n_words") / words_per_task).alias("copies")
    replica_counts = broadcast_if_small(
        store(passages.groupBy("shard").agg(n_replicas))
    )
    all_salts = explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    salt = pmod(xxhash64("id", "start"), col("copies")).alias("copy")
    shards = reference.join(replica_counts, "shard").select(
        "shard", all_salts, "id", "text"
    )
    salted = passages.join(replica_counts, "shard")
    salted = salted.select("shard", salt, "id", "text_hash", "start", "in_part", "text")
    cogrouped = shards.groupBy("shard", "copy").cogroup(salted.groupBy("shard", "copy"))
    return cogrouped.applyInArrow(match_shard, from_arrow_schema(_SPANS_SCHEMA))


def _split_words(rows: pa.Table | pa.RecordBatch) -> Iterator[list[bytes]]:
    return map(bytes.split, rows["text"].cast(pa.binary()).to_pylist())


def _automaton(rows: pa.Table) -> Automaton:
    rows = rows.sort_by("id")
    return suffix_automaton.build_automaton(
        zip(rows["id"].to_pylist(), _split_words(rows))
    )


def _scan_passages(
    automata: Mapping[int, Automaton],
    passages: pa.Table | pa.RecordBatch,
    min_words: int,
) -> pa.Table:
    metadata = (
        passages.select(["shard", "id", "text_hash", "start", "in_part"])
        .to_pydict()
        .values()
    )
    results = []
    for shard, doc_id, text_hash, offset, in_part, words in zip(
        *metadata, _split_words(passages)
    ):
        match_lengths = list(
            suffix_automaton.matching_statistics(automata[shard], words, doc_id)
        )
        for start, end in suffix_automaton.maximal_spans(match_lengths, min_words):
            results.append((doc_id, text_hash, offset + start, offset + end, None))
        for end in range(min_words, len(words) + 1) if in_part else ():
            if match_lengths[end - 1] < min_words:
                window = b" ".join(words[end - min_words : end])
                results.append(
                    (doc_id, text_hash, offset + end - min_words, offset + end, window)
                )
    return pa.Table.from_struct_array(pa.array(results, pa.struct(_SPANS_SCHEMA)))
