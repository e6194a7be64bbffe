"""Queries that run each corpus operator on a directory of tables with production settings."""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from assaynet.llm import (
    bpe,
    decontamination,
    jaccard_join,
    main_text,
    quality_model,
    quality_rules,
    repeats,
    secret_scan,
    token_store,
    toxicity,
)
from assaynet.llm.arrays import to_binary_array, flatten_lists, record
from assaynet.llm.chunks import vocabulary_path
from assaynet.llm.frames import map_texts
from assaynet.llm.tables import read_table, read_texts
from assaynet.runtime import new_scratch_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
TOXICITY_THRESHOLD = 0.3


def rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and results under two policies."""
    return quality_rules.apply_policy(_build_quality_metrics(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failure_bits", "policy"),
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words each policy would keep with any single rule toggled."""
    return quality_rules.compute_ablations(_build_quality_metrics(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlap size, matched items and spans."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.with_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        *("contaminated", "spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes that those ids decode to.

    A single UDF computes all outputs from the ids, so Spark runs it in the encoder's Python worker.
    """
    ranks = bpe.read_ranks(vocabulary_path(RANKS_FILE))
    broadcast_ranks = spark.sparkContext.broadcast(ranks)

    def compute_digests(decoder: bpe.TreeDecoder, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        return record(
            n_tokens=np.diff(offsets),
            ids_sha256=_sha256(to_binary_array(ids.to_numpy().astype("<u4"), offsets)),
            decoded_sha256=_sha256(decoder.decode_lists(id_lists)),
        )

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    digests = map_texts(
        lambda: partial(compute_digests, bpe.TreeDecoder(broadcast_ranks.value)),
        col("ids"),
        schema,
    )
    encoded = bpe.encode(_read_documents(spark, data_dir), ranks)
    return encoded.select("doc_id", digests.alias("digests")).select(
        "doc_id", "digests.*"
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token shards, and read each document back through the index."""
    docs = read_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    tokenizer_file = vocabulary_path(TOKENIZER_FILE)
    fetched = token_store.write_tokens(docs, path, tokenizer_file, END_ID).fetch(docs)
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents similar to it."""
    return jaccard_join.jaccard_classes(_read_documents(spark, data_dir)).drop("n_rows")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to be at least grade 1.

    The labels define three grades: 0 for low quality, 1 for good quality but toxic, and 2 for good
    quality and non-toxic.
    """
    docs = _read_documents(spark, data_dir)
    labels = _read_training_labels(spark, data_dir)
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    model = quality_model.fit(docs, labels.withColumn("grade", grade), n_grades=3)
    return quality_model.with_grades(docs, model, min_grade=1).select(
        "doc_id", "kept", "expected_grade", "tail_probability", _is_held_out()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training split."""
    docs = _read_documents(spark, data_dir)
    lexicon = toxicity.learn_lexicon(docs, _read_training_labels(spark, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.with_toxicity(docs, lexicon)
    return scored.select("doc_id", _is_held_out(), "score", predicted, "n_hits")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` and summarise the pattern-based kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(formatted, ",")

    kinds = ("assign", "access", "hex")
    return secret_scan.with_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    normalised_text = trim(regexp_replace("kept_text", r"\s\s+|[\x09-\x0D]", " "))
    return repeats.remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, with boilerplate removed."""
    pages = read_texts(spark, data_dir, "pages")
    return main_text.with_main_text(pages).select("page_id", "url", "text", "n_chars")


def _build_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules.write_quality_metrics(
        _read_documents(spark, data_dir), new_scratch_path(spark, "ledger")
    )


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(value).hexdigest() for value in values.to_pylist()])


def _is_held_out() -> Column:
    """Flag a deterministic 25% holdout set, whose labels must not be used for training."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "documents").select("doc_id", "text")
