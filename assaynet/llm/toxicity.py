"""Score toxicity with a weighted lexicon, and learn such a lexicon from labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    broadcast,
    col,
    concat,
    desc,
    explode,
    length,
    lit,
    log,
    split,
    substring,
    when,
    xxhash64,
)

from assaynet.llm.arrays import flatten_lists, record
from assaynet.llm.expressions import text_of
from assaynet.llm.fitting import (
    collect_examples,
    sample_labelled_docs,
    minimise,
    sigmoid,
)
from assaynet.llm.frames import map_texts, scratch, with_struct_fields
from assaynet.llm.jaccard_join import jaccard_classes
from assaynet.llm.lexicon import Lexicon, Matcher, fold

MAX_LABELLED_ROWS = 30_000

_STEM_LENGTHS = range(3, 11)
# Minimum lift (toxic-to-clean frequency ratio) and evidence (in nats) for a candidate term. The
# evidence threshold is high enough that no vocabulary word is likely to reach it by chance.
_MIN_LIFT, _MIN_EVIDENCE = 10, 15
_MIN_BENIGN_TEXTS = 3
_MIN_WEIGHT = 0.01


def with_toxicity(
    docs_df: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, ``n_hits``, and the sorted matched ``terms``.

    Null and empty texts get the same score as any text without matches. Does not shuffle.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def build_scorer() -> Callable[[pa.Array], pa.Array]:
        matcher = Matcher(terms, lexicon.exceptions)

        def score_batch(texts: pa.Array) -> pa.Array:
            matches = list(map(matcher.match, texts.to_pylist()))
            raw_scores = [
                scale * sum(weights[t] * n for t, n in hits.items())
                for hits, scale in matches
            ]
            matched_terms = [sorted(terms[t] for t in hits) for hits, _ in matches]
            return record(
                score=sigmoid(lexicon.bias + np.array(raw_scores)),
                n_hits=pa.array([hits.total() for hits, _ in matches], pa.int64()),
                terms=pa.array(matched_terms, pa.list_(pa.string())),
            )

        return score_batch

    schema = "score double, n_hits bigint, terms array<string>"
    return with_struct_fields(
        docs_df, map_texts(build_scorer, text_of(text_col), schema)
    )


def learn_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = MAX_LABELLED_ROWS,
    exceptions: Sequence[str] = (),
) -> Lexicon:
    """Learn terms, exceptions and weights from at most ``max_rows`` documents labelled 0 or 1.

    Candidate terms are all words and stems overrepresented in toxic texts, regardless of
    language. Benign words that start with such a stem are added to ``exceptions``. A sparse
    logistic regression then fits the weights, dropping redundant terms. If there are no toxic
    examples, the lexicon is empty and every text gets the same low score.

    Exact and near duplicates with the same label count as a single text. Otherwise every word
    of a heavily duplicated toxic text would be overrepresented.
    """
    valid_labels_df = labels_df.filter(col(label_col).isin(0, 1))
    with scratch(docs_df.sparkSession, "toxic-vocabulary") as materialize:
        sample_df = materialize(
            sample_labelled_docs(
                docs_df, valid_labels_df, label_col, id_col, text_col, max_rows
            )
        )
        sample_df = _with_duplicate_classes(sample_df)
        vocab_df = materialize(_build_vocabulary(sample_df))
        totals = vocab_df.agg(F.sum("toxic"), F.sum("clean")).first()
        n_toxic, n_clean = (float(n or 1) for n in totals)
        lift = (col("toxic") / n_toxic) / ((col("clean") + 0.5) / n_clean)
        terms = _select_candidate_terms(vocab_df, lift)
        exceptions = (*exceptions, *_find_benign_words(vocab_df, lift, terms))
        examples = _compute_term_rates(sample_df, terms, exceptions)
    bias, weights = _fit_weights(examples, len(terms))
    term_weights = {
        term: float(weight)
        for term, weight in zip(terms, weights)
        if weight >= _MIN_WEIGHT
    }
    return Lexicon(term_weights, exceptions, bias)


def _with_duplicate_classes(sample_df: DataFrame) -> DataFrame:
    """Add ``class_id`` (exact/near-duplicate cluster) and ``copies`` (rows per cluster and label)."""
    keyed_df = sample_df.withColumn("text_id", xxhash64("text"))
    clusters_df = jaccard_classes(keyed_df, id_col="text_id", count_links=False)
    clustered_docs_df = keyed_df.join(broadcast(clusters_df), "text_id")
    counts_df = clustered_docs_df.groupBy("class_id", "label").agg(
        F.count("*").alias("copies")
    )
    return clustered_docs_df.join(broadcast(counts_df), ["class_id", "label"])


def _build_vocabulary(sample_df: DataFrame) -> DataFrame:
    """Compute the ``toxic`` and ``clean`` document frequencies of each normalized word.

    Each of n duplicates has weight 1/n. Sums use decimals so they do not depend on row order.
    """

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(set(fold(text))) for text in texts.to_pylist()], pa.string()
        )

    words = split(map_texts(lambda: extract_distinct_words, col("text"), "string"), " ")
    sample_weight = (1 / col("copies")).cast("decimal(15, 14)")
    toxic_freq, clean_freq = (
        F.round(F.sum(sample_weight * n), 8) for n in (col("label"), 1 - col("label"))
    )
    return (
        sample_df.select("label", "copies", explode(words).alias("word"))
        .filter("word != ''")
        .groupBy("word")
        .agg(toxic_freq.alias("toxic"), clean_freq.alias("clean"))
    )


def _extract_stems(max_chars: Column) -> Column:
    stems = (
        when(max_chars >= n, concat(substring("word", 1, n), lit("*")))
        for n in _STEM_LENGTHS
    )
    return array_compact(array(*stems))


def _select_candidate_terms(vocab_df: DataFrame, lift: Column) -> list[str]:
    """Return the words and stems that meet the lift and evidence thresholds.

    A stem is dropped if a longer candidate that extends it has the same toxic count.
    """
    word_forms = array_append(_extract_stems(length("word") - 1), col("word"))
    candidates_df = (
        vocab_df.select(explode(word_forms).alias("term"), "toxic", "clean")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("evidence", col("toxic") * log(lift))
        .filter((col("evidence") >= _MIN_EVIDENCE) & (lift >= _MIN_LIFT))
    )
    ranked_rows = candidates_df.orderBy(desc("evidence"), "term").collect()
    redundant_stems = {
        (f"{row.term[:n]}*", row.toxic)
        for row in ranked_rows
        for n in range(len(row.term.rstrip("*")))
    }
    return [
        row.term for row in ranked_rows if (row.term, row.toxic) not in redundant_stems
    ]


def _find_benign_words(
    vocab_df: DataFrame, lift: Column, terms: Sequence[str]
) -> list[str]:
    """Return words that match a stem in ``terms`` but recur in clean texts and have low lift."""
    spark = vocab_df.sparkSession
    terms_df = spark.createDataFrame(pa.table({"term": pa.array(terms, pa.string())}))
    benign_df = (
        vocab_df.filter((col("clean") >= _MIN_BENIGN_TEXTS) & (lift < _MIN_LIFT / 2))
        .select("word", "clean", explode(_extract_stems(length("word"))).alias("term"))
        .join(broadcast(terms_df), "term", "left_semi")
        .select("word", "clean")
        .distinct()
    )
    return [row.word for row in benign_df.orderBy(desc("clean"), "word").collect()]


def _compute_term_rates(
    sample_df: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> pa.Table:
    """Collect each example's label, duplicate cluster and term rates (hits per 100 words)."""
    entry_type = pa.struct([("term", pa.int32()), ("rate", pa.float32())])

    def build_featurizer() -> Callable[[pa.Array], pa.Array]:
        matcher = Matcher(terms, exceptions)

        def compute_rates(text: str) -> list[tuple[int, float]]:
            hits, scale = matcher.match(text)
            return sorted((term_id, scale * count) for term_id, count in hits.items())

        return lambda texts: pa.array(
            list(map(compute_rates, texts.to_pylist())), pa.list_(entry_type)
        )

    rates = map_texts(
        build_featurizer, col("text"), "array<struct<term: int, rate: float>>"
    )
    return collect_examples(
        sample_df.select("id", "label", "class_id", rates.alias("rates"))
    )


def _fit_weights(
    examples: pa.Table, n_terms: int, l1_reg: float = 0.05, l2_reg: float = 0.02
) -> tuple[float, np.ndarray]:
    """Fit an elastic-net logistic regression and return its bias and weights.

    Weights are parameterized as squares to keep them non-negative. A weak prior shrinks the bias
    towards the default for hand-written lexicons. Examples with the same duplicate cluster and
    label have a combined sample weight of 1.
    """
    labels = examples["label"].to_numpy()
    group_keys = np.column_stack([examples["class_id"].to_numpy(), labels])
    _, group_ids, group_sizes = np.unique(
        group_keys, axis=0, return_inverse=True, return_counts=True
    )
    sample_weights = 1 / group_sizes[group_ids.ravel()]
    entries, offsets = flatten_lists(examples["rates"].combine_chunks())
    row_ids = np.arange(len(labels)).repeat(np.diff(offsets))
    term_ids = entries.field("term").to_numpy()
    rates = entries.field("rate").to_numpy()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias_delta = params[0] - Lexicon.bias
        weights = params[1:] ** 2
        logits = params[0] + np.bincount(
            row_ids, weights[term_ids] * rates, len(labels)
        )
        loss = (
            sample_weights * (np.logaddexp(0, logits) - labels * logits)
        ).sum() + bias_delta**2 / 2
        loss += l1_reg * weights.sum() + l2_reg / 2 * (weights @ weights)
        errors = sample_weights * (sigmoid(logits) - labels)
        weight_grad = (
            np.bincount(term_ids, errors[row_ids] * rates, n_terms)
            + l1_reg
            + l2_reg * weights
        )
        return loss, np.append(errors.sum() + bias_delta, 2 * params[1:] * weight_grad)

    initial_params = np.append(Lexicon.bias, np.ones(n_terms))
    best_params = minimise(
        objective, initial_params, max_evaluations=500, tolerance=1e-7
    )
    return float(best_params[0]), best_params[1:] ** 2
