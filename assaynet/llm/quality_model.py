"""Grade documents by ordinal regression with a cumulative logit link.

A single weight vector over hashed features scores each text, and ordered thresholds map the score
to grades: ``P(grade >= g) = sigmoid(weights . features - thresholds[g - 1])``. Because the weights
are shared, every rating informs every grade boundary and the cumulative probabilities are monotonic.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaynet.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    mix64,
    sizes_to_offsets,
    record,
)
from assaynet.llm.expressions import text_of
from assaynet.llm.fitting import (
    collect_examples,
    sample_labelled_docs,
    minimise,
    sigmoid,
)
from assaynet.llm.frames import map_slices, map_texts, with_struct_fields
from assaynet.llm.words import Words
from assaynet.sources.storage import write_small_table

MAX_LABELLED_ROWS = 8_000

# Features: hashed words; word shapes (a word's character classes and whether it starts a trigram
# that is repeated in the text); and the log2 bucket of the text's word count.
_WORD_COLUMNS = 1 << 15
_FORM_COLUMNS = 1 << 12
_LENGTH_COLUMNS = 32
N_FEATURES = _WORD_COLUMNS + _FORM_COLUMNS + _LENGTH_COLUMNS

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_CHAR_CLASS_BITS = np.array(
    [
        sum(1 << i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars)
        for byte in range(256)
    ]
)


@dataclass(frozen=True, eq=False)
class OrdinalModel:
    """Weights for the hashed features, and increasing thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single Parquet file."""
        write_small_table(spark, pa.Table.from_pylist([vars(self)]), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OrdinalModel:
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        return cls(np.array(row.weights), np.array(row.thresholds))

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= g)`` for each text and each grade ``g``, starting at 0."""
        rows, columns, values = hash_features(texts)
        scores = np.bincount(rows, self.weights[columns] * values, len(texts))
        has_words = np.bincount(rows) > 1
        tail_probs = sigmoid(scores[:, None] - self.thresholds) * has_words[:, None]
        return np.column_stack([np.ones(len(texts)), tail_probs])


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    max_rows: int = MAX_LABELLED_ROWS,
    l2_penalty: float = 0.3,
) -> OrdinalModel:
    """Fit the model to at most ``max_rows`` ratings by L2-regularised maximum likelihood.

    Spark selects the rated texts and hashes their features. Fitting then uses about 40 bytes of
    memory per distinct word in each text.

    Grades that are null or outside 0 to ``n_grades - 1`` are ignored. One featureless example per
    grade is added, so unseen grades keep a nonzero probability and an empty training set gives a
    uniform distribution.
    """
    if n_grades < 2:
        raise ValueError("an ordinal model needs two grades or more")
    valid_ratings = ratings.filter(col(grade_col).between(0, n_grades - 1))
    sample = sample_labelled_docs(
        docs, valid_ratings, grade_col, id_col, text_col, max_rows
    )
    train_docs = sample.withColumn("id", col("id").cast("string"))
    features = map_slices(
        train_docs,
        _pack_features,
        "id string, label int, columns binary, values binary",
    )
    examples = collect_examples(features)
    grades = np.append(examples["label"].to_numpy(), np.arange(n_grades))
    columns, offsets = get_byte_buffers(examples["columns"].combine_chunks())
    columns, offsets = columns.view(np.int32).astype(np.intp), offsets // 4
    values = get_byte_buffers(examples["values"].combine_chunks())[0].view(np.float32)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model, gaps = _model_from_params(params)
        scores = np.add.reduceat(model.weights[columns] * values, offsets[:-1])
        loss, grad_scores, grad_thresholds = _negative_log_likelihood(
            np.pad(scores, (0, n_grades)), grades, model
        )
        grad_terms = grad_scores[:-n_grades].repeat(np.diff(offsets)) * values
        grad_weights = (
            np.bincount(columns, grad_terms, N_FEATURES) + l2_penalty * model.weights
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(1, gaps[1:])
        return loss + l2_penalty / 2 * np.square(model.weights).sum(), np.append(
            grad_weights, grad_gaps
        )

    uniform_cdf = np.arange(1, n_grades) / n_grades
    initial_thresholds = np.log(uniform_cdf / (1 - uniform_cdf))
    initial_params = np.concatenate(
        [
            np.zeros(N_FEATURES),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    return _model_from_params(
        minimise(objective, initial_params, max_evaluations=100, tolerance=1e-3)
    )[0]


def with_grades(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's ``expected_grade`` and its ``tail_probability``, ``P(grade >= min_grade)``.

    ``kept`` is true if that probability is at least ``min_probability``. Null texts and texts
    without words have grade 0 with probability 1. No shuffle is needed.
    """
    if not 0 <= min_grade <= len(model.thresholds):
        raise ValueError(f"the model has the grades 0 to {len(model.thresholds)}")

    def score_batch(texts: pa.Array) -> pa.Array:
        tail_probs = model.tail_probabilities(texts)
        pass_prob = tail_probs[:, min_grade].copy()
        expected = tail_probs[:, 1:].sum(axis=1)
        return record(
            expected_grade=expected,
            tail_probability=pass_prob,
            kept=pass_prob >= min_probability,
        )

    schema = "expected_grade double, tail_probability double, kept boolean"
    return with_struct_fields(
        docs, map_texts(lambda: score_batch, text_of(text_col), schema)
    )


def hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in sorted COO format, as rows, columns and values.

    Word and word-shape values are the square roots of their relative frequencies in the text.
    """
    words = Words(texts)
    data, offsets = get_byte_buffers(words.flat)
    char_classes = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[data], offsets[:-1])
    trigrams = words.grams(3) ^ mix64(words.row)
    _, trigram_ids, trigram_counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    shape_hashes = mix64(2 * char_classes + (trigram_counts[trigram_ids] > 1))
    length_buckets = np.frexp(words.counts)[1].astype(np.int64)

    row_offsets = words.row * N_FEATURES
    flat_indices = [
        row_offsets + words.hashes().view(np.int64) % _WORD_COLUMNS,
        row_offsets + _WORD_COLUMNS + shape_hashes.view(np.int64) % _FORM_COLUMNS,
        np.arange(len(texts)) * N_FEATURES
        + _WORD_COLUMNS
        + _FORM_COLUMNS
        + length_buckets,
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, N_FEATURES)
    totals = np.where(columns < _WORD_COLUMNS + _FORM_COLUMNS, words.counts[rows], 1)
    return rows, columns.astype(np.int32), np.sqrt(counts / totals).astype(np.float32)


def _pack_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows, columns, values = hash_features(batch["text"])
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
    packed = {
        "columns": to_binary_array(columns, offsets),
        "values": to_binary_array(values, offsets),
    }
    return pa.record_batch({"id": batch["id"], "label": batch["label"], **packed})


def _model_from_params(params: np.ndarray) -> tuple[OrdinalModel, np.ndarray]:
    """Unpack the optimiser's parameter vector into a model and its threshold gaps.

    Thresholds are parameterised as the first threshold followed by log gaps to keep them ordered.
    """
    gaps = np.append(params[N_FEATURES], np.exp(params[N_FEATURES + 1 :].clip(-30, 30)))
    return OrdinalModel(params[:N_FEATURES], np.cumsum(gaps)), gaps


def _negative_log_likelihood(
    scores: np.ndarray, grades: np.ndarray, model: OrdinalModel
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood and its gradients with respect to scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    lower = cutpoints[grades] - scores
    upper = cutpoints[grades + 1] - scores
    gap_factor = -np.expm1(-np.diff(cutpoints))[grades]
    loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
    grad_lower = 1 / gap_factor - 1 + sigmoid(lower)
    grad_cutpoints = np.bincount(grades + 1, grad_upper, len(cutpoints)) + np.bincount(
        grades, grad_lower, len(cutpoints)
    )
    return float(loss.sum()), -(grad_upper + grad_lower), grad_cutpoints[1:-1]
