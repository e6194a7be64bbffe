"""Tests for the ordinal regression model of text quality."""

import numpy as np
import pytest

from assaynet.llm import quality_model, queries
from assaynet.llm.fitting import collect_examples, sample_labelled_docs, minimise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_rows_by_key,
    read_column_by_key,
    with_conflicting_columns,
)

N_GRADES = 4


def generate_graded_text(doc_id: int) -> str:
    """Generate text of grade ``doc_id % N_GRADES``; lower grades have more corrupted words."""
    words = generate_text(doc_id, 60).split()
    n_corrupted = 20 * (N_GRADES - 1 - doc_id % N_GRADES)
    return " ".join(
        [*(f"{word}###" for word in words[:n_corrupted]), *words[n_corrupted:]]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(doc_id, generate_graded_text(doc_id)) for doc_id in range(400)]
    )
    rows = [(doc_id, doc_id % N_GRADES) for doc_id in range(300)]
    edge_case_rows = [(300, None), (301, 9), (302, -1), (None, 2), (10**6, 1), (0, 0)]
    ratings = spark.createDataFrame(rows + edge_case_rows, "doc_id long, grade int")
    return quality_model.fit(
        with_conflicting_columns(docs, "label", "grade"), ratings, N_GRADES
    )


def test_predicts_held_out_grades_with_increasing_thresholds(spark, model):
    assert (np.diff(model.thresholds) > 0).all()
    docs = documents(
        spark, [(doc_id, generate_graded_text(doc_id)) for doc_id in range(400, 500)]
    )
    for doc_id, row in collect_rows_by_key(
        quality_model.with_grades(docs, model, min_grade=2)
    ).items():
        assert round(row["expected_grade"]) == doc_id % N_GRADES
        assert (
            row["kept"] == (doc_id % N_GRADES >= 2) == (row["tail_probability"] >= 0.5)
        )


def test_edge_case_and_duplicate_rows_get_valid_scores(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, t) for t in EDGE_CASE_TEXTS * 2]), "kept"
    )
    rows = quality_model.with_grades(docs, model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 3 for row in rows
    )
    assert {row.expected_grade for row in rows if not (row.text or "").strip()} == {0}


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.parquet")
    loaded = quality_model.OrdinalModel.load(spark, f"{tmp_path}/model.parquet")
    assert (loaded.weights == model.weights).all() and (
        loaded.thresholds == model.thresholds
    ).all()


def test_empty_training_set_gives_uniform_grade_distribution(spark):
    empty_df = documents(spark, [])
    model = quality_model.fit(
        empty_df, empty_df.selectExpr("doc_id", "0 AS grade"), N_GRADES
    )
    row = quality_model.with_grades(documents(spark, [(0, "a b")]), model).first()
    assert (row.expected_grade, row.tail_probability) == pytest.approx(
        (1.5, 0.75), abs=1e-3
    )
    assert quality_model.with_grades(empty_df, model).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(50)])
    labels = docs.selectExpr("doc_id", "1 AS grade")
    first, second = (
        sorted(
            sample_labelled_docs(
                docs, df, "grade", "doc_id", "text", max_rows=7
            ).collect()
        )
        for df in (labels, labels.union(labels).repartition(3))
    )
    assert len(first) == 7 and first == second
    sample_with_duplicates = sample_labelled_docs(
        docs.union(docs), labels, "grade", "doc_id", "text", max_rows=7
    )
    assert collect_examples(sample_with_duplicates).num_rows == 7


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, gradient

    assert minimise(rosenbrock, np.array([0.0, 0.0]), 500, 1e-12) == pytest.approx(
        [1, 1], abs=1e-3
    )


def test_quality_grades_query_is_accurate_on_held_out_labels(spark, busy_lab_tables):
    result = collect_rows_by_key(queries.quality_grades(spark, busy_lab_tables))
    labels = read_column_by_key(busy_lab_tables, "labels", "quality")
    for label in (0, 1):
        predictions = [
            result[i]["kept"]
            for i in labels
            if labels[i] == label and result[i]["held_out"]
        ]
        assert np.mean(predictions) == pytest.approx(label, abs=0.03)
