"""Boundary value tests for column functions."""

from math import inf, log, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from assaynet.functions import activations, decisions, labels, losses, vectors
from tests.comparison import assert_same_rows

THREE_CLASS_SOFTMAX = [0.09003057317, 0.24472847105, 0.66524095577]

CASES = {
    "sigmoid": (
        activations.sigmoid,
        "double",
        [(0.0, 0.5), (-1e3, 0.0), (inf, 1.0), (nan, None)],
    ),
    "sigmoid_grad": (
        activations.sigmoid_grad,
        "double",
        [(0.5, 0.25), (1.0, 0.0), (None, None)],
    ),
    "relu": (
        activations.relu,
        "double",
        [(-inf, 0.0), (2.0, 2.0), (nan, None), (None, None)],
    ),
    "relu_grad": (
        activations.relu_grad,
        "double",
        [(0.0, 0), (5e-324, 1), (nan, None)],
    ),
    "softmax": (
        activations.softmax,
        "array<double>",
        [
            ([1.0, 2.0, 3.0], THREE_CLASS_SOFTMAX),
            ([1001.0, 1002.0, 1003.0], THREE_CLASS_SOFTMAX),
            ([-7.0], [1.0]),
            ([1.0, -inf], [None, None]),
            ([1.0, None], [None, None]),
            ([], []),
            (None, None),
        ],
    ),
    "clip": (
        lambda value: F.log(losses.clip_probability(value)),
        "double",
        [(0.0, log(1e-15)), (0.5, log(0.5)), (nan, None)],
    ),
    "encode_label": (
        labels.encode_label,
        "string",
        [("B", 0), ("M", 1), ("m", None), ("B ", None), ("", None), (None, None)],
    ),
    "one_hot": (
        lambda label: labels.one_hot(label, 3),
        "int",
        [(0, [1, 0, 0]), (2, [0, 0, 1]), (3, None), (-1, None), (None, None)],
    ),
    "class_weight": (
        labels.class_weight,
        "int",
        [(1, 2.0), (0, 1.0), (3, 1.0), (None, None)],
    ),
    "threshold_decision": (
        decisions.threshold_decision,
        "double",
        [(0.4, 0), (0.4000000000000001, 1), (1.0, 1), (1.5, None), (nan, None)],
    ),
    "argmax_decision": (
        decisions.argmax_decision,
        "array<double>",
        [([0.1, 0.4, 0.4], 1), ([0.5], 0), ([0.6], 1), ([], None), ([0.2, None], None)],
    ),
    "defect": (
        lambda vector: vectors.invalid_reason(vector, 2),
        "array<double>",
        [
            ([1.0, -1e308], None),
            ([1.0, nan], "not_finite"),
            ([None, 1.0], "not_finite"),
            ([-inf, 1.0], "not_finite"),
            ([], "wrong_width"),
            (None, "no_features"),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_function_on_boundary_values(spark, name):
    function, data_type, pairs = CASES[name]
    inputs = [(n, pair[0]) for n, pair in enumerate(pairs)]
    df = spark.createDataFrame(inputs, f"n int, x {data_type}")
    results = [tuple(row) for row in df.select("n", function("x")).collect()]
    assert_same_rows(results, [(n, pair[1]) for n, pair in enumerate(pairs)])


def test_log_loss_and_logit_gradient_for_single_row(spark):
    df = spark.createDataFrame([(1, [0.7, 0.2, 0.0])], "label int, p array<double>")
    row = df.select(
        losses.categorical_log_loss("label", "p"),
        losses.categorical_log_loss(lit(2), "p"),
        losses.categorical_log_loss(lit(0), F.slice("p", 1, 1)),
        losses.logit_gradient("label", "p"),
    ).first()
    assert row[:3] == pytest.approx((-log(0.2), 34.538776395, -log(0.3)))
    assert row[3] == pytest.approx([1.4, -1.6, 0.0])


def test_vector_round_trip_handles_special_characters_in_column_names(spark):
    column_names = ["mean radius", "a.b", "tick`mark"]
    df = spark.createDataFrame([(1.5, 2, nan)], column_names)
    vector_df = df.select(
        vectors.assemble_vector(column_names, finite_only=True).alias("v")
    )
    assert vector_df.select(
        *vectors.expand_vector("v", column_names)
    ).first().asDict() == dict(zip(column_names, [1.5, 2.0, None]))
