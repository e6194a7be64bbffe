"""Scoring, inspecting and comparing networks on tables with edge-case rows."""

from math import inf, nan

import numpy as np
import pytest

from assaynet.model import Classifier, ModelError, Network, Scaler
from assaynet.operators import inspection, registry, scoring
from assaynet.queries.networks import compare_stored_models
from tests import toy
from tests.comparison import assert_same_rows, to_tuples

MODEL = Classifier(toy.NETWORK)
INVALID_FEATURE_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [None, 1.0],
    [nan, 1.0],
    [1.0, -inf],
]


def create_features_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "id int, features array<double>"
    )


@pytest.mark.parametrize("partitions", [1, 8])
def test_scores_only_valid_feature_vectors(spark, partitions):
    valid_vectors = [features for features, _ in toy.ROWS]
    df = create_features_df(
        spark, valid_vectors[:2] + INVALID_FEATURE_VECTORS + valid_vectors[2:]
    ).coalesce(partitions)
    scores, predictions = zip(
        *to_tuples(scoring.predict(df, MODEL).select("score", "prediction"))
    )
    nulls = [None] * len(INVALID_FEATURE_VECTORS)
    assert list(scores) == pytest.approx(
        toy.EXPECTED_SCORES[:2] + nulls + toy.EXPECTED_SCORES[2:]
    )
    assert list(predictions) == [0, 1, *nulls, 0, 1]


def test_predict_applies_model_scaler_and_threshold(spark):
    model = Classifier(
        toy.NETWORK, Scaler(np.array([10.0, 7]), np.array([30.0, 7])), None, 0.3
    )
    row = scoring.predict(create_features_df(spark, [[20.0, 7.5]]), model).first()
    assert (row.score, row.prediction) == pytest.approx((toy.EXPECTED_SCORES[2], 1))


def test_routing_column_selects_model_for_each_row(spark):
    uniform_model = Classifier(Network((2, 2), np.zeros(6)))
    scores_df = create_features_df(spark, [[1.0, 0.0]] * 3).select(
        scoring.score_with_routing([uniform_model, MODEL], "id")
    )
    assert [score for (score,) in to_tuples(scores_df)] == pytest.approx(
        [0.5, toy.EXPECTED_SCORES[0], None]
    )


def test_scoring_rejects_models_with_different_input_sizes(spark):
    with pytest.raises(ModelError):
        scoring.scores([MODEL, Classifier(Network.initial((3, 2)))])


def test_unit_with_only_zero_activations_is_dead(spark):
    df = create_features_df(spark, [[0.0, 0.0], [-1.0, 0.0], *INVALID_FEATURE_VECTORS])
    activity_df = inspection.hidden_unit_activity(df, toy.NETWORK).filter("layer = 0")
    expected = [(0, 0, 2, 0, 0.0, 0.0, True), (0, 1, 2, 2, 0.25, 0.375, False)]
    assert_same_rows(to_tuples(activity_df), expected)


def test_network_without_hidden_layers_has_no_hidden_units(spark):
    df = create_features_df(spark, [[1.0, 2.0]])
    assert inspection.hidden_unit_activity(df, Network.initial((2, 2))).isEmpty()


def test_ranking_is_unchanged_when_models_are_scored_in_batches(
    spark, odd_rows, monkeypatch
):
    expected = to_tuples(compare_stored_models(spark, odd_rows))
    monkeypatch.setattr(registry, "MAX_PARAMETERS", 400)
    assert_same_rows(to_tuples(compare_stored_models(spark, odd_rows)), expected)
