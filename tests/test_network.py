"""Executor-side network math, checked against brute-force reference implementations."""

import numpy as np
import pytest

from assaynet.model import (
    Classifier,
    ModelError,
    Network,
    Scaler,
    TrainingSettings,
    learning,
)
from tests import brute_force, toy

FEATURES = np.array([features for features, _ in toy.ROWS])
LABELS = np.array([label for _, label in toy.ROWS])


def test_initial_weights_are_seeded_and_scaled_by_fan_in():
    network = Network.initial((30, 500, 2))
    (first_bias, first_weights), (last_bias, last_weights) = network.layers
    assert first_weights[0, :3] == pytest.approx(
        [0.128251043, -0.035699689, 0.167232461]
    )
    assert (first_weights.var(), last_weights.var()) == pytest.approx(
        (2 / 30, 2 / 500), rel=0.1
    )
    assert not first_bias.any() and not last_bias.any()
    assert not np.array_equal(
        network.values, Network.initial((30, 500, 2), seed=1).values
    )


@pytest.mark.parametrize("sizes", [(30,), (30, 0, 2), (30, 8, 1), (2000, 2000, 2)])
def test_rejects_invalid_layer_sizes(sizes):
    with pytest.raises(ModelError):
        Network.initial(sizes)


def test_from_layers_rejects_incompatible_shapes():
    with pytest.raises(ModelError):
        Network.from_layers(
            [np.ones((2, 3)), np.ones((4, 2))], [np.ones(3), np.ones(2)]
        )


def test_rejects_scaler_with_mismatched_feature_count():
    with pytest.raises(ModelError):
        Classifier(toy.NETWORK, Scaler(np.zeros(3), np.ones(3)))


def test_probabilities_match_known_scores_and_do_not_overflow():
    assert toy.NETWORK.probabilities(FEATURES)[:, 1] == pytest.approx(
        toy.EXPECTED_SCORES
    )
    assert toy.NETWORK.probabilities(FEATURES * 1e9).sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize(
    "network", [toy.NETWORK, Network.initial((2, 2)), Network.initial((2, 4, 3, 3, 3))]
)
def test_gradient_matches_numerical_differentiation(network):
    expected = brute_force.gradient(brute_force.to_parameter_map(network), toy.ROWS)
    assert learning.gradient(network, FEATURES, LABELS, 2.0) == pytest.approx(
        [*expected.values()]
    )


def test_batch_size_one_matches_online_sgd():
    settings = TrainingSettings(learning_rate=0.1, batch_size=1)
    initial_params = toy.NETWORK.values.copy()
    network, loss = learning.run_sgd_epoch(toy.NETWORK, FEATURES, LABELS, settings)
    expected_params, mean_loss = brute_force.row_by_row(
        brute_force.to_parameter_map(toy.NETWORK), toy.ROWS, 0.1
    )
    assert brute_force.to_parameter_map(network) == pytest.approx(expected_params)
    assert loss / len(LABELS) == pytest.approx(mean_loss)
    assert np.array_equal(toy.NETWORK.values, initial_params)


def test_batch_uses_summed_gradients_and_weighted_loss():
    settings = TrainingSettings(learning_rate=0.1, batch_size=4)
    network, loss = learning.run_sgd_epoch(toy.NETWORK, FEATURES, LABELS, settings)
    expected_scores = [0.640258016, 0.875304401, 0.784221377, 0.688070077]
    assert network.probabilities(FEATURES)[:, 1] == pytest.approx(expected_scores)
    assert loss / 4 == pytest.approx(0.897521842)


def test_default_batch_size_approximates_online_sgd():
    features = np.random.default_rng(0).random((4000, 2))
    labels = (features[:, 1] > 0.6).astype(int)
    initial = Network.initial((2, 8, 2))
    online, batched = (
        learning.run_sgd_epoch(
            initial, features, labels, TrainingSettings(batch_size=size)
        )[0].values
        for size in (1, TrainingSettings.batch_size)
    )
    assert np.linalg.norm(batched - online) < 0.05 * np.linalg.norm(
        online - initial.values
    )


@pytest.mark.parametrize(
    "name", ["epochs", "learning_rate", "batch_size", "shard_rows", "merge_rounds"]
)
def test_settings_must_be_positive(name):
    with pytest.raises(ValueError, match=name):
        TrainingSettings(**{name: 0})
