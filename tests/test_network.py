"""Test the network's forward pass and gradients against reference implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from broadsheet.model.network import INPUT_SIZE, N_PARAMETERS, Network
from tests import brute_force


def flatten_parameters(network: Network) -> list[np.ndarray]:
    return [part.ravel() for layer in network.layers.values() for part in layer]


@settings(max_examples=25, deadline=None, database=None)
@given(st.integers(0, 2**32), st.floats(0.01, 1), st.floats(0, 100))
def test_scores_match_reference_and_stay_within_upper_bound(
    seed, weight_scale, input_scale
):
    rng = np.random.default_rng(seed)
    network = Network(rng.normal(scale=weight_scale, size=N_PARAMETERS))
    inputs = rng.normal(scale=input_scale, size=(200, INPUT_SIZE))
    pre_activations = network.user_part(inputs[:, :16]) + network.article_part(
        inputs[:, 16:]
    )
    scores = network.scores(pre_activations)
    expected = 1 / (
        1 + np.exp(-brute_force.compute_logits(flatten_parameters(network), inputs))
    )
    np.testing.assert_allclose(scores, expected, atol=1e-11)
    assert scores.max() <= network.highest_score()


def test_gradients_match_numerical_derivatives():
    rng = np.random.default_rng(0)
    network = Network(rng.normal(scale=0.3, size=N_PARAMETERS))
    inputs = rng.normal(size=(4, INPUT_SIZE))
    labels = np.array([0, 1, 1, 0])

    def compute_total_loss(values):
        logits = brute_force.compute_logits(
            values[:-1], values[-1].reshape(inputs.shape)
        )
        return len(labels) * brute_force.mean_log_loss(logits, labels)

    point = [*flatten_parameters(network), inputs.ravel()]
    *expected_layer_grads, expected_input_grads = brute_force.compute_gradients(
        compute_total_loss, point
    )
    loss, parameter_grads, embedding_grads = network.gradients(inputs, labels)
    assert loss == pytest.approx(compute_total_loss(point))
    np.testing.assert_allclose(
        parameter_grads, np.concatenate(expected_layer_grads), atol=1e-12
    )
    np.testing.assert_allclose(
        embedding_grads, expected_input_grads.reshape(inputs.shape)[:, :32], atol=1e-12
    )
