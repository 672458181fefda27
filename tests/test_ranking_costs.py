"""Check that pairwise scoring bounds the memory used by the network's intermediate results."""

import tracemalloc

import numpy as np

from broadsheet.model.network import Network
from broadsheet.operators.ranking import HybridMeasure


def test_chunked_scoring_limits_peak_memory():
    rng = np.random.default_rng(0)
    network = Network.untrained(0)
    users = rng.normal(size=(250, 16))
    articles = rng.normal(size=(128, 33))
    tracemalloc.start()
    try:
        scores = HybridMeasure(network, 1.0).scores(
            users, articles, np.full(250, -np.inf)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    model_scores = [
        network.scores(user_part + articles[:, :-1])
        for user_part in network.user_part(users)
    ]
    np.testing.assert_allclose(
        scores, 0.6 * np.array(model_scores) + articles[:, -1], atol=1e-12
    )
    assert peak_bytes < 4 << 20
