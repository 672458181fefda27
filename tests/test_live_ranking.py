"""Test that a user's requests share model scores while recency uses each request's timestamp."""

import numpy as np

from broadsheet.operators.live_ranking import RecencyAwareMeasure

MICROS_PER_DAY = 86_400e6


class CountingDotProductScorer:
    n_pairs = 0

    def scores(self, users, articles, thresholds):
        self.n_pairs += len(users) * len(articles)
        return users @ articles.T


def test_scores_each_user_once_across_requests():
    requests = np.array(
        [
            [1, 0],
            [1, 5 * MICROS_PER_DAY],
            [1, 400 * MICROS_PER_DAY],
            [2, 5 * MICROS_PER_DAY],
        ]
    )
    articles = np.array([[1, 0], [1.5, -10 * MICROS_PER_DAY]])
    base_scorer = CountingDotProductScorer()
    scores = RecencyAwareMeasure(base_scorer, 1.0).scores(
        requests, articles, np.full(4, 2.0)
    )
    np.testing.assert_allclose(
        scores, [[2, 2.1], [1.8, 2.1], [-np.inf] * 2, [2.8, 3.6]]
    )
    assert base_scorer.n_pairs == 4
