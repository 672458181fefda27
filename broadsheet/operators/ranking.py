"""Rank the full catalogue: a cold-start list for new users and a personalised list per known user."""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame

from broadsheet.functions.scores import blend_scores, decayed_recency
from broadsheet.model.network import Network
from broadsheet.model.scoring import HybridModel
from broadsheet.operators import signals
from broadsheet.operators.blocks import TILE_ROWS
from broadsheet.operators.ordering import RANKING_ORDER, top_k, with_row_number
from broadsheet.operators.search import ArticleSearch
from broadsheet.settings import COLD_START_WEIGHTS, HYBRID_WEIGHTS, BlendWeights

# The user-independent component of the hybrid score.
_SHARED_SCORE = blend_scores(
    BlendWeights(popularity=HYBRID_WEIGHTS.popularity, recency=HYBRID_WEIGHTS.recency)
)
# User-article pairs per batch, sized so the network's pre-activations fit in the CPU cache.
_PAIR_BATCH_SIZE = 2048


def servable(
    catalogue: DataFrame, popularity: DataFrame, as_of: datetime | str
) -> DataFrame:
    """Inner join the catalogue to its popularity scores and add stepped recency at `as_of`."""
    joined_df = catalogue.join(popularity.select("page", "popularity"), "page")
    return signals.with_stepped_recency(joined_df, as_of)


def cold_start(articles: DataFrame, k: int, *extra_cols: str) -> DataFrame:
    """Return the top `k` articles by popularity and recency only."""
    columns = ["page", "score", "popularity", "recency", "published_on", *extra_cols]
    scored_df = articles.selectExpr("*", f"{blend_scores(COLD_START_WEIGHTS)} AS score")
    return top_k(scored_df.select("record_id", *columns), k).select("rank", *columns)


def rank_with_decay(articles: DataFrame) -> DataFrame:
    """Rank all `servable` articles for new users, using smooth decay instead of stepped recency."""
    decayed_df = articles.selectExpr(
        "page", "record_id", "popularity", f"{decayed_recency('age_days')} AS recency"
    )
    scored_df = decayed_df.selectExpr(
        "*", f"{blend_scores(COLD_START_WEIGHTS)} AS score"
    )
    ranked_df = with_row_number(scored_df, RANKING_ORDER, "rank", start=1)
    return ranked_df.select("page", "rank", "score", "popularity", "recency")


@dataclass(frozen=True)
class HybridMeasure:
    """Computes hybrid scores. An article vector is its article_part followed by its shared score."""

    network: Network
    highest_score: float

    def scores(
        self, users: np.ndarray, articles: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Blend the network score of each user-article pair with the article's shared score."""
        user_parts = self.network.user_part(users).T
        article_parts = articles[:, :-1].T.copy()
        model_scores = np.empty((len(users), len(articles)))
        users_per_batch = max(_PAIR_BATCH_SIZE // len(articles), 1)
        for start in range(0, len(users), users_per_batch):
            batch = slice(start, start + users_per_batch)
            pre_activations = np.add(
                user_parts[:, batch, None], article_parts[:, None, :], order="C"
            )
            scores = self.network.scores(
                pre_activations.reshape(len(pre_activations), -1).T
            )
            model_scores[batch] = scores.reshape(-1, len(articles))
        return HYBRID_WEIGHTS.model * model_scores + articles[:, -1]

    def promise_needed(self, users: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the shared score needed to reach `scores`, assuming the maximum network score."""
        return scores - HYBRID_WEIGHTS.model * self.highest_score


class PersonalRanker:
    """Ranks articles for each user by model score, popularity and recency.

    `articles` must have page, record_id, popularity, recency, published_on and article_part columns.
    """

    def __init__(
        self, model: HybridModel, articles: DataFrame, block_size: int = TILE_ROWS
    ):
        candidates_df = articles.selectExpr(
            "page",
            "record_id",
            "popularity",
            "recency",
            "published_on",
            f"array_append(article_part, {_SHARED_SCORE}) AS vector",
            f"{_SHARED_SCORE} AS promise",
        )
        scorer = HybridMeasure(model.network, model.network.highest_score())
        self.model = model
        self._search = ArticleSearch(candidates_df, scorer, block_size)

    def top(
        self,
        users: DataFrame,
        k: int | str,
        excluded_df: DataFrame | None = None,
        tolerance: float = 0.0,
    ) -> DataFrame:
        """Return each user's top `k` articles, omitting the pairs in `excluded_df`.

        `users` must be distinct, and `k` is a number or a column name. A list's total score may
        fall short of the optimum by up to `tolerance`, which lets the search stop much earlier.
        """
        queries_df = self.model.with_user_embedding(
            users.selectExpr("user_id", f"int({k}) AS k")
        )
        return self._search.top(queries_df, excluded_df, tolerance).selectExpr(
            "user_id",
            "rank",
            "page",
            "score",
            f"least((score - {_SHARED_SCORE}) / {HYBRID_WEIGHTS.model}D, 1D) AS model_score",
            "popularity",
            "recency",
            "published_on",
        )


class SharedMeasure:
    """A user-independent scorer that uses the last element of an article vector as its score."""

    def scores(
        self, users: np.ndarray, articles: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the same row of article scores for every user."""
        return np.tile(articles[:, -1], (len(users), 1))

    def promise_needed(self, users: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return `scores` unchanged, since an article's `promise` bound equals its score."""
        return scores


def rank_unread_cold_start(
    articles: DataFrame, users: DataFrame, k: int, reads: DataFrame
) -> DataFrame:
    """Return each user's top `k` `servable` articles by cold-start score, excluding `reads`."""
    score_expr = blend_scores(COLD_START_WEIGHTS)
    scored_df = articles.selectExpr(
        "page", "record_id", f"array({score_expr}) vector", f"{score_expr} promise"
    )
    queries_df = users.selectExpr("user_id", f"{k} AS k", "array(0F) AS embedding")
    return ArticleSearch(scored_df, SharedMeasure()).top(queries_df, reads)
