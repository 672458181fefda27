"""Rank the full catalogue for each request, as of the time the request was received."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from broadsheet.functions.scores import blend_scores, stepped_recency
from broadsheet.functions.text import is_new_user, user_kind
from broadsheet.functions.times import MICROSECONDS_PER_DAY
from broadsheet.model.scoring import HybridModel
from broadsheet.operators.ordering import collect_ranked_lists
from broadsheet.operators.ranking import HybridMeasure, SharedMeasure
from broadsheet.operators.requests import known_callers
from broadsheet.operators.search import ArticleSearch, PairScorer
from broadsheet.operators.summaries import aggregate, union_tables
from broadsheet.session import run_concurrently, materialise
from broadsheet.settings import (
    COLD_START_WEIGHTS,
    HYBRID_WEIGHTS,
    RECENCY_STEPS,
    STALE_RECENCY,
    BlendWeights,
)

_MICROSECONDS_PER_HOUR = MICROSECONDS_PER_DAY // 24
_STEP_DAYS = np.array([days for days, _ in RECENCY_STEPS], float)
_RECENCY_SCORES = np.array([*(recency for _, recency in RECENCY_STEPS), STALE_RECENCY])
# Approximate number of a user's requests searched together. Hot users are split to limit skew.
_REQUESTS_PER_COHORT = 256


@dataclass(frozen=True)
class RecencyAwareMeasure:
    """Adds a recency bonus to the time-independent scorer `timeless`.

    The last element of each user and article vector is a timestamp in microseconds.
    """

    timeless: PairScorer
    recency_weight: float

    def scores(
        self, users: np.ndarray, articles: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Score every article at request time; requests that cannot beat their threshold get -inf.

        Base scores are computed once for consecutive requests with the same embedding.
        """
        embeddings = users[:, :-1]
        request_times = users[:, -1]
        publish_times = articles[:, -1]
        is_group_start = np.append(
            True, (embeddings[1:] != embeddings[:-1]).any(axis=1)
        )
        group_embeddings = embeddings[is_group_start]
        group_ids = is_group_start.cumsum() - 1
        base_scores = self.timeless.scores(
            group_embeddings, articles[:, :-1], np.full(len(group_embeddings), -np.inf)
        )
        can_improve = (
            base_scores.max(axis=1)[group_ids]
            + self._bonus(request_times - publish_times.max())
            > thresholds
        )
        scores = np.full((len(users), len(articles)), -np.inf)
        scores[can_improve] = base_scores[group_ids[can_improve]] + self._bonus(
            request_times[can_improve, None] - publish_times
        )
        return scores

    def _bonus(self, ages: np.ndarray) -> np.ndarray:
        steps = np.searchsorted(_STEP_DAYS, ages / MICROSECONDS_PER_DAY)
        return self.recency_weight * _RECENCY_SCORES[steps]

    def promise_needed(self, users: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the minimum `promise` needed to reach `scores`, using the base scorer.

        The `promise` bound already includes the maximum recency across all requests.
        """
        return self.timeless.promise_needed(users[:, :-1], scores)


class LiveRanker:
    """Ranks articles for validated API requests, given the known `users` and their `reads`.

    `articles` must have page, record_id, popularity, published_at and article_part columns.
    """

    def __init__(
        self,
        model: HybridModel,
        articles: DataFrame,
        users: DataFrame,
        reads: DataFrame,
    ):
        self.model = model
        self.users = users
        self.reads = reads
        self.articles = articles.selectExpr(
            "page",
            "record_id",
            "popularity",
            "article_part",
            "unix_micros(published_at) published",
        )
        self._searches: dict[int, list[ArticleSearch]] = {}

    def answers(self, validated_df: DataFrame) -> DataFrame:
        """Return one row per request with its status and exact top articles as of `received_at`."""
        requests = materialise(
            validated_df.selectExpr(
                "request_id",
                "valid",
                "user_id",
                "n",
                "unix_micros(received_at) AS clock",
            )
        )
        (min_request_time,) = requests.selectExpr("coalesce(min(clock), 0)").first()
        personal_search, cold_start_search = self._searches_from(
            min_request_time - min_request_time % _MICROSECONDS_PER_HOUR
        )
        known_callers_df = self.model.with_user_embedding(
            _with_cohort(known_callers(requests, self.users))
        )
        known_callers_df = materialise(known_callers_df)
        excluded_df = requests.join(self.reads, "user_id").selectExpr(
            "string(request_id) user_id", "page"
        )
        search_results = run_concurrently(
            requests.sparkSession,
            lambda: personal_search.top(
                _build_search_queries(known_callers_df, "embedding", "cohort"),
                excluded_df,
            ),
            lambda: cold_start_search.top(
                _build_search_queries(requests.filter(is_new_user()), "array()")
            ),
        )
        ranked_df = union_tables(*search_results).selectExpr(
            "bigint(user_id) AS request_id", "* EXCEPT (user_id)"
        )
        recommendations = collect_ranked_lists(
            ranked_df, "request_id", pages="page", scores="score", times="published"
        )
        recencies_expr = f"transform(times, published -> {_recency_at('clock')})"
        array_exprs = {
            "pages": "pages",
            "scores": "scores",
            "recencies": recencies_expr,
        }
        return requests.join(recommendations, "request_id", "left").selectExpr(
            "request_id",
            "timestamp_micros(clock) AS as_of",
            "if(NOT valid, 400, if(pages IS NULL, 404, 200)) AS status",
            "user_id",
            f"{user_kind()} AS user_kind",
            *(
                f"if(valid, coalesce({expr}, array()), NULL) AS {name}"
                for name, expr in array_exprs.items()
            ),
        )

    def _searches_from(self, start_micros: int) -> list[ArticleSearch]:
        """Return the personalised and cold-start searches for requests from `start_micros` on.

        Recency never increases, so scores at that time are upper bounds for later requests. The
        searches are cached until a batch needs a different start time.
        """
        if start_micros not in self._searches:
            hybrid_scorer = HybridMeasure(
                self.model.network, self.model.network.highest_score()
            )
            searches = run_concurrently(
                self.articles.sparkSession,
                lambda: self._search(
                    hybrid_scorer, HYBRID_WEIGHTS, "article_part", start_micros
                ),
                lambda: self._search(
                    SharedMeasure(), COLD_START_WEIGHTS, "array()", start_micros
                ),
            )
            self._searches = {start_micros: searches}
        return self._searches[start_micros]

    def _search(
        self,
        base_scorer: PairScorer,
        weights: BlendWeights,
        vector_expr: str,
        start_micros: int,
    ) -> ArticleSearch:
        recency_df = self.articles.selectExpr(
            "*", f"{_recency_at(f'{start_micros}L')} AS recency"
        )
        candidates_df = recency_df.selectExpr(
            "page",
            "record_id",
            "published",
            f"concat({vector_expr}, array({weights.popularity}D * popularity, published)) AS vector",
            f"{blend_scores(BlendWeights(0, weights.popularity, weights.recency))} AS promise",
        )
        return ArticleSearch(
            candidates_df, RecencyAwareMeasure(base_scorer, weights.recency)
        )


def _recency_at(as_of_expr: str) -> str:
    return stepped_recency(f"(({as_of_expr} - published) / {MICROSECONDS_PER_DAY}D)")


def _with_cohort(requests: DataFrame) -> DataFrame:
    """Add `cohort`, a per-user grouping key that is salted for users with many requests."""
    cohort_counts_df = aggregate(
        requests, ["user_id"], f"ceil(count(*) / {_REQUESTS_PER_COHORT}) AS n_cohorts"
    )
    salt = "pmod(xxhash64(request_id), coalesce(n_cohorts, 1))"
    joined_df = requests.join(
        materialise(cohort_counts_df.filter("n_cohorts > 1")), "user_id", "left"
    )
    return joined_df.selectExpr(
        "* EXCEPT (n_cohorts)", f"xxhash64(user_id, {salt}) AS cohort"
    )


def _build_search_queries(
    requests: DataFrame, vector_expr: str, *extra_cols: str
) -> DataFrame:
    """Build a query per request, with its id as `user_id` and its time appended to the embedding."""
    embedding_expr = f"concat({vector_expr}, array(double(clock))) AS embedding"
    return requests.selectExpr(
        "string(request_id) AS user_id", "n AS k", embedding_expr, *extra_cols
    )
