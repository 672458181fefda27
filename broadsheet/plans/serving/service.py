"""Shared context for jobs that use the deployed model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.text import is_new_user
from broadsheet.model.scoring import HybridModel
from broadsheet.model.store import Recommender
from broadsheet.operators import ranking, requests, responses
from broadsheet.operators.shortlists import Reranker
from broadsheet.operators.summaries import create_report
from broadsheet.operators.tfidf import Vocabulary
from broadsheet.plans.corpus import Corpus, TextCorpus, on_demand
from broadsheet.session import materialise
from broadsheet.settings import DEFAULT_CLOCK, SERVED_LIST_SIZE

RANKING_COLUMNS = (
    "page",
    "record_id",
    "popularity",
    "recency",
    "published_on",
    "content",
)


class Service(TextCorpus):
    """A corpus extended with the requests in `data_dir` and the model that serves them.

    By default, the model is loaded from the saved tables in `data_dir`. If `model_dir` is given,
    the current model in that store is used instead, along with its training vocabulary.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        clock: datetime = DEFAULT_CLOCK,
        model_dir: str | None = None,
        **overrides,
    ):
        if model_dir is not None:
            recommender = Recommender.load(spark, model_dir)
            vocabulary = Vocabulary.from_frame(
                recommender.vocabulary, recommender.model.network.vocabulary_size
            )
            overrides |= {"model": recommender.model, "vocabulary": vocabulary}
        super().__init__(spark, data_dir, **overrides)
        self.clock = clock

    def with_model(self, model: HybridModel) -> "Service":
        """Return a service for `model`, reusing its training histories, catalogue and vocabulary."""
        names = ("histories", "catalogue", "vocabulary")
        tables = dict(zip(names, self.together(*names)))
        return Service(self.spark, self.data_dir, self.clock, model=model, **tables)

    @on_demand
    def model(self) -> HybridModel:
        """The deployed model."""
        return HybridModel.from_tables(self.spark, self.data_dir)

    @on_demand
    def checked_requests(self) -> DataFrame:
        """The parsed API requests with their validation results."""
        return requests.validate_requests(self.table("api_requests"))

    @on_demand
    def callers(self) -> DataFrame:
        """One row per user with a valid request."""
        return materialise(requests.callers(self.checked_requests))

    @on_demand
    def of_callers(self) -> Corpus:
        """The corpus filtered to callers, so other users are dropped before arrays are exploded."""
        histories_df, callers_df, catalogue_df = self.together(
            "histories", "callers", "catalogue"
        )
        caller_histories_df = histories_df.join(callers_df, "user_id", "semi")
        return Corpus(self.spark, histories=caller_histories_df, catalogue=catalogue_df)

    @on_demand
    def caller_reads(self) -> DataFrame:
        """The distinct articles read by each caller."""
        return self.of_callers.reads

    @on_demand
    def known_callers(self) -> DataFrame:
        """The callers eligible for personalised recommendations."""
        return materialise(requests.known_callers(self.callers, self.users))

    @on_demand
    def servable(self) -> DataFrame:
        """The servable articles with their ranking features."""
        model, vocabulary, popularity_df = self.together(
            "model", "vocabulary", "popularity"
        )
        articles_df = ranking.servable(self.catalogue, popularity_df, self.clock)
        features_df = vocabulary.with_content(articles_df).select(
            *RANKING_COLUMNS, "published_at"
        )
        return materialise(model.with_article_part(features_df))

    @on_demand
    def ranker(self) -> ranking.PersonalRanker:
        """The personalised top-k ranker over the servable articles."""
        return ranking.PersonalRanker(*self.together("model", "servable"))

    @on_demand
    def reranker(self) -> Reranker:
        """The reranker for candidate lists."""
        model, vocabulary, catalogue_df = self.together(
            "model", "vocabulary", "reader_signals"
        )
        features_df = vocabulary.with_content(catalogue_df).select(
            *RANKING_COLUMNS, "effective_at"
        )
        return Reranker(model, features_df, self.reads)

    def personal_lists(self, k: int | str = SERVED_LIST_SIZE) -> DataFrame:
        """Return each known caller's top `k` unread articles; `k` may name a `callers` column."""
        ranker, users_df, reads_df = self.together(
            "ranker", "known_callers", "caller_reads"
        )
        return ranker.top(users_df, k, reads_df)

    def recommendations(self, k: int = SERVED_LIST_SIZE) -> DataFrame:
        """Return `personal_lists` plus cold-start recommendations for callers who are new users."""
        personalised_df = self.personal_lists(k)
        cold_start_df = ranking.cold_start(self.servable, k)
        return responses.recommendations(
            self.callers.filter(is_new_user()), personalised_df, cold_start_df, k
        )

    def reranked(self, user_id: str, candidates: Sequence[str], k: int) -> DataFrame:
        """Rerank one user's candidates in the same way as a `rerank_requests` row."""
        schema = "rerank_id bigint, user_id string, candidates array<string>, top_k int"
        request_df = create_report(
            self.spark, [(0, user_id, list(candidates), k)], schema
        )
        return self.reranker.rank(request_df).drop("rerank_id")

    def shortlist_scores(self) -> DataFrame:
        """Score every candidate user-article pair whose article is in the catalogue."""
        model, contents_df = self.together("model", "contents")
        pairs_df = requests.get_candidate_pairs(self.table("rerank_requests"))
        return model.score(pairs_df, contents_df).select(
            "user_id", "page", "model_score"
        )
