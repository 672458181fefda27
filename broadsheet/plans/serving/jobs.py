"""Jobs that serve requests and precompute recommendations."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.lists import collection_literal
from broadsheet.functions.text import is_new_user
from broadsheet.model.store import Recommender
from broadsheet.operators import (
    articles,
    histories,
    ranking,
    readers,
    requests,
    responses,
    shortlists,
    signals,
    similarity,
)
from broadsheet.plans.corpus import Corpus, TextCorpus
from broadsheet.plans.serving.service import Service
from broadsheet.session import (
    run_concurrently,
    materialise,
    set_aside,
    resolve_work_folder,
)
from broadsheet.settings import (
    COLD_START_WEIGHTS,
    DEFAULT_CLOCK,
    HYBRID_WEIGHTS,
    RERANKED_LIST_SIZE,
    SERVED_LIST_SIZE,
)
from broadsheet.sources.tables import read_table
from broadsheet.sources.versioned import publish


def _load_servable_articles(
    spark: SparkSession, data_dir: str, clock: datetime
) -> DataFrame:
    corpus = Corpus(spark, data_dir)
    return ranking.servable(
        articles.catalogue(corpus.articles), corpus.popularity, clock
    )


def _get_last_read(corpus: Corpus, users_df: DataFrame | None = None) -> DataFrame:
    raw_df = corpus.table("reading_histories")
    parsed_df, catalogue_df = run_concurrently(
        corpus.spark,
        lambda: histories.parse_list_columns(raw_df),
        lambda: corpus.catalogue,
    )
    filtered_df = (
        parsed_df if users_df is None else parsed_df.join(users_df, "user_id", "semi")
    )
    return readers.last_read(
        histories.visits(filtered_df), catalogue_df, SERVED_LIST_SIZE
    )


def check_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate recommendation requests, quarantining invalid ones with a reason."""
    validated_df = set_aside(
        requests.validate_requests(read_table(spark, data_dir, "api_requests"))
    )
    publish(
        requests.get_rejected_requests(validated_df),
        f"{resolve_work_folder(spark, output_dir)}/rejected_requests",
    )
    return validated_df.select("request_id", "valid", "reason", "user_id", "n")


def cold_start_top(
    spark: SparkSession,
    data_dir: str,
    k: int = SERVED_LIST_SIZE,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Return the top `k` articles for new users, ranked by popularity and recency."""
    return ranking.cold_start(_load_servable_articles(spark, data_dir, clock), k)


def cold_start_by_readers(
    spark: SparkSession, data_dir: str, k: int = RERANKED_LIST_SIZE
) -> DataFrame:
    """Return the top `k` cold-start articles, ranked by distinct readers and relative recency."""
    return ranking.cold_start(Corpus(spark, data_dir).reader_signals, k)


def cold_start_with_decay(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Rank all servable articles for new users, decaying recency with a one-week half-life."""
    return ranking.rank_with_decay(_load_servable_articles(spark, data_dir, clock))


def score_pairs(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every candidate user-article pair with the saved network."""
    return Service(spark, data_dir, model_dir=model_dir).shortlist_scores()


def hybrid_top_articles(
    spark: SparkSession,
    data_dir: str,
    k: int = SERVED_LIST_SIZE,
    clock: datetime = DEFAULT_CLOCK,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each known caller's exact top `k` unread articles by model, popularity and recency."""
    return Service(spark, data_dir, clock, model_dir).personal_lists(k)


def serve_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    model_dir: str | None = None,
) -> DataFrame:
    """Write a JSON response for every logged request, ranking articles only once per user."""
    folder = resolve_work_folder(spark, output_dir)
    validated_df = set_aside(
        requests.validate_requests(read_table(spark, data_dir, "api_requests"))
    )
    service = Service(spark, data_dir, clock, model_dir, checked_requests=validated_df)

    def build_cold_start_list() -> DataFrame:
        (max_list_size,) = (
            service.callers.filter(is_new_user()).selectExpr("max(longest)").first()
        )
        return ranking.cold_start(service.servable, max_list_size or 0)

    personalised_df, cold_start_df, _ = run_concurrently(
        spark,
        lambda: service.personal_lists("longest"),
        build_cold_start_list,
        lambda: publish(
            requests.get_rejected_requests(validated_df), f"{folder}/rejected_requests"
        ),
    )
    responses_df = responses.responses(validated_df, personalised_df, cold_start_df)
    weights = {
        "cold_start": asdict(COLD_START_WEIGHTS),
        "hybrid": asdict(HYBRID_WEIGHTS),
    }
    enriched_df = responses_df.selectExpr(
        "*",
        "current_timestamp() AS responded_at",
        f"{collection_literal(weights, 'map<string,map<string,double>>')} AS weights",
    )
    return publish(enriched_df, f"{folder}/responses", file_format="json").selectExpr(
        "* EXCEPT (recommendations, responded_at, weights)",
        "recommendations.page AS pages",
        "recommendations.score AS scores",
    )


def recommend_with_fallback(
    spark: SparkSession,
    data_dir: str,
    k: int = SERVED_LIST_SIZE,
    clock: datetime = DEFAULT_CLOCK,
    model_dir: str | None = None,
) -> DataFrame:
    """Return personalised recommendations, falling back to cold start for callers with no reads.

    Unlike the API, this returns recommendations for every unknown ID and never queries the model
    for a user it has no data on.
    """
    service = Service(spark, data_dir, clock, model_dir)
    ranker, callers_df, reads_df = service.together("ranker", "callers", "caller_reads")
    known_df = materialise(
        requests.known_callers(callers_df, reads_df.select("user_id").distinct())
    )
    unknown_df = callers_df.filter("user_id != ''").join(known_df, "user_id", "anti")
    cold_start_df = ranking.cold_start(service.servable, k)
    return responses.recommendations(
        unknown_df, ranker.top(known_df, k, reads_df), cold_start_df, k
    )


def user_lookup(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = DEFAULT_CLOCK,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each caller's user type, history size, recent reads and recommendations."""
    service = Service(spark, data_dir, clock, model_dir)
    personalised_df, recent_reads_df = run_concurrently(
        spark,
        service.personal_lists,
        lambda: materialise(_get_last_read(service, service.callers)),
    )
    cold_start_df = ranking.cold_start(service.servable, SERVED_LIST_SIZE)
    return responses.build_user_lookups(
        service.callers,
        service.caller_reads,
        recent_reads_df,
        personalised_df,
        cold_start_df,
    )


def rerank_candidates(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rerank each request's candidates with the model, falling back to the cold-start list."""
    service = Service(spark, data_dir, model_dir=model_dir)
    return service.reranker.rank(service.table("rerank_requests"))


def recommendation_cards(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = DEFAULT_CLOCK,
    model_dir: str | None = None,
) -> DataFrame:
    """Format reranked candidates for display, with rounded values and a recency label."""
    return shortlists.format_for_display(
        rerank_candidates(spark, data_dir, model_dir), clock
    )


def content_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each request's candidates only by content similarity to the user's reading history."""
    reads_df, terms_df = TextCorpus(spark, data_dir).together("reads", "article_terms")
    return shortlists.rank_by_content(
        read_table(spark, data_dir, "rerank_requests"), reads_df, terms_df
    )


def last_read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five most recently read catalogue articles."""
    return _get_last_read(Corpus(spark, data_dir))


def user_listing(
    spark: SparkSession, data_dir: str, page_no: int | None = None
) -> DataFrame:
    """Return the paginated user directory with history sizes, or only page `page_no` if given."""
    users_df, reads_df = Corpus(spark, data_dir).together("users", "reads")
    directory_df = responses.build_user_directory(
        readers.history_sizes(users_df, reads_df)
    )
    return (
        directory_df
        if page_no is None
        else responses.get_directory_page(directory_df, page_no)
    )


def unread_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unread candidates per known user and flag users with none left to serve."""
    corpus = Corpus(spark, data_dir)
    candidates_df = (
        articles.catalogue(corpus.articles)
        .join(signals.count_interactions(corpus.histories), "page", "left")
        .selectExpr("page", "n_interactions IS NOT NULL AS rankable")
    )
    return readers.candidate_counts(
        corpus.users, corpus.histories, materialise(candidates_df)
    )


def model_save_and_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the model as a self-contained bundle, then score candidates using only that bundle."""
    service = Service(spark, data_dir)
    path = f"{resolve_work_folder(spark, output_dir)}/models"
    service.recommender(service.model).save(path)

    recommender = Recommender.load(spark, path)
    pairs_df = requests.get_candidate_pairs(service.table("rerank_requests"))
    reads_df = recommender.read_sets.selectExpr("user_id", "page", "true AS read")
    flagged_pairs_df = pairs_df.join(reads_df, ["user_id", "page"], "left")
    scored_df = recommender.model.score(flagged_pairs_df, recommender.content_vectors)
    return scored_df.join(recommender.user_index, "user_id", "left").selectExpr(
        "user_id",
        "page",
        "user_idx",
        "article_idx",
        "read IS TRUE AS already_read",
        "model_score",
    )


def approx_recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    model_dir: str | None = None,
    max_loss: float = 0.01,
) -> DataFrame:
    """Precompute the approximate top five articles for every known user, with bounded error.

    Each user's mean score is at most `max_loss` below that of their exact top five.
    """
    service = Service(spark, data_dir, clock, model_dir)
    k = SERVED_LIST_SIZE
    ranker, users_df, reads_df = service.together("ranker", "users", "reads")
    recommendations_df = ranker.top(users_df, k, reads_df, tolerance=k * max_loss)
    path = f"{resolve_work_folder(spark, output_dir)}/precomputed_lists"
    return publish(recommendations_df.select("user_id", "rank", "page", "score"), path)


def approx_similar_articles(
    spark: SparkSession, data_dir: str, k: int = SERVED_LIST_SIZE
) -> DataFrame:
    """Find articles with similar content for every catalogue article with in-vocabulary terms."""
    return similarity.find_similar_articles(TextCorpus(spark, data_dir).contents, k)
