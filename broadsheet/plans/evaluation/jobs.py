"""Jobs that evaluate the deployed model and its recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.times import timestamp_literal
from broadsheet.operators import articles, evaluation, ranking, requests, signals, views
from broadsheet.plans.corpus import Corpus
from broadsheet.plans.serving.service import Service
from broadsheet.session import run_concurrently, materialise, set_aside
from broadsheet.settings import DEFAULT_CLOCK, SERVED_LIST_SIZE
from broadsheet.sources.tables import read_table


def classification_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the saved model's loss, accuracy, precision and recall against subsequent views."""
    service = Service(spark, data_dir, model_dir=model_dir)
    viewed_pairs = views.get_viewed_pairs(service.table("page_views"))
    return evaluation.classification_metrics(
        views.with_label(service.shortlist_scores(), viewed_pairs)
    )


def signal_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the ROC AUC of model score, popularity and recency as predictors of views.

    Unlike accuracy, AUC needs no threshold, so it shows whether the saved model still ranks
    candidates better than the inexpensive baseline signals.
    """
    service = Service(spark, data_dir, model_dir=model_dir)
    scores, page_signals = run_concurrently(
        spark,
        service.shortlist_scores,
        lambda: materialise(
            service.reader_signals.select("page", "popularity", "recency")
        ),
    )
    viewed_pairs = views.get_viewed_pairs(service.table("page_views"))
    labelled = views.with_label(scores.join(page_signals, "page"), viewed_pairs)
    return evaluation.area_under_curve(
        labelled, ["model_score", "popularity", "recency"]
    )


def catalogue_coverage(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = DEFAULT_CLOCK,
    model_dir: str | None = None,
) -> DataFrame:
    """Measure the catalogue coverage of personalised recommendations, overall and by recency."""
    service = Service(spark, data_dir, clock, model_dir)
    recommendations = service.personal_lists()
    return evaluation.coverage(
        recommendations, signals.with_stepped_recency(service.catalogue, clock)
    )


def list_diversity(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the content diversity of each ranked candidate list."""
    service = Service(spark, data_dir, model_dir=model_dir)
    ranked, terms = run_concurrently(
        spark,
        lambda: service.reranker.rank(service.table("rerank_requests")),
        lambda: service.article_terms,
    )
    return evaluation.diversity(ranked, terms)


def hit_rate(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = DEFAULT_CLOCK,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the hit rates of personalised and cold-start recommendations on subsequent views."""
    service = Service(spark, data_dir, clock, model_dir)
    personalised = service.personal_lists()
    cold_start = ranking.cold_start(service.servable, SERVED_LIST_SIZE)
    subsequent_views = views.filter_valid_time_views(
        service.table("page_views")
    ).filter(f"viewed_at >= {timestamp_literal(clock)}")
    caller_views = subsequent_views.join(service.known_callers, "user_id", "semi")
    return evaluation.hit_rates(
        personalised, cold_start, caller_views, SERVED_LIST_SIZE
    )


def signal_ablation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure signal contributions by ranking the same candidates by each signal and both blends."""
    service = Service(spark, data_dir, model_dir=model_dir)
    rerank_requests = service.table("rerank_requests")
    viewed_pairs = views.get_viewed_pairs(service.table("page_views"))
    viewed_candidates = requests.get_candidate_pairs(rerank_requests).join(
        viewed_pairs, ["user_id", "page"]
    )
    reranker, relevant_pairs = run_concurrently(
        spark, lambda: service.reranker, lambda: set_aside(viewed_candidates)
    )
    candidates = reranker.contenders(reranker.routed(rerank_requests))
    return evaluation.ablation(views.with_label(candidates, relevant_pairs))


def cold_start_backtest(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = DEFAULT_CLOCK,
    n_days: int = 14,
) -> DataFrame:
    """Rebuild the cold-start list at each midnight from `clock` and count its views that day."""
    corpus = Corpus(spark, data_dir)
    return evaluation.backtest(
        articles.catalogue(corpus.articles),
        signals.count_interactions(corpus.histories),
        read_table(spark, data_dir, "page_views"),
        clock,
        n_days,
        SERVED_LIST_SIZE,
    )
