"""Rerank caller-supplied shortlists of candidate articles.

Each shortlist arrives in a single row, so per-request window partitions are small.
"""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from broadsheet.functions.lists import distinct_page_ids
from broadsheet.functions.scores import blend_scores, min_max_scale, rank_key
from broadsheet.functions.times import timestamp_literal
from broadsheet.model.scoring import HybridModel
from broadsheet.operators import ranking
from broadsheet.operators.ordering import collect_ranked_lists, top_k_per_group
from broadsheet.operators.summaries import aggregate, union_tables
from broadsheet.session import run_concurrently, materialise
from broadsheet.settings import (
    COLD_START_KIND,
    HYBRID_WEIGHTS,
    MODEL_KIND,
    RERANKED_LIST_SIZE,
)

_TOP_K_EXPR = f"coalesce(top_k, {RERANKED_LIST_SIZE}) AS k"
_CANDIDATE_PAGES_EXPR = f"explode({distinct_page_ids('candidates')}) AS page"
_HAS_SHORTLIST = "coalesce(array_size(candidates) > 0, false)"
_COLUMNS = (
    "rerank_id rank kind page score model_score popularity recency published_on".split()
)

# Requested lengths above this value are first capped at the catalogue size.
_TYPICAL_SHORTLIST_LENGTH = 100

# Front-end freshness labels, as (maximum age in days, label) pairs.
_FRESHNESS_LABELS = ((7, "Última semana"), (30, "Último mês"))
_OLDER_LABEL = "Mais antigo"


class Reranker:
    """Reranks requests using article and user representations that are computed once.

    `articles` is the full catalogue with content, popularity, recency, effective_at and
    published_on. Users in `reads` are scored by the model; others get the cold-start list.
    """

    def __init__(self, model: HybridModel, articles: DataFrame, reads: DataFrame):
        readers = model.with_user_embedding(reads.select("user_id").distinct())
        self.model = model
        self.articles, self.readers = run_concurrently(
            articles.sparkSession,
            lambda: materialise(model.with_article_part(articles)),
            lambda: materialise(readers),
        )

    @cached_property
    def _whole_catalogue(self) -> ranking.PersonalRanker:
        return ranking.PersonalRanker(self.model, self.articles)

    def routed(self, requests: DataFrame) -> DataFrame:
        """Return the requests with their `kind`, requested length `k` and user embedding."""
        return requests.join(self.readers, "user_id", "left").selectExpr(
            "rerank_id",
            "user_id",
            "candidates",
            "embedding",
            _TOP_K_EXPR,
            f"if(embedding IS NULL, '{COLD_START_KIND}', '{MODEL_KIND}') AS kind",
        )

    def contenders(self, routed_requests: DataFrame) -> DataFrame:
        """Score known users' candidates that are in the catalogue, scaling recency per request."""
        candidates = routed_requests.filter(f"kind = '{MODEL_KIND}'").selectExpr(
            "* EXCEPT (candidates)", _CANDIDATE_PAGES_EXPR
        )
        scored = self.model.with_model_score(
            candidates.join(self.articles.drop("recency"), "page")
        )
        time_expr = "unix_micros(effective_at)"
        window = "OVER (PARTITION BY rerank_id)"
        recency_expr = min_max_scale(
            time_expr,
            f"min({time_expr}) {window}",
            f"max({time_expr}) {window}",
            if_flat=0.0,
        )
        return scored.selectExpr("*", f"{recency_expr} AS recency")

    def rank(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and rank, using the full catalogue if there's no shortlist."""
        return self._rank(materialise(self.routed(requests)))

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return exactly one row per request, with its ranked pages and scores as arrays."""
        routed_requests = materialise(self.routed(requests))
        ranked_lists = collect_ranked_lists(
            self._rank(routed_requests), "rerank_id", pages="page", scores="score"
        )
        return routed_requests.join(ranked_lists, "rerank_id", "left").selectExpr(
            "rerank_id",
            "kind",
            "coalesce(array_size(pages), 0) AS n_returned",
            "coalesce(pages, array()) AS pages",
            "coalesce(scores, array()) AS scores",
        )

    def _rank(self, routed_requests: DataFrame) -> DataFrame:
        active_requests = routed_requests.filter("k > 0")
        is_cold_start = f"kind = '{COLD_START_KIND}'"
        needs_search = f"kind = '{MODEL_KIND}' AND NOT {_HAS_SHORTLIST}"
        max_cold_start_k, max_search_k = active_requests.selectExpr(
            f"max(k) FILTER (WHERE {is_cold_start})",
            f"max(k) FILTER (WHERE {needs_search})",
        ).first()

        scored = self.contenders(active_requests).selectExpr(
            "*", f"{blend_scores(HYBRID_WEIGHTS)} AS score"
        )
        ranked_dfs = [top_k_per_group(scored, "rerank_id", "k")]
        if max_cold_start_k:
            cold_start = ranking.cold_start(self.articles, max_cold_start_k)
            ranked_dfs.append(
                self._places(
                    active_requests.filter(is_cold_start), max_cold_start_k
                ).join(cold_start, "rank")
            )
        if max_search_k:
            users = aggregate(
                active_requests.filter(needs_search), ["user_id"], "max(k) AS k"
            )
            request_ranks = self._places(
                active_requests.filter(needs_search), max_search_k
            )
            ranked_dfs.append(
                request_ranks.join(
                    self._whole_catalogue.top(users, "k"), ["user_id", "rank"]
                )
            )
        return union_tables(*ranked_dfs).select(*_COLUMNS)

    def _places(self, requests: DataFrame, max_k: int) -> DataFrame:
        """Explode each request into one row per rank, for joining to a ranking computed once."""
        if max_k > _TYPICAL_SHORTLIST_LENGTH:
            max_k = max(self.articles.count(), 1)
        rank_expr = f"explode(sequence(1, int(least(k, {max_k})))) AS rank"
        return requests.selectExpr("rerank_id", "user_id", "kind", rank_expr)


def format_for_display(ranked: DataFrame, as_of: datetime) -> DataFrame:
    """Format ranked rows for display with rounded scores and a freshness label."""
    age_expr = f"datediff(date({timestamp_literal(as_of)}), date(published_on))"
    when_clauses = " ".join(
        f"WHEN {age_expr} <= {days} THEN '{label}'" for days, label in _FRESHNESS_LABELS
    )
    return ranked.selectExpr(
        "rerank_id",
        "rank",
        "page",
        "published_on",
        "round(round(score, 9), 4) AS shown_score",
        "round(round(popularity * 100, 9), 1) AS popularity_percent",
        "round(round(model_score * 100, 9), 1) AS model_percent",
        f"CASE {when_clauses} ELSE '{_OLDER_LABEL}' END AS freshness",
    )


def rank_by_content(
    requests: DataFrame, reads: DataFrame, articles: DataFrame
) -> DataFrame:
    """Rank unread candidates by cosine similarity to the summed vectors of the user's reads.

    `articles` must contain page, record_id and the sparse vector `terms`.
    """
    read_terms = reads.select("user_id", "page").join(
        articles.select("page", "terms"), "page"
    )
    user_term_weights = aggregate(
        read_terms.selectExpr("user_id", "inline(terms)"),
        ["user_id", "slot"],
        "sum(weight) AS w",
    )
    profiles = aggregate(
        union_tables(user_term_weights, reads.select("user_id", "page")),
        ["user_id"],
        "collect_list(page) AS read",
        "map_from_entries(collect_list(if(w IS NULL, NULL, struct(slot, w)))) AS taste",
        "sqrt(sum(w * w)) AS length",
    )
    candidates = (
        requests.selectExpr("rerank_id", "user_id", _TOP_K_EXPR, _CANDIDATE_PAGES_EXPR)
        .join(articles, "page")
        .join(materialise(profiles), "user_id")
        .filter("NOT array_contains(read, page)")
    )
    dot_product = "aggregate(terms, 0D, (total, t) -> total + t.weight * coalesce(taste[t.slot], 0D))"
    scored = candidates.selectExpr(
        "rerank_id",
        "k",
        "page",
        "record_id",
        f"coalesce({dot_product} / length, 0D) AS similarity",
    )
    ranked = top_k_per_group(
        scored, "rerank_id", "k", [rank_key("similarity"), "record_id"]
    )
    return ranked.select("rerank_id", "rank", "page", "similarity")
