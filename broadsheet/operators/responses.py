"""Build API responses and paginated listings from ranked recommendations."""

from pyspark.sql import DataFrame

from broadsheet.functions.text import is_new_user, quoted, user_kind
from broadsheet.operators.ordering import collect_ranked_lists, with_row_number
from broadsheet.operators.summaries import merge_summaries, union_tables, with_scalar
from broadsheet.session import materialise
from broadsheet.settings import (
    COLD_START_KIND,
    EXISTING_USER,
    MODEL_KIND,
    NEW_USER,
    NEW_USER_PREFIX,
    SERVED_LIST_SIZE,
)

DEFAULT_NEW_USER_COUNT = 5
USERS_PER_PAGE = 20
LINKED_PAGES = 2

_ALL_NEW_USERS = quoted(NEW_USER_PREFIX)
_RECOMMENDATION_FIELDS = (
    "kind",
    "page",
    "score",
    "model_score",
    "popularity",
    "recency",
)


def _union_recommendations(personalised: DataFrame, cold_start: DataFrame) -> DataFrame:
    """Union both recommendation sets, tagged by `kind`. Cold-start rows have a null model_score."""
    return union_tables(
        personalised.selectExpr("*", f"'{MODEL_KIND}' AS kind"),
        cold_start.selectExpr("*", f"'{COLD_START_KIND}' AS kind"),
    )


def _with_recommendations(
    df: DataFrame, personalised: DataFrame, cold_start: DataFrame, limit_expr: str
) -> DataFrame:
    """Add each user's top `limit_expr` `recommendations`, or an empty array if there are none.

    All new users share one list, keyed by the new-user ID prefix. Each list is sliced once per
    requested length before the join, so long lists aren't copied to rows that need few items.
    """
    new_user_recs = cold_start.selectExpr("*", f"{_ALL_NEW_USERS} AS user_id")
    records = _union_recommendations(personalised, new_user_recs).selectExpr(
        "user_id AS owner",
        "rank",
        f"struct({', '.join(_RECOMMENDATION_FIELDS)}, published_on) AS record",
    )
    owner_expr = f"if({is_new_user()}, {_ALL_NEW_USERS}, user_id) AS owner"
    keyed_df = df.selectExpr("*", owner_expr, f"{limit_expr} AS length")
    join_keys = ["owner", "length"]
    full_lists = collect_ranked_lists(records, "owner", whole="record")
    lists_by_length = keyed_df.select(*join_keys).distinct().join(full_lists, "owner")
    sliced_lists = materialise(
        lists_by_length.selectExpr(*join_keys, "slice(whole, 1, length) AS records")
    )
    joined = keyed_df.join(sliced_lists, join_keys, "left")
    return joined.selectExpr(
        *df.columns, "coalesce(records, array()) AS recommendations"
    )


def responses(
    validated_requests: DataFrame, personalised: DataFrame, cold_start: DataFrame
) -> DataFrame:
    """Return one row per request with its HTTP status and the user's top recommendations."""
    request_recs = _with_recommendations(
        validated_requests.select("request_id", "valid", "user_id", "n"),
        personalised,
        cold_start,
        "n",
    )
    return request_recs.selectExpr(
        "request_id",
        "if(NOT valid, 400, if(size(recommendations) = 0, 404, 200)) AS status",
        "user_id",
        f"{user_kind()} AS user_kind",
        "if(valid, size(recommendations), NULL) AS n_returned",
        "if(valid, recommendations, NULL) AS recommendations",
    )


def build_user_lookups(
    users: DataFrame,
    reads: DataFrame,
    recent_reads: DataFrame,
    personalised: DataFrame,
    cold_start: DataFrame,
) -> DataFrame:
    """Return one row per user with their kind, history size, recent reads and recommendations."""
    history_sizes = reads.groupBy("user_id").count()
    histories = collect_ranked_lists(recent_reads, "user_id", last_pages="page").join(
        history_sizes, "user_id"
    )
    user_ids = users.filter("user_id != ''").select("user_id")
    user_recs = _with_recommendations(
        user_ids, personalised, cold_start, str(SERVED_LIST_SIZE)
    )
    return user_recs.join(histories, "user_id", "left").selectExpr(
        "user_id",
        f"{user_kind()} AS user_kind",
        "if(size(recommendations) = 0, 404, 200) AS status",
        f"if({is_new_user()}, 0, coalesce(count, 0)) AS n_history",
        f"if({is_new_user()}, NULL, coalesce(last_pages, array())) AS last_pages",
        "recommendations.page AS pages",
    )


def recommendations(
    new_users: DataFrame, personalised: DataFrame, cold_start: DataFrame, k: int
) -> DataFrame:
    """Return one row per user and rank: personalised rows plus `k` cold-start rows per new user."""
    user_ranks = new_users.selectExpr("user_id", f"explode(sequence(1, {k})) AS rank")
    return _union_recommendations(
        personalised, user_ranks.join(cold_start, "rank")
    ).select("user_id", "rank", *_RECOMMENDATION_FIELDS)


def build_user_directory(history_sizes: DataFrame) -> DataFrame:
    """Build the paginated user directory: default new users first, then existing users by ID."""
    default_users = history_sizes.sparkSession.range(
        1, DEFAULT_NEW_USER_COUNT + 1, numPartitions=1
    ).selectExpr(
        "id AS position",
        f"concat({_ALL_NEW_USERS}, id) AS user_id",
        f"'{NEW_USER}' AS user_kind",
        "0L AS n_history",
    )
    existing_users = with_row_number(
        history_sizes, ["user_id"], "position", start=DEFAULT_NEW_USER_COUNT + 1
    )
    all_users = union_tables(
        default_users, existing_users.selectExpr("*", f"'{EXISTING_USER}' AS user_kind")
    )
    paginated = all_users.selectExpr(
        "*", f"(position - 1) DIV {USERS_PER_PAGE} + 1 AS page_no"
    )
    return with_scalar(paginated, "total_pages", paginated, "max(page_no)").selectExpr(
        "*",
        f"greatest(page_no - {LINKED_PAGES}, 1) AS first_link",
        f"least(page_no + {LINKED_PAGES}, total_pages) AS last_link",
    )


def get_directory_page(directory: DataFrame, page_no: int) -> DataFrame:
    """Return one page of `directory`, clamping `page_no` to the valid range."""
    return directory.filter(f"page_no = least({max(int(page_no), 1)}, total_pages)")


def summarise_serving_readiness(
    catalogue: DataFrame,
    popularity: DataFrame,
    users: DataFrame,
    user_vectors: DataFrame,
    article_vectors: DataFrame,
) -> DataFrame:
    """Return a one-row summary of page counts per signal and IDs missing an embedding."""
    pages = (
        catalogue.select("page", "published_at")
        .join(article_vectors.selectExpr("page", "true AS embedded"), "page", "left")
        .join(popularity.select("page", "n_interactions"), "page", "full")
    )
    user_coverage = users.join(
        user_vectors.selectExpr("user_id", "true AS embedded"), "user_id", "left"
    )
    counts = merge_summaries(
        pages.selectExpr(
            "count(published_at) AS n_dated",
            "count(n_interactions) AS n_popular",
            "count(published_at, n_interactions) AS n_rankable",
            "min(published_at) AS first_published",
            "max(published_at) AS last_published",
            "count(embedded) AS n_embedded",
        ),
        user_coverage.selectExpr(
            "count(*) AS n_users",
            "count_if(embedded IS NULL) AS n_users_without_vector",
        ),
    )
    return counts.selectExpr(
        "* EXCEPT (n_embedded)",
        "n_dated - n_embedded AS n_articles_without_vector",
        "n_rankable > 0 AS ready",
    )
