"""Users, their dense index and the catalogue articles they have read."""

from pyspark.sql import DataFrame

from broadsheet.functions.lists import distinct_page_ids
from broadsheet.functions.text import trim_whitespace
from broadsheet.operators.ordering import (
    collect_ranked_lists,
    top_k_per_group,
    with_row_number,
)
from broadsheet.operators.summaries import aggregate, union_tables, with_scalar


def known_users(histories: DataFrame) -> DataFrame:
    """Return the distinct users that have a history record, whether or not it is usable."""
    return histories.filter("user_id != ''").select("user_id").distinct()


def with_index(users: DataFrame) -> DataFrame:
    """Add the dense `user_idx`, in code point order of the ids."""
    return with_row_number(users, ["user_id"], "user_idx")


def catalogued_entries(histories: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the distinct catalogue pages of each record with a non-null user.

    Includes every `catalogue` column except its own record_id.
    """
    pages_df = histories.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "record_id", f"explode({distinct_page_ids('pages')}) AS page"
    )
    return pages_df.join(catalogue.drop("record_id"), "page")


def keep_latest_record(df: DataFrame) -> DataFrame:
    """Keep only the rows from each user's latest record, which supersedes earlier ones.

    Each task drops superseded records before the shuffle, so skewed users are safe.
    """
    rank_expr = "rank() OVER (PARTITION BY user_id ORDER BY record_id DESC)"
    return df.selectExpr("*", f"{rank_expr} AS _age").filter("_age = 1").drop("_age")


def read_sets(histories: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per user and article read.

    Each read set comes from a single record, so it is small enough to collect into one row.
    """
    return keep_latest_record(catalogued_entries(histories, catalogue))


def aggregate_by_reader(entries: DataFrame, article_col: str = "page") -> DataFrame:
    """Aggregate the output of `catalogued_entries` to one row per user.

    Summarises their usable records (n_records, first_record_id) and returns the latest record's
    read set as its size `n_read` and the sorted array `read` of `article_col` values.
    """
    per_record_df = aggregate(
        entries,
        ["user_id", "record_id"],
        "count(*) AS n_read",
        f"sort_array(collect_list({article_col})) AS read",
    )
    return aggregate(
        per_record_df,
        ["user_id"],
        "count(*) AS n_records",
        "min(record_id) AS first_record_id",
        "max_by(n_read, record_id) AS n_read",
        "max_by(read, record_id) AS read",
    )


def history_sizes(users: DataFrame, reads: DataFrame) -> DataFrame:
    """Return each known user's read set size as `n_history`, or 0 if they have no reads."""
    combined_df = union_tables(users.select("user_id"), reads.select("user_id", "page"))
    return aggregate(combined_df, ["user_id"], "count(page) AS n_history")


def last_read(visits: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    """Return each user's `k` most recently visited catalogue articles, null timestamps last."""
    current_visits_df = keep_latest_record(
        visits.filter("user_id IS NOT NULL")
        .select("user_id", "record_id", "page", "visited_at", "position")
        .join(catalogue, "page", "semi")
    )
    latest_per_page_df = aggregate(
        current_visits_df,
        ["user_id", "page"],
        "max(struct(visited_at, position)) AS visit",
    )
    ranked_df = top_k_per_group(latest_per_page_df, "user_id", k, ["visit DESC"])
    return ranked_df.select("user_id", "rank", "page", "visit.visited_at")


def get_leave_one_out_pages(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the last `page` read by each user who has read at least two catalogue articles."""
    recent_reads_df = collect_ranked_lists(
        last_read(visits, catalogue, 2), "user_id", pages="page"
    )
    return recent_reads_df.filter("size(pages) = 2").selectExpr(
        "user_id", "pages[0] AS page"
    )


def remove_held_out_pages(histories: DataFrame, held_out_df: DataFrame) -> DataFrame:
    """Remove every occurrence of a user's held-out `page` from the `pages` of their records."""
    filtered_pages_expr = f"filter(pages, entry -> ({trim_whitespace('entry')} = page) IS NOT TRUE) AS pages"
    return histories.join(held_out_df, "user_id", "left").selectExpr(
        "record_id", "user_id", filtered_pages_expr
    )


def candidate_counts(
    users: DataFrame, histories: DataFrame, pool: DataFrame
) -> DataFrame:
    """Count each user's unread pages in `pool` (page, rankable) as the pool size minus reads."""
    read_counts_df = aggregate(
        union_tables(users, read_sets(histories, pool)),
        ["user_id"],
        "count(page) AS n_read",
        "count_if(rankable) AS n_rankable_read",
    )
    pool_sizes_expr = "struct(count(*) AS n_pages, count_if(rankable) AS n_rankable)"
    return with_scalar(read_counts_df, "pool", pool, pool_sizes_expr).selectExpr(
        "user_id",
        "n_read",
        "pool.n_pages - n_read AS n_candidates",
        "pool.n_rankable - n_rankable_read AS n_rankable",
        "pool.n_rankable = n_rankable_read AS exhausted",
    )
