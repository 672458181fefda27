"""Data quality checks and profiles of the processed tables.

Each scans a table once, regardless of how many counts it computes.
"""

from pyspark.sql import DataFrame

from broadsheet.functions.lists import evaluate_once, length_or_missing
from broadsheet.functions.text import is_blank, trim_whitespace
from broadsheet.operators import readers
from broadsheet.operators.histories import MEASURES, explode_pages
from broadsheet.operators.summaries import (
    aggregate,
    count_elements,
    merge_summaries,
    union_tables,
)

MIN_COVERAGE = 0.5

_LIST_COLUMNS = ("pages", "times", *MEASURES)
_LENGTH_MISMATCH_CONDITION = " OR ".join(
    f"n_{name} != n_pages" for name in _LIST_COLUMNS[1:]
)

# Aggregate expressions for the metadata and profiles of the processed tables.
HISTORY_STATISTICS = (
    "count(*) AS n_records",
    "count_if(array_size(pages) > 0) AS n_with_history",
    "count_if(array_size(times) > 0) AS n_with_times",
    "avg(array_size(times)) AS mean_times",
    "min(array_size(times)) AS min_times",
    "max(array_size(times)) AS max_times",
)
ARTICLE_STATISTICS = (
    "count(*) AS n_articles",
    "min(published_at) AS first_published",
    "max(published_at) AS last_published",
)


def find_invalid_sizes(parsed_df: DataFrame) -> DataFrame:
    """Find records from `parse_list_columns` whose declared size is unparseable or incorrect."""
    size_expr = trim_whitespace("history_size")
    sizes_df = parsed_df.selectExpr(
        "record_id",
        rf"if({size_expr} RLIKE r'^[+-]?\d+\z', try_cast({size_expr} AS int), NULL) AS declared_size",
        f"{evaluate_once('array_size(pages)')} AS actual_size",
    )
    return sizes_df.selectExpr(
        "*",
        """CASE WHEN actual_size IS NULL THEN 'no_history'
                WHEN declared_size IS NULL THEN 'bad_size'
                WHEN declared_size != actual_size THEN 'differs' END AS problem""",
    ).filter("problem IS NOT NULL")


def profile_timestamps(histories: DataFrame) -> DataFrame:
    """Return each record's timestamp count and its first and last timestamps by position."""
    return histories.selectExpr(
        "record_id",
        "array_size(times) AS n_times",
        "try_element_at(times, 1) AS first_time",
        "try_element_at(times, -1) AS last_time",
    )


def _list_lengths(histories: DataFrame) -> DataFrame:
    length_fields = ", ".join(
        f"{length_or_missing(name)} AS n_{name}" for name in _LIST_COLUMNS
    )
    lengths_df = histories.selectExpr(
        "*", f"{evaluate_once(f'struct({length_fields})')} AS lengths"
    )
    return lengths_df.select("record_id", "user_id", "lengths.*")


def find_length_mismatches(histories: DataFrame) -> DataFrame:
    """Find records whose parallel arrays differ in length; a null array has length -1."""
    return _list_lengths(histories).filter(_LENGTH_MISMATCH_CONDITION)


def find_unmatched_pages(histories: DataFrame, articles: DataFrame) -> DataFrame:
    """Find history pages with no exact article match and flag those that match after trimming."""
    counts_df = count_elements(histories, "pages", "page").filter("page IS NOT NULL")
    trimmed_ids_df = articles.selectExpr(
        f"{trim_whitespace('page')} AS bare", "true AS found"
    ).filter("bare != ''")
    return (
        counts_df.join(articles.select("page").distinct(), "page", "anti")
        .selectExpr("*", f"{trim_whitespace('page')} AS bare")
        .join(trimmed_ids_df.distinct(), "bare", "left")
        .selectExpr(
            "page",
            "n_entries",
            "n_lists AS n_records",
            "found IS TRUE AS found_when_trimmed",
        )
    )


def _page_presence(history_pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per page in either table, with `is_read` and `is_listed` flags."""
    pages_df = union_tables(
        history_pages.selectExpr("page", "true AS is_read", "false AS is_listed"),
        catalogue.selectExpr(
            "page", "false AS is_read", "page IS NOT NULL AS is_listed"
        ),
    )
    return aggregate(
        pages_df, ["page"], "any(is_read) AS is_read", "any(is_listed) AS is_listed"
    )


def validation_report(histories: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the violation count for each integrity check, plus an overall total row."""
    counts_df = merge_summaries(
        _list_lengths(histories).selectExpr(
            "count_if(user_id IS NULL) AS null_user_id",
            "count_if(n_pages < 0) AS null_history",
            f"count_if({_LENGTH_MISMATCH_CONDITION}) AS length_mismatch",
        ),
        articles.selectExpr(
            "count_if(page IS NULL) AS null_page",
            "count_if(content_text IS NULL) AS null_content_text",
            "count_if(published_at IS NULL) AS null_published_at",
        ),
        _page_presence(
            histories.selectExpr("explode(array_distinct(pages)) AS page"), articles
        ).selectExpr("count_if(is_read AND NOT is_listed) AS missing_articles"),
    )
    checks_df = counts_df.selectExpr("*", f"{' + '.join(counts_df.columns)} AS overall")
    return checks_df.unpivot([], None, "check_name", "n_bad").selectExpr(
        "*", "n_bad = 0 AS passed"
    )


def profile(histories: DataFrame, articles: DataFrame) -> DataFrame:
    """Return a one-row summary of records, users, history lengths and the publication period."""
    return merge_summaries(
        histories.selectExpr("user_id", "array_size(pages) AS length").selectExpr(
            "count(*) AS n_records",
            "count(DISTINCT coalesce(user_id, '')) AS n_users",
            "avg(length) AS mean_history",
            "min(length) AS min_history",
            "max(length) AS max_history",
        ),
        articles.selectExpr(*ARTICLE_STATISTICS),
    )


def id_overlap(histories: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return a one-row summary of page id overlap between the histories and the catalogue."""
    counts_df = _page_presence(explode_pages(histories), catalogue).selectExpr(
        "count_if(is_listed) AS n_catalogue",
        "count_if(is_read) AS n_history",
        "count_if(is_read AND is_listed) AS n_common",
        "count_if(NOT is_listed) AS n_only_history",
        "count_if(NOT is_read) AS n_only_catalogue",
    )
    coverage_df = counts_df.selectExpr(
        "*", "coalesce(try_divide(n_common, n_history), 0D) AS coverage"
    )
    return coverage_df.selectExpr("*", f"coverage < {MIN_COVERAGE} AS low_coverage")


def check_training_readiness(histories: DataFrame, articles: DataFrame) -> DataFrame:
    """Check for usable training data and return one row with the `verdict` and supporting counts."""
    required_cols = (
        (histories, ("user_id", "pages")),
        (articles, ("page", "content_text")),
    )
    missing_cols = [
        col for df, cols in required_cols for col in cols if col not in df.columns
    ]
    if missing_cols:
        raise ValueError(f"Required columns are absent: {', '.join(missing_cols)}")
    counts_df = merge_summaries(
        histories.selectExpr(
            "count(*) AS n_records",
            "count_if(user_id IS NULL) AS n_null_users",
            "count_if(pages IS NULL) AS n_null_histories",
            "count_if(array_size(pages) > 0) AS n_valid_histories",
        ),
        articles.filter("published_at IS NOT NULL").selectExpr(
            "count(*) AS n_articles",
            "count_if(page IS NULL) AS n_null_pages",
            "count(DISTINCT page) AS n_distinct_pages",
            f"count_if(NOT {is_blank('content_text')}) AS n_with_text",
        ),
    )
    return counts_df.selectExpr(
        "*",
        """CASE WHEN n_records = 0 THEN 'no_histories'
                WHEN n_articles = 0 THEN 'no_articles'
                WHEN n_valid_histories = 0 THEN 'no_valid_history'
                ELSE 'ok' END AS verdict""",
    )


def mapping_report(histories: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row counting the history records kept, replaced or dropped to build read sets."""
    counts_df = merge_summaries(
        histories.selectExpr(
            "count(DISTINCT user_id) AS n_users",
            "count(*) AS n_records",
            "count_if(user_id IS NULL) AS n_no_user",
            "count_if(user_id IS NOT NULL AND pages IS NULL) AS n_no_history",
        ),
        catalogue.selectExpr("count(*) AS n_articles"),
        readers.aggregate_by_reader(
            readers.catalogued_entries(histories, catalogue)
        ).selectExpr(
            "coalesce(sum(n_read), 0) AS n_pairs",
            "coalesce(sum(n_records), 0) AS n_usable",
            "count(*) AS n_valid",
        ),
    )
    return counts_df.selectExpr(
        "n_users",
        "n_articles",
        "n_pairs",
        "n_records",
        "n_no_user",
        "n_no_history",
        "n_records - n_no_user - n_no_history - n_usable AS n_invalid",
        "n_usable - n_valid AS n_replaced",
        "n_valid",
    )
