"""User-independent ranking signals: popularity and recency.

Counts are partially aggregated within each task before the shuffle, so hot pages don't cause
data skew.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.scores import min_max_scale, stepped_recency
from broadsheet.functions.times import age_in_days, timestamp_literal, iso_date
from broadsheet.operators.histories import explode_pages
from broadsheet.operators.summaries import aggregate, union_tables, with_min_max
from broadsheet.settings import DEFAULT_PUBLICATION_TIME


def with_popularity(counts: DataFrame, count_expr: str) -> DataFrame:
    """Add `popularity`: `count_expr` min-max scaled over the table, or 0.5 if it is constant."""
    popularity_expr = min_max_scale(
        f"({count_expr})", "span.lowest", "span.highest", if_flat=0.5
    )
    return with_min_max(counts, count_expr).selectExpr(
        "* EXCEPT (span)", f"{popularity_expr} AS popularity"
    )


def with_period_popularity(
    counts: DataFrame, period_cols: list[str], count_col: str
) -> DataFrame:
    """Add `popularity`, min-max scaled within each calendar period."""
    period_bounds = aggregate(
        counts,
        period_cols,
        f"min({count_col}) AS lowest",
        f"max({count_col}) AS highest",
    )
    popularity_expr = min_max_scale(count_col, "lowest", "highest", if_flat=0.5)
    # Safe to broadcast: the valid year range contains fewer than 26,000 daily and weekly periods.
    joined = counts.join(F.broadcast(period_bounds), period_cols)
    return joined.selectExpr(*counts.columns, f"{popularity_expr} AS popularity")


def count_interactions(histories: DataFrame) -> DataFrame:
    """Count history entries per page, including pages that are not in the catalogue."""
    return aggregate(explode_pages(histories), ["page"], "count(*) AS n_interactions")


def compute_reader_popularity(catalogue: DataFrame, reads: DataFrame) -> DataFrame:
    """Compute `n_readers` (0 if unread) and the resulting `popularity` for each article."""
    pages = union_tables(catalogue.select("page"), reads.select("page", "user_id"))
    counts = aggregate(pages, ["page"], "count(user_id) AS n_readers")
    return with_popularity(counts, "n_readers")


def compute_popularity_by_period(visits: DataFrame) -> DataFrame:
    """Compute daily and weekly visit counts and popularity per page. Weeks start on Monday."""
    period_visits = visits.filter("visited_at IS NOT NULL").selectExpr(
        "page",
        """stack(2, 'day', date(visited_at), 'week', trunc(date(visited_at), 'week'))
           AS (grain, period_start)""",
    )
    counts = aggregate(
        period_visits.filter("grain IS NOT NULL AND period_start IS NOT NULL"),
        ["grain", "period_start", "page"],
        "count(*) AS n_interactions",
    )
    return with_period_popularity(counts, ["grain", "period_start"], "n_interactions")


def with_stepped_recency(articles: DataFrame, as_of: datetime | str) -> DataFrame:
    """Add age_days, stepped `recency` and published_on. `as_of` is a datetime or a column name."""
    as_of = timestamp_literal(as_of) if isinstance(as_of, datetime) else as_of
    articles_with_age = articles.selectExpr(
        "*", f"{age_in_days('published_at', as_of)} AS age_days"
    )
    return articles_with_age.selectExpr(
        "*",
        f"{stepped_recency('age_days')} AS recency",
        f"{iso_date('published_at')} AS published_on",
    )


def with_relative_recency(catalogue: DataFrame) -> DataFrame:
    """Add effective_at, `recency` scaled from 0 (oldest) to 1 (newest), and published_on."""
    effective_at_expr = f"if(unix_micros(published_at) = 0, {timestamp_literal(DEFAULT_PUBLICATION_TIME)}, published_at)"
    dated_articles = catalogue.selectExpr("*", f"{effective_at_expr} AS effective_at")
    time_expr = "unix_micros(effective_at)"
    return with_min_max(dated_articles, time_expr).selectExpr(
        "* EXCEPT (span)",
        f"{min_max_scale(time_expr, 'span.lowest', 'span.highest', if_flat=0.0)} AS recency",
        f"{iso_date('effective_at')} AS published_on",
    )


def build_serving_signals(
    catalogue: DataFrame, popularity: DataFrame, as_of: datetime
) -> DataFrame:
    """Return signals for pages with a date or popularity; pages with both are `rankable`."""
    pages = catalogue.select("page", "published_at").join(popularity, "page", "full")
    return with_stepped_recency(pages, as_of).selectExpr(
        "page",
        "published_at",
        "coalesce(n_interactions, 0) AS n_interactions",
        "popularity",
        "recency",
        "published_at IS NOT NULL AND popularity IS NOT NULL AS rankable",
    )


def aggregate_engagement(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate clicks, time on page and scroll depth per catalogue article.

    An invalid value is excluded from its own metric only; the visit still counts in the others.
    """
    engagement = aggregate(
        visits,
        ["page"],
        "count(*) AS n_visits",
        "count(DISTINCT user_id) AS n_users",
        "sum(clicks) AS total_clicks",
        "sum(page_visits) AS total_page_visits",
        "avg(if(time_on_page >= 0, time_on_page, NULL)) AS mean_time_on_page",
        """avg(if(scroll_percentage >= 0 AND scroll_percentage <= 100, scroll_percentage, NULL))
           AS mean_scroll_percentage""",
    )
    return engagement.join(catalogue, "page", "semi")
