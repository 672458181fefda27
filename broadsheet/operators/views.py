"""Transformations for the live page view feed, which may contain duplicate events."""

from pyspark.sql import DataFrame

from broadsheet.functions.scores import is_finite
from broadsheet.functions.text import null_if_empty, trim_whitespace
from broadsheet.functions.times import valid_timestamp_or_null, is_valid_timestamp
from broadsheet.operators.ordering import top_k_per_group
from broadsheet.operators.summaries import aggregate


def deduplicate_view_stream(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream of views by view_id. The query must run in update mode.

    Unlike `dropDuplicates`, this aggregates map-side before the shuffle, so a repeatedly resent
    view doesn't overload one task. Each view is emitted in the micro-batch where it first appears.
    In streaming queries, current_timestamp is the batch timestamp and is stable across retries.
    """
    events = feed.selectExpr(
        "view_id", "struct(*) AS view", "current_timestamp() AS batch_time"
    )
    is_new = "min(batch_time) = max(batch_time) AS is_new"
    deduplicated = aggregate(events, ["view_id"], "first(view) AS view", is_new)
    return deduplicated.filter("is_new").select("view.*")


def normalise_views(views: DataFrame) -> DataFrame:
    """Trim page and convert empty user_id and page values to null, keeping all rows."""
    return views.selectExpr(
        "* EXCEPT (user_id, page)",
        f"{null_if_empty('user_id')} AS user_id",
        f"{null_if_empty(trim_whitespace('page'))} AS page",
    )


def filter_attributed_views(views: DataFrame) -> DataFrame:
    """Trim page and keep the views with a non-empty user_id and page."""
    trimmed = views.selectExpr("* EXCEPT (page)", f"{trim_whitespace('page')} AS page")
    return trimmed.filter("user_id != '' AND page != ''")


def filter_valid_time_views(views: DataFrame) -> DataFrame:
    """Apply `filter_attributed_views` and keep the views with a valid viewed_at timestamp."""
    return filter_attributed_views(views).filter(is_valid_timestamp("viewed_at"))


def get_viewed_pairs(views: DataFrame) -> DataFrame:
    """Return the distinct viewed (user_id, page) pairs."""
    return filter_attributed_views(views).select("user_id", "page").distinct()


def with_label(pairs: DataFrame, viewed_pairs: DataFrame) -> DataFrame:
    """Add `label`: 1 if the pair is in `viewed_pairs` (which must be distinct), otherwise 0."""
    labelled = pairs.join(
        viewed_pairs.selectExpr("*", "1 AS label"), ["user_id", "page"], "left"
    )
    return labelled.fillna({"label": 0})


def aggregate_views_by_pair(distinct_views: DataFrame) -> DataFrame:
    """Return the view count and latest valid view timestamp per user and page."""
    return aggregate(
        distinct_views,
        ["user_id", "page"],
        "count(*) AS n_views",
        f"max({valid_timestamp_or_null('viewed_at')}) AS last_viewed_at",
    )


def get_latest_pages(views: DataFrame, k: int) -> DataFrame:
    """Return each user's `k` latest pages by last_viewed_at. The output can be reused as input."""
    pages = aggregate(
        views, ["user_id", "page"], "max(last_viewed_at) AS last_viewed_at"
    )
    ranked = top_k_per_group(pages, "user_id", k, ["last_viewed_at DESC", "page"])
    return ranked.select("user_id", "rank", "page", "last_viewed_at")


def estimate_daily_readers(views: DataFrame, log2_sketch_size: int = 13) -> DataFrame:
    """Count views per page and day, and estimate daily and cumulative distinct readers.

    Theta sketches are exact up to their size, have about 1% error beyond it, and are independent
    of row order. The cumulative union processes one sketch per day, never a hot page's raw views.
    """
    daily_sketches = aggregate(
        filter_valid_time_views(views)
        .selectExpr("view_id", "user_id", "page", "date(viewed_at) AS day")
        .distinct(),
        ["page", "day"],
        "count(*) AS n_views",
        f"theta_sketch_agg(user_id, {log2_sketch_size}) AS sketch",
    )
    cumulative_sketch = f"""theta_union_agg(sketch, {log2_sketch_size})
        OVER (PARTITION BY page ORDER BY day ROWS UNBOUNDED PRECEDING)"""
    return daily_sketches.selectExpr(
        "* EXCEPT (sketch)",
        "theta_sketch_estimate(sketch) AS readers",
        f"theta_sketch_estimate({cumulative_sketch}) AS readers_to_date",
    )


def to_history_records(views: DataFrame) -> DataFrame:
    """Build one record per user with the ten string fields of the history export.

    Views are deduplicated, sorted and serialised per user and day, which spreads skewed users such
    as crawlers across tasks. Only the serialised chunks are combined into the user's record.
    """
    visit_struct = f"""struct(
        viewed_at, view_id, page, click_count, page_visits,
        date_format(viewed_at, 'yyyy-MM-dd HH:mm:ss') AS time,
        if({is_finite("time_on_page")}, time_on_page, NULL) AS time_on_page,
        if({is_finite("scroll_percentage")}, scroll_percentage, NULL) AS scrolled,
        {null_if_empty("user_type")} AS user_type)"""
    fields = {
        "history": "page",
        "timestamp_history": "time",
        "number_of_clicks_history": "click_count",
        "time_on_page_history": "time_on_page",
        "scroll_percentage_history": "scrolled",
        "page_visits_count_history": "page_visits",
    }
    daily_visits = aggregate(
        filter_valid_time_views(views),
        ["user_id", "date(viewed_at) AS day"],
        f"sort_array(collect_set({visit_struct})) AS visits",
    )
    json_fields = ", ".join(
        f"btrim(to_json(visits.{field}), '[]') AS {field}" for field in fields.values()
    )
    chunk_struct = f"""struct(
        day, size(visits) AS n, try_element_at(array_compact(visits.user_type), -1) AS user_type,
        {json_fields})"""
    user_chunks = aggregate(
        daily_visits, ["user_id"], f"sort_array(collect_list({chunk_struct})) AS pieces"
    )
    return user_chunks.selectExpr(
        "user_id",
        "try_element_at(array_compact(pieces.user_type), -1) AS user_type",
        "string(aggregate(pieces.n, 0, (total, n) -> total + n)) AS history_size",
        *(
            f"'[' || array_join(pieces.{field}, ',') || ']' AS {alias}"
            for alias, field in fields.items()
        ),
    ).selectExpr("*", "timestamp_history AS timestamp_history_new")
