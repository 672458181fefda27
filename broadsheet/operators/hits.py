"""Match rerank candidates to the same user's page views within an hour after the request."""

from pyspark.sql import DataFrame

from broadsheet.functions.lists import distinct_page_ids
from broadsheet.operators.summaries import aggregate, union_tables
from broadsheet.operators.views import filter_attributed_views
from broadsheet.session import materialise

_MICROSECONDS_PER_SECOND = 1_000_000
_MICROSECONDS_PER_HOUR = 3600 * _MICROSECONDS_PER_SECOND
# Shuffle a 128-bit hash of (user_id, page), which is a quarter of the size of the two ids.
_PAIR_HASH_EXPR = (
    "unhex(left(sha2(concat(length(user_id), ':', user_id, page), 256), 32)) AS pair"
)
_BUCKET_KEYS = ["pair", "hour"]


def _hour_bucket_columns(ts_col: str) -> tuple[str, str]:
    """Return expressions for a timestamp's epoch `hour` and its microsecond offset `into_hour`."""
    into_hour = f"pmod(unix_micros({ts_col}), {_MICROSECONDS_PER_HOUR})"
    return (
        f"(unix_micros({ts_col}) - {into_hour}) DIV {_MICROSECONDS_PER_HOUR} AS hour",
        f"{into_hour} AS into_hour",
    )


def explode_offers(rerank_requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct candidate.

    A request with no user or no candidates gets a single row with a null `page`.
    """
    page_expr = f"explode_outer(if(user_id != '', {distinct_page_ids('candidates')}, NULL)) AS page"
    return rerank_requests.selectExpr(
        "rerank_id", "user_id", page_expr, *_hour_bucket_columns("requested_at")
    )


def filter_eligible_views(page_views: DataFrame) -> DataFrame:
    """Keep views that have a user and a page and arrived at most 24 hours late."""
    on_time_df = filter_attributed_views(page_views).filter(
        "received_at <= viewed_at + INTERVAL 24 HOURS"
    )
    return on_time_df.selectExpr(
        "view_id", "user_id", "page", *_hour_bucket_columns("viewed_at")
    )


def _expand_to_hour_buckets(offers: DataFrame) -> DataFrame:
    """Emit each offer in its own hour bucket and, with `next` = 1, in the following one."""
    buckets_expr = "posexplode(array(hour, hour + 1)) AS (next, hour)"
    return offers.selectExpr("rerank_id", "pair", "page", "into_hour", buckets_expr)


def find_candidate_requests(offers: DataFrame, views: DataFrame) -> DataFrame:
    """Find requests whose user viewed an offered page in the same hour bucket or the next.

    The join key is a hash, so collisions can cause rare false positives.
    """
    bucket_hashes = "xxhash64(user_id, page, hour), xxhash64(user_id, page, hour + 1)"
    offer_keys_df = offers.selectExpr(
        "rerank_id", f"explode(array({bucket_hashes})) AS cell"
    )
    view_keys_df = views.selectExpr("xxhash64(user_id, page, hour) AS cell")
    return offer_keys_df.join(view_keys_df, "cell", "semi").select("rerank_id")


def count_hits(offers: DataFrame, views: DataFrame) -> DataFrame:
    """Return the number of distinct matching views and the earliest match for each request.

    Avoids a range join between offers and views. The hour after an offer spans the rest of its
    hour bucket and the start of the next, so the offer is sorted with the views of both buckets
    and its hits come from running totals. Individual views are only compared within the offer's
    own second; other seconds are pre-aggregated. This spreads a skewed key, such as a crawler
    reloading one page, over many tasks. Offers whose page the user didn't view in either bucket
    are filtered out before the sort.
    """
    second = f"into_hour DIV {_MICROSECONDS_PER_SECOND}"
    keyed_offers_df = offers.selectExpr("*", _PAIR_HASH_EXPR)
    views = views.selectExpr(_PAIR_HASH_EXPR, "hour", "into_hour", "view_id")
    matched_views_df = materialise(
        views.join(
            _expand_to_hour_buckets(keyed_offers_df), _BUCKET_KEYS, "semi"
        ).distinct()
    )
    probes_df = _expand_to_hour_buckets(
        keyed_offers_df.join(matched_views_df.select("pair").distinct(), "pair", "semi")
    )
    hit_expr = (
        f"struct(hour * {_MICROSECONDS_PER_HOUR} + into_hour AS time, view_id) AS hit"
    )
    view_events_df = matched_views_df.selectExpr(
        *_BUCKET_KEYS, f"{second} second", "into_hour place", "1L n", hit_expr
    )
    per_second_df = aggregate(
        view_events_df,
        [*_BUCKET_KEYS, "second AS place"],
        "sum(n) AS n",
        "min(hit) AS hit",
    )
    granularities_expr = (
        f"stack(2, {second}, into_hour, NULL, {second} + 1 - next) AS (second, place)"
    )
    events_df = union_tables(
        probes_df.selectExpr("*", granularities_expr), view_events_df, per_second_df
    )

    def build_window_expr(agg_expr: str) -> str:
        """Apply `agg_expr` to views after a probe in its own hour, or before it in the next."""
        partition_by = f"PARTITION BY {', '.join(_BUCKET_KEYS)}, second"
        window_before = f"{partition_by} ORDER BY place, n ROWS UNBOUNDED PRECEDING"
        window_after = (
            f"{partition_by} ORDER BY place DESC, n DESC ROWS UNBOUNDED PRECEDING"
        )
        return f"if(next = 1, {agg_expr} OVER ({window_before}), {agg_expr} OVER ({window_after}))"

    running_totals_df = events_df.selectExpr(
        "rerank_id",
        "page",
        f"{build_window_expr('sum(n)')} AS n",
        f"{build_window_expr('min(hit)')} AS hit",
    )
    hits_df = running_totals_df.filter("rerank_id IS NOT NULL AND n > 0").selectExpr(
        "rerank_id",
        "n",
        "struct(hit.time AS time, hit.view_id AS view_id, page) AS earliest",
    )
    per_request_df = aggregate(
        union_tables(
            hits_df,
            offers.filter("rerank_id IS NOT NULL").selectExpr("rerank_id", "0L AS n"),
        ),
        ["rerank_id"],
        "sum(n) AS n_hits",
        "min(earliest) AS earliest",
    )
    return per_request_df.selectExpr(
        "rerank_id",
        "n_hits",
        "earliest.page AS first_page",
        "timestamp_micros(earliest.time) AS first_viewed_at",
    )
