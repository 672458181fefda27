"""Streaming jobs that compute popularity from live page views.

Duplicate views can arrive at any time, and late views must not be lost. A watermark would either
miss duplicates or drop late data, so all counted views stay in the state store, evenly partitioned
by view_id.
"""

from pyspark.sql import DataFrame

from broadsheet.functions.text import trim_whitespace
from broadsheet.functions.times import timestamp_literal
from broadsheet.operators import articles, ranking, signals, views
from broadsheet.operators.summaries import aggregate, union_tables, with_scalar
from broadsheet.session import run_concurrently
from broadsheet.settings import SERVED_LIST_SIZE
from broadsheet.sources.versioned import partition_by_day
from broadsheet.streaming.base import StreamJob

_TOTAL_COUNT_EXPRS = ("sum(n_history) AS n_history", "sum(n_views) AS n_views")


def _counts_from_histories(histories_df: DataFrame) -> DataFrame:
    interactions_df = signals.count_interactions(histories_df)
    return interactions_df.selectExpr(
        "page", "n_interactions AS n_history", "0L AS n_views"
    )


def _counts_from_views(page_views_df: DataFrame) -> DataFrame:
    deduplicated_df = views.deduplicate_view_stream(
        views.normalise_views(page_views_df).select("view_id", "page", "received_at")
    )
    return deduplicated_df.selectExpr(
        "page", "received_at", "0L AS n_history", "1L AS n_views"
    )


class HourlyPopularity(StreamJob):
    """Counts views per page and hour, quarantining those with no page or an invalid timestamp."""

    name = "hourly_popularity"
    feeds = ("page_views",)
    output_mode = "update"
    stateful = True

    def open(self) -> None:
        self.counts = self.stored(
            "counts", ["hour_start", "page"], partition_by_day("hour_start")
        )
        self.set_aside = self.stored("set_aside")

    def transform(self, page_views_df: DataFrame) -> DataFrame:
        projected_df = page_views_df.select(
            "view_id", "user_id", "page", "viewed_at", "received_at"
        )
        return views.normalise_views(
            views.deduplicate_view_stream(projected_df)
        ).selectExpr(
            "*",
            """CASE WHEN page IS NULL THEN 'no_page'
                    WHEN viewed_at IS NULL THEN 'no_time'
                    WHEN viewed_at < received_at - INTERVAL 24 HOURS THEN 'too_late'
                    WHEN viewed_at > received_at + INTERVAL 1 HOUR THEN 'too_early'
               END AS reason""",
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        valid_df = batch_df.filter("reason IS NULL").selectExpr(
            "date_trunc('hour', viewed_at) AS hour_start", "page", "1L AS n_views"
        )
        totals_df = aggregate(
            self.counts.with_stored(valid_df),
            self.counts.key,
            "sum(n_views) AS n_views",
        )
        run_concurrently(
            self.spark,
            lambda: self.counts.add(totals_df, label),
            lambda: self.set_aside.add(batch_df.filter("reason IS NOT NULL"), label),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class LivePopularity(StreamJob):
    """Sums history entries and live views per page, rescaling all scores on every micro-batch."""

    name = "live_popularity"
    feeds = ("page_views",)
    output_mode = "update"
    stateful = True

    def open(self) -> None:
        self.table = self.stored("popularity")
        if not self.table.exists():
            self._publish(_counts_from_histories(self.service.histories), "start")

    def transform(self, page_views_df: DataFrame) -> DataFrame:
        return (
            _counts_from_views(page_views_df)
            .filter("page IS NOT NULL")
            .drop("received_at")
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        self._publish(
            aggregate(
                union_tables(self.table.read(), batch_df), ["page"], *_TOTAL_COUNT_EXPRS
            ),
            label,
        )

    def _publish(self, totals_df: DataFrame, label: str) -> None:
        self.table.replace(
            signals.with_popularity(totals_df, "n_history + n_views"), label
        )

    def result(self) -> DataFrame:
        return self.table.read()


class LiveColdStart(StreamJob):
    """Maintains cold-start recommendations from one state row per page, updated by both feeds.

    Views and article records are merged with sum and max aggregates, so arrival order doesn't
    matter. Views without a page are kept under a null key because they also advance the as-of time.
    """

    name = "live_cold_start"
    feeds = ("articles", "page_views")
    output_mode = "update"
    stateful = True

    def open(self) -> None:
        self.pages = self.stored("pages")
        self.top = self.stored("top")
        if not self.pages.exists():
            self.pages.replace(_counts_from_histories(self.service.histories), "start")

    def transform(self, articles_df: DataFrame, page_views_df: DataFrame) -> DataFrame:
        published_df = articles_df.filter(
            f"{articles.REJECTION_REASON} IS NULL"
        ).selectExpr(
            f"{trim_whitespace('page')} AS page", "record_id", "issued AS published_at"
        )
        zero_counts_df = published_df.selectExpr(
            "*", "0L AS n_history", "0L AS n_views"
        )
        return union_tables(zero_counts_df, _counts_from_views(page_views_df))

    def write(self, batch_df: DataFrame, label: str) -> None:
        merged_df = aggregate(
            union_tables(self.pages.read(), batch_df),
            ["page"],
            *_TOTAL_COUNT_EXPRS,
            "max(received_at) AS received_at",
            "max(record_id) AS record_id",
            "max_by(published_at, record_id) AS published_at",
        )
        pages_df = self.pages.replace(merged_df, label).read()
        viewed_df = pages_df.filter("page IS NOT NULL AND n_history + n_views > 0")
        popularity_df = signals.with_popularity(viewed_df, "n_history + n_views")
        as_of_expr = (
            f"coalesce(max(received_at), {timestamp_literal(self.service.clock)})"
        )
        candidates_df = with_scalar(
            popularity_df.filter("record_id IS NOT NULL"), "as_of", pages_df, as_of_expr
        )
        recency_df = signals.with_stepped_recency(candidates_df, "as_of")
        top_pages_df = ranking.cold_start(recency_df, SERVED_LIST_SIZE, "as_of")
        self.top.replace(top_pages_df.drop("published_on"), label)

    def result(self) -> DataFrame:
        return self.top.read()
