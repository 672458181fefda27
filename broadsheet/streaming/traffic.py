"""Streaming jobs that serve and monitor requests."""

from pyspark.sql import DataFrame

from broadsheet.operators import hits, requests
from broadsheet.operators.live_ranking import LiveRanker
from broadsheet.operators.summaries import aggregate, union_tables
from broadsheet.session import delete_materialised, materialise, set_aside
from broadsheet.sources.versioned import partition_by_day
from broadsheet.streaming.base import StreamJob


class LiveRerank(StreamJob):
    """Appends one response per rerank request, using a preloaded reranker."""

    name = "live_rerank"
    feeds = ("rerank_requests",)

    def open(self) -> None:
        self.reranker = self.service.reranker
        self.responses = self.stored("responses")

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.responses.add(self.reranker.answers(batch_df), label)

    def result(self) -> DataFrame:
        return self.responses.read()


class RequestMonitor(StreamJob):
    """Audits every API request and aggregates traffic and latency by hour and outcome."""

    name = "request_monitor"
    feeds = ("api_requests",)

    def open(self) -> None:
        self.known_users = materialise(self.service.users)
        self.audit = self.stored("audit")
        self.hours = self.stored(
            "hours", ["hour_start", "outcome"], partition_by_day("hour_start")
        )

    def transform(self, api_requests_df: DataFrame) -> DataFrame:
        return requests.validate_requests(api_requests_df)

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.audit.add(requests.with_outcome(batch_df, self.known_users), label)
        request_metrics_df = self.audit.read_label(label).selectExpr(
            "date_trunc('hour', received_at) AS hour_start",
            "outcome",
            "1L AS n_requests",
            f"bigint({requests.VALID_LATENCY} IS NOT NULL) AS n_timed",
            f"{requests.VALID_LATENCY} AS total_ms",
            f"{requests.VALID_LATENCY} AS max_ms",
        )
        totals_df = aggregate(
            self.hours.with_stored(request_metrics_df),
            self.hours.key,
            *(
                f"sum({name}) AS {name}"
                for name in ("n_requests", "n_timed", "total_ms")
            ),
            "max(max_ms) AS max_ms",
        )
        self.hours.add(totals_df, label)

    def result(self) -> DataFrame:
        mean_latency_expr = "try_divide(total_ms, n_timed) AS mean_ms"
        return self.hours.read().selectExpr(
            "hour_start", "outcome", "n_requests", mean_latency_expr, "max_ms"
        )


class ShortlistHits(StreamJob):
    """Counts the matching views for each rerank request, regardless of which feed arrives first.

    A watermarked stream-stream join would lose matches when one feed lags. Instead, both feeds are
    appended to an event log, and each micro-batch recomputes only the affected requests from the
    events in the surrounding hours.
    """

    name = "shortlist_hits"
    feeds = ("rerank_requests", "page_views")

    def open(self) -> None:
        self.events = self.stored("events", partition_by="floor(hour / 24)")
        self.table = self.stored("hits", key=["rerank_id"])

    def transform(
        self, rerank_requests_df: DataFrame, page_views_df: DataFrame
    ) -> DataFrame:
        return union_tables(
            hits.explode_offers(rerank_requests_df),
            hits.filter_eligible_views(page_views_df),
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        new_events_df = self.events.add(batch_df, label).read_label(label)
        hours_df = new_events_df.selectExpr(
            "explode(array(hour - 1, hour, hour + 1)) AS hour"
        )
        events_df = self.events.read(near=hours_df)
        offers_df = events_df.filter("rerank_id IS NOT NULL")
        views_df = events_df.filter("view_id IS NOT NULL")
        affected_requests_df = union_tables(
            new_events_df.filter("rerank_id IS NOT NULL"),
            hits.find_candidate_requests(
                offers_df, new_events_df.filter("view_id IS NOT NULL")
            ),
        )
        affected_offers_df = offers_df.join(
            affected_requests_df.select("rerank_id").distinct(), "rerank_id", "semi"
        )
        # The event log retains duplicates: deduplicate offers here, and views after matching.
        unique_offers_df = set_aside(affected_offers_df.distinct())
        self.table.add(hits.count_hits(unique_offers_df, views_df), label)
        delete_materialised(unique_offers_df)

    def result(self) -> DataFrame:
        return self.table.read()


class LiveRecommendations(StreamJob):
    """Appends one response per API request, ranked as of the time the request was received."""

    name = "live_recommendations"
    feeds = ("api_requests",)

    def open(self) -> None:
        model, articles_df, users_df, reads_df = self.service.together(
            "model", "servable", "users", "reads"
        )
        self.ranker = LiveRanker(model, articles_df, materialise(users_df), reads_df)
        self.responses = self.stored("responses")

    def transform(self, api_requests_df: DataFrame) -> DataFrame:
        return requests.validate_requests(api_requests_df)

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.responses.add(self.ranker.answers(batch_df), label)

    def result(self) -> DataFrame:
        return self.responses.read()
