"""Stored tables that support incremental updates.

A merge reads only the affected partitions and writes only the affected keys. New rows in a batch
are first staged under a label, then applied exactly once under that label. Merges are therefore
idempotent, and an interrupted merge is completed by the next one.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.text import trim_whitespace
from broadsheet.operators import articles, histories, views
from broadsheet.operators.ordering import collect_ranked_lists, with_row_number
from broadsheet.operators.ranking import PersonalRanker
from broadsheet.operators.summaries import aggregate, union_tables
from broadsheet.session import run_concurrently, materialise, set_aside
from broadsheet.sources.versioned import (
    VersionedTable,
    partition_by_day,
    partition_by_hash,
)


class LatestRecords(ABC):
    """A table that keeps the record with the highest record_id per key as export files arrive."""

    name: str
    key: str
    fields: tuple[str, ...]
    tallies: tuple[str, ...] = ("sum(n_records) AS n_records",)

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(prefix: str, **options) -> VersionedTable:
            return VersionedTable(spark, f"{folder}/{prefix}_{self.name}", **options)

        self.table = make_table(
            "current", key=[self.key], partition_by=partition_by_hash(spark, self.key)
        )
        self.rejects = make_table("rejected")
        self.pending = make_table("pending")
        # Records from the same file have adjacent IDs, so they hash to only a few buckets.
        self.seen = make_table(
            "seen", partition_by=partition_by_hash(spark, "record_id DIV 65536")
        )

    @abstractmethod
    def with_reason(self, records: DataFrame) -> DataFrame:
        """Add a rejection `reason` column, which is null for valid records."""

    @abstractmethod
    def as_stored(self, valid_records: DataFrame) -> DataFrame:
        """Convert valid records to the target table's schema."""

    def merge(self, records: DataFrame) -> DataFrame:
        """Upsert raw records with an unseen record_id, from any file, and return the table."""
        self.catch_up()
        if self.seen.exists():
            records = records.join(self.seen.read(near=records), "record_id", "anti")
        self.pending.replace(records, uuid.uuid4().hex)
        self.catch_up()
        return self.table.read()

    def merge_files(self, records: DataFrame, file_numbers: Iterable[int]) -> DataFrame:
        """Merge the records of each file in `file_numbers` sequentially and return the table."""
        for file_no in file_numbers:
            self.merge(records.filter(f"file_no = {file_no}"))
        return (
            self.table.read() if self.table.exists() else self.merge(records.limit(0))
        )

    def catch_up(self) -> None:
        """Apply the pending batch to each table that has not yet committed it."""
        label = self.pending.last_label()
        if not label or all(
            table.has(label) for table in (self.table, self.rejects, self.seen)
        ):
            return
        records = self.pending.read()
        validated = self.with_reason(records)
        rejected = validated.filter("reason IS NOT NULL").select(
            *records.columns, "reason"
        )
        run_concurrently(
            records.sparkSession,
            lambda: self.table.add(
                self._changed(validated.filter("reason IS NULL")), label
            ),
            lambda: self.rejects.add(rejected, label),
            lambda: self.seen.add(records.select("record_id"), label),
        )

    def _changed(self, valid_records: DataFrame) -> DataFrame:
        candidates = self.table.with_stored(self.as_stored(valid_records))
        latest_expr = f"max_by(struct({', '.join(self.fields)}), record_id) AS winner"
        merged = aggregate(candidates, [self.key], latest_expr, *self.tallies)
        return merged.selectExpr(self.key, "winner.*", f"* EXCEPT ({self.key}, winner)")


class CurrentArticles(LatestRecords):
    """The latest article record with a valid date for each page."""

    name = "articles"
    key = "page"
    fields = (
        "record_id",
        "file_no",
        "url",
        "published_at",
        "modified",
        "title",
        "caption",
    )
    tallies = ("min(first_file_no) AS first_file_no", *LatestRecords.tallies)

    def with_reason(self, records: DataFrame) -> DataFrame:
        return records.selectExpr("*", f"{articles.REJECTION_REASON} AS reason")

    def as_stored(self, valid_records: DataFrame) -> DataFrame:
        return valid_records.withColumnRenamed("issued", "published_at").selectExpr(
            f"{trim_whitespace('page')} AS page",
            *self.fields,
            "file_no AS first_file_no",
            "1L AS n_records",
        )


class CurrentHistories(LatestRecords):
    """The latest history record with at least one page for each user."""

    name = "histories"
    key = "user_id"
    fields = ("record_id", "file_no", "user_type", "pages")

    def with_reason(self, records: DataFrame) -> DataFrame:
        validated = histories.with_validation_outcome(records)
        return validated.selectExpr("*", "nullif(outcome, 'accepted') AS reason")

    def as_stored(self, valid_records: DataFrame) -> DataFrame:
        renamed = valid_records.withColumnRenamed("read_pages", "pages")
        return renamed.selectExpr("user_id", *self.fields, "1L AS n_records")


class LiveReads:
    """Per-user read sets, initialised from histories and updated from page views."""

    def __init__(self, spark: SparkSession, folder: str):
        key_columns = ["user_id", "page"]
        partitioning = partition_by_hash(spark, "user_id")
        self.table = VersionedTable(
            spark, f"{folder}/live_reads", key_columns, partitioning
        )
        self.counted = VersionedTable(
            spark, f"{folder}/counted_views", (), partition_by_day("received_at")
        )

    def start(self, reads: DataFrame) -> None:
        """Initialise the table with the read sets, unless it is already initialised."""
        default_columns = (
            "true AS in_history",
            "0L AS n_views",
            "timestamp(NULL) AS last_viewed_at",
        )
        self.table.replace(
            reads.selectExpr("user_id", "page", *default_columns), "start"
        )

    def merge(self, batch: DataFrame, catalogue: DataFrame) -> None:
        """Merge a batch of page views, deduplicating against earlier batches.

        New views are appended to a write-ahead log, and each entry is then applied exactly once.
        """
        self.catch_up()
        new_views = (
            views.filter_attributed_views(batch)
            .join(catalogue, "page", "semi")
            .select("view_id", "received_at", "user_id", "page", "viewed_at")
            .distinct()
        )
        if self.counted.exists():
            # Duplicates have the same received_at, so the log's other date partitions can be pruned.
            new_views = new_views.join(self.counted.read(near=batch), "view_id", "anti")
        self.counted.add(new_views, uuid.uuid4().hex)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply the latest log entry if it is still pending, e.g. after an interrupted merge."""
        label = self.counted.last_label()
        if not label or self.table.has(label):
            return
        pending_views = self.counted.read_label(label)
        existing = self.table.read(near=pending_views).selectExpr(
            *self.table.key, "struct(in_history, n_views, last_viewed_at) AS known"
        )
        # Each side is shuffled by (user_id, page) once, and the join reuses that partitioning.
        joined = views.aggregate_views_by_pair(pending_views).join(
            existing, self.table.key, "left"
        )
        merged = joined.selectExpr(
            *self.table.key,
            "coalesce(known.in_history, false) AS in_history",
            "n_views + coalesce(known.n_views, 0) AS n_views",
            "greatest(last_viewed_at, known.last_viewed_at) AS last_viewed_at",
        )
        self.table.add(merged, label)


class AppendOnlyUserIndex:
    """A user index that is append-only because saved models depend on stable user_idx values."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, f"{folder}/user_index")

    def start(self, user_index: DataFrame) -> None:
        """Initialise the table with the index used in training, unless it is already initialised."""
        default_columns = ("false AS is_new", "timestamp(NULL) AS first_seen_at")
        self.table.replace(
            user_index.selectExpr("user_id", "user_idx", *default_columns), "start"
        )

    def extend(self, page_views: DataFrame) -> None:
        """Assign the next available indexes to new users, in order of arrival."""
        existing = self.table.read()
        first_seen = aggregate(
            page_views.filter("user_id != ''"),
            ["user_id"],
            "min(received_at) AS first_seen_at",
        )
        new_users = with_row_number(
            first_seen.join(existing, "user_id", "anti"),
            ["first_seen_at", "user_id"],
            "user_idx",
            start=existing.count(),
        )
        self.table.add(
            new_users.selectExpr(
                "user_id", "user_idx", "true AS is_new", "first_seen_at"
            )
        )


class RecommendationCache:
    """Precomputed top-`k` recommendations. Each list is one row, so it is replaced atomically."""

    def __init__(self, spark: SparkSession, folder: str, k: int):
        self.table = VersionedTable(spark, f"{folder}/cached_lists", key=["user_id"])
        self.k = k

    def extend(
        self, ranker: PersonalRanker, reads: DataFrame, users: DataFrame
    ) -> None:
        """Compute and store recommendations for the `users` that are not yet cached."""
        if self.table.exists():
            users = users.join(self.table.read(), "user_id", "anti")
        recommendations = collect_ranked_lists(
            ranker.top(users, self.k, reads), "user_id", pages="page", scores="score"
        )
        self.table.add(recommendations.selectExpr("*", "false AS refreshed"))

    def refresh(
        self, ranker: PersonalRanker, reads: DataFrame, page_views: DataFrame
    ) -> None:
        """Recompute lists containing a page the user viewed, excluding all read or viewed pages."""
        cached_pairs = materialise(self.read().select("user_id", "page"))
        viewed_pairs = set_aside(
            views.get_viewed_pairs(page_views.join(cached_pairs, "user_id", "semi"))
        )
        stale_users = materialise(
            cached_pairs.join(viewed_pairs, ["user_id", "page"])
            .select("user_id")
            .distinct()
        )
        ranked = ranker.top(
            stale_users,
            self.k,
            union_tables(reads.select("user_id", "page"), viewed_pairs),
        )
        recommendations = collect_ranked_lists(
            ranked, "user_id", pages="page", scores="score"
        )
        self.table.add(
            stale_users.join(recommendations, "user_id", "left").selectExpr(
                "*", "true AS refreshed"
            )
        )

    def read(self) -> DataFrame:
        """Return the cached recommendations as one row per user and rank."""
        entries = self.table.read().selectExpr(
            "*", "posexplode(pages) AS (place, page)"
        )
        return entries.selectExpr(
            "user_id",
            "place + 1 AS rank",
            "page",
            "scores[place] AS score",
            "refreshed",
        )
