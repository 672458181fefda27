"""Streaming jobs that ingest incoming records into tables for training and serving."""

from pyspark.sql import DataFrame

from broadsheet.functions.times import timestamp_literal
from broadsheet.operators import articles, histories, views
from broadsheet.operators.summaries import aggregate, union_tables
from broadsheet.operators.tfidf import Vocabulary
from broadsheet.session import run_concurrently, materialise
from broadsheet.settings import SERVED_LIST_SIZE
from broadsheet.sources import exports
from broadsheet.sources.versioned import partition_by_hash
from broadsheet.streaming.base import StreamJob


class HistoryIngest(StreamJob):
    """Appends visits from incoming history records and quarantines invalid records."""

    name = "history_ingest"
    feeds = ("reading_histories",)
    file_format = "csv"

    def open(self) -> None:
        self.visits = self.stored("visits")
        self.quarantine = self.stored("quarantine")
        self.files = self.stored("files")

    def _numbered(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Add record IDs if the export has none, continuing file numbers from previous batches."""
        if "file" not in batch_df.columns:
            return batch_df
        n_previous_files = self.files.read().count() if self.files.exists() else 0
        self.files.add(
            exports.assign_file_numbers(batch_df, start=n_previous_files + 1), label
        )
        return materialise(
            exports.with_record_ids(batch_df, self.files.read_label(label))
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        records_df = histories.with_validation_outcome(
            self._numbered(batch_df, label)
        ).drop("read_pages")
        valid_df = histories.parse_list_columns(
            records_df.filter("outcome = 'accepted'"), histories.JSON_PAGES
        )
        run_concurrently(
            self.spark,
            lambda: self.visits.add(histories.visits(valid_df, "file_no"), label),
            lambda: self.quarantine.add(
                records_df.filter("outcome != 'accepted'"), label
            ),
        )

    def result(self) -> DataFrame:
        """Count records and visits per file and outcome from the visits and quarantine tables."""
        combined_df = union_tables(
            self.visits.read().selectExpr(
                "file_no", "record_id", "page", "'accepted' AS outcome"
            ),
            self.quarantine.read().select("file_no", "record_id", "outcome"),
        )
        return aggregate(
            combined_df,
            ["file_no", "outcome"],
            "count(DISTINCT record_id) AS n_records",
            "count(page) AS n_visits",
        )


class ArticleFeatures(StreamJob):
    """Computes content vectors for new and updated articles using a fixed vocabulary.

    The vocabulary is fitted once, on articles published before `service.clock`. Spark keeps each
    page's latest record in state and emits only the pages in the current micro-batch.
    """

    name = "article_features"
    feeds = ("articles",)
    output_mode = "update"
    stateful = True

    def open(self) -> None:
        vocabulary_table = self.stored("vocabulary")
        if not vocabulary_table.exists():
            corpus_df = self.service.catalogue.filter(
                f"published_at < {timestamp_literal(self.service.clock)}"
            )
            vocabulary_table.replace(
                Vocabulary.fit(corpus_df, self.service.stop_words).to_frame(self.spark)
            )
        self.vocabulary = Vocabulary.from_frame(vocabulary_table.read())
        self.features = self.stored("features", key=["page"])

    def transform(self, articles_df: DataFrame) -> DataFrame:
        return articles.catalogue(articles.prepare(articles_df))

    def write(self, batch_df: DataFrame, label: str) -> None:
        features_df = self.vocabulary.with_content(batch_df)
        self.features.add(
            features_df.selectExpr(
                "page", "record_id", "size(terms) AS n_terms", "content"
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.features.read()


class LastRead(StreamJob):
    """Maintains each user's most recently viewed pages.

    A page evicted from a list can re-enter only through a newer view, so no state is needed beyond
    the stored lists.
    """

    name = "last_read"
    feeds = ("page_views",)

    def open(self) -> None:
        self.lists = self.stored(
            "lists", ["user_id"], partition_by_hash(self.spark, "user_id")
        )

    def transform(self, page_views_df: DataFrame) -> DataFrame:
        return views.filter_valid_time_views(page_views_df).selectExpr(
            "user_id", "page", "viewed_at AS last_viewed_at"
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        latest_df = materialise(views.get_latest_pages(batch_df, SERVED_LIST_SIZE))
        merged_df = views.get_latest_pages(
            self.lists.with_stored(latest_df), SERVED_LIST_SIZE
        )
        self.lists.add(merged_df, label)

    def result(self) -> DataFrame:
        return self.lists.read()
