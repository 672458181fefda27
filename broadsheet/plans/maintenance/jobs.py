"""Jobs that update stored tables incrementally. Reruns resume from the state in `output_dir`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import deliveries, histories, readers, views
from broadsheet.plans.corpus import Corpus
from broadsheet.plans.maintenance import stores
from broadsheet.plans.serving.service import Service
from broadsheet.session import resolve_work_folder
from broadsheet.settings import DEFAULT_CLOCK, SERVED_LIST_SIZE
from broadsheet.sources import exports
from broadsheet.sources.tables import HISTORY_FIELDS, read_table


def upsert_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert article records into the current table, keyed by page."""
    records = read_table(spark, data_dir, "articles")
    store = stores.CurrentArticles(spark, resolve_work_folder(spark, output_dir))
    return store.merge(records)


def upsert_user_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert history records into the current table, keeping the latest record per user."""
    records = read_table(spark, data_dir, "reading_histories")
    store = stores.CurrentHistories(spark, resolve_work_folder(spark, output_dir))
    return store.merge(records)


def merge_views_into_reads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Merge page views into the stored read sets to avoid recommending recently read articles."""
    corpus = Corpus(spark, data_dir)
    reads = stores.LiveReads(spark, resolve_work_folder(spark, output_dir))
    if not reads.table.exists():
        reads.start(corpus.reads)
    for batch in deliveries.split_by_time(
        corpus.table("page_views"), "received_at", n_deliveries
    ):
        reads.merge(batch, corpus.catalogue)
    return reads.table.read()


def extend_user_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new users from page views to the stored index, preserving existing user_idx values."""
    index = stores.AppendOnlyUserIndex(spark, resolve_work_folder(spark, output_dir))
    if not index.table.exists():
        known_users = readers.known_users(
            read_table(spark, data_dir, "reading_histories")
        )
        index.start(readers.with_index(known_users))
    index.extend(read_table(spark, data_dir, "page_views"))
    return index.table.read()


def export_histories_from_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export views to CSV as one history record per user, then read back and parse the export."""
    records = views.to_history_records(read_table(spark, data_dir, "page_views"))
    export_dir = f"{resolve_work_folder(spark, output_dir)}/history_exports/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    pattern = exports.write_export(records, export_dir)
    exported = (
        spark.read.schema(HISTORY_FIELDS).options(**exports.READ_OPTIONS).csv(pattern)
    )
    return histories.parse_list_columns(exported, histories.JSON_PAGES).selectExpr(
        "user_id",
        "user_type",
        "int(history_size) AS history_size",
        "pages",
        "times",
        *histories.MEASURES,
    )


def refresh_cached_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    min_calls: int = 5,
    model_dir: str | None = None,
) -> DataFrame:
    """Cache recommendations for frequent callers and refresh only those invalidated by views."""
    service = Service(spark, data_dir, clock, model_dir)
    cache = stores.RecommendationCache(
        spark, resolve_work_folder(spark, output_dir), SERVED_LIST_SIZE
    )
    ranker, users, reads = service.together("ranker", "known_callers", "caller_reads")
    cache.extend(ranker, reads, users.filter(f"n_calls >= {min_calls}"))
    cache.refresh(ranker, reads, service.table("page_views"))
    return cache.read()
