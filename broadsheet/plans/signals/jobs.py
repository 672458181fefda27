"""Jobs that score articles by popularity and recency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import articles, histories, readers, signals
from broadsheet.plans.corpus import Corpus
from broadsheet.plans.preparation import dataset
from broadsheet.plans.preparation.jobs import export_tables
from broadsheet.session import resolve_work_folder
from broadsheet.settings import DEFAULT_CLOCK
from broadsheet.sources.bundles import InvalidBundleError
from broadsheet.sources.tables import read_table
from broadsheet.sources.versioned import publish


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles.catalogue(articles.prepare(read_table(spark, data_dir, "articles")))


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.visits(
        histories.parse_list_columns(read_table(spark, data_dir, "reading_histories"))
    )


def interaction_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page's popularity from 0 to 1 by its interaction count in the histories."""
    return Corpus(spark, data_dir).popularity


def reader_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each catalogue article's popularity from 0 to 1 by its distinct reader count."""
    histories_df, catalogue_df = Corpus(spark, data_dir).together(
        "histories", "catalogue"
    )
    pages_df = catalogue_df.select("page")
    return signals.compute_reader_popularity(
        pages_df, readers.read_sets(histories_df, pages_df)
    )


def recency_steps(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Score each catalogue article's recency using six age buckets."""
    recency_df = signals.with_stepped_recency(_catalogue(spark, data_dir), clock)
    return recency_df.select("page", "age_days", "recency", "published_on")


def recency_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each catalogue article's recency from 0 (oldest) to 1 (newest)."""
    recency_df = signals.with_relative_recency(_catalogue(spark, data_dir))
    return recency_df.select("page", "effective_at", "recency")


def publish_serving_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Publish every page's publication time, popularity and recency for serving.

    The two processed tables are read from `dataset_dir`, by default `<output_dir>/dataset`. If
    they are missing or corrupt, they are rebuilt first.
    """
    folder = resolve_work_folder(spark, output_dir)
    dataset_dir = dataset_dir or f"{folder}/dataset"
    try:
        bundle = dataset.load(spark, dataset_dir)
    except InvalidBundleError:
        patterns = export_tables(spark, ["reading_histories", "articles"], data_dir)
        bundle = dataset.build(spark, *patterns, dataset_dir)
    corpus = Corpus(spark, **bundle.tables)
    signals_df = signals.build_serving_signals(
        articles.catalogue(corpus.articles), corpus.popularity, clock
    )
    return publish(signals_df, f"{folder}/serving_signals")


def popularity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score popularity within each day and week, so scores are comparable across traffic levels."""
    return signals.compute_popularity_by_period(_visits(spark, data_dir))


def article_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, time on page and scroll depth for each catalogue article."""
    return signals.aggregate_engagement(
        _visits(spark, data_dir), _catalogue(spark, data_dir)
    )
