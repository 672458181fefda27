"""Run each streaming job over stored tables and return its final result.

The tables are replayed in several deliveries. The job starts after each delivery and stops once it
has caught up, so every batch after the first resumes from the checkpoint. To stream from live
directories, see the `follow` command.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from broadsheet.plans.serving.service import Service
from broadsheet.session import run_concurrently, resolve_work_folder
from broadsheet.settings import DEFAULT_CLOCK
from broadsheet.streaming import ingest, popularity, traffic
from broadsheet.streaming.base import StreamJob
from broadsheet.streaming.feeds import Replay

DELIVERIES = 3

STREAMS = {job.name: job for job in StreamJob.__subclasses__()}


def _replay(job_class: type[StreamJob], service: Service) -> DataFrame:
    spark = service.spark
    file_format = job_class.file_format
    replay_factories = (
        partial(Replay, spark, service.data_dir, table, DELIVERIES, file_format)
        for table in job_class.feeds
    )
    job, *feeds = run_concurrently(
        spark,
        partial(job_class, service, resolve_work_folder(spark)),
        *replay_factories
    )
    for delivery_number in range(DELIVERIES):
        job.start(*(feed.land(delivery_number) for feed in feeds)).awaitTermination()
    return job.result()


def stream_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest history CSV files as they land, appending visits and quarantining invalid records."""
    return _replay(ingest.HistoryIngest, Service(spark, data_dir))


def stream_hourly_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page and hour, handling duplicates, late data and invalid timestamps."""
    return _replay(popularity.HourlyPopularity, Service(spark, data_dir))


def stream_live_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the popularity signal by adding live views to the counts from reading histories."""
    return _replay(popularity.LivePopularity, Service(spark, data_dir))


def stream_cold_start_top(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Update the cold-start recommendations as articles are published and views arrive."""
    return _replay(popularity.LiveColdStart, Service(spark, data_dir, clock))


def stream_article_features(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Vectorise incoming articles using a vocabulary fitted on those published before `clock`."""
    return _replay(ingest.ArticleFeatures, Service(spark, data_dir, clock))


def stream_last_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's five most recently viewed pages."""
    return _replay(ingest.LastRead, Service(spark, data_dir))


def stream_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of rerank requests with the saved model, each exactly once."""
    return _replay(traffic.LiveRerank, Service(spark, data_dir))


def stream_live_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Serve a stream of API requests from the full catalogue, each as of its arrival time."""
    return _replay(
        traffic.LiveRecommendations, Service(spark, data_dir, model_dir=model_dir)
    )


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hourly request volume and latency by rejection reason or user category."""
    return _replay(traffic.RequestMonitor, Service(spark, data_dir))


def stream_shortlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rerank request to the same user's views in the following hour."""
    return _replay(traffic.ShortlistHits, Service(spark, data_dir))
