"""Monitoring jobs for the serving API and past training runs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import (
    articles,
    requests,
    responses,
    run_metrics,
    signals,
    views,
)
from broadsheet.plans.corpus import Corpus
from broadsheet.session import run_concurrently, materialise, resolve_work_folder
from broadsheet.sources.tables import read_table
from broadsheet.sources.versioned import VersionedTable, publish

log = logging.getLogger(__name__)


def serving_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report serving readiness: page counts per signal and IDs missing from the saved model."""
    corpus = Corpus(spark, data_dir)
    return responses.summarise_serving_readiness(
        articles.catalogue(corpus.articles),
        signals.count_interactions(corpus.histories),
        corpus.users,
        read_table(spark, data_dir, "saved_user_vectors"),
        read_table(spark, data_dir, "saved_article_vectors"),
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency percentiles for new users, other users and rejected requests."""
    return requests.latency_by_route(
        requests.validate_requests(read_table(spark, data_dir, "api_requests"))
    )


def approx_daily_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct readers per page."""
    return views.estimate_daily_readers(read_table(spark, data_dir, "page_views"))


def log_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append numeric training metrics idempotently and return the latest value of each."""
    folder = resolve_work_folder(spark, output_dir)
    metrics_df = materialise(
        run_metrics.parse_metric_values(read_table(spark, data_dir, "run_metrics"))
    )

    def append_new_metrics() -> None:
        metrics_table = VersionedTable(spark, f"{folder}/metrics")
        new_df = metrics_df.filter("value IS NOT NULL")
        if metrics_table.exists():
            new_df = new_df.join(
                metrics_table.read(), list(run_metrics.LOGGED_COLUMNS), "anti"
            )
        latest_by_run_df = run_metrics.collect_metrics_by_run(
            run_metrics.get_latest_metric_values(metrics_table.add(new_df).read())
        )
        publish(latest_by_run_df, f"{folder}/latest_metrics", file_format="json")

    def report_skipped_metrics() -> None:
        skipped_df = metrics_df.filter("value IS NULL").drop("value")
        if n_skipped := publish(skipped_df, f"{folder}/skipped_metrics").count():
            log.warning(
                "Skipped %d metric values that aren't numbers, see %s",
                n_skipped,
                folder,
            )

    run_concurrently(spark, append_new_metrics, report_skipped_metrics)
    return run_metrics.get_latest_metric_values(metrics_df)


def early_stopping_review(
    spark: SparkSession, data_dir: str, patience: int = 2
) -> DataFrame:
    """Simulate early stopping on validation losses to find each run's stopping and best epochs."""
    metrics_df = run_metrics.parse_metric_values(
        read_table(spark, data_dir, "run_metrics")
    )
    return run_metrics.simulate_early_stopping(
        run_metrics.get_latest_metric_values(metrics_df), patience
    )


def compare_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank past training runs by best validation loss and flag incomplete runs."""
    metrics_df = run_metrics.parse_metric_values(
        read_table(spark, data_dir, "run_metrics")
    )
    return run_metrics.build_leaderboard(
        run_metrics.get_latest_metric_values(metrics_df)
    )
