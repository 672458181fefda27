"""Test that streaming jobs match batch results despite out-of-order input and failed micro-batches."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from broadsheet import cli
from broadsheet.plans import deployment
from broadsheet.plans.serving.service import Service
from broadsheet.sources.versioned import VersionedTable
from broadsheet.sql_statements import load_statements
from broadsheet.streaming import feeds, ingest, popularity, traffic
from tests import small_tables
from tests.comparison import assert_same_rows, run_sql

JOBS = {
    "stream_history_ingest": ingest.HistoryIngest,
    "stream_article_features": ingest.ArticleFeatures,
    "stream_last_read": ingest.LastRead,
    "stream_hourly_popularity": popularity.HourlyPopularity,
    "stream_live_popularity": popularity.LivePopularity,
    "stream_cold_start_top": popularity.LiveColdStart,
    "stream_rerank": traffic.LiveRerank,
    "stream_live_recommendations": traffic.LiveRecommendations,
    "stream_request_monitor": traffic.RequestMonitor,
    "stream_shortlist_hits": traffic.ShortlistHits,
}


@pytest.mark.parametrize("statement", JOBS)
def test_exactly_once_with_out_of_order_input_and_batch_failure(
    spark, folders, tmp_path, statement
):
    job_class = JOBS[statement]
    service = Service(spark, folders["odd"])
    source_tables = job_class.feeds
    rows = small_tables.make_edge_case_rows()
    for name in source_tables:
        random.Random(2).shuffle(rows[name])
        (tmp_path / name).mkdir()

    def run_job(job) -> None:
        streams = (
            feeds.read_file_stream(spark, name, str(tmp_path / name))
            for name in source_tables
        )
        job.start(*streams).awaitTermination()

    def write_input_batch(batch_idx: int) -> None:
        for name in source_tables:
            input_table = small_tables.table(name, rows[name][batch_idx::2])
            pq.write_table(input_table, tmp_path / name / f"{batch_idx}.parquet")

    class FailBeforeCommitJob(job_class):
        def write(self, batch, label):
            super().write(batch, label)
            raise RuntimeError("stopped")

    write_input_batch(0)
    run_job(job_class(service, str(tmp_path)))
    write_input_batch(1)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_job(FailBeforeCommitJob(service, str(tmp_path)))
    resumed_job = job_class(service, str(tmp_path))
    run_job(resumed_job)
    expected = run_sql(load_statements()[statement], folders["odd"])
    assert_same_rows(resumed_job.result().toArrow(), expected)


def test_follow_command_streams_from_directory(spark, folders, tmp_path):
    views = small_tables.make_edge_case_rows()["page_views"]
    small_tables.write(tmp_path / "page_views", {"page_views": views})
    path_args = [str(tmp_path), folders["odd"], f"{tmp_path}/out"]
    cli.main(["follow", "last_read", *path_args, "--result", f"{tmp_path}/lists"])
    expected = run_sql(load_statements()["stream_last_read"], folders["odd"])
    assert_same_rows(pq.read_table(tmp_path / "lists"), expected)


def test_running_stream_ingests_files_on_arrival(spark, folders, tmp_path):
    (tmp_path / "feed").mkdir()
    job = popularity.HourlyPopularity(Service(spark, folders["odd"]), str(tmp_path))
    query = job.start(
        feeds.read_file_stream(spark, "page_views", f"{tmp_path}/feed"),
        every="1 second",
    )
    try:
        for n_views in (1, 2):
            views = [
                small_tables.view(n, "u", "a", small_tables.time_at())
                for n in range(n_views)
            ]
            pq.write_table(small_tables.table("page_views", views), tmp_path / "draft")
            (tmp_path / "draft").rename(tmp_path / "feed" / f"{n_views}.parquet")
            query.processAllAvailable()
            assert job.result().first().n_views == n_views
    finally:
        query.stop()


def test_plain_history_exports_are_numbered_in_arrival_order(spark, folders, tmp_path):
    (tmp_path / "reading_histories").mkdir()
    header = ",".join(f"field{n}" for n in range(10))
    for name, user_id in (("b", "ana"), ("a", "bia")):
        record = f"""{user_id},member,2,"['a', 'b']",,"[3, 4]",,,,"""
        (tmp_path / "reading_histories" / f"{name}.csv").write_text(
            f"{header}\n{record}\n"
        )
        deployment.follow(
            spark, "history_ingest", str(tmp_path), folders["odd"], f"{tmp_path}/out"
        )
    visits_df = VersionedTable(spark, f"{tmp_path}/out/history_ingest/visits").read()
    assert sorted(
        map(tuple, visits_df.select("file_no", "user_id", "page", "clicks").collect())
    ) == [
        (1, "ana", "a", 3),
        (1, "ana", "b", 4),
        (2, "bia", "a", 3),
        (2, "bia", "b", 4),
    ]
