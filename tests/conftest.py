"""Shared fixtures for the Spark session, input data directories and job results."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from broadsheet.cli import TABLE_JOBS
from broadsheet.session import build_session, configure
from tests import small_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("broadsheet tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    """Return a session with partition coalescing and auto-broadcast off, to mimic large tables."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return data paths: 'sample' (generated), 'odd' (edge cases), 'planted' (topic affinities)."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": small_tables.write(
            tmp_path_factory.mktemp("odd"), small_tables.make_edge_case_rows()
        ),
        "planted": small_tables.write(
            tmp_path_factory.mktemp("planted"), small_tables.make_topic_rows()
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Concurrently run the jobs required by this module's selected tests."""

    def run_job(job: str, folder: str):
        return TABLE_JOBS[job](spark, folders[folder]).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [test.callspec.params for test in tests if "result" in test.fixturenames]
    pool = ThreadPoolExecutor(max_workers=4)
    unique_cases = dict.fromkeys((case["job"], case["folder"]) for case in cases)
    yield {case: pool.submit(run_job, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, job, folder):
    """Return the job output for the test's `job` and `folder` parameters."""
    return results[job, folder].result()
