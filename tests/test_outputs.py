"""Tests for job side outputs and for options that affect the returned rows."""

import json

import pytest
from pyspark.errors import AnalysisException

from broadsheet.operators import responses
from broadsheet.plans.examples.jobs import example_budget
from broadsheet.plans.preparation.jobs import prepare_dataset
from broadsheet.plans.serving.jobs import serve_recommendations
from broadsheet.plans.serving.service import Service
from broadsheet.plans.signals.jobs import publish_serving_signals
from broadsheet.sources.versioned import VersionedTable
from broadsheet.streaming.popularity import HourlyPopularity
from tests import small_tables
from tests.comparison import assert_same_rows


def test_serving_writes_full_responses_and_rejected_requests(spark, folders, tmp_path):
    served = serve_recommendations(spark, folders["odd"], str(tmp_path)).toPandas()
    lines = "".join(
        path.read_text() for path in tmp_path.glob("responses/*/*.json")
    ).splitlines()
    written = {response["request_id"]: response for response in map(json.loads, lines)}
    assert sorted(written) == sorted(served.request_id)
    assert written[0]["responded_at"]
    weights = written[0]["weights"]["hybrid"]
    top_item = written[0]["recommendations"][0]
    assert top_item["score"] == pytest.approx(
        weights["model"] * top_item["model_score"]
        + weights["popularity"] * top_item["popularity"]
        + weights["recency"] * top_item["recency"]
    )
    rejected = VersionedTable(spark, f"{tmp_path}/rejected_requests").read().toPandas()
    assert set(rejected.request_id) == set(served.request_id[served.status == 400])
    assert set(rejected.reason) == {"no_json", "missing_user", "bad_user", "bad_count"}


def test_serving_requires_all_model_layers(spark, tmp_path):
    with pytest.raises(AnalysisException, match="saved_layers"):
        Service(spark, str(tmp_path)).model
    tables = small_tables.make_edge_case_rows()
    tables["saved_layers"].pop()
    with pytest.raises(ValueError, match="needs the layers"):
        Service(spark, small_tables.write(tmp_path, tables)).model


def test_budget_does_not_truncate_user_examples(spark, folders):
    users = (
        example_budget(spark, folders["odd"], budget=5)
        .orderBy("examples_before")
        .collect()
    )
    assert [(row.user_id, row.examples_before, row.kept) for row in users[:3]] == [
        ("ana", 0, True),
        ("bia", 4, True),
        ("all", 6, False),
    ]


def test_pagination_clamps_out_of_range_page_numbers(spark):
    directory_df = responses.build_user_directory(
        spark.range(36).selectExpr("string(id) user_id", "id n_history")
    )
    for page_no, positions in {-1: range(1, 21), 2: range(21, 41), 99: [41]}.items():
        page = responses.get_directory_page(directory_df, page_no).collect()
        assert sorted(row.position for row in page) == list(positions)


def test_suspect_views_are_recorded_with_reason(spark, folders, tmp_path):
    service = Service(spark, folders["odd"])
    job = HourlyPopularity(service, str(tmp_path))
    job.write(job.transform(service.table("page_views")), "only")
    assert {row.view_id: row.reason for row in job.set_aside.read().collect()} == {
        7: "too_late",
        9: "too_early",
        10: "too_late",
        11: "no_time",
        12: "too_early",
        13: "too_late",
        16: "no_page",
        17: "no_page",
    }


def test_signals_match_between_stored_dataset_and_raw_tables(spark, folders, tmp_path):
    prepare_dataset(spark, folders["odd"], str(tmp_path))
    actual_df = publish_serving_signals(
        spark, "no raw tables", dataset_dir=f"{tmp_path}/dataset"
    )
    assert_same_rows(
        actual_df.toArrow(), publish_serving_signals(spark, folders["odd"]).toArrow()
    )
