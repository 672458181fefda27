"""Check physical plans for regressions that would otherwise only surface on large tables."""

import re

import numpy as np
import pytest

from broadsheet.cli import TABLE_JOBS
from broadsheet.operators import readers
from broadsheet.plans.serving.service import Service
from tests import brute_force, small_tables
from tests.small_tables import make_article, time_at, history, number_records


@pytest.fixture
def plan_of(scattered, folders, capsys):
    def explain_job(job: str) -> str:
        TABLE_JOBS[job](scattered, folders["odd"]).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_recency_prunes_columns_and_pushes_down_date_filter(plan_of):
    plan = plan_of("recency_steps")
    assert "ReadSchema: struct<record_id:bigint,page:string,issued:timestamp>" in plan
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(issued.*LessThan\(issued", plan
    )


def test_read_sets_parse_only_page_list(plan_of):
    plan = plan_of("user_read_sets")
    assert "ReadSchema: struct<record_id:bigint,user_id:string,history:string>" in plan
    assert plan.count("from_json") == 1
    assert re.search(r"rank\(record_id#\d+L\), 1, Partial", plan)


@pytest.mark.parametrize(
    "job", ["sample_negatives", "hybrid_top_articles", "list_diversity"]
)
def test_users_and_articles_are_never_cross_joined(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(job)
    )


def test_histories_are_filtered_to_callers_before_explode(scattered, folders, capsys):
    caller_data = Service(scattered, folders["odd"]).of_callers
    readers.read_sets(caller_data.histories, caller_data.catalogue).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("explode") < plan.index("LeftSemi")


def test_multi_block_top_k_is_exact_and_uses_partial_window_limit(
    spark, tmp_path, capsys
):
    tables = small_tables.make_edge_case_rows()
    rng = np.random.default_rng(0)
    pages = [f"page{n}" for n in range(9000)]
    extra_articles = [
        make_article(page, time_at(days=-(n % 200)), "gol de sol")
        for n, page in enumerate(pages)
    ]
    tables["articles"] = number_records(tables["articles"] + extra_articles)
    tables["reading_histories"] = number_records(
        [*tables["reading_histories"], history("bia", pages[::2]), history("x", pages)]
    )
    embeddings = rng.normal(size=(len(pages), 16)).tolist()
    tables["saved_article_vectors"] = [
        {"page": p, "embedding": e} for p, e in zip(pages, embeddings)
    ]
    top_articles_df = TABLE_JOBS["hybrid_top_articles"](
        spark, small_tables.write(tmp_path, tables)
    )
    top_articles_df.explain("formatted")
    assert re.search(r"row_number\(\), 5, Partial", capsys.readouterr().out)
    scores = brute_force.compute_hybrid_scores(str(tmp_path))
    actual = top_articles_df.toPandas().sort_values("rank")
    assert set(actual.user_id) == {"ana", "bia", "all", "cut"}
    for user_id, recommendations in actual.groupby("user_id"):
        assert list(recommendations.page) == list(scores.loc[user_id].nlargest(5).index)
