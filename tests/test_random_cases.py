"""Randomized tests for operators whose edge cases are hard to enumerate."""

import json
import random

from broadsheet.operators import hits, requests, run_metrics
from broadsheet.sql_statements import load_statements
from tests import small_tables
from tests.comparison import assert_same_rows, run_sql
from tests.small_tables import time_at, make_dataframe, make_rerank_request, view


def decode_reference_request(payload: str) -> tuple:
    """Return the expected (rejection reason, user ID, count) using Python's JSON parser."""
    try:
        body = json.loads(payload)
    except ValueError:
        body = None
    if not isinstance(body, dict) or not body:
        return "no_json", None, None
    if "id_usuario" not in body:
        return "missing_user", None, None
    user_id = body["id_usuario"]
    n = body.get("n_recomendacoes", 5)
    if not isinstance(user_id, str):
        return "bad_user", None, None
    return (
        (None, user_id, n)
        if type(n) is int and 0 < n < 2**31
        else ("bad_count", None, None)
    )


def test_request_validation_matches_strict_json_parser(spark):
    rng = random.Random(1)
    keys = [
        '"id_usuario"',
        '"id_usuario"',
        '"n_recomendacoes"',
        '"x"',
        '""',
        '"id_usu\\u0061rio"',
    ]
    values = [
        '"a"',
        '""',
        '"é\\n\\"😀"',
        "7",
        "0",
        "-0",
        "1e2",
        "3.0",
        "9" * 30,
        "null",
        "[1, {}]",
    ]

    def generate_payload(depth: int) -> str:
        options = values + [generate_payload(depth - 1)] if depth else values
        n_members = rng.choice([0, 1, 2, 2, 3, 4, 40])
        members = (
            f"{rng.choice(keys)}: {rng.choice(options)}" for _ in range(n_members)
        )
        return "{" + ",\n".join(members) + "}"

    def corrupt(text: str) -> str:
        index = rng.randrange(len(text) + 1)
        return text[:index] + rng.choice(["", *"{}[],:\"' 0\t"]) + text[index + 1 :]

    payloads = [generate_payload(1) for _ in range(2000)] + [
        corrupt(generate_payload(1)) for _ in range(2000)
    ]
    api_requests = [
        {"request_id": n, "payload": payload} for n, payload in enumerate(payloads)
    ]
    for row in requests.validate_requests(
        make_dataframe(spark, "api_requests", api_requests)
    ).collect():
        assert (row.reason, row.user_id, row.n) == decode_reference_request(
            row.payload
        ), row.payload


def test_running_total_hit_counts_match_sql_join(spark, tmp_path):
    rng = random.Random(2)
    users = ["u", "v", "", None]
    pages = ["a", " a", "b", "c", "", None]

    def generate_timestamp():
        return time_at(
            minutes=20 * rng.randrange(-60, 60), microseconds=rng.choice([-1, 0, 0, 1])
        )

    views = [
        view(n, rng.choice(users), rng.choice(pages), generate_timestamp())
        for n in range(1500)
    ]
    rerank_requests = [
        make_rerank_request(
            n,
            rng.choice(users),
            rng.sample(pages, n % 4),
            requested_at=generate_timestamp(),
        )
        for n in range(1000)
    ]
    actual_df = hits.count_hits(
        hits.explode_offers(make_dataframe(spark, "rerank_requests", rerank_requests)),
        hits.filter_eligible_views(
            make_dataframe(spark, "page_views", views + views[::3])
        ),
    )
    data_dir = small_tables.write(
        tmp_path, {"page_views": views, "rerank_requests": rerank_requests}
    )
    assert_same_rows(
        actual_df.toArrow(),
        run_sql(load_statements()["stream_shortlist_hits"], data_dir),
    )


def test_early_stopping_with_ties_and_gaps(spark, tmp_path):
    rng = random.Random(3)
    metric_rows = [
        {
            "run_id": f"run{rng.randrange(300)}",
            "logged_at": time_at(hours=rng.randrange(2)),
            "metric_name": f"epoch_{rng.randrange(13)}_val_loss",
            "metric_text": rng.choice(["1", "2", "3", "4", "nan", None]),
        }
        for _ in range(3000)
    ]
    metrics_df = run_metrics.parse_metric_values(
        make_dataframe(spark, "run_metrics", metric_rows)
    )
    actual_df = run_metrics.simulate_early_stopping(
        run_metrics.get_latest_metric_values(metrics_df)
    )
    data_dir = small_tables.write(tmp_path, {"run_metrics": metric_rows})
    assert_same_rows(
        actual_df.toArrow(),
        run_sql(load_statements()["early_stopping_review"], data_dir),
    )
