"""Test jobs against hand-calculated results on synthetic rows, independently of the SQL."""

import math

import numpy as np
import pytest

from broadsheet.cli import TABLE_JOBS
from broadsheet.model.network import LAYERS
from broadsheet.plans import deployment
from tests import small_tables
from tests.small_tables import (
    make_article,
    time_at,
    history,
    number_records,
    make_rerank_request,
    view,
)

# IDF weights: 'neve' appears in one of the three articles, and every other term in two.
COMMON = 1 + math.log(4 / 3)
RARE = 1 + math.log(4 / 2)
NORM_OF_C = math.hypot(COMMON, RARE)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the input tables and return their directory.

    Popularity is 1 for article a and 0 for b and c. All network parameters are zero, so the
    model always predicts 0.5.
    """
    requests = [
        ("novo_usuario_1", time_at()),
        ("novo_usuario_1", time_at(microseconds=1)),
        ("ana", time_at(days=-6)),
    ]
    metrics = [
        ("early", "epoch_1_val_loss", "0.2"),
        ("whole", "epoch_1_val_loss", "0.5"),
    ]
    metrics += [
        ("whole", "epoch_2_val_loss", "0.3"),
        ("whole", "loss_final", "0.1"),
        ("none", "x", "?"),
    ]
    tables = {
        "articles": number_records(
            [
                make_article("a", time_at(days=-7, seconds=-1), "sol sol", "gol de"),
                make_article("c", time_at(days=-7), "gol", "neve"),
                make_article("b", time_at(days=-7), "Sol"),
            ]
        ),
        "reading_histories": number_records(
            [history("ana", ["a"]), history("bia", ["a", "b", "c"])]
        ),
        "stop_words": [{"word": "de"}],
        "api_requests": [
            {
                "request_id": n,
                "received_at": timestamp,
                "payload": f'{{"id_usuario": "{user_id}"}}',
            }
            for n, (user_id, timestamp) in enumerate(
                [*requests, ("stranger", time_at())]
            )
        ],
        "rerank_requests": [make_rerank_request(1, "ana", ["a", "b", "c"])],
        "page_views": [
            view(1, "ana", "b", time_at(hours=2)),
            view(2, "eva", "gone", time_at(hours=3)),
        ],
        "saved_layers": [
            {"layer_name": name, "n_in": shape[0], "n_out": shape[-1]}
            | {
                "weights": np.zeros(math.prod(shape)).tolist(),
                "bias": [0.0] * shape[-1],
            }
            for name, shape in LAYERS.items()
        ],
        "saved_user_vectors": [],
        "saved_article_vectors": [],
        "run_metrics": [
            {
                "run_id": run_id,
                "logged_at": time_at(),
                "metric_name": name,
                "metric_text": text,
            }
            for run_id, name, text in metrics
        ],
    }
    return small_tables.write(tmp_path_factory.mktemp("by_hand"), tables)


CASES = {
    "recency_steps": ("page recency", [("a", 0.6), ("b", 0.8), ("c", 0.8)]),
    "tfidf_weights": (
        "page term weight",
        [
            ("a", "gol", 1 / math.sqrt(5)),
            ("a", "sol", 2 / math.sqrt(5)),
            ("b", "sol", 1.0),
            ("c", "gol", COMMON / NORM_OF_C),
            ("c", "neve", RARE / NORM_OF_C),
        ],
    ),
    # b and c tie on score; c ranks higher because it was added to the catalogue first.
    "cold_start_top": (
        "rank page score",
        [(1, "a", 0.88), (2, "c", 0.24), (3, "b", 0.24)],
    ),
    "recommend_with_fallback": (
        "user_id rank page score",
        [("ana", 1, "c", 0.42), ("ana", 2, "b", 0.42)]
        + [
            (user_id, *row)
            for user_id in ("novo_usuario_1", "stranger")
            for row in ((1, "a", 0.88), (2, "c", 0.24), (3, "b", 0.24))
        ],
    ),
    "stream_live_recommendations": (
        "request_id status pages recencies",
        [
            (0, 200, ["a", "c", "b"], [0.6, 0.8, 0.8]),
            (1, 200, ["a", "c", "b"], [0.6, 0.6, 0.6]),
            (2, 200, ["c", "b"], [1.0, 1.0]),
            (3, 404, [], []),
        ],
    ),
    # ana viewed only b, which ties with c on every signal and is newer but less popular than a.
    "signal_auc": (
        "signal auc",
        [("model_score", 0.5), ("popularity", 0.25), ("recency", 0.75)],
    ),
    "signal_ablation": (
        "method mean_reciprocal_rank",
        [(method, 1 / 3) for method in ("cold_start", "hybrid", "model", "popularity")]
        + [("recency", 1 / 2)],
    ),
    "list_diversity": (
        "n_articles diversity",
        [(3, 1 - (2 + COMMON / NORM_OF_C) / math.sqrt(5) / 3)],
    ),
    "recommendation_cards": (
        "rank page shown_score popularity_percent model_percent freshness",
        [
            (1, "a", 0.55, 100.0, 50.0, "Último mês"),
            (2, "c", 0.45, 0.0, 50.0, "Última semana"),
            (3, "b", 0.45, 0.0, 50.0, "Última semana"),
        ],
    ),
    # From day two, b's page view makes it as popular as a, and all articles are over a week old.
    "cold_start_backtest": (
        "day rank page score n_views",
        [
            (time_at().date(), *row)
            for row in ((1, "a", 0.88, 0), (2, "c", 0.24, 0), (3, "b", 0.24, 1))
        ]
        + [
            (time_at(days=day).date(), *row, 0)
            for day in range(1, 14)
            for row in ((1, "a", 0.88), (2, "b", 0.88), (3, "c", 0.18))
        ],
    ),
    "compare_training_runs": (
        "rank run_id best_val_loss finished",
        [(1, "early", 0.2, False), (2, "whole", 0.3, True), (3, "none", None, False)],
    ),
}


def assert_rows(actual_df, columns: str, expected: list[tuple]):
    rows = sorted(map(tuple, actual_df.select(columns.split()).collect()))
    expected_approx = [
        [pytest.approx(v) if isinstance(v, float) else v for v in row]
        for row in expected
    ]
    assert list(map(list, rows)) == expected_approx


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_calculated_rows(spark, data_dir, job):
    assert_rows(TABLE_JOBS[job](spark, data_dir), *CASES[job])


def test_recommend_uses_current_time_unless_clock_is_set(spark, data_dir):
    for clock, recency in ((None, 0.1), (time_at(), 0.8)):
        result_df = deployment.recommend(spark, data_dir, "ana", clock=clock)
        assert_rows(
            result_df, "rank page recency", [(1, "c", recency), (2, "b", recency)]
        )


def test_recommend_accepts_explicit_candidates(spark, data_dir):
    result_df = deployment.recommend(
        spark, data_dir, "ana", candidates=["b", " a", "gone"]
    )
    assert_rows(
        result_df, "rank page score", [(1, "a", 0.3 + 0.25), (2, "b", 0.3 + 0.15)]
    )
