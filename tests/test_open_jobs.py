"""Validate sampling, approximate and ML jobs against brute-force results and held-out views."""

import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import (
    PAIR_COLUMNS,
    area_under_curve,
    get_top_k_values,
    lookup_values,
    to_pair_set,
    was_viewed,
)


def parametrize_job(job: str, *folders: str):
    return pytest.mark.parametrize(
        "job, folder", [(job, f) for f in folders or ("odd", "sample")]
    )


@pytest.fixture
def found(result) -> pd.DataFrame:
    return result.to_pandas()


@pytest.fixture
def data_dir(folders, folder) -> str:
    return folders[folder]


@pytest.fixture
def rows(data_dir):
    return lambda name: brute_force.rows(name, data_dir)


def assert_numbered(
    df: pd.DataFrame, group_col: str, number_col: str, group_sizes: pd.Series
):
    expected = {
        (key, n) for key, size in group_sizes.items() for n in range(1, size + 1)
    }
    assert (
        len(df) == len(expected) and set(zip(df[group_col], df[number_col])) == expected
    )


def assert_scores_descending(df: pd.DataFrame, group_col: str, score_col: str):
    assert not (
        df.sort_values("rank").groupby(group_col)[score_col].diff() > 1e-9
    ).any()


def assert_balanced(examples: pd.DataFrame, rows):
    quotas = rows("example_budget").set_index("user_id")
    read_pairs = to_pair_set(rows("user_read_sets"))
    assert not examples.duplicated(PAIR_COLUMNS).any()
    assert set(examples.page) <= set(rows("article_catalogue").page)
    for label, samples in examples.groupby("label"):
        assert_numbered(
            samples, "user_id", "draw_no", quotas[("n_negative", "n_positive")[label]]
        )
        assert all((pair in read_pairs) == bool(label) for pair in to_pair_set(samples))


def get_shortlisted_pairs(rows, users, pages) -> set:
    shortlisted = rows("shortlisted_pages")
    return to_pair_set(
        shortlisted[shortlisted.user_id.isin(users) & shortlisted.page.isin(pages)]
    )


def assert_beats_reader_count(
    scored, score_col: str, histories, rows, data_dir: str, min_auc: float
):
    reader_counts = scored.page.map(rows("user_read_sets").page.value_counts())
    is_eligible = (scored.user_id.map(histories.user_id.value_counts()) >= 5) & (
        reader_counts >= 5
    )
    labels = was_viewed(scored[is_eligible], data_dir)
    auc = area_under_curve(labels, scored[score_col][is_eligible])
    assert auc >= min_auc and auc > area_under_curve(labels, reader_counts[is_eligible])


@parametrize_job("sample_positives")
def test_positives_are_read_articles(found, rows):
    assert_balanced(found.assign(label=1), rows)
    assert (
        found.n_read == found.user_id.map(rows("user_read_sets").user_id.value_counts())
    ).all()


@parametrize_job("sample_negatives")
def test_negatives_are_unread_articles(found, rows):
    assert_balanced(found.assign(label=0), rows)
    candidate_counts = rows("unread_candidate_counts").set_index("user_id").n_candidates
    assert (found.n_unread == found.user_id.map(candidate_counts)).all()


@parametrize_job("build_training_examples")
def test_examples_include_indexes_and_content_vectors(found, rows):
    assert_balanced(found, rows)
    articles = rows("content_vectors").set_index("page").loc[found.page]
    users = rows("user_index").set_index("user_id").loc[found.user_id]
    assert list(found.user_idx) == list(users.user_idx)
    assert list(found.article_idx) == list(articles.article_idx)
    np.testing.assert_allclose(
        np.stack(found.content), np.stack(articles.content), atol=1e-12
    )


@parametrize_job("train_validation_split")
def test_last_20_percent_is_held_out_for_validation(found, rows):
    assert_balanced(found, rows)
    ordered = found.merge(rows("example_budget")).sort_values(
        ["examples_before", "label", "draw_no"], ascending=[True, False, True]
    )
    n_train = len(found) * 4 // 5
    assert list(ordered.position) == list(range(1, len(found) + 1))
    assert list(ordered.split) == ["train"] * n_train + ["validation"] * (
        len(found) - n_train
    )


@parametrize_job("example_stats")
def test_example_stats_match_budget_totals(found, rows):
    quotas = rows("example_budget")
    stats = found.iloc[0]
    assert stats.passed and stats.n_repeated_pairs == 0
    assert stats.n_positive == quotas.n_positive.sum()
    assert stats.n_negative == quotas.n_negative.sum()
    assert (
        stats.n_users == len(quotas) == len(rows("user_index")) - stats.n_users_skipped
    )
    assert stats.max_user_idx == rows("user_read_sets").user_idx.max()


@parametrize_job("approx_recommend_all_users")
def test_approx_recommendations_are_within_score_tolerance(found, data_dir):
    scores = brute_force.compute_hybrid_scores(data_dir)
    top_scores = get_top_k_values(scores, 5)
    assert_numbered(found, "user_id", "rank", top_scores.count(axis=1))
    assert_scores_descending(found, "user_id", "score")
    assert not found.duplicated(PAIR_COLUMNS).any()
    np.testing.assert_allclose(
        found.score, lookup_values(scores, found.user_id, found.page), atol=1e-9
    )
    score_gap = (
        top_scores.mean(axis=1) - found.groupby("user_id").score.mean()
    ).dropna()
    assert score_gap.max() <= 0.01


@parametrize_job("approx_similar_articles")
def test_approx_neighbours_are_within_similarity_tolerance(found, rows):
    articles = rows("content_vectors").loc[lambda df: df.content.map(np.any)]
    vectors = np.stack(articles.content)
    cosines = pd.DataFrame(vectors @ vectors.T, articles.page, articles.page)
    cosines = cosines.mask(np.eye(len(vectors), dtype=bool))
    top_cosines = get_top_k_values(cosines, 5)
    assert_numbered(found, "page", "rank", top_cosines.count(axis=1))
    assert_scores_descending(found, "page", "similarity")
    assert not found.duplicated(["page", "neighbour"]).any()
    expected_cosines = lookup_values(cosines, found.page, found.neighbour)
    np.testing.assert_allclose(found.similarity, expected_cosines, atol=1e-12)
    assert (
        found.similarity >= lookup_values(top_cosines, found.page, found["rank"]) - 0.02
    ).mean() >= 0.9


@parametrize_job("approx_daily_readers")
def test_reader_estimates_are_exact_at_low_cardinality(found, rows):
    views = rows("distinct_views").dropna(subset=[*PAIR_COLUMNS, "dated_at"])
    expected, cumulative_readers = set(), {}
    for (page, day), users in views.groupby(["page", views.dated_at.dt.date]).user_id:
        cumulative_readers.setdefault(page, set()).update(users)
        expected.add(
            (page, day, len(users), users.nunique(), len(cumulative_readers[page]))
        )
    assert set(found.itertuples(index=False, name=None)) == expected


@parametrize_job("latency_percentiles")
def test_latency_percentiles_are_within_rank_tolerance(found, rows):
    api_requests = rows("api_requests").merge(rows("serve_recommendations"))
    groups = api_requests.groupby(
        [api_requests.received_at.dt.date, api_requests.user_kind.fillna("rejected")]
    )
    assert len(found) == len(groups)
    for row in found.itertuples():
        latencies = groups.get_group((row.day, row.route)).latency_ms
        valid_latencies = sorted(ms for ms in latencies if 0 <= ms < math.inf)
        assert (row.n_requests, row.n_timed) == (len(latencies), len(valid_latencies))
        assert (
            row.max_ms == valid_latencies[-1]
            if valid_latencies
            else math.isnan(row.max_ms)
        )
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = max(math.floor((quantile - 0.005) * len(valid_latencies)), 1)
            allowed = valid_latencies[
                min_rank - 1 : math.ceil((quantile + 0.005) * len(valid_latencies))
            ]
            assert value in allowed if valid_latencies else math.isnan(value)


def build_feedback_examples(rows, data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    pairs = (
        rows("shortlisted_pages").query("user_id > ''").drop_duplicates(PAIR_COLUMNS)
    )
    users = brute_force.load_user_inputs(pairs.user_id, data_dir)
    articles = brute_force.load_article_inputs(pairs.page, data_dir)
    return np.hstack([users, articles]), was_viewed(pairs, data_dir)
