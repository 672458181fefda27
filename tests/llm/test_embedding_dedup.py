"""Test tiled embedding deduplication against the full cosine similarity matrix."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm.embedding_dedup import (
    find_embedding_duplicates,
    find_candidate_strips,
    find_similar_pairs,
)
from tests.llm.corpora import (
    counted,
    find_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(*(np.linalg.norm(matrix, axis=1) for matrix in (left, right)))
    )


@settings(max_examples=50, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 20), st.floats(-0.5, 0.999))
def test_early_termination_finds_all_similar_pairs(seed, dim, threshold):
    rng = np.random.default_rng(seed)
    left = rng.normal(size=(30, dim))
    right = left[rng.integers(30, size=40)] + rng.normal(size=(40, dim)) * rng.random(
        (40, 1)
    )
    axes = np.linalg.qr(rng.normal(size=(12, 12))).Q
    actual = np.c_[find_similar_pairs(left, right, axes, threshold)]
    assert (
        actual.tolist()
        == np.argwhere(cosine_similarities(left, right) >= threshold).tolist()
    )


@pytest.mark.parametrize("within, tile_size", [("label", 16), (None, 1024)])
def test_degrees_and_components_match_brute_force(scattered, within, tile_size):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 12)) * np.linspace(3, 0.3, 12)
    vectors = centroids[np.r_[[0] * 100, rng.integers(60, size=160)]]
    vectors += rng.normal(scale=0.25, size=vectors.shape)
    angles = np.linspace(0, 3, 30)
    vectors = np.r_[
        vectors, vectors[:10], np.c_[np.cos(angles), np.sin(angles), np.zeros((30, 10))]
    ]
    ids = rng.permutation(300)
    labels = np.r_[rng.integers(2, size=270), [0] * 30]
    df = scattered.createDataFrame(
        list(zip(ids.tolist(), vectors.tolist(), labels.tolist())), SCHEMA
    )

    adjacency = (cosine_similarities(vectors, vectors) >= 0.98) & ~np.eye(
        300, dtype=bool
    )
    adjacency &= (labels[:, None] == labels) | (within is None)
    roots = find_connected_components(ids, ids[np.argwhere(adjacency)])
    expected = Counter(
        (n, degree, roots[n], n == roots[n])
        for n, degree in zip(ids, adjacency.sum(axis=1))
    )
    assert counted(find_embedding_duplicates(df, 0.98, within, tile_size)) == expected


def test_single_precision_pruning_keeps_pairs_at_threshold():
    for angle in np.linspace(0, 6, 300):
        left, right = (
            np.r_[math.cos(a), math.sin(a), [0] * 6][None] for a in (angle, angle + 0.2)
        )
        assert list(
            find_candidate_strips(
                left, right, np.eye(8), cosine_similarities(left, right).item()
            )
        )


@pytest.mark.parametrize("tile_size", [1100, 16_384])
def test_multi_strip_tiles_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(900, 16))
    vectors = centroids[np.r_[[0] * 800, rng.integers(900, size=1600)]]
    vectors = rng.permutation(vectors + rng.normal(scale=0.13, size=vectors.shape))
    df = spark.createDataFrame(
        [(n, v, 0) for n, v in enumerate(vectors.tolist())], SCHEMA
    )

    adjacency = cosine_similarities(vectors, vectors) >= 0.98
    roots = np.arange(2400)
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, 2400).min(axis=1), roots
    ):
        roots = new_roots
    expected = zip(
        range(2400), adjacency.sum(axis=1) - 1, roots, roots == np.arange(2400)
    )
    assert counted(find_embedding_duplicates(df, tile_size=tile_size)) == Counter(
        expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    rows += [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (32, [1.0, 2.0], 2),
    ]
    rows += [
        (40, [1.0, 2.0, 0.0], 1),
        (41, [1e-300, 2e-300, 0.0], 1),
        (50, [1.0] * 20_000, 1),
    ]
    actual = find_embedding_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), within="label"
    )
    assert counted(actual) == Counter(
        [(n, 0, n, True) for n in (*range(12), 20, 21, None, 32, 50)]
        + [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
        + [(40, 1, 40, True), (41, 1, 40, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
