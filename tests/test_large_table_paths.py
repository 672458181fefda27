"""Test the code paths for large or skewed tables by lowering the thresholds that trigger them."""

import numpy as np
import pandas as pd
import pytest
from broadsheet.model.network import N_PARAMETERS, Network
from broadsheet.model.scoring import HybridModel
from broadsheet.operators import ordering, readers, similarity, views
from broadsheet.operators.ranking import PersonalRanker
from broadsheet.session import materialise
from tests import brute_force
from tests.brute_force import (
    PAIR_COLUMNS,
    area_under_curve,
    get_top_k_values,
    lookup_values,
)
from tests.small_tables import parse_row_numbers, make_vectors


def make_pairs(spark, mask: np.ndarray):
    indices = np.argwhere(mask).tolist()
    rows = [
        (f"user_id{user:03d}", f"page{page:03d}", user, page) for user, page in indices
    ]
    return spark.createDataFrame(rows, [*PAIR_COLUMNS, "user_idx", "article_idx"])


def test_row_numbers_and_prefix_sums_span_partitions(scattered):
    df = scattered.range(500).selectExpr("id * 7 % 500 AS key", "id % 5 AS amount")
    numbered_df = ordering.with_row_number(df, ["-key"], "place", start=1)
    actual = ordering.with_exclusive_prefix_sum(
        numbered_df, ["key"], "amount", "before"
    ).toPandas()
    actual = actual.sort_values("key")
    assert list(actual.place) == list(range(500, 0, -1))
    assert list(actual.before) == list(actual.amount.cumsum() - actual.amount)


def test_top_k_above_single_task_limit(scattered):
    k = ordering.MAX_MERGED_ROWS + 1
    actual = ordering.top_k(scattered.range(2 * k), k, ["-id"]).toPandas()
    assert len(actual) == k and (actual["id"] + actual["rank"] == 2 * k).all()


@pytest.mark.parametrize("tolerance", [0.0, 0.05])
def test_multi_block_search_matches_brute_force(scattered, tolerance):
    rng = np.random.default_rng(3)
    network = Network(rng.normal(scale=0.6, size=N_PARAMETERS))
    users = rng.normal(size=(150, 16)).astype(np.float32).astype(float)
    # Repeat each article three times so that ties span block boundaries.
    inputs = np.tile(rng.normal(scale=0.3, size=(130, 116)), (3, 1))
    popularity = np.tile(rng.random(130) ** 3, 3)
    record_ids = rng.permutation(len(inputs))
    read_mask = rng.random((len(users), len(inputs))) < rng.random((len(users), 1)) ** 4
    read_mask[0] = True
    article_rows = zip(
        record_ids.tolist(), popularity.tolist(), network.article_part(inputs).tolist()
    )
    articles_df = scattered.createDataFrame(
        [
            (f"page{n:03d}", *values, 0.1, "2025-01-01")
            for n, values in enumerate(article_rows)
        ],
        ["page", "record_id", "popularity", "article_part", "recency", "published_on"],
    )
    model = HybridModel(network, make_vectors(scattered, "user_id", users), None)
    k_values = [5, 1, 2**31 - 1, 20, 5]
    k_expr = f"array({', '.join(map(str, k_values))})[int(right(user_id, 3)) % 5]"

    ranker = PersonalRanker(model, articles_df, block_size=50)
    actual = ranker.top(
        model.user_vectors, k_expr, make_pairs(scattered, read_mask), tolerance
    ).toPandas()

    parameters = [part.ravel() for layer in network.layers.values() for part in layer]
    for n, user in enumerate(users):
        logits = brute_force.compute_logits(
            parameters, np.hstack([np.tile(user, (len(inputs), 1)), inputs])
        )
        scores = 0.6 / (1 + np.exp(-logits)) + 0.25 * popularity + 0.015
        order = np.lexsort((record_ids, -scores.round(9)))
        expected = order[~read_mask[n, order]][: k_values[n % 5]]
        user_recs = actual[parse_row_numbers(actual.user_id) == n].sort_values("rank")
        assert list(user_recs["rank"]) == list(range(1, len(expected) + 1))
        np.testing.assert_allclose(
            user_recs.score, scores[expected], atol=tolerance + 1e-12, rtol=0
        )
        assert user_recs.score.sum() >= scores[expected].sum() - tolerance - 1e-9
        assert tolerance or list(parse_row_numbers(user_recs.page)) == list(expected)


def test_similarity_search_with_duplicate_vectors_and_small_tiles(scattered):
    vectors = np.random.default_rng(6).random((300, 12)) ** 6
    vectors[:100] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    articles_df = make_vectors(scattered, "page", vectors, "content array<double>")
    actual = similarity.find_similar_articles(articles_df, 5, tile_rows=16).toPandas()
    top_similarities = get_top_k_values(
        pd.DataFrame(vectors @ vectors.T).mask(np.eye(300, dtype=bool)), 5
    )
    assert len(actual) == 1500 and not actual.duplicated(["page", "neighbour"]).any()
    assert (actual.page != actual.neighbour).all()
    expected = lookup_values(
        top_similarities, parse_row_numbers(actual.page), actual["rank"]
    )
    assert (actual.similarity >= expected - 0.02).mean() >= 0.9


def test_distinct_reader_estimates_are_accurate_and_ignore_duplicates(spark):
    views_df = spark.range(90_000).selectExpr(
        "id AS view_id",
        "string(id % 50000) AS user_id",
        "'hot' AS page",
        "timestamp_seconds(id DIV 30000 * 86400) AS viewed_at",
    )
    actual = views.estimate_daily_readers(views_df).orderBy("day").toPandas()
    duplicated_df = views_df.union(views_df).repartition(3)
    assert actual.equals(
        views.estimate_daily_readers(duplicated_df).orderBy("day").toPandas()
    )
    assert list(actual.n_views) == [30_000] * 3
    np.testing.assert_allclose(actual.readers, 30_000, rtol=0.04)
    np.testing.assert_allclose(
        actual.readers_to_date, [30_000, 50_000, 50_000], rtol=0.04
    )


def test_hot_page_key_triggers_skew_join(scattered):
    scattered.conf.set("spark.sql.shuffle.partitions", "32")
    scattered.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    scattered.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    histories_df = scattered.range(20_000, numPartitions=8).selectExpr(
        "id AS record_id",
        "string(id) AS user_id",
        "array('0', string(id), string(id + 1)) AS pages",
    )
    catalogue_df = materialise(
        scattered.range(20_001).selectExpr("string(id) AS page").distinct()
    )
    reads_df = readers.read_sets(histories_df, catalogue_df)
    assert reads_df.toArrow().num_rows == 59_999
    assert "skew=true" in reads_df._jdf.queryExecution().executedPlan().toString()
