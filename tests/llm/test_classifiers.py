"""Test both classifiers on synthetic held-out data, and their components against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from broadsheet.llm.arrays import sizes_to_offsets
from broadsheet.llm.block_max import BlockMaxIndex, SparseVectors
from broadsheet.llm.learning import fit_logistic, sample_labelled_documents, sigmoid
from broadsheet.llm.quality import drop_low_quality, fit_quality, score_quality
from broadsheet.llm.rule_ensemble import RuleOptions, fit_rule_ensemble
from broadsheet.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from broadsheet.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    counted,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, label int"
INSULTS = ["Blorg", "snarf!", "GRÜX", "“wumpf”"]


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    return SparseVectors(
        matrix.nonzero()[1],
        matrix[matrix > 0],
        sizes_to_offsets((matrix > 0).sum(axis=1)),
    )


def make_toxicity_text(n: int) -> str:
    insults = random.Random(n).choices(INSULTS, k=3 * (n % 5 == 0))
    return " ".join([generate_text(n, 40), *insults, generate_text(-n, n % 200)])


def make_quality_text(n: int) -> str:
    words = generate_text(n, 40 + n % 150).split()
    low_quality_texts = [
        " | ".join(words),
        " ".join(words[:2] * 40),
        "!! ".join(words).upper(),
    ]
    return " ".join(words) if n % 4 else low_quality_texts[n % 3]


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(0, 70), st.integers(1, 9))
def test_block_max_search_is_exact_with_ties(seed, n_rows, k):
    rng = np.random.default_rng(seed)
    rows, queries = (
        rng.integers(-6, 4, (n, 8)).clip(0).astype(float) for n in (n_rows, 20)
    )
    neighbors, products = BlockMaxIndex(
        to_sparse_vectors(rows), 8, block_size=4
    ).search(to_sparse_vectors(queries), k)
    for query_idx, scores in enumerate(queries @ rows.T):
        top_k = [row for row in np.argsort(-scores, kind="stable")[:k] if scores[row]]
        assert neighbors[query_idx].tolist() == top_k + [-1] * (k - len(top_k))
        assert products[query_idx].tolist() == [*scores[top_k], *[0] * (k - len(top_k))]


def test_lasso_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((400, 30)) < 0.3
    labels = rng.random(400) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    intercept, weights = fit_logistic(features, labels, lasso=0.02)
    errors = (sigmoid(intercept + features @ weights) - labels) / 400
    gradients = errors @ features
    active = weights != 0
    assert active[:2].all() and active.sum() < 8 and abs(errors.sum()) < 1e-6
    np.testing.assert_allclose(
        gradients[active], -0.02 * np.sign(weights[active]), atol=1e-6
    )
    assert np.abs(gradients[~active]).max() <= 0.02 + 1e-6


def test_rule_ensemble_learns_and_compiles_conjunction(spark):
    values = np.random.default_rng(1).random((3, 3000))
    features = dict(zip("abc", values))
    labels = ((features["a"] > 0.6) & (features["b"] <= 0.5)).astype(int)
    model = fit_rule_ensemble(features, labels, RuleOptions(lasso=0.003))
    top_rule = max(model.weights, key=model.weights.get)
    assert [(c.feature, c.above, round(c.threshold, 2)) for c in top_rule] == [
        ("a", True, 0.6),
        ("b", False, 0.5),
    ]
    assert len(model.weights) < 15 and "if a > 0.6" in str(model).replace(
        "0.599", "0.6"
    )

    margins = model.intercept + sum(
        weight
        * np.all(
            [(features[name] > cutoff) == above for name, above, cutoff in rule], axis=0
        )
        for rule, weight in model.weights.items()
    )
    df = spark.createDataFrame(values.T.tolist(), "a double, b double, c double")
    probabilities = (
        df.select(model.probability(F.struct("a", "b", "c"))).toArrow().column(0)
    )
    np.testing.assert_allclose(probabilities, 1 / (1 + np.exp(-margins)))


def test_text_statistics_for_short_and_empty_text(spark):
    df = spark.createDataFrame([("Él va va #1.\nOK\nOK",), ("",)], "text string")
    stats, empty_stats = (
        row[0].asDict() for row in df.select(compute_text_statistics(df.text)).collect()
    )
    assert empty_stats == dict.fromkeys(STATISTIC_NAMES, 0)
    expected = [
        6,
        13 / 6,
        2,
        *[1 / 18] * 3,
        5 / 6,
        2 / 6,
        1 / 6,
        1,
        1 / 6,
        4 / 6,
        2 / 6,
        2 / 5,
        0,
    ]
    assert stats == pytest.approx(
        dict(zip(STATISTIC_NAMES, [*expected, 1 / 3, 1 / 3], strict=True))
    )


def test_sampling_respects_limit_and_handles_duplicate_and_invalid_labels(spark):
    docs = make_documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)]
    labels = with_conflicting_columns(spark.createDataFrame(label_rows, LABEL_SCHEMA))
    assert counted(sample_labelled_documents(docs, labels, 9, 0)) == {
        (1, "a", 1): 1,
        (2, "", 0): 1,
    }
    assert sample_labelled_documents(docs, labels, 1, 0).count() == 1


def test_quality_model_classifies_held_out_and_edge_case_rows(spark):
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(400)], LABEL_SCHEMA
    )
    rows = [(n, make_quality_text(n)) for n in range(600)]
    rows += [
        (601, generate_text(1, 400_000)),
        (601, generate_text(2, 90)),
        (None, generate_text(3, 90)),
    ] * 2
    docs = with_conflicting_columns(make_documents(spark, rows))
    model = fit_quality(docs, labels)
    filtered_df = drop_low_quality(docs, model, 0.7)
    assert filtered_df.dtypes == docs.dtypes
    assert counted(filtered_df, "doc_id") == Counter(
        (n,) for n, _ in rows if n is None or n % 4
    )
    blank_rows = score_quality(
        with_conflicting_columns(make_documents(spark, [(1, None), (2, "")])), model
    ).collect()
    assert 0 < blank_rows[0].score == blank_rows[1].score < 1


def test_toxicity_model_classifies_held_out_and_edge_case_rows(spark):
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(500)], LABEL_SCHEMA
    )
    rows = [(n, make_toxicity_text(n)) for n in range(700)]
    rows += [
        (701, None),
        (702, ""),
        (705, generate_text(1, 400_000) + " blorg"),
        *[(None, "Snarf?")] * 2,
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    model = fit_toxicity(docs, labels)
    actual = score_toxicity(docs, model).collect()
    expected = Counter((n, n is None or n % 5 == 0) for n, _ in rows)
    assert Counter((row.doc_id, row.score >= 0.5) for row in actual) == expected
    assert all(abs(row.score - 0.5) > 0.35 for row in actual)

    terms = model.terms.to_pylist()
    counts = [Counter(re.findall(r"\w+", (text or "").lower())) for _, text in rows]
    tf = np.array(
        [[freq[term] and 1 + math.log(freq[term]) for term in terms] for freq in counts]
    )
    vectors = tf * (1 + np.log((1 + len(rows)) / (1 + (tf > 0).sum(axis=0))))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    for row in (row for row in actual if row.doc_id in range(500, 700)):
        cosines = vectors[:500] @ vectors[row.doc_id]
        nearest = [cosine for cosine in sorted(cosines, reverse=True)[:15] if cosine]
        assert [neighbor.cosine for neighbor in row.evidence] == pytest.approx(nearest)
        assert [
            cosines[neighbor.example_id] for neighbor in row.evidence
        ] == pytest.approx(nearest)


@pytest.mark.parametrize(
    "fit, score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_handles_single_class_and_empty_training_data(spark, fit, score):
    docs = make_documents(spark, [(n, generate_text(n, 9)) for n in range(60)])
    empty_df = make_documents(spark, [])
    positive_labels = docs.selectExpr("doc_id", "1 AS label")
    assert all(
        row.score > 0.8 for row in score(docs, fit(docs, positive_labels)).collect()
    )
    untrained_model = fit(empty_df, positive_labels.limit(0))
    assert counted(score(docs, untrained_model), "score") == {(0.5,): 60}
    assert score(empty_df, untrained_model).collect() == []
